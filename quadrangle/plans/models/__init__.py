"""Risk scoring models that help consultants prioritise student outreach."""
