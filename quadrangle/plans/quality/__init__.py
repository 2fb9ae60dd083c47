"""Data quality checks on the study's sources: column profiles, join coverage and rows dropped by cleaning."""
