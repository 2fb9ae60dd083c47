"""Graduation: synchronisation of the candidates, the registry and the remote ceremony table."""
