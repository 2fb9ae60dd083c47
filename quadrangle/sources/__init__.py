"""Data sources and sinks: extract files, saved tables, databases and the remote service."""
