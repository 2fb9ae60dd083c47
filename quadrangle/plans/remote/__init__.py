"""The remote ceremony table: paginated ingestion, archiving, mirroring and change history."""
