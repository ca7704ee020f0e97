"""Jobs that ingest landed pages into the stored tables and monitor ingestion health."""
