"""Reading the raw tables with declared schemas, ingest checks and day-partitioned storage."""
