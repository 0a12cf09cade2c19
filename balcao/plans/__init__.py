"""Jobs that write to the warehouse: full load, daily refresh, catch-up, backfill, ingestion and erasure."""
