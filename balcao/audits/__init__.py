"""Report-only data quality jobs: allowed values, key integrity, privacy, reconciliation and profiling."""
