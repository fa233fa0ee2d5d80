"""Job storage: scratch tables and Parquet tables with atomic commits."""
