"""Data sinks: Parquet datasets in data lake zones, serving tables and message topics."""
