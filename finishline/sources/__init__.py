"""Data sources and sinks: schemas, Parquet tables, CSV exports and broker messages."""
