"""Data sources and sinks: schemas, in-memory records, CSV, Parquet and incrementally updated tables."""
