"""Data I/O: schemas, Parquet and CSV readers, sinks, and stateful tables."""
