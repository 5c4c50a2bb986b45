"""Data profiling queries: schemas, distributions, approximate aggregates and samples."""
