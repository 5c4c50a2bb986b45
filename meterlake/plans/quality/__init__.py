"""Data quality checks for source files, lookup tables and loads."""
