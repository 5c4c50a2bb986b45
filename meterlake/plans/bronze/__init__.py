"""Queries that ingest or rewrite raw files and return the stored data."""
