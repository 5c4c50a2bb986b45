"""Batch jobs. Each takes its paths as arguments, writes its output and raises on any failure."""
