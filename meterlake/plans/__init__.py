"""Named queries over a directory of raw tables.

Every query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a
job write its output to a new directory under ``spark.checkpoint.dir`` and return the stored data.
Queries that can be expressed in SQL have a DuckDB file of the same name next to their module, and the
tests check that both produce the same result.
"""
