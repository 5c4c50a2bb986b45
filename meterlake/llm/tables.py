"""Intermediate tables and joins shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.skew import join_salted
from meterlake.sources import sinks
from meterlake.sources.sinks import Stored
from meterlake.sources.workspace import work_folder

BROADCAST_LIMIT_ROWS = 200_000

_NARROW_ROWS_PER_FILE = 200_000
_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle files are no longer needed once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialize(
    rows: DataFrame, *metrics: Column, like: Stored | None = None
) -> Stored:
    """Write an intermediate result to shared storage so that it survives executor loss.

    AQE skew join handling is enabled during the write, regardless of the session config.
    For narrow rows, pass a table whose row count is an approximate upper bound as ``like``
    to write a few files instead of one per task.
    """
    if like:
        rows = rows.repartition(group_count(like.rows, _NARROW_ROWS_PER_FILE))
    with _override_settings(rows.sparkSession, _STEP_SETTINGS):
        return sinks.replace(
            rows,
            work_folder(rows.sparkSession, "corpus"),
            metrics=metrics,
            compression="zstd",
        )


def join_stored(
    rows: DataFrame, table: Stored, on: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a narrow materialized table.

    The table is broadcast if its row count is within the broadcast limit. Otherwise the join keys
    of ``rows`` are counted and the hot keys are salted.
    """
    if table.rows <= BROADCAST_LIMIT_ROWS:
        return rows.join(F.broadcast(table.read()), on, how)
    return join_salted(rows, table.read(), [on], how)


def join_by_id(documents: DataFrame, table: Stored, how: str = "inner") -> DataFrame:
    """Join on a unique ``doc_id``. Like ``join_stored``, but skips skew detection as there are no hot keys."""
    right_df = table.read()
    return documents.join(
        F.broadcast(right_df) if table.rows <= BROADCAST_LIMIT_ROWS else right_df,
        "doc_id",
        how,
    )


def deduplicate_by_key(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep one row with the maximum ``value`` for each key.

    Only the keys are shuffled to detect duplicates. Full rows are shuffled only for duplicate keys.
    """
    rows = rows.filter(F.isnotnull(key))
    duplicate_keys = materialize(
        rows.groupBy(key).count().filter("count > 1").select(key)
    )
    if not duplicate_keys.rows:
        return rows
    packed_df = rows.select(key, F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct(F.col("row")[value]))
    deduplicated_df = (
        join_stored(packed_df, duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
    )
    return (
        join_stored(packed_df, duplicate_keys, key, "left_anti")
        .union(deduplicated_df)
        .select("row.*")
    )


def group_count(total: int | None, group_size: int) -> int:
    """Return the number of groups of ``group_size`` needed for ``total`` items, with a minimum of one."""
    return max(math.ceil((total or 0) / group_size), 1)


def hash_bucket(key: str, num_buckets: int | Column) -> Column:
    """Hash the key to a zero-based bucket id that is deterministic across task retries."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
