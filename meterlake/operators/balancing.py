"""Skew-aware rebalancing for partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.measures import sum_or_zero
from meterlake.operators.lookups import broadcast_if_few_rows, join_null_safe
from meterlake.sources.sinks import reaches_writer_limit
from meterlake.sources.workspace import materialise

# Splitting a key any further would only produce small files.
LEAST_ROWS_PER_TASK = 250_000


def rebalance_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by key, sending each small key to one task and splitting hot keys in proportion to their row count.

    The rebalance hint alone uses compressed size, so it misses skew from millions of identical rows.
    Keys are therefore counted first, and hot keys are salted by input partition id, which splits even
    identical rows and is stable across task retries.
    """
    key_counts = materialise(
        rows.groupBy(key).count(), sum_or_zero("count").alias("total")
    )
    num_tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    target_rows = max(key_counts.metrics["total"] / num_tasks, LEAST_ROWS_PER_TASK)
    hot_keys_df = (
        key_counts.read()
        .select(key, F.ceil(F.col("count") / target_rows).alias("_parts"))
        .filter("_parts > 1")
    )
    # Fewer than ``num_tasks`` keys can exceed ``target_rows``, which bounds the broadcast size.
    joined_df = join_null_safe(
        rows, broadcast_if_few_rows(hot_keys_df, num_tasks), [key], "left"
    )
    salted_df = joined_df.withColumn("_salt", F.spark_partition_id() % F.col("_parts"))
    return salted_df.hint("rebalance", key, "_salt").select(*rows.columns)


def rebalance_if_high_fanout(rows: DataFrame, key: str) -> DataFrame:
    """Apply ``rebalance_by_key`` if a task would hit the concurrent writer limit and fall back to sorting.

    Input with few keys per task, such as monthly files, is not shuffled.
    """
    return rebalance_by_key(rows, key) if reaches_writer_limit(rows, key) else rows
