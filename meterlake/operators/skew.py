"""Joins of rows, of which any share may have one key, to a table that may be too large to broadcast.

Adaptive execution splits a hot partition by its compressed bytes, so it overlooks millions of equal rows,
and only for some shapes of plan. Here keys are counted first, and the hot ones are salted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators import balancing
from meterlake.operators.lookups import is_broadcastable, join_null_safe

# Right-side rows in a hot bucket are replicated for every salt. This many buckets limits that side's growth to 25%.
_BUCKETS_PER_TASK = 8


def join_broadcast_or_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Broadcast join the stored table ``right`` if it is small enough; otherwise use ``join_salted``."""
    if is_broadcastable(right):
        return _join(left, F.broadcast(right), keys, how, null_safe)
    return join_salted(left, right, keys, how, null_safe)


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run a salted shuffle join, spreading each hot key of ``left`` over tasks in proportion to its row count.

    Detecting hot keys takes an extra pass over the join keys of ``left``. Pass ``counted`` to scan a cheaper
    DataFrame with the same keys instead. The salt comes from the input partition id, which separates even
    identical rows and is stable across task retries. Join types that keep unmatched ``right`` rows are rejected.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a join of the kind '{how}' cannot be salted")
    n_tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Cast both sides to their common type so that equal keys have equal hashes.
    key_schema = left.select(*keys).union(right.select(*keys)).schema
    key_hash = F.xxhash64(
        *(F.col(key).cast(field.dataType) for key, field in zip(keys, key_schema))
    )
    bucket = F.pmod(key_hash, F.lit(_BUCKETS_PER_TASK * n_tasks)).cast("int")
    hot_buckets = _find_hot_buckets(
        left if counted is None else counted, bucket, n_tasks
    )
    if not hot_buckets:
        return _join(left, right, keys, how, null_safe)

    n_salts = F.coalesce(
        F.try_element_at(
            F.map_from_arrays(F.lit([*hot_buckets]), F.lit([*hot_buckets.values()])),
            bucket,
        ),
        F.lit(1),
    )
    # Make the name longer than any existing column name to avoid a collision.
    salt_column = "_salt".ljust(max(map(len, left.columns + right.columns)) + 1, "_")
    salted_left = left.withColumn(salt_column, F.spark_partition_id() % n_salts)
    replicated_right = right.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return _join(
        salted_left, replicated_right, [*keys, salt_column], how, null_safe
    ).drop(salt_column)


def _find_hot_buckets(df: DataFrame, bucket: Column, n_tasks: int) -> dict[int, int]:
    """Map each bucket that exceeds the target rows per task to the number of tasks it needs.

    Counting by bucket rather than by key limits the shuffle and the collected result to a few rows per task.
    """
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    rows_per_task = max(
        sum(bucket_sizes.values()) / n_tasks, balancing.LEAST_ROWS_PER_TASK
    )
    return {
        bucket_id: math.ceil(size / rows_per_task)
        for bucket_id, size in bucket_sizes.items()
        if size > rows_per_task
    }


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    return (
        join_null_safe(left, right, keys, how)
        if null_safe
        else left.join(right, list(keys), how)
    )
