"""Exact quantiles and ranks for groups of any size.

Spark's exact ``percentile`` and a window over a group both pull the whole group into one task.
Here rows are first aggregated to one per distinct value. If a group is still too large, its values
are split into bands (range buckets) of bounded size. One window runs over the group's band totals
and another within each band; adding the two offsets gives each value's exact position.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.measures import sum_or_zero
from meterlake.operators.lookups import broadcast_if_small, join_null_safe
from meterlake.sources.sinks import Stored
from meterlake.sources.workspace import materialise

# Approximate maximum number of rows per group that a single task has to sort.
BAND_ROWS = 500_000


def count_values(
    df: DataFrame, keys: Sequence[str], value: Column, *aggregates: Column
) -> Stored:
    """Materialise one row per group and distinct ``value``, with its count ``n`` and any extra aggregates."""
    return materialise(
        df.groupBy(*keys, value.alias("value")).agg(
            F.count("*").alias("n"), *aggregates
        )
    )


def non_null_count() -> Column:
    """Return an aggregate over value counts that sums the frequencies of non-null values."""
    return sum_or_zero(_non_null_frequency())


def with_positions(
    counts: Stored, keys: Sequence[str], band_rows: int = BAND_ROWS
) -> DataFrame:
    """Add ``below`` (the number of smaller values in the group) and the group ``total`` to each value count.

    The ``n`` occurrences of a value occupy positions ``below + 1`` to ``below + n``. NaN sorts last,
    and nulls are not counted.
    """
    values = counts.read().withColumn("_places", _non_null_frequency())
    boundaries = _compute_band_boundaries(counts, keys, band_rows)
    if not boundaries:
        return _with_cumulative_counts(values, keys, "value")

    splits = [-math.inf, *boundaries, math.inf]
    banded = Bucketizer(
        splits=splits, inputCol="value", outputCol="_band", handleInvalid="keep"
    ).transform(values)
    band_keys = [*keys, "_band"]
    offsets = _with_cumulative_counts(
        banded.groupBy(*band_keys).agg(F.sum("_places").alias("_places")), keys, "_band"
    )
    joined = join_null_safe(
        banded, broadcast_if_small(materialise(offsets).read()), band_keys
    )
    return joined.withColumn(
        "below", F.col("below") + _preceding_count(band_keys, "value")
    ).drop("_band", "_places")


def exact_quantiles(
    counts: Stored,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    *aggregates: Column,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Compute ``aggregates`` over ``counts`` for each group, followed by one column per named percentile.

    A quantile is the smallest value with at least that percentage of non-null values at or below it.
    It is never interpolated, and is null if the group has no non-null values.
    """
    cumulative_count = F.col("below") + F.col("n")
    quantiles = (
        F.min(
            F.when(
                100 * cumulative_count >= percentile * F.col("total"), F.col("value")
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    return (
        with_positions(counts, keys, band_rows)
        .groupBy(*keys)
        .agg(*aggregates, *quantiles)
    )


def mean_ranks(
    counts: Stored, keys: Sequence[str], band_rows: int = BAND_ROWS
) -> DataFrame:
    """Return the 1-based ``rank`` of each non-null value within its group. Ties get their average rank."""
    rank = F.col("below") + (F.col("n") + 1) / 2
    positions = with_positions(counts, keys, band_rows).filter(F.isnotnull("value"))
    return positions.select(*keys, "value", "n", rank.alias("rank"))


def _compute_band_boundaries(
    counts: Stored, keys: Sequence[str], band_rows: int
) -> list[float]:
    """Return split points that evenly divide any oversized groups. They affect load balance, never results."""
    if counts.rows <= band_rows:
        return []
    group_sizes = counts.read().groupBy(*keys).count()
    oversized = materialise(
        group_sizes.filter(F.col("count") > band_rows), F.sum("count").alias("values")
    )
    if not oversized.rows:
        return []
    num_bands = math.ceil(oversized.metrics["values"] / band_rows)
    oversized_rows = join_null_safe(
        counts.read(), broadcast_if_small(oversized.read()), keys, "left_semi"
    )
    splits = oversized_rows.approxQuantile(
        "value", [band / num_bands for band in range(1, num_bands)], 0.1 / num_bands
    )
    return sorted(set(filter(math.isfinite, splits)))


def _non_null_frequency() -> Column:
    return F.when(F.isnotnull("value"), F.col("n")).otherwise(0)


def _preceding_count(keys: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_places").over(window) - F.col("_places")


def _with_cumulative_counts(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    count_cols = {
        "below": _preceding_count(keys, order_col),
        "total": F.sum("_places").over(Window.partitionBy(*keys)),
    }
    return df.withColumns(count_cols).drop("_places")
