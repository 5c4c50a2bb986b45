"""Pearson and exact Spearman correlation, in two scans and without sorting the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.measures import is_finite
from meterlake.operators.lookups import is_broadcastable_row_count
from meterlake.operators.ordering import mean_ranks
from meterlake.operators.profiling import count_column_values
from meterlake.operators.skew import join_salted
from meterlake.sources.workspace import materialise


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pearson`` and ``spearman`` for each column pair, over the ``n`` rows where all columns are finite.

    Both are null if either column is constant. The first scan ranks each column's distinct values;
    the second looks up every row's centred values and ranks, and sums their products. Rows are shuffled
    only for columns with too many distinct values to broadcast, in which case hot join keys are salted.
    """
    finite_df = df.select(*columns).filter(reduce(and_, map(is_finite, columns)))
    counts = materialise(
        count_column_values(
            finite_df, [], {name: F.col(name).cast("double") for name in columns}
        )
    )
    column_filters = {name: F.col("column_name") == name for name in columns}
    centred = materialise(
        _centre(mean_ranks(counts, ["column_name"]), counts.read()),
        F.array(*map(F.count_if, column_filters.values())).alias("sizes"),
    )
    ranked_df = finite_df
    for index, name in enumerate(columns):
        lookup_df = (
            centred.read()
            .filter(column_filters[name])
            .select("value", "centred_value", "centred_rank")
        )
        lookup_df = lookup_df.toDF(name, f"_value{index}", f"_rank{index}")
        if is_broadcastable_row_count(centred.metrics["sizes"][index]):
            ranked_df = ranked_df.join(F.broadcast(lookup_df), name, "left")
        else:
            ranked_df = join_salted(
                ranked_df, lookup_df, [name], "left", counted=finite_df
            )

    pairs = [
        F.struct(
            F.lit(columns[a]).alias("column_a"),
            F.lit(columns[b]).alias("column_b"),
            _sum_products(f"_value{a}", f"_value{b}").alias("pearson"),
            _sum_products(f"_rank{a}", f"_rank{b}").alias("spearman"),
        )
        for a, b in combinations(range(len(columns)), 2)
    ]
    sums_df = ranked_df.agg(
        F.count("*").alias("n"), F.array(*pairs).alias("pairs")
    ).select("n", F.inline("pairs"))
    return sums_df.select(
        "column_a",
        "column_b",
        "n",
        _correlation_from_products("pearson"),
        _correlation_from_products("spearman"),
    )


def _centre(ranks_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Mean-centre values and ranks, and scale values by their range to avoid overflow when squaring."""
    stats_df = counts_df.groupBy("column_name").agg(
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        (F.max("value") - F.min("value")).alias("range"),
        ((F.sum("n") + 1) / 2).alias("mean_rank"),
    )
    # Safe to broadcast: one row per correlated column, regardless of table size.
    return ranks_df.join(F.broadcast(stats_df), "column_name").select(
        "column_name",
        "value",
        F.try_divide(F.col("value") - F.col("mean"), "range").alias("centred_value"),
        (F.col("rank") - F.col("mean_rank")).alias("centred_rank"),
    )


def _sum_products(a: str, b: str) -> Column:
    return F.expr(
        f"struct(sum({a} * {b}) AS ab, sum({a} * {a}) AS aa, sum({b} * {b}) AS bb)"
    )


def _correlation_from_products(products_col: str) -> Column:
    """Compute the correlation from a ``_sum_products`` struct, clamped to [-1, 1] to absorb floating-point error."""
    sums = F.col(products_col)
    correlation = F.try_divide(sums["ab"], F.sqrt(sums["aa"] * sums["bb"]))
    return (
        F.when(F.abs(correlation) > 1, F.signum(correlation))
        .otherwise(correlation)
        .alias(products_col)
    )
