"""Summary statistics, histograms and correlations for trip measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.measures import finite, is_finite
from meterlake.jobs.profile import profile
from meterlake.operators.cleaning import is_clean
from meterlake.operators.correlation import correlations
from meterlake.operators.profiling import (
    count_column_values,
    describe_counts,
    append_null_row,
)
from meterlake.plans.inputs import read_clean_trips, read_raw_trips
from meterlake.sources.readers import table_path
from meterlake.sources.schemas import MEASURES
from meterlake.sources.workspace import materialise

HISTOGRAM_COLUMNS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
CORRELATION_COLUMNS = (
    "fare_amount",
    "passenger_count",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "trip_distance",
)


def describe_layers(trips: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Compute exact statistics of each column's finite values for the 'raw' and 'clean' layers in a single scan."""
    flagged = append_null_row(trips).withColumn("is_clean", is_clean())
    counts = count_column_values(
        flagged,
        [],
        {name: F.col(name) for name in columns},
        F.count_if("is_clean").alias("clean"),
    )
    layer_counts = counts.withColumns(
        {"raw": F.col("n"), "value": finite("value")}
    ).unpivot(["column_name", "value"], ["raw", "clean"], "layer", "n")
    return describe_counts(
        materialise(layer_counts.filter((F.col("n") > 0) | F.isnull("value"))),
        ["layer", "column_name"],
    )


def compute_histograms(
    trips: DataFrame, columns: Sequence[str] = HISTOGRAM_COLUMNS, max_bin: int = 200
) -> DataFrame:
    """Count finite values in bins of width 1. Negative values go in bin -1, and ``max_bin`` is the overflow bin."""

    def assign_bin(name: str) -> Column:
        clamped = F.least(F.greatest(name, F.lit(-1.0)), F.lit(max_bin))
        return F.when(is_finite(name), F.floor(clamped).cast("int"))

    counts = count_column_values(
        trips, [], {name: assign_bin(name) for name in columns}
    )
    bins = counts.filter(F.isnotnull("value")).withColumnRenamed("value", "bin")
    window = Window.partitionBy("column_name")
    return bins.withColumn(
        "cumulative_share",
        F.sum("n").over(window.orderBy("bin")) / F.sum("n").over(window),
    )


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, range and quartiles of each raw measure, and log the size, schema and first rows."""
    return profile(spark, table_path(data_dir, "trips")).statistics


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure before and after cleaning to show how much invalid rows distort averages."""
    return describe_layers(read_raw_trips(spark, data_dir))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of raw distances, fares, tips and total amounts, including their long tails."""
    return compute_histograms(read_raw_trips(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between the main measures of clean trips."""
    return correlations(read_clean_trips(spark, data_dir), CORRELATION_COLUMNS)
