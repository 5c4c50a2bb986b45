"""Data quality checks for monthly files: completeness, timestamp anomalies, distribution drift and feed gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.measures import finite, sum_or_zero, trip_aggregates
from meterlake.functions.times import (
    MAX_TRIP_MINUTES,
    duration,
    minutes,
    pickup_month,
    seconds,
)
from meterlake.operators.cleaning import is_clean
from meterlake.operators.profiling import VALUE_COLUMN_TYPES, value_counts
from meterlake.operators.timeline import find_gaps
from meterlake.plans.inputs import (
    read_clean_trips,
    get_file_month_range,
    read_raw_trips,
)
from meterlake.sources.schemas import DROPOFF, PICKUP, ROUTE
from meterlake.sources.workspace import materialise

DRIFT_COLUMNS = ("vendorid", "ratecodeid", "payment_type", *ROUTE, "total_amount")


def profile_completeness(trips: DataFrame) -> DataFrame:
    """Count rows and null, NaN, zero, negative and distinct values per file and column.

    All metrics derive from one table of value counts, so twenty exact distinct counts share a shuffle.
    """

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("n")))

    counts = value_counts(
        trips, ["file_month"], [name for name in trips.columns if name != "file_month"]
    )
    numeric_value = F.coalesce("real", "whole")
    is_null = numeric_value.isNull() & F.isnull("time") & F.isnull("text")
    return counts.groupBy("file_month", "column_name").agg(
        F.sum("n").alias("n_rows"),
        count_rows_where(is_null).alias("null_count"),
        count_rows_where(F.isnan("real")).alias("nan_count"),
        count_rows_where(numeric_value == 0).alias("zero_count"),
        count_rows_where(numeric_value < 0).alias("negative_count"),
        F.count_if(~is_null).alias("distinct_count"),
    )


def audit_timestamps(trips: DataFrame) -> DataFrame:
    """Count total and clean rows by file, vendor, pickup timing relative to the file month, and duration category."""
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    months_late = (
        (F.year("file_month") - F.year(PICKUP)) * 12
        + F.month("file_month")
        - F.month(PICKUP)
    )
    timing = (
        F.when(pickup.isNull(), "missing")
        .when(months_late == 0, "on_time")
        .when(months_late.between(1, 12), "late")
        .otherwise("misdated")
    )
    duration_kind = (
        F.when(pickup.isNull() | dropoff.isNull(), "missing")
        .when(dropoff < pickup, "negative")
        .when(dropoff == pickup, "zero")
        .when(duration() > minutes(MAX_TRIP_MINUTES), "long")
        .otherwise("normal")
    )
    return trips.groupBy(
        "file_month",
        "vendorid",
        timing.alias("timing"),
        duration_kind.alias("duration_kind"),
    ).agg(F.count("*").alias("n_rows"), F.count_if(is_clean()).alias("n_clean"))


def compute_arrival_history(trips: DataFrame) -> DataFrame:
    """Aggregate trip volume and revenue by pickup month and source file.

    ``known_share`` is the cumulative share of the month's trips received up to and including that file.
    """
    totals = (
        trips.filter(F.isnotnull(PICKUP))
        .groupBy(pickup_month(), "file_month")
        .agg(*trip_aggregates())
    )
    month_window = Window.partitionBy("pickup_month")
    trip_sum = F.sum("trip_count")
    return totals.withColumn(
        "known_share",
        trip_sum.over(month_window.orderBy("file_month")) / trip_sum.over(month_window),
    )


def drift(trips: DataFrame, bin_width: float = 5.0) -> DataFrame:
    """Measure each column's distribution drift between consecutive files.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for no overlap. Total
    amounts are binned first. A value found in only one file contributes its full share, so only the
    values common to both files and each file's totals are needed.
    """
    scaled_amount = finite("total_amount") / bin_width
    # Beyond 2**53 a double is already an integer, and floor would clamp it to the 64-bit range.
    binned = trips.withColumn(
        "total_amount",
        F.when(F.abs(scaled_amount) < 2.0**53, F.floor(scaled_amount)).otherwise(
            scaled_amount
        ),
    )
    counts = materialise(value_counts(binned, ["file_month"], DRIFT_COLUMNS)).read()

    column_window = Window.partitionBy("column_name").orderBy("file_month")
    totals = counts.groupBy("file_month", "column_name").agg(
        F.sum("n").alias("rows"), F.count("*").alias("values")
    )
    totals = totals.withColumns(
        {
            "previous_month": F.lag("file_month").over(column_window),
            "previous_rows": F.lag("rows").over(column_window),
            "previous_values": F.lag("values").over(column_window),
        }
    ).filter(F.isnotnull("previous_month"))

    value_window = Window.partitionBy("column_name", *VALUE_COLUMN_TYPES).orderBy(
        "file_month"
    )
    history = counts.withColumn(
        "last_seen", F.lag(F.struct("file_month", "n")).over(value_window)
    )
    previous_count = F.when(
        F.col("last_seen.file_month") == F.col("previous_month"), F.col("last_seen.n")
    ).otherwise(0)
    abs_share_diff = F.sum(
        F.abs(F.col("n") / F.col("rows") - previous_count / F.col("previous_rows"))
    )
    lost_share = 1 - F.sum(previous_count) / F.col("previous_rows")
    grouped = history.join(totals, ["file_month", "column_name"]).groupBy(
        *totals.columns
    )
    return grouped.agg(
        ((abs_share_diff + lost_share) / 2).alias("drift"),
        F.count_if(previous_count == 0).alias("new_values"),
        (F.col("previous_values") - F.count_if(previous_count > 0)).alias(
            "lost_values"
        ),
    ).select(
        "file_month",
        "column_name",
        "previous_month",
        "drift",
        "new_values",
        "lost_values",
    )


def detect_feed_gaps(trips: DataFrame, threshold_hours: int = 6) -> DataFrame:
    """Find intervals in which a vendor reported no pickups, ignoring timestamps outside the file month range."""
    first_month, last_month = (
        F.trunc(month, "month") for month in get_file_month_range(trips)
    )
    range_start = first_month.cast("timestamp_ntz")
    range_end = F.add_months(last_month, 1).cast("timestamp_ntz")
    trips_in_range = trips.filter(
        F.isnotnull("vendorid")
        & (F.col(PICKUP) >= range_start)
        & (F.col(PICKUP) < range_end)
    )
    gaps = find_gaps(trips_in_range, "vendorid", PICKUP, threshold_hours)
    return gaps.withColumn(
        "gap_hours", seconds(F.col("gap_end") - F.col("gap_start")) / 3600
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, zero, negative and distinct values in each column of each monthly file."""
    return profile_completeness(read_raw_trips(spark, data_dir))


def trip_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that are late, misdated or have invalid durations, and how many of them pass cleaning."""
    return audit_timestamps(read_raw_trips(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's completeness after each file, to show how long to wait for late-arriving data."""
    return compute_arrival_history(read_clean_trips(spark, data_dir))


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in codes, zones and total amounts between consecutive monthly files."""
    return drift(read_raw_trips(spark, data_dir))


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than six hours in each vendor's feed, which may indicate missing data."""
    return detect_feed_gaps(read_raw_trips(spark, data_dir))
