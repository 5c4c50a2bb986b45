"""Streaming aggregates. Each micro-batch is summed and merged into the stored mart, which is the only state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.measures import finite, sum_or_zero, trip_aggregates
from meterlake.functions.times import hour_start, minutes, pickup_date
from meterlake.operators.cleaning import filter_clean_trips
from meterlake.sources.schemas import PICKUP
from meterlake.sources.versioned import VersionedTable
from meterlake.streaming.batches import (
    BATCH_COLUMN,
    add_totals,
    append_batch,
    is_batch_applied,
    start_batches,
)

GRACE_HOURS = 48

_EXCLUDED_TRIPS_DATASET = "trips_set_aside"


def zone_hourly(spark: SparkSession, gold_root: str) -> VersionedTable:
    """Return the mart maintained by ``start_zone_hourly``."""
    return VersionedTable(spark, f"{gold_root}/zone_hourly", dated_by="hour_start")


def start_zone_hourly(
    arrivals: DataFrame, gold_root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain trip count and revenue by hour and pickup zone, updating past hours for late-arriving trips."""
    mart = zone_hourly(arrivals.sparkSession, gold_root)
    group_keys = ["hour_start", "pulocationid"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_totals(
            mart,
            batch_df.groupBy(*group_keys).agg(*trip_aggregates()),
            group_keys,
            batch_id,
        )

    valid_df = filter_clean_trips(arrivals).filter(F.isnotnull(PICKUP))
    projected_df = valid_df.select(
        hour_start(PICKUP).alias("hour_start"), "pulocationid", "total_amount"
    )
    return start_batches(projected_df, process_batch, gold_root, "zone_hourly", every)


def is_within_reporting_window(grace_hours: int = GRACE_HOURS) -> Column:
    """Return whether the pickup is within its ``file_month`` or the preceding grace period. Never null."""
    month_start = F.trunc("file_month", "month")
    window_start = month_start.cast("timestamp_ntz") - minutes(grace_hours * 60)
    window_end = F.add_months(month_start, 1).cast("timestamp_ntz")
    return ((F.col(PICKUP) >= window_start) & (F.col(PICKUP) < window_end)).eqNullSafe(
        True
    )


def daily_close(spark: SparkSession, gold_root: str) -> VersionedTable:
    """Return the daily totals mart maintained by ``start_daily_close``."""
    return VersionedTable(spark, f"{gold_root}/daily_close", dated_by="pickup_date")


def read_excluded_trips(spark: SparkSession, gold_root: str) -> DataFrame:
    """Read trips outside their reporting window, limited to batches committed to the daily totals."""
    is_committed = F.col(BATCH_COLUMN) <= daily_close(spark, gold_root).progress.get(
        "batch", -1
    )
    return (
        spark.read.parquet(f"{gold_root}/{_EXCLUDED_TRIPS_DATASET}")
        .filter(is_committed)
        .drop(BATCH_COLUMN)
    )


def start_daily_close(
    arrivals: DataFrame,
    gold_root: str,
    grace_hours: int = GRACE_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate clean trips into daily totals, and copy those outside their reporting window to a side table.

    The window depends on the trip's source file, not its arrival time, so batch boundaries do not matter.
    A trip with a null ``file_month`` has no reporting window, so it fails the stream.
    """
    mart = daily_close(arrivals.sparkSession, gold_root)
    in_window = is_within_reporting_window(grace_hours)
    amount = finite("total_amount")
    agg_exprs = [
        F.count_if(in_window).alias("booked_trips"),
        sum_or_zero(F.when(in_window, amount)).alias("booked_revenue"),
        F.count_if(~in_window).alias("aside_trips"),
        sum_or_zero(F.when(~in_window, amount)).alias("aside_revenue"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(mart, batch_id):
            # Write the totals last: their commit makes the batch visible in both outputs.
            append_batch(
                batch_df.filter(~in_window).hint("rebalance"),
                f"{gold_root}/{_EXCLUDED_TRIPS_DATASET}",
                batch_id,
            )
            add_totals(
                mart,
                batch_df.groupBy(pickup_date()).agg(*agg_exprs),
                ["pickup_date"],
                batch_id,
            )

    file_month = F.coalesce(
        "file_month", F.raise_error("a trip has no file_month; see sources.file_months")
    )
    return start_batches(
        filter_clean_trips(arrivals).withColumn("file_month", file_month),
        process_batch,
        gold_root,
        "daily_close",
        every,
    )
