"""Demand reports: daily trends, weekly seasonality, anomalies and peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.measures import finite, sum_or_zero, trip_aggregates
from meterlake.functions.times import pickup_date, pickup_hour, has_plausible_duration
from meterlake.operators.labels import with_borough
from meterlake.operators.marts import traffic_by
from meterlake.operators.timeline import concurrency
from meterlake.plans.inputs import read_clean_trips, read_zone_lookup
from meterlake.sources.schemas import DROPOFF, PICKUP


def aggregate_daily_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by borough and pickup date."""
    daily_zone_totals = (
        trips.filter(F.isnotnull(PICKUP))
        .groupBy("pulocationid", pickup_date())
        .agg(*trip_aggregates())
    )
    return traffic_by(with_borough(daily_zone_totals, zones), "borough", "pickup_date")


def compute_daily_trend(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute daily borough totals with a 7-day moving average, week-over-week ratio and month-to-date revenue.

    Window frames use date ranges rather than row counts, so a day without trips counts as zero.
    """
    date_window = Window.partitionBy("borough").orderBy(F.unix_date("pickup_date"))
    month_to_date_window = Window.partitionBy(
        "borough", F.trunc("pickup_date", "month")
    ).orderBy("pickup_date")
    return aggregate_daily_by_borough(trips, zones).withColumns(
        {
            "avg_trips_7d": F.sum("trip_count").over(date_window.rangeBetween(-6, 0))
            / 7,
            "week_ratio": F.col("trip_count")
            / F.sum("trip_count").over(date_window.rangeBetween(-7, -7)),
            "month_revenue": F.sum("revenue").over(month_to_date_window),
        }
    )


def detect_demand_anomalies(
    trips: DataFrame,
    zones: DataFrame,
    baseline_weeks: int = 4,
    surge_ratio: float = 1.5,
    drop_ratio: float = 0.5,
) -> DataFrame:
    """Find days when a borough's trip count deviates sharply from its same-weekday mean in the preceding weeks.

    A day is evaluated only if the borough had trips on all of its baseline days. Each daily count is
    exploded onto the later dates that use it as a baseline, so a drop to zero trips is also detected,
    provided the city had trips that day.
    """
    lag_weeks = F.col("weeks_old")
    trip_count = F.col("trip_count")
    expected = F.col("expected")
    lagged_counts = aggregate_daily_by_borough(trips, zones).withColumn(
        "weeks_old", F.explode(F.lit(list(range(baseline_weeks + 1))))
    )
    daily_counts = lagged_counts.groupBy(
        "borough", F.date_add("pickup_date", 7 * lag_weeks).alias("pickup_date")
    ).agg(
        sum_or_zero(F.when(lag_weeks == 0, trip_count)).alias("trip_count"),
        F.when(
            F.count_if(lag_weeks > 0) == baseline_weeks,
            F.avg(F.when(lag_weeks > 0, trip_count)),
        ).alias("expected"),
    )
    city_had_trips = F.max(trip_count).over(Window.partitionBy("pickup_date")) > 0
    direction = F.when(trip_count > surge_ratio * expected, "surge").when(
        trip_count < drop_ratio * expected, "drop"
    )
    return daily_counts.withColumn(
        "direction", F.when(city_had_trips, direction)
    ).filter(F.isnotnull("direction"))


def compute_hourly_demand(trips: DataFrame) -> DataFrame:
    """Compute trip count, mean passengers and share of zone trips per zone, weekday (Monday is 1) and hour."""
    weekday = (F.weekday(PICKUP) + 1).alias("pickup_weekday")
    hourly_metrics = (
        trips.filter(F.isnotnull(PICKUP))
        .groupBy("pulocationid", weekday, pickup_hour())
        .agg(
            F.count("*").alias("trip_count"),
            F.avg(finite("passenger_count")).alias("avg_passengers"),
        )
    )
    zone_trip_count = F.sum("trip_count").over(Window.partitionBy("pulocationid"))
    return hourly_metrics.withColumn(
        "zone_share", F.col("trip_count") / zone_trip_count
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Find each date's peak concurrent trips at any pickup and its first occurrence, ignoring implausible durations."""
    active_counts = concurrency(trips.filter(has_plausible_duration()), PICKUP, DROPOFF)
    return active_counts.groupBy(F.to_date("instant").alias("pickup_date")).agg(
        F.sum("started").alias("trip_count"),
        F.max("under_way").alias("peak_trips"),
        F.min_by("instant", F.struct(-F.col("under_way"), "instant")).alias("peak_at"),
    )


def gold_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily trip count and revenue per borough, with rolling metrics."""
    return compute_daily_trend(
        read_clean_trips(spark, data_dir), read_zone_lookup(spark, data_dir)
    )


def gold_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when a borough's demand surged or dropped relative to the previous four weeks."""
    return detect_demand_anomalies(
        read_clean_trips(spark, data_dir), read_zone_lookup(spark, data_dir)
    )


def gold_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand by zone and hour of the week."""
    return compute_hourly_demand(read_clean_trips(spark, data_dir))


def gold_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent trips per day, a lower bound on the required fleet size."""
    return compute_peak_concurrency(read_clean_trips(spark, data_dir))
