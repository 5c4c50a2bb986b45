"""Forecast demand per zone and cluster zones by hourly demand profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.measures import sum_or_zero
from meterlake.functions.times import pickup_hour
from meterlake.operators.cleaning import filter_clean_trips
from meterlake.operators.kmeans import k_means
from meterlake.operators.lookups import broadcast_if_small
from meterlake.plans.inputs import (
    read_clean_trips,
    get_file_month_range,
    read_raw_trips,
)
from meterlake.sources.schemas import PICKUP
from meterlake.sources.workspace import materialise

# Shrinkage prior: a zone's observed weekday share gets half the weight at this expected trip count.
_PRIOR_TRIPS = 200
# Maximum relative deviation from the weekday median. Excludes outlier days such as storms and festivals.
_TYPICAL_DEVIATION = 0.3


def forecast_zone_demand(
    trips: DataFrame, cutoff: Column, history_days: int = 84, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily pickups per zone from ``cutoff``, alongside actuals and a naive last-week baseline.

    The forecast is the typical citywide volume for the weekday multiplied by the zone's share. Each zone's
    weekday share is shrunk towards its overall share, with stronger shrinkage for low-volume zones.
    Volumes and shares exclude outlier days, so that a one-off event does not inflate a zone's forecast for weeks.
    """
    start_ts, end_ts = (
        F.date_add(cutoff, offset).cast("timestamp_ntz")
        for offset in (-history_days, horizon_days)
    )
    in_range = trips.filter(
        F.isnotnull("pulocationid")
        & (F.col(PICKUP) >= start_ts)
        & (F.col(PICKUP) < end_ts)
    )
    daily_table = materialise(
        in_range.groupBy(
            "pulocationid", F.datediff(F.to_date(PICKUP), cutoff).alias("day")
        ).count()
    )

    day, count = F.col("day"), F.col("count")
    daily_counts = daily_table.read().withColumn("weekday", F.pmod(day, F.lit(7)))
    typical_days = materialise(
        _select_typical_days(daily_counts.filter(day < 0)),
        F.sum("volume").alias("trips"),
    )
    city_weekday_stats = (
        typical_days.read()
        .groupBy("weekday")
        .agg(F.sum("volume").alias("city_trips"), F.avg("volume").alias("typical"))
    )
    history = daily_counts.filter(day < 0).join(
        broadcast_if_small(typical_days.read()), ["weekday", "day"], "left"
    )
    typical_day_trips = sum_or_zero(F.when(F.isnotnull("volume"), count))
    zone_totals = history.groupBy("pulocationid").agg(
        typical_day_trips.alias("zone_trips")
    )
    zone_weekday_stats = history.groupBy("pulocationid", "weekday").agg(
        typical_day_trips.alias("seen"),
        sum_or_zero(F.when(day >= -7, count)).alias("naive_trips"),
    )
    grid = (
        zone_totals.withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
        )
        .withColumn("weekday", day % 7)
        .join(zone_weekday_stats, ["pulocationid", "weekday"], "left")
        .join(city_weekday_stats, "weekday", "left")
        .join(
            daily_counts.select("pulocationid", "day", count.alias("actual_trips")),
            ["pulocationid", "day"],
            "left",
        )
        .fillna(0)
    )
    zone_share = F.col("zone_trips") / F.lit(typical_days.metrics["trips"])
    weekday_factor = (F.col("seen") + _PRIOR_TRIPS) / (
        zone_share * F.col("city_trips") + _PRIOR_TRIPS
    )
    return grid.select(
        "pulocationid",
        F.date_add(cutoff, day).alias("forecast_date"),
        "actual_trips",
        "naive_trips",
        (F.col("typical") * zone_share * weekday_factor).alias("forecast_trips"),
    )


def cluster_zones_by_demand(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster zones with k-means on their hourly pickup shares. Each cluster's id is its lowest zone id."""
    hourly_counts = (
        trips.dropna(subset=[PICKUP, "pulocationid"])
        .groupBy("pulocationid", pickup_hour())
        .count()
    )
    zone_stats = hourly_counts.groupBy("pulocationid").agg(
        F.sum("count").alias("trip_count"),
        F.max_by("pickup_hour", F.struct("count", -F.col("pickup_hour"))).alias(
            "peak_hour"
        ),
        F.map_from_entries(F.collect_list(F.struct("pickup_hour", "count"))).alias(
            "by_hour"
        ),
    )
    hourly_shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), F.lit(0))
        / F.col("trip_count"),
    )
    profiles = (
        zone_stats.filter(F.col("trip_count") >= min_trips)
        .withColumn("profile", hourly_shares)
        .drop("by_hour")
    )
    assignments = k_means(profiles, "pulocationid", "profile", num_clusters)
    cluster_ids = assignments.groupBy("cluster").agg(
        F.min("pulocationid").alias("cluster_id")
    )
    return assignments.join(cluster_ids, "cluster").select(
        "pulocationid", "trip_count", "peak_hour", "cluster_id", "squared_distance"
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily pickups per zone for four weeks from the start of the latest file month."""
    raw_trips = read_raw_trips(spark, data_dir)
    _, latest_month = get_file_month_range(raw_trips)
    return forecast_zone_demand(filter_clean_trips(raw_trips), latest_month)


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by hourly demand profile into types such as office, residential or nightlife."""
    return cluster_zones_by_demand(read_clean_trips(spark, data_dir))


def _select_typical_days(history: DataFrame) -> DataFrame:
    """Return the citywide ``volume`` for days close to their weekday's median.

    The discrete median is an observed value, so at least one day is retained for each weekday in the input.
    """
    volume = F.col("volume")
    median_volume = F.col("usual")
    daily_totals = history.groupBy("weekday", "day").agg(F.sum("count").alias("volume"))
    median_expr = F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY volume) OVER (PARTITION BY weekday)"
    )
    return (
        daily_totals.withColumn("usual", median_expr)
        .filter(F.abs(volume - median_volume) <= _TYPICAL_DEVIATION * median_volume)
        .drop("usual")
    )
