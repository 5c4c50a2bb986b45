"""Low-cost profiling of multi-year trip data: sketches, frequent routes and a sample for notebooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.measures import finite, sum_columns
from meterlake.functions.times import pickup_date
from meterlake.operators.labels import with_borough
from meterlake.operators.sampling import stratified_sample
from meterlake.plans.inputs import read_clean_trips, read_zone_lookup
from meterlake.sources import sinks
from meterlake.sources.schemas import PICKUP, ROUTE
from meterlake.sources.workspace import materialise, session_with, work_folder

# 2**14 registers: at most 8 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 4000

# By default a task holds 128 sketches and falls back to sort-based aggregation if it sees more zones or days.
SKETCH_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def estimate_zone_quantiles(
    trips: DataFrame, columns: Sequence[str] = ("total_amount", "trip_distance")
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each column's finite values per pickup zone.

    Each task shuffles one bounded-size sketch per zone, regardless of the number of distinct values.
    Run this in a session configured with ``SKETCH_AGGREGATION_SETTINGS``.
    """
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(finite(name)).alias("n"),
            F.percentile_approx(
                finite(name), list(PERCENTILES.values()), RANK_ACCURACY
            ).alias("estimates"),
        )
        for name in columns
    ]
    zone_summaries = trips.groupBy("pulocationid").agg(
        F.array(*summaries).alias("summaries")
    )
    exploded = zone_summaries.select("pulocationid", F.inline("summaries")).filter(
        F.col("n") > 0
    )
    estimates = (
        F.get("estimates", index).alias(name) for index, name in enumerate(PERCENTILES)
    )
    return exploded.select("pulocationid", "column_name", "n", *estimates)


def build_daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Return the trip count and a HyperLogLog ``sketch`` of distinct routes for each pickup date."""
    trips_by_date = trips.dropna(subset=[PICKUP, *ROUTE]).groupBy(pickup_date())
    route_hash = F.xxhash64(*(F.col(name).cast("bigint") for name in ROUTE))
    return trips_by_date.agg(
        F.count("*").alias("trip_count"),
        F.hll_sketch_agg(route_hash, SKETCH_PRECISION).alias("sketch"),
    )


def estimate_routes_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into trip counts and estimated distinct routes per day, week (from Monday) and month."""
    period_starts = {
        "day": F.col("pickup_date"),
        "week": F.trunc("pickup_date", "week"),
        "month": F.trunc("pickup_date", "month"),
    }
    periods = sketches.withColumns(period_starts).unpivot(
        ["trip_count", "sketch"], list(period_starts), "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start").agg(
        *sum_columns("trip_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
    )


def find_frequent_routes(trips: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Return routes that account for at least ``1 / support_denominator`` of trips with both zone ids.

    Zone pairs have low cardinality, so each task can pre-aggregate all of them before the shuffle,
    and the counts are exact.
    """
    route_counts = (
        trips.dropna(subset=list(ROUTE))
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("estimated_trips"))
    )
    counts_table = materialise(route_counts, F.sum("estimated_trips").alias("total"))
    total = F.lit(counts_table.metrics["total"]).cast("bigint")
    return (
        counts_table.read()
        .filter(F.col("estimated_trips") * support_denominator >= total)
        .withColumn("total_trips", total)
    )


def approx_zone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of total amount and distance for each pickup zone."""
    return materialise(
        estimate_zone_quantiles(
            read_clean_trips(session_with(spark, SKETCH_AGGREGATION_SETTINGS), data_dir)
        )
    ).read(spark)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct routes per day, week and month from stored daily HyperLogLog sketches."""
    sketches = build_daily_route_sketches(
        read_clean_trips(session_with(spark, SKETCH_AGGREGATION_SETTINGS), data_dir)
    )
    return estimate_routes_per_period(
        sinks.replace(sketches, work_folder(spark, "route_sketches")).read(spark)
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes by their share of all clean trips."""
    return find_frequent_routes(read_clean_trips(spark, data_dir))


def exploration_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Draw a reproducible, weighted 1% sample of clean trips, stratified so that every borough is represented."""
    trips = with_borough(
        read_clean_trips(spark, data_dir), read_zone_lookup(spark, data_dir)
    )
    return stratified_sample(trips, "borough", one_in=100, seed=seed)
