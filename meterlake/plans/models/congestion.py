"""Estimate the effect of the central business district congestion fee on trip totals and durations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.measures import finite, sum_or_zero, sum_columns
from meterlake.functions.times import pickup_date
from meterlake.jobs.backfill import UNIFIED_TYPES
from meterlake.operators.cleaning import filter_clean_trips, filter_plausible_trips
from meterlake.operators.layouts import union_layouts
from meterlake.operators.panels import treatment_effects
from meterlake.plans.inputs import read_raw_trips
from meterlake.sources.readers import read_table
from meterlake.sources.schemas import ROUTE
from meterlake.sources.workspace import materialise

FEE_START = date(2025, 1, 13)
OUTCOMES = ("total_amount", "minutes")

_MAX_TOTAL_AMOUNT = 500


def estimate_fee_effects(trips: DataFrame, start_date: date = FEE_START) -> DataFrame:
    """Estimate the fee's effect on each outcome using difference-in-differences.

    A route is treated if most of its trips on or after ``start_date`` paid the fee. The model includes route
    and date fixed effects. Trips of implausible length or cost are excluded, and ``effect`` is null if
    there are no observations to compare against.
    """
    valid_trips = (
        filter_plausible_trips(filter_clean_trips(trips))
        .filter(F.col("total_amount") <= _MAX_TOTAL_AMOUNT)
        .dropna(subset=list(ROUTE))
    )
    daily_totals = valid_trips.groupBy(
        *ROUTE, F.unix_date(pickup_date()).alias("period")
    ).agg(
        F.count("*").alias("n"),
        F.count_if(finite("cbd_congestion_fee") > 0).alias("paid"),
        *sum_columns(*OUTCOMES),
    )
    is_post_period = F.col("period") >= F.unix_date(F.lit(start_date))
    route_window = Window.partitionBy(*ROUTE)
    is_charged = (
        F.sum(F.when(is_post_period, 2 * F.col("paid") - F.col("n"))).over(route_window)
        > 0
    )
    flags = {
        "treated": (is_post_period & is_charged).cast("int"),
        "is_last": F.col("period") == F.max("period").over(route_window),
    }
    panel = materialise(
        daily_totals.withColumns(flags),
        sum_or_zero("n").alias("trip_count"),
        F.count_if(F.col("is_last") & (F.col("treated") == 1)).alias("charged_routes"),
        sum_or_zero(F.col("n") * F.col("treated")).alias("exposed_trips"),
    )
    effects = treatment_effects(panel.read(), ROUTE, OUTCOMES)
    return trips.sparkSession.createDataFrame(
        [
            panel.metrics | {"outcome": outcome, "effect": effect}
            for outcome, effect in effects.items()
        ],
        "outcome string, trip_count bigint, charged_routes bigint, exposed_trips bigint, effect double",
    )


def congestion_fee_effect(
    spark: SparkSession, data_dir: str, start: date = FEE_START
) -> DataFrame:
    """Estimate the fee's effect on total amount and duration across current and archived trips."""
    layouts = {
        "current": read_raw_trips(spark, data_dir),
        "archive": read_table(spark, data_dir, "trips_archive"),
    }
    return estimate_fee_effects(union_layouts(layouts, UNIFIED_TYPES), start)
