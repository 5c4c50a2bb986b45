"""Billing checks: fare reconciliation, reversal matching and per-route outlier detection."""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.measures import is_finite, sum_or_zero
from meterlake.operators.duplicates import match_reversals
from meterlake.operators.ordering import count_values, exact_quantiles
from meterlake.operators.skew import join_broadcast_or_salted
from meterlake.plans.inputs import read_clean_trips, read_raw_trips
from meterlake.sources.schemas import CHARGES, PICKUP, ROUTE
from meterlake.sources.workspace import materialise

# Amounts are doubles, so differences under half a cent are treated as floating-point error.
HALF_CENT = 0.005


def reconcile_fares(trips: DataFrame) -> DataFrame:
    """Count trips whose total is equal to, above or below the sum of their charges, per file month and vendor.

    Null charges count as zero. Trips with a null total, or any NaN or infinite amount, are unverifiable.
    """
    is_verifiable = reduce(and_, map(is_finite, ("total_amount", *CHARGES)))
    difference = F.col("total_amount") - reduce(add, map(F.col, CHARGES))
    # Use coalesce because fillna would also replace NaN charges with zero.
    filled = trips.withColumns(
        {charge: F.coalesce(charge, F.lit(0.0)) for charge in CHARGES}
    )
    gaps = filled.withColumn("gap", F.when(is_verifiable, difference))
    gap, abs_gap = F.col("gap"), F.abs("gap")
    return gaps.groupBy("file_month", "vendorid").agg(
        F.count_if(abs_gap <= HALF_CENT).alias("n_balanced"),
        F.count_if(gap > HALF_CENT).alias("n_over"),
        F.count_if(gap < -HALF_CENT).alias("n_under"),
        F.count_if(gap.isNull()).alias("n_unverifiable"),
        sum_or_zero(F.when(abs_gap > HALF_CENT, abs_gap)).alias("gap_amount"),
    )


def detect_fare_outliers(
    trips: DataFrame, min_trips: int = 10, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return trips whose total amount exceeds ``Q3 + iqr_multiplier * IQR`` for their route."""
    valid_trips = trips.filter(is_finite("total_amount")).dropna(subset=list(ROUTE))
    quartiles = exact_quantiles(
        count_values(valid_trips, ROUTE, F.col("total_amount")),
        ROUTE,
        {"q1": 25, "q3": 75},
        F.sum("n").alias("route_trips"),
    )
    eligible_routes = materialise(
        quartiles.filter(F.col("route_trips") >= min_trips)
    ).read()
    upper_bound = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    return (
        join_broadcast_or_salted(valid_trips, eligible_routes, ROUTE)
        .filter(F.col("total_amount") - upper_bound > HALF_CENT)
        .select(
            "vendorid",
            PICKUP,
            *ROUTE,
            "trip_distance",
            "total_amount",
            "route_trips",
            "q1",
            "q3",
        )
    )


def fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total amounts against itemised charges for each vendor and file month."""
    return reconcile_fares(read_raw_trips(spark, data_dir))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals (negative totals) to the original trips, which would still count as revenue after cleaning."""
    return match_reversals(read_raw_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips with unusually high totals for their route, such as data entry errors and detours."""
    return detect_fare_outliers(read_clean_trips(spark, data_dir))
