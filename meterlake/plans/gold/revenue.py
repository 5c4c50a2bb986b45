"""Revenue reports by month, borough, payment method, charge component, rate code and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.measures import (
    finite,
    is_finite,
    sum_or_zero,
    sum_columns,
    trip_aggregates,
)
from meterlake.functions.times import is_weekend, pickup_hour, pickup_month
from meterlake.operators.cleaning import filter_plausible_trips
from meterlake.operators.labels import with_borough, with_code_labels
from meterlake.operators.ordering import count_values, exact_quantiles
from meterlake.plans.inputs import (
    read_clean_trips,
    read_code_dictionary,
    read_zone_lookup,
)
from meterlake.sources.dictionary import CARD
from meterlake.sources.schemas import CHARGES, PICKUP


def build_revenue_cube(
    trips: DataFrame, zones: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Build a cube of trip count and revenue over month, borough and payment method.

    ``rolled_up`` is the grouping id, which distinguishes subtotals from groups with a null key. It is a
    bitmask of the rolled-up dimensions: 4 for month, 2 for borough and 1 for payment method.
    """
    dimensions = ["pickup_month", "borough", "payment_method"]
    totals = trips.groupBy(pickup_month(), "pulocationid", "payment_type").agg(
        *trip_aggregates()
    )
    labelled = with_code_labels(with_borough(totals, zones), dictionary, "payment_type")
    rolled_up = F.grouping_id().cast("int").alias("rolled_up")
    cube = labelled.cube(*dimensions).agg(
        rolled_up, *sum_columns("trip_count", "revenue")
    )
    return cube.select("rolled_up", *dimensions, "trip_count", "revenue")


def compute_revenue_components(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum each charge by month and borough, counting charged trips and trips with a null or non-finite value."""
    charge_metrics = [
        F.struct(
            F.lit(charge).alias("component"),
            sum_or_zero(value).alias("amount"),
            F.count_if(value > 0).alias("charged_trips"),
            (F.count("*") - F.count(value)).alias("missing_trips"),
        )
        for charge, value in zip(CHARGES, map(finite, CHARGES))
    ]
    zone_totals = trips.groupBy(pickup_month(), "pulocationid").agg(
        F.array(*charge_metrics).alias("figures")
    )
    unpivoted = with_borough(zone_totals, zones).select(
        "pickup_month", "borough", F.inline("figures")
    )
    components = unpivoted.groupBy("pickup_month", "borough", "component")
    return components.agg(*sum_columns("amount", "charged_trips", "missing_trips"))


def compute_tip_metrics(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the share of tipped trips, tip-to-fare ratio and exact median tip rate per borough and hour.

    Only card payments are included: meters do not record cash tips, so other payments would bias the metrics down.
    """
    keys = ["borough", "pickup_hour"]
    fare = finite("fare_amount")
    tip = finite("tip_amount")
    card_trips = trips.filter(
        (F.col("payment_type") == CARD) & F.isnotnull(PICKUP) & (fare > 0) & (tip >= 0)
    )
    rate_counts = count_values(
        with_borough(card_trips, zones).select("*", pickup_hour()),
        keys,
        F.try_divide("tip_amount", "fare_amount"),
        F.count_if(tip > 0).alias("tipped"),
        *sum_columns("tip_amount", "fare_amount"),
    )
    return exact_quantiles(
        rate_counts,
        keys,
        {"median_rate": 50},
        F.sum("n").alias("trip_count"),
        (F.sum("tipped") / F.sum("n")).alias("tipped_share"),
        (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate"),
    )


def summarise_vendor_rates(trips: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute trip count, revenue, share of vendor trips and store-and-forward share per vendor and rate code."""
    is_store_and_forward = F.trim("store_and_fwd_flag").isin("Y", "y")
    totals = trips.groupBy("vendorid", "ratecodeid").agg(
        *trip_aggregates(), F.count_if(is_store_and_forward).alias("held")
    )
    vendor_trip_count = F.sum("trip_count").over(Window.partitionBy("vendorid"))
    return with_code_labels(totals, dictionary, "vendorid", "ratecodeid").select(
        "vendorid",
        "ratecodeid",
        "vendor_name",
        "rate_name",
        "trip_count",
        "revenue",
        (F.col("trip_count") / vendor_trip_count).alias("share_of_vendor"),
        (F.col("held") / F.col("trip_count")).alias("held_share"),
    )


def compute_hourly_yield(trips: DataFrame) -> DataFrame:
    """Compute revenue and miles per occupied hour for plausible trips, by pickup zone, weekend flag and hour."""
    occupied_hours = F.sum("minutes") / 60
    valid_trips = filter_plausible_trips(trips).filter(is_finite("total_amount"))
    return valid_trips.groupBy(
        "pulocationid", is_weekend().alias("weekend"), pickup_hour()
    ).agg(
        F.count("*").alias("trip_count"),
        occupied_hours.alias("occupied_hours"),
        (F.sum("total_amount") / occupied_hours).alias("amount_per_hour"),
        (F.sum("trip_distance") / occupied_hours).alias("miles_per_hour"),
    )


def gold_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip count and revenue by month, borough and payment method, with all subtotals, for dashboards."""
    return build_revenue_cube(
        read_clean_trips(spark, data_dir),
        read_zone_lookup(spark, data_dir),
        read_code_dictionary(spark, data_dir),
    )


def gold_revenue_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down revenue into fares, tips, tolls, taxes and surcharges by month and borough."""
    return compute_revenue_components(
        read_clean_trips(spark, data_dir), read_zone_lookup(spark, data_dir)
    )


def gold_tipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tip frequency and tip rates for card payments by borough and hour."""
    return compute_tip_metrics(
        read_clean_trips(spark, data_dir), read_zone_lookup(spark, data_dir)
    )


def gold_vendor_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip metrics across meter vendors and rate codes."""
    return summarise_vendor_rates(
        read_clean_trips(spark, data_dir), read_code_dictionary(spark, data_dir)
    )


def gold_hourly_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per occupied hour by pickup zone, weekend flag and hour."""
    return compute_hourly_yield(read_clean_trips(spark, data_dir))
