"""Dry-run impact analysis for vendor corrections and zone lookup updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.measures import (
    finite,
    revenue,
    sum_or_zero,
    sum_columns,
    trip_aggregates,
)
from meterlake.jobs.zones import upsert_zones
from meterlake.operators.cleaning import is_clean
from meterlake.operators.duplicates import latest_corrections
from meterlake.operators.labels import with_zone
from meterlake.operators.lookups import join_null_safe
from meterlake.operators.skew import join_broadcast_or_salted
from meterlake.plans.inputs import read_clean_trips, read_zone_lookup
from meterlake.sources.readers import read_table
from meterlake.sources.schemas import TRIP_KEY
from meterlake.sources.workspace import materialise
from meterlake.sources.zone_csv import parse_zone_lines


def summarise_correction_effects(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Summarise corrected trips, replaced clean rows, and revenue before and after, per vendor and ``effect``.

    The effect on Silver is 'restated' (update), 'removed' (delete) or 'added' (insert). It is 'none'
    if the trip is absent both before and after the correction.
    """
    latest = materialise(latest_corrections(corrections)).read()
    affected = join_broadcast_or_salted(
        trips, latest.select(*TRIP_KEY), TRIP_KEY, "left_semi", null_safe=True
    )
    replaced = affected.groupBy(*TRIP_KEY).agg(
        F.count("*").alias("rows_replaced"), revenue().alias("revenue_before")
    )

    exists_before = F.isnotnull("rows_replaced")
    exists_after = is_clean() & ~F.col("withdrawn")
    effect = (
        F.when(exists_before & exists_after, "restated")
        .when(exists_before, "removed")
        .when(exists_after, "added")
        .otherwise("none")
    )
    grouped = join_null_safe(latest, replaced, TRIP_KEY, "left").groupBy(
        "vendorid", effect.alias("effect")
    )
    return grouped.agg(
        F.count("*").alias("corrected_trips"),
        sum_or_zero("rows_replaced").alias("rows_replaced"),
        sum_or_zero("revenue_before").alias("revenue_before"),
        sum_or_zero(F.when(exists_after, finite("total_amount"))).alias(
            "revenue_after"
        ),
    )


def summarise_borough_reassignments(
    trips: DataFrame, zones_before: DataFrame, zones_after: DataFrame
) -> DataFrame:
    """Summarise the pickup zones, trips and revenue reassigned to another borough by a zone lookup update."""
    totals = trips.groupBy("pulocationid").agg(*trip_aggregates())
    totals = with_zone(totals, zones_before, "pulocationid", borough_before="borough")
    totals = with_zone(totals, zones_after, "pulocationid", borough_after="borough")
    reassigned = totals.filter(
        ~F.equal_null("borough_before", "borough_after")
    ).groupBy("borough_before", "borough_after")
    return reassigned.agg(
        F.count("*").alias("zones"), *sum_columns("trip_count", "revenue")
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trip counts and revenue that each vendor's corrections would restate, remove or add."""
    return summarise_correction_effects(
        read_clean_trips(spark, data_dir),
        read_table(spark, data_dir, "trip_corrections"),
    )


def zone_edition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how borough totals would change if the new zone CSV were upserted into the lookup."""
    zones = read_zone_lookup(spark, data_dir)
    merged = upsert_zones(
        zones, parse_zone_lines(read_table(spark, data_dir, "zone_csv_lines"))
    )
    return summarise_borough_reassignments(
        read_clean_trips(spark, data_dir), zones, merged
    )
