"""Silver maintenance: deduplication, quality gates, correction merges, zone history and date partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.measures import sum_columns, trip_aggregates
from meterlake.jobs import silver
from meterlake.jobs.corrections import CorrectedTrips
from meterlake.jobs.release import STANDARD_RULES, ReleaseGate, QualityRule
from meterlake.jobs.zone_history import ZoneHistory
from meterlake.operators.duplicates import deduplicate_trips
from meterlake.operators.lookups import join_null_safe
from meterlake.plans.inputs import read_clean_trips, read_raw_trips, read_zone_lookup
from meterlake.sources.readers import read_table
from meterlake.sources.schemas import PICKUP
from meterlake.sources.workspace import work_folder
from meterlake.sources.zone_csv import parse_zone_lines

SNAPSHOT_DATE = date(2025, 3, 1)


def silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clean trips, recording each record's first source file and occurrence count."""
    return deduplicate_trips(read_clean_trips(spark, data_dir))


def silver_merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean trips, merge the vendors' corrections into them, and return the merged table."""
    table = CorrectedTrips(spark, work_folder(spark, "silver"))
    table.load(read_raw_trips(spark, data_dir))
    table.merge(read_table(spark, data_dir, "trip_corrections"))
    return table.read()


def silver_by_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean trips partitioned by pickup date and return statistics for each partition."""
    partitioned_trips = silver.write_by_pickup_date(
        read_clean_trips(spark, data_dir), work_folder(spark, "silver")
    ).read()
    file_stats = partitioned_trips.groupBy("pickup_date", "file_month").agg(
        F.count("*").alias("trip_count"),
        F.min(PICKUP).alias("earliest"),
        F.max(PICKUP).alias("latest"),
    )
    return file_stats.groupBy("pickup_date").agg(
        *sum_columns("trip_count"),
        F.min("earliest").alias("first_pickup"),
        F.max("latest").alias("last_pickup"),
        F.count("file_month").alias("source_files"),
    )


def silver_zone_history(
    spark: SparkSession, data_dir: str, effective_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Apply a new snapshot to the zone history, enrich trips as of their date, and aggregate per zone version."""
    history = ZoneHistory(spark, work_folder(spark, "silver"))
    history.begin(read_zone_lookup(spark, data_dir))
    history.add_edition(
        parse_zone_lines(read_table(spark, data_dir, "zone_csv_lines")), effective_date
    )
    version_keys = ["locationid", "valid_from"]
    totals = (
        history.write_trips(read_raw_trips(spark, data_dir))
        .groupBy(*version_keys)
        .agg(*trip_aggregates())
    )
    return join_null_safe(history.versions(), totals, version_keys, "left").fillna(
        0, "trip_count"
    )


def silver_release_gate(
    spark: SparkSession, data_dir: str, rules: Sequence[QualityRule] = STANDARD_RULES
) -> DataFrame:
    """Validate each monthly file, write those that pass, and return the results with Silver row counts."""
    gate = ReleaseGate(spark, work_folder(spark, "silver"))
    validation_results = gate.admit(
        read_raw_trips(spark, data_dir), read_zone_lookup(spark, data_dir), rules
    ).drop("limit_percent")
    silver_counts = (
        gate.released.read()
        .groupBy("file_month")
        .agg(F.count("*").alias("silver_rows"))
    )
    return validation_results.join(silver_counts, "file_month", "left").fillna(
        0, "silver_rows"
    )
