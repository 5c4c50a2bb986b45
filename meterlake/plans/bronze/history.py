"""Backfill Bronze with historical trips that predate the current schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.jobs.backfill import ingest_csv_trips, ingest_layouts
from meterlake.plans.inputs import read_raw_trips
from meterlake.sources.readers import read_table
from meterlake.sources.workspace import work_folder


def bronze_unify_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest current and archived trips into one table, unifying their schemas."""
    layouts = {
        "current": read_raw_trips(spark, data_dir),
        "archive": read_table(spark, data_dir, "trips_archive"),
    }
    return ingest_layouts(layouts, work_folder(spark, "bronze")).read()


def bronze_csv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports and return every record, either parsed into typed values or with its quarantine reason."""
    trips, quarantine = ingest_csv_trips(
        read_table(spark, data_dir, "trip_csv_lines"), work_folder(spark, "bronze")
    )
    return trips.read().unionByName(
        quarantine.read().drop("line"), allowMissingColumns=True
    )
