"""Readers for the input tables shared by most queries.

``data_dir`` is either a directory of raw tables or a lake root. For a lake, the bronze and silver layers
are read instead of the raw tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.jobs import backfill, silver
from meterlake.jobs.bronze import DATE_PARTS, Bronze
from meterlake.operators.cleaning import filter_clean_trips
from meterlake.sources import files
from meterlake.sources.readers import read_table
from meterlake.sources.schemas import ZONE_LABELS
from meterlake.sources.trip_csv import parse_trip_lines

# Default ingest date for queries that load data. It is fixed so that their results are reproducible.
INGEST_DATE = date(2026, 5, 10)


def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw trip records."""
    bronze = _find_bronze(spark, data_dir)
    return (
        bronze.trips().drop(*DATE_PARTS)
        if bronze
        else read_table(spark, data_dir, "trips")
    )


def read_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trips with a positive distance and total amount, without label columns.

    Rows are not deduplicated. Trips read from a lake have corrections applied.
    """
    if _find_bronze(spark, data_dir):
        return silver.read_trips(spark, f"{data_dir}/silver").drop(
            *DATE_PARTS, *ZONE_LABELS, "payment_method"
        )
    return filter_clean_trips(read_raw_trips(spark, data_dir))


def read_historical_trips(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read historical trips keyed by source ('archive', 'csv'). For a lake, return only backfilled trips."""
    bronze = _find_bronze(spark, data_dir)
    if not bronze:
        lines = read_table(spark, data_dir, "trip_csv_lines")
        return {
            "archive": read_table(spark, data_dir, "trips_archive"),
            "csv": parse_trip_lines(lines),
        }
    return backfill.read_history(spark, bronze.root)


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current zone lookup table."""
    bronze = _find_bronze(spark, data_dir)
    return bronze.zones() if bronze else read_table(spark, data_dir, "zones")


def read_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data dictionary that maps payment, rate and vendor codes to labels."""
    bronze = _find_bronze(spark, data_dir)
    return (
        bronze.dictionary().drop(*DATE_PARTS)
        if bronze
        else read_table(spark, data_dir, "data_dictionary")
    )


def get_file_month_range(trips: DataFrame) -> tuple[Column, Column]:
    """Return the minimum and maximum ``file_month`` as literals, to allow predicate pushdown."""
    # Collect as strings, because PySpark cannot pass dates before the year 1000 back to the JVM.
    min_month, max_month = trips.agg(
        F.min("file_month").cast("string"), F.max("file_month").cast("string")
    ).first()
    return F.lit(min_month).cast("date"), F.lit(max_month).cast("date")


def _find_bronze(spark: SparkSession, data_dir: str) -> Bronze | None:
    bronze = Bronze(spark, f"{data_dir}/bronze")
    return bronze if files.exists(spark, bronze.root) else None
