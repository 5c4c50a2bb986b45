"""Queries that build the Silver layer, end to end or one step at a time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.jobs import silver
from meterlake.jobs.bronze import ingest
from meterlake.operators.labels import with_code_labels, with_pickup_zone, with_zone
from meterlake.plans.inputs import (
    INGEST_DATE,
    read_clean_trips,
    read_code_dictionary,
    read_raw_trips,
    read_zone_lookup,
)
from meterlake.sources.readers import table_path
from meterlake.sources.workspace import work_folder


def silver_trips(
    spark: SparkSession, data_dir: str, ingest_date: date = INGEST_DATE
) -> DataFrame:
    """Ingest into Bronze, build Silver, and return clean trips with their pickup zone and payment method."""
    return silver.read_trips(spark, _build_layers(spark, data_dir, ingest_date))


def silver_preview(
    spark: SparkSession, data_dir: str, ingest_date: date = INGEST_DATE
) -> DataFrame:
    """Build Silver and return the business columns of ten stored rows."""
    return silver.preview(spark, _build_layers(spark, data_dir, ingest_date))


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trips that fail cleaning and return them with their distance and amount rejection reasons."""
    _, rejected = silver.quarantine(
        read_raw_trips(spark, data_dir), work_folder(spark, "silver")
    )
    return rejected.read()


def with_all_labels(
    trips: DataFrame, zones: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Add the pickup and dropoff borough and zone, and labels for the payment, rate and vendor codes."""
    trips = with_zone(
        trips, zones, "pulocationid", pickup_borough="borough", pickup_zone="zone"
    )
    trips = with_zone(
        trips, zones, "dolocationid", dropoff_borough="borough", dropoff_zone="zone"
    )
    return with_code_labels(trips, dictionary, "payment_type", "ratecodeid", "vendorid")


def silver_all_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a denormalised table of clean trips with labels for every id and code."""
    return with_all_labels(
        read_clean_trips(spark, data_dir),
        read_zone_lookup(spark, data_dir),
        read_code_dictionary(spark, data_dir),
    )


def clean_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a positive distance and total amount, without enrichment."""
    return read_clean_trips(spark, data_dir)


def enrich_zone_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw trip with its pickup zone labels, or nulls if the zone is unmatched."""
    return with_pickup_zone(
        read_raw_trips(spark, data_dir), read_zone_lookup(spark, data_dir)
    )


def enrich_code_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw trip with its payment method, or 'Unknown' if the code is unmatched."""
    return with_code_labels(
        read_raw_trips(spark, data_dir),
        read_code_dictionary(spark, data_dir),
        "payment_type",
    )


def _build_layers(spark: SparkSession, data_dir: str, ingest_date: date) -> str:
    root = work_folder(spark, "lake")
    trips_path, zones_path, dictionary_path = (
        table_path(data_dir, name) for name in ("trips", "zones", "data_dictionary")
    )
    ingest(
        spark, trips_path, zones_path, f"{root}/bronze", ingest_date, dictionary_path
    )
    silver.build(spark, f"{root}/bronze", f"{root}/silver")
    return f"{root}/silver"
