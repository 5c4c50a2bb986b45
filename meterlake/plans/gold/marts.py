"""Gold mart queries: standalone builds, incremental merges, publishing and full pipeline runs."""

from __future__ import annotations

import uuid
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.jobs import gold
from meterlake.jobs.medallion import Medallion, correct_lake
from meterlake.operators.labels import with_code_labels, with_pickup_zone
from meterlake.operators.marts import trip_totals
from meterlake.plans.inputs import (
    INGEST_DATE,
    read_clean_trips,
    read_code_dictionary,
    read_raw_trips,
    read_zone_lookup,
)
from meterlake.sources.readers import read_table, table_path
from meterlake.sources.workspace import materialise, work_folder


def gold_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of trip count and revenue by pickup borough."""
    return _store(spark, "borough", _compute_zone_totals(spark, data_dir))


def gold_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of trip count and revenue by pickup zone."""
    return _store(spark, "zone", _compute_zone_totals(spark, data_dir))


def gold_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of average revenue per trip and per mile by pickup borough."""
    return _store(spark, "profitability", _compute_zone_totals(spark, data_dir))


def gold_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of trip count and revenue by payment method, including unknown methods."""
    totals = materialise(
        trip_totals(read_clean_trips(spark, data_dir), "payment_type")
    ).read()
    return _store(
        spark,
        "payment",
        with_code_labels(totals, read_code_dictionary(spark, data_dir), "payment_type"),
    )


def medallion_run(
    spark: SparkSession, data_dir: str, ingest_date: date = INGEST_DATE
) -> DataFrame:
    """Run Bronze, Silver and the four core marts, and return the reconciled totals of each dataset."""
    return _create_medallion(spark, data_dir, ingest_date).run()


def medallion_corrections(
    spark: SparkSession, data_dir: str, ingest_date: date = INGEST_DATE
) -> DataFrame:
    """Build a lake, propagate vendor corrections through its layers, and return the union of the four core marts."""
    lake = _create_medallion(spark, data_dir, ingest_date)
    summary = lake.run()
    correct_lake(
        spark,
        lake.root,
        read_table(spark, data_dir, "trip_corrections"),
        ingest_date,
        summary,
    )
    marts = (
        gold.read_mart(spark, lake.gold_root, name).withColumn("mart", F.lit(name))
        for name in gold.CORE_MARTS
    )
    # In the zone mart, borough is a label rather than a grouping key.
    borough = F.when(F.col("mart") != "zone", F.col("borough")).alias("borough")
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), marts
    ).select(
        "mart",
        "pulocationid",
        borough,
        "payment_method",
        "trip_count",
        "revenue",
        "amount_per_mile",
    )


def gold_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the monthly files into the daily zone mart and return the mart.

    The latest file is resubmitted to simulate a retry and is skipped because it has already been merged.
    """
    trips = read_raw_trips(spark, data_dir)
    gold_root = work_folder(spark, "gold")
    merged_files = gold.merge_new_files(trips, gold_root)
    gold.merge_new_files(trips.filter(gold.from_files(merged_files[-1:])), gold_root)
    return gold.daily_mart(spark, gold_root).read()


def gold_publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly zone mart and zone lookup to a new database, refresh them, and query them by name."""
    database = f"gold_{uuid.uuid4().hex[:12]}"
    root = work_folder(spark, "gold")
    tables = gold.monthly_tables(
        read_clean_trips(spark, data_dir), read_zone_lookup(spark, data_dir)
    )
    gold.publish(spark, tables, root, database)
    gold.publish(spark, tables, root, database)
    return spark.sql(f"""
        SELECT mart.pickup_month, zones.service_zone, sum(trip_count) AS trip_count, sum(revenue) AS revenue
        FROM {database}.zone_monthly AS mart
        LEFT JOIN {database}.zones AS zones ON zones.locationid = mart.pulocationid
        GROUP BY mart.pickup_month, zones.service_zone
        """)


def _create_medallion(
    spark: SparkSession, data_dir: str, ingest_date: date
) -> Medallion:
    trips_path, zones_path, dictionary_path = (
        table_path(data_dir, name) for name in ("trips", "zones", "data_dictionary")
    )
    return Medallion(
        spark,
        trips_path,
        zones_path,
        work_folder(spark, "lake"),
        ingest_date,
        dictionary_path,
    )


def _compute_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_pickup_zone(
        trip_totals(read_clean_trips(spark, data_dir), "pulocationid"),
        read_zone_lookup(spark, data_dir),
    )


def _store(spark: SparkSession, mart_name: str, totals: DataFrame) -> DataFrame:
    return gold.store_mart(mart_name, totals, work_folder(spark, "gold")).read()
