"""Ingest the current source files into Bronze."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.jobs.bronze import Bronze, ingest, ingest_dates, ingest_trips
from meterlake.jobs.recode import recode
from meterlake.jobs.zones import upsert
from meterlake.operators.layouts import compare_copy
from meterlake.operators.profiling import shape
from meterlake.plans.inputs import (
    INGEST_DATE,
    read_code_dictionary,
    read_raw_trips,
    read_zone_lookup,
)
from meterlake.sources.readers import read_table, table_path
from meterlake.sources.workspace import work_folder
from meterlake.sources.zone_csv import parse_zone_lines


def describe_bronze(bronze: Bronze) -> DataFrame:
    """Return each Bronze dataset's row count, column count and latest ingestion date, if any."""

    def describe_dataset(
        name: str, df: DataFrame, partitioned_path: str | None = None
    ) -> DataFrame:
        latest_date = F.lit(
            partitioned_path and ingest_dates(bronze.spark, partitioned_path)[-1]
        ).cast("date")
        date_parts = (
            F.year(latest_date).alias("year"),
            F.month(latest_date).alias("month"),
            F.day(latest_date).alias("day"),
        )
        return shape(df).select(F.lit(name).alias("dataset"), "*", *date_parts)

    return (
        describe_dataset("trips", bronze.trips(), bronze.trips_path)
        .union(describe_dataset("zones", bronze.zones()))
        .union(
            describe_dataset(
                "data_dictionary", bronze.dictionary(), bronze.dictionary_path
            )
        )
    )


def bronze_ingest(
    spark: SparkSession, data_dir: str, ingest_date: date = INGEST_DATE
) -> DataFrame:
    """Ingest trips, the zone CSV and the code dictionary, and return a summary of each dataset."""
    trips_path, zones_path, dictionary_path = (
        table_path(data_dir, name)
        for name in ("trips", "zone_csv_lines", "data_dictionary")
    )
    root = work_folder(spark, "bronze")
    ingest(spark, trips_path, zones_path, root, ingest_date, dictionary_path)
    return describe_bronze(Bronze(spark, root))


def bronze_trips(
    spark: SparkSession, data_dir: str, ingest_date: date = INGEST_DATE
) -> DataFrame:
    """Ingest the raw trips unchanged, partitioned by ingestion date."""
    root = work_folder(spark, "bronze")
    ingest_trips(spark, table_path(data_dir, "trips"), root, ingest_date)
    return Bronze(spark, root).trips()


def bronze_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the zone CSV as a typed table, keeping duplicate and invalid lines."""
    bronze = Bronze(spark, work_folder(spark, "bronze"))
    bronze.land_zones(
        parse_zone_lines(read_table(spark, data_dir, "zone_csv_lines")).drop("line_no")
    )
    return bronze.zones()


def bronze_dictionary(
    spark: SparkSession, data_dir: str, ingest_date: date = INGEST_DATE
) -> DataFrame:
    """Ingest the code dictionary with its declared schema, partitioned by ingestion date."""
    bronze = Bronze(spark, work_folder(spark, "bronze"))
    bronze.land_dictionary(read_code_dictionary(spark, data_dir), ingest_date)
    return bronze.dictionary()


def zones_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new zone CSV into the stored lookup table and return the outcome for each id."""
    bronze = Bronze(spark, work_folder(spark, "bronze"))
    bronze.land_zones(read_zone_lookup(spark, data_dir))
    return upsert(
        bronze, parse_zone_lines(read_table(spark, data_dir, "zone_csv_lines"))
    )


def recode_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompress the trip files with Snappy, then validate and return the copy."""
    return recode(
        spark, table_path(data_dir, "trips"), work_folder(spark, "snappy")
    ).copy


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompress the trip files and compare each column's type and values with the source."""
    return compare_copy(
        read_raw_trips(spark, data_dir), recode_parquet(spark, data_dir)
    )
