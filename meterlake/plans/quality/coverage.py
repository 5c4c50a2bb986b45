"""Referential integrity checks between trips and their lookup tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.parsing import ID_PATTERN
from meterlake.jobs.audit import audit
from meterlake.operators.profiling import count_column_values
from meterlake.plans.inputs import (
    read_clean_trips,
    read_code_dictionary,
    read_raw_trips,
    read_zone_lookup,
)
from meterlake.sources.dictionary import CATEGORIES, get_code_labels
from meterlake.sources.readers import read_table
from meterlake.sources.schemas import ROUTE
from meterlake.sources.workspace import work_folder
from meterlake.sources.zone_csv import without_header


def find_invalid_zone_ids(zone_lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Find ids that are duplicated in a zone file ('repeated') and pickup zone ids absent from it ('missing').

    ``extra_rows`` is the number of rows that join fan-out on the duplicate ids would add. Only the
    first field of each line is parsed, so malformed quoting in later fields cannot hide a duplicate.
    """
    zone_id = F.regexp_extract("line", rf'\A("?)({ID_PATTERN})\1(?:,|\z)', 2).try_cast(
        "bigint"
    )
    line_counts = (
        without_header(zone_lines)
        .groupBy(zone_id.alias("locationid"))
        .agg(F.count("*").alias("n_lines"))
    )
    trip_counts = trips.groupBy(F.col("pulocationid").alias("locationid")).agg(
        F.count("*").alias("trip_count")
    )
    id_counts = (
        line_counts.dropna()
        .join(trip_counts.dropna(), "locationid", "full")
        .fillna(0, ["n_lines", "trip_count"])
    )
    n_lines = F.col("n_lines")
    return id_counts.filter(n_lines != 1).select(
        "locationid",
        F.when(n_lines == 0, "missing").otherwise("repeated").alias("problem"),
        "n_lines",
        "trip_count",
        (F.col("trip_count") * F.greatest(n_lines - 1, F.lit(0))).alias("extra_rows"),
    )


def find_unmatched_lookup_keys(
    trips: DataFrame, zones: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return each unmatched zone id or code, including null, with its row count and first and last file month."""
    lookups = {column: zones.select("locationid") for column in ROUTE}
    lookups |= {
        column: get_code_labels(dictionary, column).select("code")
        for column in CATEGORIES
    }
    lookup_keys = reduce(
        DataFrame.union,
        (codes.select(F.lit(column), "*") for column, codes in lookups.items()),
    )
    key_columns = {column: F.col(column).cast("bigint") for column in lookups}
    counts = count_column_values(
        trips, [], key_columns, F.min("file_month"), F.max("file_month")
    )
    observed_keys = counts.toDF(
        "column_name", "code", "n_rows", "first_file", "last_file"
    )
    return observed_keys.join(
        lookup_keys.toDF("column_name", "code"), ["column_name", "code"], "left_anti"
    )


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit row counts for each monthly file: kept, rejected, missing a zone and with an unknown payment type."""
    lookups = read_zone_lookup(spark, data_dir), read_code_dictionary(spark, data_dir)
    return audit(read_raw_trips(spark, data_dir), *lookups, work_folder(spark, "audit"))


def lookup_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the new zone file before use for join keys that would duplicate trips or leave them unmatched."""
    return find_invalid_zone_ids(
        read_table(spark, data_dir, "zone_csv_lines"), read_clean_trips(spark, data_dir)
    )


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone ids and codes in raw trips that are missing from the lookup tables."""
    return find_unmatched_lookup_keys(
        read_raw_trips(spark, data_dir),
        read_zone_lookup(spark, data_dir),
        read_code_dictionary(spark, data_dir),
    )
