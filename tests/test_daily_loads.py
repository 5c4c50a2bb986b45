"""Tests for the checks that stop daily loads from silently dropping or duplicating rows."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from meterlake.errors import LakeError, SchemaError
from meterlake.jobs import silver
from meterlake.jobs.audit import audit
from meterlake.jobs.bronze import Bronze, date_folder
from meterlake.sources.dictionary import build_standard_dictionary
from meterlake.sources.readers import read_parquet_merged_schema
from tests.builders import (
    DAY,
    FEB,
    JAN,
    MAR,
    NEXT_DAY,
    make_trip,
    make_trips_df,
    write_trips,
    make_zones_df,
)
from tests.comparison import assert_rows


@pytest.fixture
def bronze(spark, tmp_path):
    bronze_layer = Bronze(spark, str(tmp_path / "bronze"))
    bronze_layer.land_zones(make_zones_df(spark))
    bronze_layer.land_dictionary(build_standard_dictionary(spark), DAY)
    bronze_layer.land_trips(make_trips_df(spark, [make_trip()] * 3), DAY)
    return bronze_layer


def test_rejects_incremental_silver_update_after_snapshot_load(spark, tmp_path, bronze):
    silver.update(spark, bronze.root, str(tmp_path))
    bronze.land_trips(make_trips_df(spark, [make_trip()] * 3), NEXT_DAY)
    with pytest.raises(LakeError, match="rebuild Silver"):
        silver.update(spark, bronze.root, str(tmp_path))
    assert silver.read_trips(spark, str(tmp_path)).count() == 3


def test_silver_retains_partition_expired_from_bronze(spark, tmp_path, bronze):
    silver.update(spark, bronze.root, str(tmp_path))
    bronze.land_trips(make_trips_df(spark, [make_trip()]), NEXT_DAY, keep_history=True)
    shutil.rmtree(tmp_path / "bronze/trips" / date_folder(DAY))
    assert silver.update(spark, bronze.root, str(tmp_path)) == {NEXT_DAY: 1}
    assert silver.read_trips(spark, str(tmp_path)).count() == 4


def test_type_change_is_rejected_only_when_it_conflicts_with_other_partitions(
    spark, bronze
):
    retyped_df = make_trips_df(spark, [make_trip()]).withColumn(
        "VendorID", F.col("vendorid").cast("bigint")
    )
    with pytest.raises(SchemaError, match="vendorid is int"):
        bronze.land_trips(retyped_df, NEXT_DAY, keep_history=True)
    assert bronze.trips().count() == 3
    assert bronze.land_trips(retyped_df, DAY, keep_history=True) == 1


def test_audit_records_failed_run_on_analysis_exception(spark, tmp_path):
    trips_df = make_trips_df(spark, [make_trip()])
    lookups = (make_zones_df(spark), build_standard_dictionary(spark))
    with pytest.raises(AnalysisException):
        audit(trips_df.drop("payment_type"), *lookups, str(tmp_path))
    audit(trips_df, *lookups, str(tmp_path))
    runs_df = spark.read.parquet(str(tmp_path), mergeSchema=True)
    assert_rows(
        runs_df.select("outcome", "rows_in"), [("failed", None), ("succeeded", 1)]
    )


def test_missing_file_month_is_filled_from_last_path_match_or_argument(spark, tmp_path):
    write_trips(
        tmp_path / "2024-12/trips_2025-02-part-8b1e2012-05ab.parquet",
        [make_trip(file_month=None), make_trip()],
    )
    assert_rows(
        read_parquet_merged_schema(spark, str(tmp_path), "path").select("file_month"),
        [[FEB], [JAN]],
    )
    assert_rows(
        read_parquet_merged_schema(spark, str(tmp_path), "2025-03").select(
            "file_month"
        ),
        [[MAR], [JAN]],
    )
    with pytest.raises(ValueError, match="YYYY-MM"):
        read_parquet_merged_schema(spark, str(tmp_path), "2025-13")
