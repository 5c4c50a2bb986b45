"""Tests for the Silver layer: cleaning and labelling rules, validation, and incremental updates by ingestion date."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from meterlake.errors import DuplicateKeyError, IncompleteDatasetError, LakeError
from meterlake.jobs import silver
from meterlake.jobs.audit import audit
from meterlake.jobs.bronze import Bronze
from meterlake.operators.cleaning import filter_clean_trips
from meterlake.sources import sinks
from meterlake.sources.dictionary import build_standard_dictionary
from tests.builders import (
    DAY,
    JAN,
    NAN,
    NEXT_DAY,
    ZONES,
    Stop,
    get_data_file_mtimes,
    stop,
    make_trip,
    make_trips_df,
    write_trips,
    make_zones_df,
)
from tests.comparison import assert_rows

# vendorid serves as a unique row ID for these trips.
TRIPS = [
    make_trip(vendorid=1),
    make_trip(vendorid=2, trip_distance=0.0),
    make_trip(vendorid=3, trip_distance=None, total_amount=0.0),
    make_trip(vendorid=4, trip_distance=NAN, pulocationid=999, payment_type=0),
    make_trip(vendorid=5, total_amount=-1.0),
    make_trip(vendorid=6, pulocationid=None, payment_type=None),
    make_trip(vendorid=7, pulocationid=4, payment_type=5),
    make_trip(vendorid=8, pulocationid=3, payment_type=6),
]
EXPECTED_LABELLED_ROWS = [
    (1, "Harbour", "Old Docks", "Core Zone", "Credit card"),
    (4, None, None, None, "Unknown"),
    (6, None, None, None, "Unknown"),
    (7, "Unknown", "N/A", "N/A", "Unknown"),
    (8, "Uplands", "Airfield", "Airport Zone", "Voided trip"),
]


@pytest.fixture
def bronze(spark, tmp_path):
    bronze_layer = Bronze(spark, str(tmp_path / "bronze"))
    bronze_layer.land_trips(make_trips_df(spark, TRIPS), DAY)
    bronze_layer.land_zones(make_zones_df(spark))
    bronze_layer.land_dictionary(build_standard_dictionary(spark), DAY)
    return bronze_layer


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "silver")


def labels(spark, root):
    return silver.read_trips(spark, root).select(
        "vendorid", "borough", "zone", "service_zone", "payment_method"
    )


def test_filter_pushdown_keeps_row_group_when_only_nan_matches(
    spark, tmp_path, bronze, root
):
    rows = [make_trip(trip_distance=miles) for miles in (0.0, NAN, -1.0)]
    source_df = spark.read.parquet(write_trips(tmp_path / "trips.parquet", rows))
    assert filter_clean_trips(source_df).count() == 1
    bronze.land_trips(source_df, DAY)
    assert silver.build(spark, bronze.root, root).rows == 1


def test_duplicate_payment_code_fails_build(spark, bronze, root):
    codes_df = build_standard_dictionary(spark)
    bronze.land_dictionary(codes_df.union(codes_df.filter("description = 'Cash'")), DAY)
    with pytest.raises(DuplicateKeyError, match=r"payment codes .* \[2\]"):
        silver.build(spark, bronze.root, root)


def test_bronze_without_success_marker_is_rejected(spark, tmp_path, bronze, root):
    (tmp_path / "bronze/trips/_SUCCESS").unlink()
    for job in (silver.build, silver.update):
        with pytest.raises(IncompleteDatasetError):
            job(spark, bronze.root, root)


def test_update_writes_only_new_or_reloaded_dates(spark, bronze, root):
    assert silver.update(spark, bronze.root, root) == {DAY: 5}
    initial_mtimes = get_data_file_mtimes(root)
    bronze.land_dictionary(
        build_standard_dictionary(spark), NEXT_DAY, keep_history=True
    )
    for batch, expected in [
        (TRIPS, EXPECTED_LABELLED_ROWS),
        (TRIPS[1:3], []),
        (TRIPS[:1], EXPECTED_LABELLED_ROWS[:1]),
    ]:
        bronze.land_trips(make_trips_df(spark, batch), NEXT_DAY, keep_history=True)
        assert silver.update(spark, bronze.root, root) == {NEXT_DAY: len(expected)}
        assert_rows(labels(spark, root), EXPECTED_LABELLED_ROWS + expected)

    updated_mtimes = get_data_file_mtimes(root)
    assert initial_mtimes.items() < updated_mtimes.items()
    assert silver.update(spark, bronze.root, root) == {}
    assert get_data_file_mtimes(root) == updated_mtimes


def test_update_retry_is_idempotent_after_post_write_failure(
    spark, monkeypatch, bronze, root
):
    original_write = silver.write_dated
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            silver,
            "write_dated",
            lambda *args, **kwargs: stop(original_write(*args, **kwargs)),
        )
        silver.update(spark, bronze.root, root)
    assert silver.update(spark, bronze.root, root) == {DAY: 5}
    assert_rows(labels(spark, root), EXPECTED_LABELLED_ROWS)


@pytest.mark.parametrize("job", [silver.build, silver.update])
def test_schema_evolution_propagates_new_column_to_silver(spark, bronze, root, job):
    bronze.land_trips(
        make_trips_df(spark, [make_trip()]).selectExpr("*", "1.5D AS bridge_fee"),
        NEXT_DAY,
        keep_history=True,
    )
    job(spark, bronze.root, root)
    assert_rows(
        silver.read_trips(spark, root).select("day", "bridge_fee"),
        [(10, None)] * 5 + [(11, 1.5)],
    )


def test_incremental_update_after_full_rebuild_raises(spark, bronze, root):
    silver.build(spark, bronze.root, root)
    with pytest.raises(LakeError, match="no date folders"):
        silver.update(spark, bronze.root, root)


def test_preview_returns_stored_rows_and_raises_on_invalid_dataset(spark, bronze, root):
    with pytest.raises(IncompleteDatasetError):
        silver.preview(spark, root)
    dataset = silver.build(spark, bronze.root, root)
    assert_rows(
        silver.preview(spark, root), dataset.read().select(*silver.PREVIEW_COLUMNS)
    )
    assert silver.preview(spark, root, rows=2).count() == 2
    sinks.replace(make_trips_df(spark, TRIPS), dataset.path)
    with pytest.raises(AnalysisException, match="borough"):
        silver.preview(spark, root)


def test_quarantine_splits_input_into_valid_and_rejected_rows(spark, root):
    silver.quarantine(make_trips_df(spark, TRIPS * 2), root)
    valid, rejected = silver.quarantine(make_trips_df(spark, TRIPS), root)
    fault_columns = ["distance_fault", "amount_fault"]
    assert_rows(
        valid.read().union(rejected.read().drop(*fault_columns)),
        make_trips_df(spark, TRIPS),
    )
    expected = [(2, "zero", None), (3, "missing", "zero"), (5, None, "negative")]
    assert_rows(rejected.read().select("vendorid", *fault_columns), expected)


def test_pickup_date_filter_prunes_other_partitions(spark, root):
    trips_df = make_trips_df(
        spark,
        [
            make_trip("2025-03-09 02:30"),
            make_trip("2025-03-09 23:59"),
            make_trip("2002-12-31"),
            make_trip(None),
        ],
    )
    dataset = silver.write_by_pickup_date(trips_df, root)
    other_partition_files = [
        path
        for path in get_data_file_mtimes(root)
        if path.parent.name != "pickup_date=2025-03-09"
    ]
    assert len(other_partition_files) == 2
    for path in other_partition_files:
        # Corrupt these files so the query fails if their partitions are not pruned.
        path.write_bytes(b"not parquet")
    assert dataset.read().filter(f"pickup_date = '{date(2025, 3, 9)}'").count() == 2


def test_audit_table_records_successful_and_failed_runs(spark, root):
    trips_df = make_trips_df(spark, TRIPS)
    codes_df = build_standard_dictionary(spark)
    expected_counts = (JAN, 8, 5, 3, 2, 1, 1, 1)
    for _ in range(2):
        assert_rows(
            audit(trips_df, make_zones_df(spark), codes_df, root), [expected_counts]
        )
    with pytest.raises(DuplicateKeyError):
        audit(trips_df, make_zones_df(spark, ZONES * 2), codes_df, root)

    history_df = spark.read.parquet(root).filter("started_at <= ended_at")
    assert history_df.select("run_id").distinct().count() == 3
    expected = [(*expected_counts, "succeeded")] * 2 + [
        (*[None] * len(expected_counts), "failed")
    ]
    assert_rows(history_df.drop("run_id", "started_at", "ended_at"), expected)
