"""Tests for Bronze ingestion: file layout, reloads and input validation."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from meterlake.errors import SchemaError
from meterlake.jobs.backfill import ingest_csv_trips
from meterlake.jobs.bronze import Bronze, ingest, ingest_dates, ingest_trips
from meterlake.sources.readers import read_lines
from tests.builders import (
    DAY,
    FEB,
    JAN,
    NAN,
    NEXT_DAY,
    get_data_file_mtimes,
    make_df,
    make_trip,
    make_trips_df,
    write_trips,
    write_zone_csv,
)
from tests.comparison import assert_rows
from tests.odd_tables import VALID_CSV_LINE

TRIPS = [
    make_trip(),
    make_trip(),
    make_trip("2025-03-09 02:30", total_amount=NAN),
    make_trip(None, trip_distance=-1.0, file_month=FEB),
]


@pytest.fixture
def bronze(spark, tmp_path):
    return Bronze(spark, str(tmp_path / "bronze"))


@pytest.fixture
def inputs(tmp_path):
    return write_trips(tmp_path / "trips.parquet", TRIPS), write_zone_csv(
        tmp_path / "zones.csv"
    )


def test_rejects_input_path_inside_output_path(spark, tmp_path, bronze):
    input_path = write_trips(tmp_path / "bronze/trips/delivery.parquet", TRIPS)
    with pytest.raises(ValueError, match="overlaps"):
        ingest_trips(spark, input_path, bronze.root, DAY)
    assert pq.read_metadata(input_path).num_rows == len(TRIPS)


def test_snapshot_load_removes_earlier_partitions(spark, bronze):
    bronze.land_trips(make_trips_df(spark, TRIPS), DAY)
    bronze.land_trips(make_trips_df(spark, TRIPS[:1]), NEXT_DAY)
    assert ingest_dates(spark, bronze.trips_path) == [NEXT_DAY]
    assert_rows(bronze.inventory(), [(2026, 5, 11, JAN, 1, 10.0)])


@pytest.mark.parametrize("redelivered", [TRIPS[:1], []])
def test_keep_history_overwrites_only_target_partition(spark, bronze, redelivered):
    bronze.land_trips(make_trips_df(spark, TRIPS), DAY, keep_history=True)
    first_day_mtimes = get_data_file_mtimes(bronze.root)
    for rows in (TRIPS, redelivered):
        bronze.land_trips(make_trips_df(spark, rows), NEXT_DAY, keep_history=True)

    assert first_day_mtimes.items() < get_data_file_mtimes(bronze.root).items()
    assert [bronze.trips(day).count() for day in (DAY, NEXT_DAY)] == [
        len(TRIPS),
        len(redelivered),
    ]


def test_file_count_splits_trips_evenly_across_files(spark, bronze):
    bronze.land_trips(make_trips_df(spark, TRIPS * 10), DAY, file_count=4)
    assert [
        pq.read_metadata(path).num_rows for path in get_data_file_mtimes(bronze.root)
    ] == [10] * 4


@pytest.mark.parametrize(
    ("columns", "entry"),
    [
        (
            "category string, code int, description string",
            ("VendorID", None, "No code"),
        ),
        ("category string, code int, description string", ("VendorID", 1, None)),
        (
            "category string, code double, description string",
            ("VendorID", 1.5, "A fraction"),
        ),
        (
            "category string, code string, description string",
            ("VendorID", "one", "A word"),
        ),
        ("category string, code int", ("VendorID", 1)),
    ],
)
def test_rejects_dictionary_that_violates_schema(spark, bronze, columns, entry):
    with pytest.raises(SchemaError):
        bronze.land_dictionary(make_df(spark, columns, [entry]), DAY)


def test_malformed_csv_lines_are_quarantined_with_raw_text(spark, tmp_path, bronze):
    truncated_line = VALID_CSV_LINE[:30]
    non_numeric_line = VALID_CSV_LINE.replace("2.5", "far")
    (tmp_path / "export.csv").write_text(
        "\n".join(
            ["VendorID,pickup", VALID_CSV_LINE, "", truncated_line, non_numeric_line]
        )
    )
    trips, quarantine = ingest_csv_trips(
        read_lines(spark, str(tmp_path / "export.csv")), bronze.root
    )

    assert_rows(trips.read().select("trip_distance", "total_amount"), [(2.5, 12.0)])
    quarantined_df = quarantine.read().filter("file_name LIKE '%/export.csv'")
    assert_rows(
        quarantined_df.select("line", "problem"),
        [(truncated_line, "field_count"), (non_numeric_line, "bad_value")],
    )
