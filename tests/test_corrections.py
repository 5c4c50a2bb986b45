"""Tests for versioned tables and the vendor correction merge built on them."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from meterlake.errors import IncompleteDatasetError
from meterlake.jobs.corrections import CorrectedTrips
from meterlake.sources import files
from meterlake.sources.pickup_log import PickupLog, build_minute_filter
from meterlake.sources.schemas import PICKUP
from meterlake.sources.versioned import (
    VersionedTable,
    read_versioned,
    list_superseded_folders,
)
from meterlake.sources.workspace import session_with
from tests.builders import (
    FEB,
    JAN,
    Stop,
    make_correction,
    make_corrections_df,
    get_data_file_mtimes,
    stop,
    make_df,
    make_trip,
    make_trips_df,
    write_trips,
)
from tests.comparison import assert_rows, get_physical_plan

REPEATED = make_trip(vendorid=1)
NAMELESS = make_trip(None, vendorid=None)
FAULTY = make_trip(vendorid=3, trip_distance=0.0)
UNCORRECTED_TRIP = make_trip("2025-02-03", vendorid=4)
TRIPS = [REPEATED, REPEATED, NAMELESS, FAULTY, UNCORRECTED_TRIP, UNCORRECTED_TRIP]

OLDER_CORRECTIONS = [
    make_correction(9, "2025-03-01", REPEATED | {"total_amount": 11.0}),
    make_correction(8, "2025-03-01", NAMELESS),
]
NEWER_CORRECTIONS = [
    make_correction(1, "2025-03-02", REPEATED | {"total_amount": 12.0}),
    make_correction(2, "2025-03-02", REPEATED | {"total_amount": 13.0}),
    make_correction(3, "2025-03-02", NAMELESS, withdrawn=True),
    make_correction(4, "2025-03-02", FAULTY | {"trip_distance": 1.0}),
    make_correction(5, "2025-03-02", make_trip("2024-06-01", vendorid=5)),
]
EXPECTED_MERGED_ROWS = [
    (1, 13.0, 2),
    (3, 10.0, 4),
    (4, 10.0, None),
    (4, 10.0, None),
    (5, 10.0, 5),
]


def make_daily_df(spark, *rows):
    return make_df(spark, "day date, n int", rows)


def bills(spark, root):
    return (
        CorrectedTrips(spark, str(root))
        .read()
        .select("vendorid", "total_amount", "correction_id")
    )


def test_merge_rewrites_only_affected_partitions_and_preserves_reader_snapshot(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "day")
    with pytest.raises(IncompleteDatasetError):
        table.read()
    table.commit(make_daily_df(spark, (JAN, 1), (FEB, 2), (None, 3)), [])
    snapshot_df = table.read()

    assert table.merge(make_daily_df(spark, (FEB, 4)), lambda df: df, batch=7) == [
        "2025-02-01"
    ]
    assert_rows(snapshot_df, [(JAN, 1), (FEB, 2), (None, 3)])
    assert_rows(
        read_versioned(spark, str(tmp_path)), [(JAN, 1), (FEB, 2), (FEB, 4), (None, 3)]
    )
    assert VersionedTable(spark, str(tmp_path), "day").progress == {"batch": 7}
    assert [
        folder.rpartition("=")[2]
        for folder in list_superseded_folders(spark, str(tmp_path))
    ] == ["2025-02-01"]


def test_rejects_commits_that_would_lose_rows(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path), "day") for _ in range(2)
    )
    first_writer.commit(make_daily_df(spark, (JAN, 1)), [])
    with pytest.raises(FileExistsError):
        second_writer.commit(make_daily_df(spark, (FEB, 2)), [])
    with pytest.raises(ValueError, match="not being replaced"):
        first_writer.commit(make_daily_df(spark, (JAN, 2)), [])
    with pytest.raises(ValueError, match="laid out"):
        VersionedTable(spark, str(tmp_path), "day", grain="day")
    assert_rows(read_versioned(spark, str(tmp_path)), [(JAN, 1)])


@pytest.mark.parametrize(
    ("batches", "grain"),
    [
        ([OLDER_CORRECTIONS, NEWER_CORRECTIONS], "month"),
        ([NEWER_CORRECTIONS * 2, OLDER_CORRECTIONS], "day"),
    ],
)
@pytest.mark.parametrize("folding", [False, True])
def test_merge_applies_latest_correction_regardless_of_arrival_order(
    spark, tmp_path, batches, grain, folding
):
    table = CorrectedTrips(spark, str(tmp_path), grain)
    table.load(make_trips_df(spark, TRIPS))
    for batch in batches:
        table.merge(make_corrections_df(spark, batch))
        if folding:
            table.fold()
    assert_rows(
        table.read().select("vendorid", "total_amount", "correction_id"),
        EXPECTED_MERGED_ROWS,
    )
    assert ("Join" in get_physical_plan(table.read())) != folding
    assert (
        table.merge(make_corrections_df(spark, OLDER_CORRECTIONS + NEWER_CORRECTIONS))
        == 0
    )


@pytest.mark.parametrize(
    "next_batch", [NEWER_CORRECTIONS, []], ids=["repeated", "followed by another"]
)
def test_interrupted_merge_preserves_previous_state_and_recovers_on_restart(
    spark, tmp_path, monkeypatch, next_batch
):
    table = CorrectedTrips(spark, str(tmp_path))
    table.load(make_trips_df(spark, TRIPS))
    initial_rows = bills(spark, tmp_path).collect()
    original_move = files.move
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            files,
            "move",
            lambda *args: stop() if "batch=" in args[-1] else original_move(*args),
        )
        table.merge(make_corrections_df(spark, NEWER_CORRECTIONS))
    assert_rows(bills(spark, tmp_path), initial_rows)

    table.merge(make_corrections_df(spark, NEWER_CORRECTIONS))
    monkeypatch.setattr(table.stored, "commit", stop)
    with pytest.raises(Stop):
        table.fold()

    reopened_table = CorrectedTrips(spark, str(tmp_path))
    reopened_table.merge(make_corrections_df(spark, next_batch))
    assert_rows(bills(spark, tmp_path), EXPECTED_MERGED_ROWS)
    reopened_table.load(make_trips_df(spark, TRIPS))
    assert_rows(bills(spark, tmp_path), EXPECTED_MERGED_ROWS)


def test_sparse_corrections_avoid_full_table_scan_and_rewrite(spark, tmp_path):
    spark = session_with(
        spark,
        {"spark.sql.adaptive.enabled": "false", "parquet.page.row.count.limit": "200"},
    )
    pickup_time = F.col(PICKUP) + F.expr("INTERVAL 3 MINUTES") * F.col("id")
    trips_df = make_trips_df(spark, [make_trip()]).withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(60_000)))
    )
    trips_df = trips_df.withColumn(PICKUP, pickup_time).repartition(8)
    correction_columns = {
        "correction_id": F.col("id").cast("bigint"),
        "issued_at": F.col(PICKUP),
        "withdrawn": F.lit(True),
    }
    corrections_df = trips_df.filter("id % 3000 = 0").withColumns(correction_columns)

    table = CorrectedTrips(spark, str(tmp_path))
    table.load(trips_df)
    initial_mtimes = get_data_file_mtimes(tmp_path)
    assert table.merge(corrections_df) == 20 and table.read().count() == 60_000 - 20
    assert initial_mtimes.items() < get_data_file_mtimes(tmp_path).items()
    assert (
        spark.read.parquet(
            *map(str, get_data_file_mtimes(tmp_path).keys() - initial_mtimes.keys())
        ).count()
        == 20
    )

    log = PickupLog(spark, str(tmp_path / "bills"))
    log.append(trips_df)
    lookup_df = log.read(minutes=build_minute_filter(corrections_df))
    assert len(lookup_df.collect()) == 20
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 6000


def test_sparse_minute_lookup_returns_all_matches_within_jit_method_size_limit(
    spark, tmp_path
):
    max_jit_method_bytes = 8000
    sparse_trips = [
        make_trip(f"2025-01-{day:02} {hour:02}:00")
        for day in range(1, 6)
        for hour in range(24)
    ]
    trips_df = make_trips_df(spark, sparse_trips + TRIPS)
    log = PickupLog(spark, str(tmp_path))
    log.append(trips_df)
    lookup_df = log.read(minutes=build_minute_filter(trips_df))
    assert_rows(lookup_df, trips_df)
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", get_physical_plan(lookup_df, "codegen")
                ),
            )
        )
        <= max_jit_method_bytes
    )
    assert log.read(minutes=build_minute_filter(trips_df.limit(0))).isEmpty()
