"""Tests for streaming queries that restart after every input file and replay their last micro-batch."""

from __future__ import annotations

import os
import shutil
import time
from datetime import date, datetime

import pytest

from meterlake.errors import LakeError
from meterlake.jobs.bronze import Bronze
from meterlake.sources.dictionary import build_standard_dictionary
from meterlake.sources.schemas import CORRECTION_SCHEMA, TRIP_SCHEMA
from meterlake.sources.versioned import VersionedTable
from meterlake.streaming import corrections, dedup, layers, marts
from meterlake.streaming.batches import is_batch_applied, read_landing
from tests.builders import (
    DAY,
    FEB,
    JAN,
    MAR,
    NAN,
    make_correction,
    get_data_file_mtimes,
    stop,
    make_df,
    make_trip,
    make_trips_df,
    write_trips,
    make_zones_df,
)
from tests.comparison import assert_rows

FIRST_BATCH = [
    make_trip(),
    make_trip(),
    make_trip("2088-01-01 00:30"),
    make_trip(None, total_amount=NAN),
    make_trip(trip_distance=0.0),
]
SECOND_BATCH = [
    make_trip(file_month=MAR),
    make_trip("2025-03-09 02:30", pulocationid=None, file_month=MAR),
]


class LandingZone:
    """A landing directory and the output root of the streaming query that reads it."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.root = str(base_dir / "lake")
        self.deliveries = 0

    def deliver(self, start_query, *batches, schema=TRIP_SCHEMA):
        """Write and process each batch, then delete the latest checkpoint commit to simulate a crash."""
        for rows in batches:
            self.deliveries += 1
            path = write_trips(
                self.folder / f"landing/{self.deliveries}.parquet", rows, schema
            )
            # Moved files keep their modification times, so backdate each file to a month before the previous one.
            os.utime(path, (0, time.time() - self.deliveries * 30 * 86_400))
            start_query(
                read_landing(self.spark, str(self.folder / "landing"), schema),
                self.root,
            ).awaitTermination()
            latest_commit = max(
                self.folder.glob("lake/checkpoints/*/commits/[0-9]*"),
                key=lambda path: int(path.name),
            )
            latest_commit.unlink()
            latest_commit.with_name(f".{latest_commit.name}.crc").unlink(
                missing_ok=True
            )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def test_bronze_ingests_each_file_once_and_preserves_duplicate_rows(spark, landing):
    landing.deliver(
        lambda stream, root: layers.start_bronze(stream, root, DAY),
        FIRST_BATCH,
        SECOND_BATCH,
    )
    write_trips(
        landing.folder
        / "lake/trips/year=2026/month=05/day=10/left-by-a-lost-task.parquet",
        FIRST_BATCH,
    )
    bronze = Bronze(spark, landing.root)
    for bronze_df in (
        layers.read_bronze(spark, landing.root),
        bronze.trips(),
        bronze.trips(DAY),
    ):
        assert_rows(
            bronze_df,
            [(*row.values(), 2026, 5, 10) for row in FIRST_BATCH + SECOND_BATCH],
        )


def test_ingestion_date_defaults_to_batch_processing_date(spark, landing):
    landing.deliver(layers.start_bronze, SECOND_BATCH)
    recent_df = layers.read_bronze(spark, landing.root).filter(
        "datediff(current_date(), make_date(year, month, day)) <= 1"
    )
    assert recent_df.count() == len(SECOND_BATCH)


def test_late_trips_are_not_dropped_after_far_future_pickup(spark, landing):
    landing.deliver(marts.start_zone_hourly, FIRST_BATCH, SECOND_BATCH)
    expected = [
        (datetime(2025, 1, 15, 8), 1, 3, 30.0),
        (datetime(2025, 3, 9, 2), None, 1, 10.0),
        (datetime(2088, 1, 1, 0), 1, 1, 10.0),
    ]
    assert_rows(marts.zone_hourly(spark, landing.root).read(), expected)


def test_daily_totals_and_excluded_trips_stay_consistent_after_crash_between_writes(
    spark, landing, monkeypatch
):
    at_cutoff, before_cutoff = (
        make_trip(pickup, file_month=FEB)
        for pickup in ("2025-01-30 00:00", "2025-01-29 23:59:59")
    )
    landing.deliver(marts.start_daily_close, FIRST_BATCH)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
        patch.setattr(marts, "add_totals", stop)
        landing.deliver(marts.start_daily_close, [at_cutoff, before_cutoff])
    assert_rows(
        marts.read_excluded_trips(spark, landing.root),
        map(dict.values, FIRST_BATCH[2:4]),
    )

    landing.deliver(marts.start_daily_close, SECOND_BATCH)
    assert_rows(
        marts.read_excluded_trips(spark, landing.root),
        map(dict.values, [*FIRST_BATCH[2:4], before_cutoff, SECOND_BATCH[0]]),
    )
    expected = [
        (date(2025, 1, 15), 2, 20.0, 1, 10.0),
        (date(2025, 1, 29), 0, 0.0, 1, 10.0),
        (date(2025, 1, 30), 1, 10.0, 0, 0.0),
        (date(2025, 3, 9), 1, 10.0, 0, 0.0),
        (date(2088, 1, 1), 0, 0.0, 1, 10.0),
        (None, 0, 0.0, 1, 0.0),
    ]
    assert_rows(marts.daily_close(spark, landing.root).read(), expected)


def test_deduplicates_across_files_and_restarts(spark, landing):
    original_conf = spark.conf.getAll
    duplicates = [row | {"file_month": FEB} for row in FIRST_BATCH] + [
        make_trip(trip_distance=-0.0),
        make_trip(None, total_amount=-NAN),
    ]
    distinct_trips = [make_trip(store_and_fwd_flag=flag) for flag in ("", "N", "n")] + [
        make_trip(extra=1.0),
        make_trip(mta_tax=1.0),
    ]
    landing.deliver(
        dedup.start_dedup,
        FIRST_BATCH,
        duplicates + distinct_trips,
        SECOND_BATCH + distinct_trips,
    )

    expected_df = make_trips_df(
        spark, [*FIRST_BATCH[1:], *distinct_trips, SECOND_BATCH[1]]
    ).drop("file_month")
    assert_rows(dedup.read_distinct(spark, landing.root), expected_df)
    assert spark.conf.getAll == original_conf


def test_stale_correction_does_not_overwrite_newer_one_or_restore_withdrawn_trip(
    spark, landing
):
    outlier_trip = make_trip(total_amount=1e18)
    withdrawn_trip = make_trip("2025-02-03")
    trips_df = make_trips_df(
        spark,
        [
            outlier_trip,
            outlier_trip,
            make_trip(vendorid=2, total_amount=0.25),
            withdrawn_trip,
            make_trip(None),
        ],
    )
    newer_batch = [
        make_correction(1, "2025-04-02", make_trip(payment_type=2)),
        make_correction(2, "2025-04-02", withdrawn_trip, withdrawn=True),
    ]
    older_batch = [
        make_correction(3, "2025-04-01", outlier_trip),
        make_correction(4, "2025-04-01", withdrawn_trip),
        newer_batch[0],
    ]

    def start_query(stream, root):
        return corrections.start_corrections(stream, trips_df, root)

    landing.deliver(start_query, newer_batch, older_batch, schema=CORRECTION_SCHEMA)
    expected = [
        (date(2025, 1, 15), 1, 1, 0.25),
        (date(2025, 1, 15), 2, 1, 10.0),
        (None, 1, 1, 10.0),
    ]
    assert_rows(corrections.daily_revenue(spark, landing.root).read(), expected)


def test_is_batch_applied_detects_replay_and_raises_on_lost_checkpoint(spark, tmp_path):
    mart = VersionedTable(spark, str(tmp_path), "day")
    mart.commit(make_df(spark, "day date", [[JAN]]), [], batch=3)
    assert [is_batch_applied(mart, batch_id) for batch_id in (3, 4)] == [True, False]
    with pytest.raises(LakeError, match="checkpoint was lost"):
        is_batch_applied(mart, 0)


@pytest.mark.parametrize("batches", [1, 2])
@pytest.mark.parametrize("name", ["silver", "hourly", "close", "dedup", "corrections"])
def test_query_with_new_checkpoint_cannot_modify_existing_output(
    spark, landing, name, batches
):
    lookups = (make_zones_df(spark), build_standard_dictionary(spark))
    trips_df = make_trips_df(spark, FIRST_BATCH)
    start_query = {
        "silver": lambda stream, root: layers.start_silver(stream, *lookups, root),
        "hourly": marts.start_zone_hourly,
        "close": marts.start_daily_close,
        "dedup": dedup.start_dedup,
        "corrections": lambda stream, root: corrections.start_corrections(
            stream, trips_df, root
        ),
    }[name]
    input_batches = [
        [make_correction(i, "2025-04-01", make_trip(vendorid=i))]
        for i in range(batches + 1)
    ]
    landing.deliver(start_query, *input_batches[:-1], schema=CORRECTION_SCHEMA)
    shutil.rmtree(landing.folder / "lake/checkpoints")
    mtimes_before = get_data_file_mtimes(landing.root)
    with pytest.raises(Exception, match="does not belong to this checkpoint"):
        landing.deliver(start_query, input_batches[-1], schema=CORRECTION_SCHEMA)
    assert get_data_file_mtimes(landing.root) == mtimes_before


def test_daily_close_fails_on_null_file_month(landing):
    with pytest.raises(Exception, match="no file_month"):
        landing.deliver(marts.start_daily_close, [make_trip(file_month=None)])


def test_correction_retracts_previous_one_after_crash_between_ledger_and_totals(
    spark, landing, monkeypatch
):
    def deliver_correction(correction_id, corrected_trip):
        rows = [
            make_correction(correction_id, f"2025-04-0{correction_id}", corrected_trip)
        ]
        landing.deliver(
            lambda stream, root: corrections.start_corrections(stream, trips_df, root),
            rows,
            schema=CORRECTION_SCHEMA,
        )

    trips_df = make_trips_df(
        spark, [make_trip(), make_trip(vendorid=2, total_amount=NAN)]
    )
    deliver_correction(1, make_trip(total_amount=1e300, payment_type=3))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
        original_add_totals = corrections.add_totals
        patch.setattr(
            corrections,
            "add_totals",
            lambda *args: stop() if args[-1] else original_add_totals(*args),
        )
        deliver_correction(2, make_trip(total_amount=7.0, payment_type=4))
    deliver_correction(3, make_trip(total_amount=0.1, payment_type=2))
    expected = [(date(2025, 1, 15), 1, 1, None), (date(2025, 1, 15), 2, 1, 0.1)]
    assert_rows(corrections.daily_revenue(spark, landing.root).read(), expected)
