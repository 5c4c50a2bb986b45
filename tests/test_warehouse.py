"""Tests for tables maintained across loads: the star schema, the SCD Type 2 zone history and the release gate."""

from __future__ import annotations

import pytest

from meterlake.errors import DuplicateKeyError, ReconciliationError
from meterlake.jobs.release import ReleaseGate, QualityRule
from meterlake.jobs.star import StarSchema
from meterlake.jobs.zone_history import ZoneHistory
from meterlake.sources.dictionary import build_standard_dictionary
from meterlake.sources.editions import write_snapshot
from tests.builders import (
    APR,
    FEB,
    JAN,
    MAR,
    ZONE_SCHEMA,
    ZONES,
    make_df,
    make_trip,
    make_trips_df,
    make_zones_df,
)
from tests.comparison import assert_rows


def test_surrogate_keys_are_stable_and_load_is_idempotent(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    codes = build_standard_dictionary(spark)
    january_trips = [
        make_trip(),
        make_trip(pulocationid=None),
        make_trip(trip_distance=0.0),
    ]
    star.load(
        make_trips_df(spark, january_trips), make_zones_df(spark, ZONES[:1]), codes
    )
    initial_members = [
        (None, 0, "Unknown", "missing"),
        (1, 1, "Old Docks", "listed"),
        (2, 2, "Unknown", "inferred"),
    ]
    assert_rows(star.dimension("zone"), initial_members)

    for _ in range(2):
        star.load(
            make_trips_df(spark, [make_trip(pulocationid=-5, file_month=FEB)]),
            make_zones_df(spark, ZONES[:2]),
            codes,
        )
    expected = [
        (*initial_members[0], 1, 10.0),
        (*initial_members[1], 1, 10.0),
        (2, 2, "Fish Market", "listed", 0, None),
        (-5, 3, "Unknown", "inferred", 1, 10.0),
    ]
    assert_rows(
        star.member_totals().filter("dimension = 'zone'").drop("dimension"), expected
    )

    write_snapshot(
        star.dimension("zone").filter("member_key <> 2"), f"{tmp_path}/dim_zone"
    )
    with pytest.raises(ReconciliationError, match="key 2 finds 0 members"):
        star.check()


def test_trips_join_to_zone_version_effective_on_pickup_date(spark, tmp_path):
    def make_zone_snapshot(borough):
        return make_df(
            spark,
            f"line_no bigint, {ZONE_SCHEMA}",
            [(1, 1, borough, "Old Docks", "Core Zone")],
        )

    history = ZoneHistory(spark, str(tmp_path))
    history.begin(make_zones_df(spark, ZONES[:2]))
    for borough, effective_date in [("Marsh", FEB), (None, APR), ("Marsh", FEB)]:
        history.add_edition(make_zone_snapshot(borough), effective_date)
    for effective_date in (MAR, APR):
        with pytest.raises(DuplicateKeyError, match="overlap"):
            history.add_edition(make_zone_snapshot("Uplands"), effective_date)

    expected_versions = [
        (1, None, FEB, "Harbour"),
        (1, FEB, APR, "Marsh"),
        (1, APR, None, None),
        (2, None, None, "Harbour"),
    ]
    assert_rows(history.versions().drop("zone", "service_zone"), expected_versions)
    pickups = ["2025-01-31 23:59", "2025-02-01", "2025-04-01", None]
    enriched_df = history.write_trips(
        make_trips_df(
            spark, (make_trip(pickup, vendorid=i) for i, pickup in enumerate(pickups))
        )
    )
    expected = [
        (0, "Harbour", "Old Docks"),
        (1, "Marsh", "Old Docks"),
        (2, None, "Old Docks"),
        (3, None, None),
    ]
    assert_rows(enriched_df.select("vendorid", "borough", "zone"), expected)


def test_file_at_threshold_passes_and_quarantined_file_can_be_released_later(
    spark, tmp_path
):
    january_trips = [make_trip()] * 9 + [make_trip(total_amount=None)]
    february_trips = [make_trip("2025-02-03", file_month=FEB)] * 8 + [
        make_trip("2025-02-03", total_amount=0.0, file_month=FEB)
    ]
    gate = ReleaseGate(spark, str(tmp_path))
    trips_df = make_trips_df(spark, january_trips + february_trips)

    gate.admit(trips_df, make_zones_df(spark))
    assert_rows(gate.released.read().groupBy("file_month").count(), [(JAN, 9)])
    assert gate.held.read().groupBy("file_month", "failed_rules").count().collect() == [
        (FEB, ["not_clean"], 9)
    ]

    gate.admit(
        trips_df,
        make_zones_df(spark),
        [QualityRule("unpaid", "total_amount > 0", 11.2)],
    )
    assert_rows(
        gate.released.read().groupBy("file_month").count(), [(JAN, 9), (FEB, 8)]
    )
    assert gate.held.read().isEmpty()
    assert spark.read.parquet(gate.verdicts_path).count() == 2 * 4 + 2
