"""Tests for report edge cases, using small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from meterlake.plans.gold.accounts import net_revenue
from meterlake.plans.gold.demand import (
    compute_daily_trend,
    detect_demand_anomalies,
    compute_peak_concurrency,
)
from meterlake.plans.gold.revenue import build_revenue_cube
from meterlake.plans.quality.bills import reconcile_fares
from meterlake.plans.quality.changes import summarise_correction_effects
from meterlake.plans.quality.deliveries import drift, detect_feed_gaps
from meterlake.sources.dictionary import build_standard_dictionary
from tests.builders import (
    APR,
    FEB,
    JAN,
    MAR,
    NAN,
    make_correction,
    make_corrections_df,
    make_trip,
    make_trips_df,
    make_zones_df,
)
from tests.comparison import assert_rows


def test_reconciliation_treats_null_charge_as_zero_and_nan_as_unverifiable(spark):
    trips = [
        make_trip(),
        make_trip(total_amount=10.004),
        make_trip(total_amount=12.0),
        make_trip(extra=0.5),
        make_trip(extra=NAN),
    ]
    assert_rows(
        reconcile_fares(make_trips_df(spark, trips)), [(JAN, 1, 2, 1, 1, 1, 2.5)]
    )


def test_net_revenue_deduplicates_then_deducts_one_charge_per_distinct_reversal(spark):
    charges = [make_trip()] * 3 + [
        make_trip(passenger_count=2.0),
        make_trip(vendorid=2, total_amount=7.0),
    ]
    reversals = [make_trip(total_amount=-10.0)] * 2 + [
        make_trip(vendorid=2, total_amount=-8.0)
    ]
    assert_rows(
        net_revenue(make_trips_df(spark, charges + reversals)),
        [(JAN, 5, 47.0, 2, 20.0, 1, 10.0, 2, 17.0)],
    )


def test_corrections_are_classified_by_effect(spark):
    trips_df = make_trips_df(
        spark, [make_trip(minutes=1), make_trip(minutes=1), make_trip(minutes=2)]
    )
    corrected_trips = [
        make_trip(minutes=1, total_amount=15.0),
        make_trip(minutes=2, total_amount=0.0),
        make_trip(minutes=3),
    ]
    corrections = [
        make_correction(correction_id, "2025-03-01", row)
        for correction_id, row in enumerate(corrected_trips)
    ]
    corrections.append(
        make_correction(3, "2025-03-01", make_trip(minutes=4), withdrawn=True)
    )
    expected = [
        (1, "restated", 1, 2, 20.0, 15.0),
        (1, "removed", 1, 1, 10.0, 0.0),
        (1, "added", 1, 0, 0.0, 10.0),
        (1, "none", 1, 0, 0.0, 0.0),
    ]
    assert_rows(
        summarise_correction_effects(trips_df, make_corrections_df(spark, corrections)),
        expected,
    )


def test_rolling_metrics_include_calendar_days_without_trips(spark):
    trips_df = make_trips_df(
        spark,
        [make_trip("2025-01-26")] * 2
        + [make_trip("2025-01-31"), make_trip("2025-02-02")],
    )
    trend_df = compute_daily_trend(trips_df, make_zones_df(spark)).select(
        "avg_trips_7d", "week_ratio", "month_revenue"
    )
    assert_rows(
        trend_df, [(2 / 7, None, 20.0), (3 / 7, None, 30.0), (2 / 7, 0.5, 10.0)]
    )


def test_borough_with_no_trips_is_flagged_as_drop_only_when_city_has_trips(spark):
    mondays = [datetime(2025, 1, 6) + timedelta(weeks=week) for week in range(5)]
    history = [make_trip(monday) for monday in mondays[:4]]
    assert detect_demand_anomalies(
        make_trips_df(spark, history), make_zones_df(spark)
    ).isEmpty()
    anomalies_df = detect_demand_anomalies(
        make_trips_df(spark, [*history, make_trip(mondays[4], pulocationid=3)]),
        make_zones_df(spark),
    )
    assert_rows(anomalies_df, [("Harbour", date(2025, 2, 3), 0, 1.0, "drop")])


def test_peak_concurrency_counts_overnight_trips_and_treats_dropoff_as_exclusive(spark):
    trips = [
        make_trip("2025-01-01 23:50", 30),
        make_trip("2025-01-01 23:55", 15),
        make_trip("2025-01-02 00:10"),
    ]
    expected = [
        (JAN, 2, 2, datetime(2025, 1, 1, 23, 55)),
        (date(2025, 1, 2), 1, 2, datetime(2025, 1, 2, 0, 10)),
    ]
    assert_rows(compute_peak_concurrency(make_trips_df(spark, trips)), expected)


def test_revenue_cube_distinguishes_null_borough_from_rollup_total(spark):
    cube_df = build_revenue_cube(
        make_trips_df(spark, [make_trip(), make_trip(pulocationid=999)]),
        make_zones_df(spark),
        build_standard_dictionary(spark),
    )
    null_dimensions_df = cube_df.filter(
        "coalesce(string(pickup_month), borough, payment_method) IS NULL"
    )
    assert_rows(null_dimensions_df.select("rolled_up", "trip_count"), [(5, 1), (7, 2)])


def test_drift_compares_only_with_previous_available_month(spark):
    vendors_by_month = {JAN: [1, None], FEB: [1, 1, 1, 2], APR: [None]}
    rows = [
        make_trip(vendorid=vendor, file_month=month)
        for month, vendors in vendors_by_month.items()
        for vendor in vendors
    ]
    drift_df = (
        drift(make_trips_df(spark, rows))
        .filter("column_name = 'vendorid'")
        .drop("column_name")
    )
    assert_rows(drift_df, [(FEB, JAN, 0.5, 1, 1), (APR, FEB, 1.0, 1, 2)])


def test_feed_gaps_use_wall_clock_time_and_must_exceed_six_hours(spark):
    pickups = [datetime(2025, 3, 9, *time) for time in [(0, 0), (6, 30), (12, 30)]]
    gaps_df = detect_feed_gaps(
        make_trips_df(
            spark,
            [make_trip(pickup, file_month=MAR) for pickup in [*pickups, "2088-01-01"]],
        )
    )
    assert_rows(gaps_df, [(1, *pickups[:2], 6.5)])
