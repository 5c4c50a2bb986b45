"""Report tests on small inputs with hand-computed results, covering ties, null groups and boundary values."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.plans.catalog import named_queries
from meterlake.sources.schemas import DICTIONARY_SCHEMA
from tests.builders import FEB, INF, JAN, MAR, NAN, ZONES, make_arrow_table, make_trip
from tests.comparison import assert_rows

QUERIES = named_queries()
INVALID_TRIPS = [make_trip(trip_distance=0.0), make_trip(total_amount=None)]
CODES = [
    {"category": "payment_type", "code": 1, "description": "Card"},
    {"category": "payment_type", "code": 5, "description": "Unknown"},
    {"category": "RatecodeID", "code": 1, "description": "Metered"},
    {"category": "VendorID", "code": 1, "description": "First"},
    {"category": "vendorid", "code": 9, "description": "Misspelled category"},
]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on the given trips and additional tables."""

    def run_query(name, trips=(), **tables):
        zones = [*ZONES, (5, "Uplands", "Old Docks", None)]
        tables |= {
            "trips": make_arrow_table(trips),
            "zones": pa.table(
                list(zip(*zones)), ["locationid", "borough", "zone", "service_zone"]
            ),
            "data_dictionary": make_arrow_table(CODES, DICTIONARY_SCHEMA),
        }
        for table_name, table in tables.items():
            pq.write_table(table, tmp_path / f"{table_name}.parquet")
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def archive(*codes):
    """Build an Arrow table of December trips in the legacy schema, one per (rate code, payment string) pair."""
    rate_codes, payment_types = zip(*codes)
    table = make_arrow_table([make_trip("2024-12-05")] * len(codes))
    table = table.drop_columns(["cbd_congestion_fee", "ratecodeid", "payment_type"])
    legacy_columns = {
        "RatecodeID": rate_codes,
        "payment_type": payment_types,
        "meter_note": [""] * len(codes),
    }
    return pa.table({name: table[name] for name in table.column_names} | legacy_columns)


def test_zone_report_keeps_same_name_zones_and_unmatched_ids_separate(report):
    trips = [
        make_trip(),
        make_trip(),
        make_trip(pulocationid=5, total_amount=NAN),
        *(make_trip(pulocationid=z) for z in (8, 9, None)),
    ]
    expected = [
        (1, "Harbour", "Old Docks", "Core Zone", 2, 20.0),
        (5, "Uplands", "Old Docks", None, 1, None),
    ]
    assert_rows(
        report("gold_zone", trips + INVALID_TRIPS),
        expected + [(z, None, None, None, 1, 10.0) for z in (8, 9, None)],
    )


def test_null_unmatched_and_unknown_payment_types_are_grouped_together(report):
    unknown_payment_trips = [
        make_trip(payment_type=None),
        make_trip(payment_type=0, total_amount=20.0),
        make_trip(payment_type=5, total_amount=INF),
    ]
    expected = [("Card", 1, 10.0, 10.0, 0.25), ("Unknown", 3, 30.0, 15.0, 0.75)]
    assert_rows(
        report("gold_payment", [make_trip(), *unknown_payment_trips, *INVALID_TRIPS]),
        expected,
    )


def test_hourly_demand_starts_week_on_monday_and_includes_zero_passengers_in_mean(
    report,
):
    monday_trips = [
        make_trip("2025-01-13 00:00", passenger_count=count)
        for count in (0.0, 3.0, NAN)
    ]
    trips = [
        *monday_trips,
        make_trip("2025-01-19 23:59", passenger_count=None),
        make_trip(None),
        make_trip(pulocationid=None),
    ]
    expected = [
        (1, 1, 0, 3, 1.5, 0.75),
        (1, 7, 23, 1, None, 0.25),
        (None, 3, 8, 1, 1.0, 1.0),
    ]
    assert_rows(report("gold_hourly_demand", trips), expected)


def test_revenue_components_include_negative_charges_and_count_missing_values(report):
    result_df = report(
        "gold_revenue_components",
        [make_trip(extra=extra) for extra in (2.0, -0.5, 0.0, NAN, None)],
    )
    expected = [
        (JAN, "Harbour", "extra", 1.5, 1, 2),
        (JAN, "Harbour", "mta_tax", 0.0, 0, 5),
    ]
    assert result_df.count() == 9
    assert_rows(result_df.filter("component IN ('extra', 'mta_tax')"), expected)


def test_median_tip_uses_lower_value_for_even_count(report):
    eligible_trips = [
        make_trip(tip_amount=tip, fare_amount=fare)
        for tip, fare in [(0, 10), (1, 10), (3, 10), (10, 20)]
    ]
    excluded_trips = [
        make_trip(payment_type=2),
        make_trip(tip_amount=-1.0),
        make_trip(fare_amount=0.0),
        make_trip(tip_amount=NAN),
        make_trip(None),
    ]
    assert_rows(
        report("gold_tipping", eligible_trips + excluded_trips),
        [("Harbour", 8, 4, 0.75, 0.28, 0.1)],
    )


def test_vendor_rates_normalize_store_and_forward_flag_and_match_category_exactly(
    report,
):
    flagged_trips = [
        make_trip(store_and_fwd_flag=flag) for flag in (" y ", "Y", None, "N")
    ]
    expected = [
        (1, 1, "First", "Metered", 4, 40.0, 0.8, 0.5),
        (1, None, "First", "Unknown", 1, 10.0, 0.2, 0.0),
        (9, 1, "Unknown", "Metered", 1, 10.0, 1.0, 0.0),
    ]
    assert_rows(
        report(
            "gold_vendor_rates",
            [*flagged_trips, make_trip(ratecodeid=None), make_trip(vendorid=9)],
        ),
        expected,
    )


def test_hourly_yield_bounds_are_inclusive(report):
    saturday = "2025-01-18 23:30"
    eligible_trips = [
        make_trip(saturday, 1),
        make_trip(saturday, 59, trip_distance=100.0),
        make_trip(saturday, 180),
    ]
    excluded_trips = [
        make_trip(saturday, 0.99),
        make_trip(saturday, 180.01),
        make_trip(saturday, trip_distance=NAN),
        make_trip(total_amount=INF),
    ]
    assert_rows(
        report("gold_hourly_yield", eligible_trips + excluded_trips),
        [(1, True, 23, 3, 4.0, 7.5, 26.0)],
    )


def test_monthly_history_combines_csv_archive_and_current_schemas(report):
    line = "1,2024-09-01 08:00:00,2024-09-01 08:10:00,1,2.5,1,2,2,10,2,12"
    lines = pa.table(
        {"line_id": [0, 1], "file_name": ["a.csv"] * 2, "line": [line, line[:30]]}
    )
    archive_table = archive((1.0, " 1"), (1.0, "CARD"))
    expected = [
        (date(2024, 9, 1), "csv", 1, 12.0, 0.0),
        (date(2024, 12, 1), "archive", 2, 20.0, 0.5),
        (JAN, "current", 1, 10.0, 1.0),
    ]
    assert_rows(
        report(
            "gold_monthly_history",
            [make_trip(), *INVALID_TRIPS],
            trips_archive=archive_table,
            trip_csv_lines=lines,
        ),
        expected,
    )


def test_lookup_key_check_reports_duplicate_and_missing_zone_ids(report):
    lines = pa.table(
        {
            "line_no": range(8),
            "line": ["3,header", "1,a", '"1",a', "01,b", "2,a", "2,a", " 3,a", "4,a"],
        }
    )
    trips = [
        make_trip(),
        make_trip(),
        make_trip(pulocationid=3),
        make_trip(pulocationid=None),
        make_trip(pulocationid=7, trip_distance=0.0),
    ]
    expected = [
        (1, "repeated", 3, 2, 4),
        (2, "repeated", 2, 0, 0),
        (3, "missing", 0, 1, 0),
    ]
    assert_rows(report("lookup_key_check", trips, zone_csv_lines=lines), expected)


def test_codes_match_only_within_their_category(report):
    trips = [
        make_trip(vendorid=9, ratecodeid=5),
        make_trip(vendorid=9, dolocationid=None, total_amount=0.0, file_month=MAR),
    ]
    expected = [
        ("vendorid", 9, 2, JAN, MAR),
        ("ratecodeid", 5, 1, JAN, JAN),
        ("dolocationid", None, 1, MAR, MAR),
    ]
    assert_rows(report("unmatched_codes", trips), expected)


def test_completeness_counts_nan_as_one_distinct_value_and_empty_string_as_non_null(
    report,
):
    values = zip([NAN, NAN, 0.0, -1.0, None], ["", "y", "Y", "Y", None])
    result_df = report(
        "column_completeness",
        [make_trip(extra=extra, store_and_fwd_flag=flag) for extra, flag in values],
    )
    expected = [
        (JAN, "extra", 5, 1, 2, 1, 1, 3),
        (JAN, "store_and_fwd_flag", 5, 1, 0, 0, 0, 3),
    ]
    assert result_df.count() == 20
    assert_rows(
        result_df.filter("column_name IN ('extra', 'store_and_fwd_flag')"), expected
    )


def test_time_audit_classifies_twelve_month_lag_as_late_and_thirteen_as_misdated(
    report,
):
    trips = [
        make_trip(minutes=180),
        make_trip("2024-01-01", 180.1),
        make_trip("2023-12-31", 0),
        make_trip("2025-02-01", -1),
    ]
    expected = [
        (JAN, 1, "on_time", "normal", 3, 1),
        (JAN, 1, "late", "long", 1, 1),
        (JAN, 1, "misdated", "zero", 1, 1),
        (JAN, 1, "misdated", "negative", 1, 1),
        (JAN, None, "missing", "missing", 1, 1),
    ]
    assert_rows(
        report(
            "trip_time_audit", [*trips, *INVALID_TRIPS, make_trip(None, vendorid=None)]
        ),
        expected,
    )


def test_late_arrivals_reports_cumulative_share_by_file_month(report):
    trips = [
        make_trip(),
        make_trip(),
        make_trip(file_month=FEB),
        make_trip(file_month=MAR),
        make_trip(None),
    ]
    expected = [
        (JAN, JAN, 2, 20.0, 0.5),
        (JAN, FEB, 1, 10.0, 0.75),
        (JAN, MAR, 1, 10.0, 1.0),
    ]
    assert_rows(report("late_arrivals", trips + INVALID_TRIPS), expected)


def test_zone_edition_impact_reports_only_borough_changes(report):
    lines = [
        "header",
        "1,Marsh,a,b",
        "1,Uplands,a,b",
        "2,Harbour,Renamed,b",
        "9,Marsh,New,b",
    ]
    trips = [make_trip(pulocationid=zone) for zone in (1, 1, 2, 3, 9)]
    result_df = report(
        "zone_edition_impact",
        trips,
        zone_csv_lines=pa.table({"line_no": range(5), "line": lines}),
    )
    assert_rows(
        result_df, [("Harbour", "Uplands", 1, 2, 20.0), (None, "Marsh", 1, 1, 10.0)]
    )


def test_throughput_uses_only_successful_runs(report):
    start = "INFO - RUN START"
    end = "INFO - RUN END OK"
    messages = [
        start,
        "INFO - Rows processed: 100",
        end,
        start,
        "ERROR - lost",
        "INFO - Rows processed: 9",
        end,
        start,
    ]
    lines = [
        f"2025-01-01 00:00:{2 * i:02d},000 - {message}"
        for i, message in enumerate(messages)
    ]
    log = pa.table(
        {
            "line_id": range(len(lines)),
            "log_file": ["a.log"] * len(lines),
            "line": lines,
        }
    )
    assert_rows(report("run_throughput", run_log=log), [(JAN, 3, 1, 1, 4.0, 25.0)])


def test_reversal_matches_one_charge_of_equal_amount(report):
    amounts = [10.0, 10.0, 10.0, -10.0, -10.0, 7.0, -7.0, -7.0, -10.01, 3.0, -INF]
    result_df = report(
        "reversal_matching",
        [make_trip(None, total_amount=amount, trip_distance=0.0) for amount in amounts],
    )
    expected = [
        (10.0, 3, 2, 2, 0, 20.0),
        (7.0, 1, 2, 1, 1, 7.0),
        (10.01, 0, 1, 0, 1, 0.0),
    ]
    assert_rows(result_df, [(1, None, None, 1, 2, *metrics) for metrics in expected])


def test_fare_outliers_exclude_threshold_values_and_low_volume_routes(report):
    amounts = [10.0] * 5 + [12.0] * 3 + [18.005, 18.01]
    trips = [make_trip(total_amount=amount) for amount in amounts]
    trips += [make_trip(dolocationid=3, total_amount=amount) for amount in amounts[1:]]
    expected = [(1, datetime(2025, 1, 15, 8), 1, 2, 2.0, 18.01, 10, 10.0, 12.0)]
    assert_rows(report("route_fare_outliers", trips), expected)


def test_histogram_clamps_out_of_range_values_to_edge_bins(report):
    tips = [-50.0, -0.1, 0.0, 0.99, 1.0, 199.9, 200.0, 1e30, NAN, INF, None]
    result_df = report(
        "measure_histograms", [make_trip(tip_amount=tip) for tip in tips]
    ).filter("column_name = 'tip_amount'")
    expected = [
        (-1, 2, 0.25),
        (0, 2, 0.5),
        (1, 1, 0.625),
        (199, 1, 0.75),
        (200, 2, 1.0),
    ]
    assert_rows(result_df.drop("column_name"), expected)


def test_numeric_profile_covers_raw_and_clean_layers(report):
    result_df = report(
        "profile_numeric",
        [make_trip(total_amount=amount) for amount in (-2.0, 1.0, 2.0, 3.0, NAN)],
    )
    expected = [
        ("raw", "total_amount", 4, 1.0, -2.0, -2.0, 1.0, 2.0, 3.0),
        ("clean", "total_amount", 3, 2.0, 1.0, 1.0, 2.0, 3.0, 3.0),
        *((layer, "extra", 0, *[None] * 6) for layer in ("raw", "clean")),
    ]
    assert result_df.count() == 24
    assert_rows(result_df.filter("column_name IN ('total_amount', 'extra')"), expected)


def test_heavy_route_threshold_is_inclusive(report):
    trips = (
        [make_trip()] * 1995
        + [make_trip(dolocationid=3)] * 4
        + [make_trip(dolocationid=4)]
        + [make_trip(dolocationid=None)] * 9
    )
    assert_rows(
        report("approx_heavy_routes", trips), [(1, 2, 1995, 2000), (1, 3, 4, 2000)]
    )


def test_schema_drift_reports_added_removed_and_retyped_columns(report):
    result_df = report(
        "schema_drift", [make_trip()], trips_archive=archive((NAN, ""), (None, "1"))
    )
    expected = [
        ("ratecodeid", "bigint", "double", "retyped", 1, 1),
        ("payment_type", "bigint", "string", "retyped", 1, 2),
        ("cbd_congestion_fee", "double", None, "added", 0, None),
        ("meter_note", None, "string", "removed", None, 2),
    ]
    assert_rows(result_df.filter("status <> 'same'"), expected)


def test_schema_listing_includes_empty_datasets(report):
    result_df = report("schema_listing", trips_archive=archive((1.0, "1")))
    expected = [
        ("trips", 21, "file_month", "date", 0, 21),
        ("trips_archive", 21, "meter_note", "string", 1, 21),
        ("zones", 4, "service_zone", "string", 5, 4),
        ("data_dictionary", 3, "description", "string", 5, 3),
    ]
    assert_rows(result_df.filter("ordinal = n_columns"), expected)


def test_dedup_keeps_earliest_file_month_and_is_case_sensitive(report):
    duplicates = [
        make_trip(extra=NAN, store_and_fwd_flag="Y", file_month=month)
        for month in (MAR, FEB, MAR)
    ]
    result_df = report(
        "silver_dedup",
        [*duplicates, make_trip(extra=NAN, store_and_fwd_flag="y"), *INVALID_TRIPS],
    )
    assert_rows(
        result_df.select("store_and_fwd_flag", "file_month", "copies"),
        [("Y", FEB, 3), ("y", JAN, 1)],
    )


def test_all_labels_handles_matched_and_unmatched_lookup_keys(report):
    matched_trip = make_trip(dolocationid=3)
    unmatched_trip = make_trip(
        pulocationid=None, dolocationid=9, vendorid=9, ratecodeid=5, payment_type=2
    )
    expected = [
        (
            *matched_trip.values(),
            "Harbour",
            "Old Docks",
            "Uplands",
            "Airfield",
            "Card",
            "Metered",
            "First",
        ),
        (
            *unmatched_trip.values(),
            None,
            None,
            None,
            None,
            "Unknown",
            "Unknown",
            "Unknown",
        ),
    ]
    assert_rows(
        report("silver_all_labels", [matched_trip, unmatched_trip, *INVALID_TRIPS]),
        expected,
    )


def test_unify_layouts_casts_only_valid_integer_archive_codes(report):
    archive_table = archive((2.0, " 01 "), (2.5, "1.0"), (2.0**63, "CARD"))
    result_df = report(
        "bronze_unify_layouts", INVALID_TRIPS[:1], trips_archive=archive_table
    )
    expected = [
        ("current", 1, 1, None),
        ("archive", 2, 1, ""),
        *[("archive", None, None, "")] * 2,
    ]
    assert_rows(
        result_df.select("layout", "ratecodeid", "payment_type", "meter_note"), expected
    )
