"""Tests for sketch accuracy against exact results and for stratified sampling guarantees."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from meterlake.operators import sampling
from meterlake.operators.sampling import stratified_sample
from meterlake.plans.profiling.estimates import (
    PERCENTILES,
    RANK_ACCURACY,
    approx_distinct_routes,
    exploration_sample,
    estimate_zone_quantiles,
)
from meterlake.plans.silver.refining import clean_positive
from meterlake.sources.schemas import PICKUP
from tests.builders import INF, NAN, make_df, make_trip, write_trips
from tests.comparison import assert_rows

STRATIFIED_SCHEMA = "stratum string, a double, b double"


def test_approx_percentiles_are_within_rank_error_bound(spark):
    rng = random.Random(11)
    amounts_by_zone = {
        1: [rng.lognormvariate(3, 1) for _ in range(60_000)],
        None: [7.0, 5.0, 6.0],
        2: [9.0],
    }
    rows = [
        (zone, amount)
        for zone, amounts in amounts_by_zone.items()
        for amount in amounts
    ] + [(1, INF), (2, NAN), (3, NAN), (3, None)]
    trips_df = make_df(
        spark, "pulocationid bigint, total_amount double", rows
    ).repartition(7)

    estimates = estimate_zone_quantiles(trips_df, ["total_amount"]).collect()
    assert {row.pulocationid: row.n for row in estimates} == {
        zone: len(amounts) for zone, amounts in amounts_by_zone.items()
    }
    for row in estimates:
        sorted_amounts = sorted(amounts_by_zone[row.pulocationid])
        for name, quantile in PERCENTILES.items():
            assert sorted_amounts.index(row[name]) + 1 == pytest.approx(
                quantile * row.n, abs=row.n / RANK_ACCURACY + 1
            )


def test_approx_distinct_routes_counts_each_route_once_per_period(spark, tmp_path):
    rng = random.Random(6)
    days = [datetime(2024, 12, 27) + timedelta(days=offset) for offset in range(12)]
    trips = [
        make_trip(
            rng.choice(days),
            pulocationid=rng.randrange(90),
            dolocationid=rng.randrange(90),
        )
        for _ in range(15_000)
    ]
    write_trips(
        tmp_path / "trips.parquet",
        [
            *trips,
            make_trip(None),
            make_trip(dolocationid=None),
            make_trip(total_amount=0.0),
        ],
    )
    routes_by_period = defaultdict(list)
    for row in trips:
        day = row[PICKUP].date()
        for period in (
            ("day", day),
            ("week", day - timedelta(days=day.weekday())),
            ("month", day.replace(day=1)),
        ):
            routes_by_period[period].append((row["pulocationid"], row["dolocationid"]))

    estimates = {
        row[:2]: row[2:]
        for row in approx_distinct_routes(spark, str(tmp_path)).collect()
    }
    expected = {
        period: (len(routes), pytest.approx(len(set(routes)), rel=0.03))
        for period, routes in routes_by_period.items()
    }
    assert estimates == expected


def test_stratified_sample_has_exact_sizes_and_is_independent_of_input_order(spark):
    stratum_sizes = {"large": 1001, "even": 300, None: 99, "lone": 1}
    rows = [
        (name, i % 700 or NAN, None)
        for name, size in stratum_sizes.items()
        for i in range(size)
    ]
    sampled_rows = stratified_sample(
        make_df(spark, STRATIFIED_SCHEMA, rows), "stratum", 100, seed=42
    ).collect()

    expected_sizes = {
        name: math.ceil(size / 100) for name, size in stratum_sizes.items()
    }
    assert Counter(row.stratum for row in sampled_rows) == expected_sizes
    assert all(
        row.weight == stratum_sizes[row.stratum] / expected_sizes[row.stratum]
        for row in sampled_rows
    )
    reordered_df = make_df(spark, STRATIFIED_SCHEMA, reversed(rows)).repartition(5)
    assert_rows(stratified_sample(reordered_df, "stratum", 100, seed=42), sampled_rows)
    with pytest.raises(AssertionError):
        assert_rows(
            stratified_sample(reordered_df, "stratum", 100, seed=43), sampled_rows
        )


def test_heavily_duplicated_rows_are_sampled_proportionally(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 1000)
    rows = [("all", 1.0, None), ("all", None, 1.0)] * 5000 + [
        ("all", 2.0, i) for i in range(5000)
    ]
    sample_counts = Counter(
        row.a
        for row in stratified_sample(
            make_df(spark, STRATIFIED_SCHEMA, rows), "stratum", 10, seed=1
        ).collect()
    )
    assert sample_counts.total() == 1500
    assert dict(sample_counts) == dict.fromkeys(
        [1.0, None, 2.0], pytest.approx(500, abs=60)
    )


def test_exploration_sample_is_subset_with_weights_summing_to_trip_count(
    spark, odd_dir
):
    sample_df = exploration_sample(spark, odd_dir)
    trips_df = clean_positive(spark, odd_dir)
    assert sample_df.select(*trips_df.columns).exceptAll(trips_df).isEmpty()
    assert sum(row.weight for row in sample_df.collect()) == pytest.approx(
        trips_df.count()
    )
