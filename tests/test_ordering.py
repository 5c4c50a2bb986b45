"""Tests for order-dependent operators that avoid sorting whole groups, checked against in-memory Python references."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterlake.operators.correlation import correlations
from meterlake.operators.ordering import (
    count_values,
    non_null_count,
    exact_quantiles,
    mean_ranks,
)
from meterlake.operators.timeline import concurrency
from meterlake.plans.profiling.distributions import (
    CORRELATION_COLUMNS,
    measure_correlations,
)
from meterlake.plans.quality.run_logs import summarise_runs
from meterlake.sources.readers import read_table
from tests.builders import INF, NAN, read_clean_rows, make_df
from tests.comparison import assert_rows, get_physical_plan

PERCENTILES = {"p1": 1, "p25": 25, "p50": 50, "p90": 90, "p99": 99, "p100": 100}


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    return {
        "hot": [rng.gauss(0, 1) for _ in range(700)]
        + [0.5] * 300
        + [NAN] * 15
        + [-INF] * 15
        + [INF, None, -0.0],
        None: [float(rng.randrange(90)) for _ in range(400)],
        "pair": [2.0, 1.0],
        "void": [None],
    }


@pytest.fixture(scope="module")
def counts(spark, groups):
    df = make_df(
        spark,
        "key string, x double",
        ((key, x) for key, values in groups.items() for x in values),
    )
    return count_values(df, ["key"], F.col("x"))


def sort_non_null(values):
    return sorted(
        (x for x in values if x is not None), key=lambda x: (math.isnan(x), x)
    )


@pytest.mark.parametrize(
    ("band_rows", "banded"), [(10_000, False), (750, False), (40, True)]
)
def test_quantiles_are_exact_and_only_oversized_groups_trigger_banding(
    groups, counts, band_rows, banded
):
    def compute_quantiles(values):
        return [
            values[-(-len(values) * percent // 100) - 1] if values else None
            for percent in PERCENTILES.values()
        ]

    result_df = exact_quantiles(
        counts, ["key"], PERCENTILES, non_null_count(), band_rows=band_rows
    )
    assert_rows(
        result_df,
        [
            (key, len(sort_non_null(values)), *compute_quantiles(sort_non_null(values)))
            for key, values in groups.items()
        ],
    )
    assert ("_band" in get_physical_plan(result_df)) == banded


@pytest.mark.parametrize("band_rows", [10_000, 40])
def test_ties_get_mean_rank(groups, counts, band_rows):
    expected = set(zip(groups[None], pd.Series(groups[None]).rank()))
    assert_rows(
        mean_ranks(counts, ["key"], band_rows)
        .where("key IS NULL")
        .select("value", "rank"),
        expected,
    )


def test_correlations_match_pandas(spark, odd_dir):
    trips_pdf = (
        pd.DataFrame(read_clean_rows(odd_dir), columns=CORRELATION_COLUMNS)
        .replace([INF, -INF], NAN)
        .dropna()
    )
    pearson = trips_pdf.corr("pearson")
    spearman = trips_pdf.corr("spearman")
    expected = [
        (a, b, len(trips_pdf), pearson[a][b], spearman[a][b])
        for a, b in combinations(CORRELATION_COLUMNS, 2)
    ]
    assert_rows(measure_correlations(spark, odd_dir), expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], (0, None, None)),
        ([(1, 2), (NAN, 3)], (1, None, None)),
        ([(0.1, 1), (0.1, 2), (0.1, 3)], (3, None, None)),
        ([(1e200, 3), (2e200, 2), (3e200, 1)], (3, -1.0, -1.0)),
    ],
)
def test_correlations_handle_too_few_rows_and_constant_or_huge_values(
    spark, rows, expected
):
    assert_rows(
        correlations(make_df(spark, "a double, b double", rows), ["a", "b"]),
        [("a", "b", *expected)],
    )


@pytest.mark.parametrize("slot_minutes", [7, 30, 1440])
def test_concurrency_matches_brute_force_count(spark, slot_minutes):
    rng = random.Random(2)
    starts = [
        datetime(1969, 12, 31, 22) + timedelta(minutes=5 * rng.randrange(50))
        for _ in range(120)
    ]
    intervals = [
        (start, start + timedelta(minutes=5 * rng.randint(1, 36))) for start in starts
    ]
    invalid_intervals = [(starts[0], starts[0]), (starts[0], None), intervals[0][::-1]]

    intervals_df = make_df(
        spark,
        "opens timestamp_ntz, closes timestamp_ntz",
        intervals + invalid_intervals,
    )
    expected = [
        (ts, starts.count(ts), sum(start <= ts < end for start, end in intervals))
        for ts in set(starts)
    ]
    assert_rows(concurrency(intervals_df, "opens", "closes", slot_minutes), expected)


@pytest.mark.parametrize("block_lines", [1, 70_000])
def test_runs_spanning_blocks_are_merged(spark, odd_dir, block_lines):
    log_df = read_table(spark, odd_dir, "run_log")
    assert_rows(
        summarise_runs(log_df, block_lines), summarise_runs(log_df, block_lines=2**40)
    )
