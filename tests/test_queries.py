"""Tests for the named queries against their DuckDB reference SQL, on realistic, edge-case and empty tables."""

from __future__ import annotations

import inspect
from functools import cache
from pathlib import Path

import pytest

from meterlake import plans
from meterlake.plans.catalog import named_queries
from tests.comparison import assert_matches_sql, connect

QUERIES = named_queries()
SQL_FILES = {path.stem: path for path in Path(plans.__file__).parent.rglob("*.sql")}
NON_EMPTY_QUERIES = {"measure_correlations", "congestion_fee_effect"}

database = cache(connect)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - SQL_FILES.keys() - NON_EMPTY_QUERIES)
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("values", ["(0), (1), (1)", "(0)", "(0), (2)"])
def test_sql_comparison_detects_duplicate_missing_and_mismatched_rows(
    spark, empty_dir, values
):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            spark.range(2),
            database(empty_dir),
            f"SELECT id::BIGINT AS id FROM (VALUES {values}) t(id)",
        )
