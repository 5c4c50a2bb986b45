"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TABLES = (
    "trips",
    "trips_archive",
    "trip_csv_lines",
    "trip_corrections",
    "zones",
    "zone_csv_lines",
    "data_dictionary",
    "run_log",
)

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection to the raw tables. They are fully loaded because Parquet statistics omit NaN."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.from_arrow(pq.read_table(Path(data_dir) / f"{name}.parquet")).create(
            name
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and allowing a small float tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:10]} / {expected_rows[:10]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or (
            len(row) == len(expected_row) and all(map(_values_match, row, expected_row))
        ), f"{row} != {expected_row}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    sql_result = connection.sql(sql)
    sql_types = [str(data_type).lower() for data_type in sql_result.types]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(sql_result.columns, sql_types)
    ]
    # Only rows without an exact match need the slower approximate comparison.
    actual = connection.from_arrow(df.toArrow())
    expected = connection.from_arrow(sql_result.to_arrow_table())
    assert_rows(
        actual.except_(expected).fetchall(), expected.except_(actual).fetchall()
    )


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive row scores above a negative one, with ties counting half."""
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [
        (1, 0.0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
