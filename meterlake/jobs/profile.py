"""Profile an input dataset: row count, schema, sample rows and summary statistics."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import NumericType, StructType

from meterlake.errors import SchemaError
from meterlake.operators.profiling import describe
from meterlake.parallel import run_in_parallel
from meterlake.sources.readers import read_csv, read_parquet
from meterlake.sources.schemas import MEASURES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Profile:
    """Result of ``profile``. ``statistics`` has one row per profiled column."""

    n_rows: int
    schema: StructType
    first_rows: list[Row]
    statistics: DataFrame


def profile(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    preview_rows: int = 5,
) -> Profile:
    """Profile a Parquet input, or a CSV input if the path ends in ``.csv``, and log a summary.

    ``columns`` defaults to the trip measures present in the input, which excludes ids and codes.
    If there are none, all numeric columns are profiled.
    """
    df = (
        read_csv(spark, path)
        if path.lower().endswith(".csv")
        else read_parquet(spark, path)
    )
    actions = [
        df.count,
        partial(df.take, preview_rows),
        partial(describe, df, columns or _select_measure_columns(df)),
    ]
    n_rows, first_rows, statistics = run_in_parallel(spark, actions)
    log.info("%s has %d rows and %d columns", path, n_rows, len(df.columns))
    log.info("Schema:\n%s", df.schema.treeString())
    for row in first_rows:
        log.info("Row: %s", row.asDict())
    return Profile(n_rows, df.schema, first_rows, statistics)


def _select_measure_columns(df: DataFrame) -> list[str]:
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if not numeric_columns:
        raise SchemaError("the input has no numeric column to profile")
    return [
        name for name in numeric_columns if name.lower() in MEASURES
    ] or numeric_columns
