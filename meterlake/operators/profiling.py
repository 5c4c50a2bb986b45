"""Generic table profiling: shape, schema and column distributions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampNTZType,
)

from meterlake.operators.ordering import non_null_count, exact_quantiles
from meterlake.sources.sinks import Stored
from meterlake.sources.workspace import materialise

QUARTILES = {"p25": 25, "p50": 50, "p75": 75}
STATISTICS = ("n", "mean_value", "min_value", *QUARTILES, "max_value")

# One value column per type family lets columns of different types share a value counts table.
VALUE_COLUMN_TYPES = {
    "whole": "bigint",
    "real": "double",
    "time": "timestamp_ntz",
    "text": "string",
}


def shape(table: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return table.agg(
        F.count("*").alias("n_rows"), F.lit(len(table.columns)).alias("n_columns")
    )


def list_columns(table: DataFrame) -> DataFrame:
    """Return one row per column: 1-based ``ordinal``, ``column_name``, ``data_type`` and the table's shape."""
    types = F.lit([data_type for _, data_type in table.dtypes])
    exploded = shape(table).select(
        F.posexplode(F.lit(table.columns)).alias("position", "column_name"), "*"
    )
    return exploded.select(
        (F.col("position") + 1).alias("ordinal"),
        "column_name",
        F.get(types, "position").alias("data_type"),
        "n_rows",
        "n_columns",
    )


def count_column_values(
    table: DataFrame,
    keys: Sequence[str],
    column_exprs: Mapping[str, Column],
    *aggregates: Column,
) -> DataFrame:
    """Count occurrences (``n``) of each ``value`` per key and column in one scan. Columns must share a type."""
    # Group by column position and map to names afterwards, which is twice as fast as grouping by name.
    unpivoted = table.select(
        "*", F.posexplode(F.array(*column_exprs.values())).alias("_position", "_value")
    )
    counts = unpivoted.groupBy(*keys, "_position", "_value").agg(
        F.count("*").alias("n"), *aggregates
    )
    named_counts = counts.withColumn(
        "_position", F.get(F.lit(list(column_exprs)), "_position")
    )
    return named_counts.withColumnsRenamed(
        {"_position": "column_name", "_value": "value"}
    )


def describe_counts(counts: Stored, keys: Sequence[str]) -> DataFrame:
    """Compute count, mean, min, max and exact quartiles from value counts. Nulls are ignored; NaN sorts last."""
    n_non_null = non_null_count()
    return exact_quantiles(
        counts,
        keys,
        QUARTILES,
        n_non_null.alias("n"),
        F.try_divide(F.sum(F.col("value") * F.col("n")), n_non_null).alias(
            "mean_value"
        ),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).select(*keys, *STATISTICS)


def append_null_row(table: DataFrame) -> DataFrame:
    """Append an all-null row so that an empty table still produces groups. Statistics ignore the row."""
    return table.unionByName(
        table.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def describe(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute one row of ``STATISTICS`` per numeric column in a single scan."""
    column_exprs = {name: F.col(name).cast("double") for name in columns}
    return describe_counts(
        materialise(count_column_values(append_null_row(table), [], column_exprs)),
        ["column_name"],
    )


def value_counts(
    table: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Apply ``count_column_values`` to columns of mixed types, reading each column once.

    Each value goes in the ``VALUE_COLUMN_TYPES`` column matching its type; a null leaves all four null.
    """
    exprs_by_value_column: dict[str, dict[str, Column]] = defaultdict(dict)
    for name, field in zip(columns, table.select(*columns).schema):
        value_column = _value_column_for_type(field.dataType)
        exprs_by_value_column[value_column][name] = F.col(name).cast(
            VALUE_COLUMN_TYPES[value_column]
        )
    nulls = {
        value_column: F.lit(None).cast(data_type)
        for value_column, data_type in VALUE_COLUMN_TYPES.items()
    }
    counts = (
        count_column_values(table, keys, column_exprs)
        .withColumns(nulls | {value_column: F.col("value")})
        .drop("value")
        for value_column, column_exprs in exprs_by_value_column.items()
    )
    return reduce(DataFrame.unionByName, counts)


def _value_column_for_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    if isinstance(data_type, (DoubleType, FloatType)):
        return "real"
    return "time" if isinstance(data_type, TimestampNTZType) else "text"
