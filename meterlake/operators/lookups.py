"""Join trips to lookup tables without duplicating or dropping rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.errors import DuplicateKeyError

# Parquet data expands about tenfold when loaded into a hash table.
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
BROADCAST_LIMIT_ROWS = 1_000_000


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a stored table's file size is within the broadcast limit. An unknown size counts as too large."""
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= BROADCAST_LIMIT_BYTES
    )


def is_broadcastable_row_count(rows: int) -> bool:
    """Return whether a narrow table with this many rows is within the broadcast limit."""
    return rows <= BROADCAST_LIMIT_ROWS


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it is small enough.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(table) if is_broadcastable(table) else table


def broadcast_if_few_rows(table: DataFrame, max_rows: int) -> DataFrame:
    """Like ``broadcast_if_small``, but based on ``max_rows``, for narrow tables whose files overstate their size."""
    return F.broadcast(table) if is_broadcastable_row_count(max_rows) else table


def require_unique(table: DataFrame, key: str, what: str) -> None:
    """Raise ``DuplicateKeyError`` if ``key`` has duplicates. Null keys never match in a join, so they may repeat."""
    counts = table.filter(F.isnotnull(key)).groupBy(key).count()
    duplicates = counts.filter(F.col("count") > 1).orderBy(key).take(5)
    if duplicates:
        raise DuplicateKeyError(
            f"{what} listed more than once, such as {[row[0] for row in duplicates]}"
        )


def lookup(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    table_key: str,
    labels: Mapping[str, str],
    default: str | None = None,
) -> DataFrame:
    """Left join ``table`` to ``facts``, appending the columns in ``labels`` (output name to source name).

    Rows with a null or unmatched key are kept and filled with ``default``. ``table_key`` must be unique.
    """
    label_cols = (F.col(source).alias(alias) for alias, source in labels.items())
    dimension = broadcast_if_small(
        table.select(F.col(table_key).alias("_lookup_key"), *label_cols)
    )
    joined = facts.join(dimension, F.col(key) == F.col("_lookup_key"), "left").drop(
        "_lookup_key"
    )
    return joined if default is None else joined.fillna(default, list(labels))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (F.equal_null(key, alias) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
