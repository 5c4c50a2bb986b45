"""Aggregation helpers that guard against NaN and infinite meter readings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(name: str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(name) < math.inf


def finite(name: str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(name), F.col(name))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def revenue() -> Column:
    """Sum the finite ``total_amount`` values, returning null if there are none."""
    return F.sum(finite("total_amount"))


def trip_aggregates() -> list[Column]:
    """Return the aggregates common to all marts: ``trip_count`` and ``revenue``."""
    return [F.count("*").alias("trip_count"), revenue().alias("revenue")]


def sum_columns(*names: str) -> list[Column]:
    """Sum pre-aggregated columns, preserving their names."""
    return [F.sum(name).alias(name) for name in names]
