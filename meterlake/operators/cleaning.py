"""Data quality rules that separate valid trips from data entry errors and cancellations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.times import duration_minutes, has_plausible_duration

MAX_TRIP_MILES = 100

# Maps each measure that must be positive to its rejection reason column.
FAULT_COLUMNS = {"trip_distance": "distance_fault", "total_amount": "amount_fault"}
POSITIVE_MEASURES = tuple(FAULT_COLUMNS)


def is_clean(
    measures: Sequence[str] = POSITIVE_MEASURES, written_by_spark: bool = False
) -> Column:
    """Return whether every measure is positive. Null fails; NaN passes, as Spark orders it above all numbers.

    Other Parquet writers omit NaN from their min/max statistics, so pushing down ``> 0`` on their
    files would skip row groups whose only matching values are NaN. An explicit NaN check prevents
    that. For files ``written_by_spark`` pushdown is safe, so the check is omitted to allow it.
    """

    def is_positive(name: str) -> Column:
        above_zero = F.col(name) > 0
        return F.isnotnull(name) & (
            above_zero if written_by_spark else above_zero | F.isnan(name)
        )

    return reduce(and_, map(is_positive, measures))


def filter_clean_trips(
    trips: DataFrame,
    measures: Sequence[str] = POSITIVE_MEASURES,
    written_by_spark: bool = False,
) -> DataFrame:
    """Drop trips without a positive distance and total amount, as they would distort averages."""
    return trips.filter(is_clean(measures, written_by_spark))


def rejected(
    trips: DataFrame, fault_columns: Mapping[str, str] = FAULT_COLUMNS
) -> DataFrame:
    """Return the rows ``filter_clean_trips`` drops, with 'missing', 'zero' or 'negative' for each failed measure."""
    reasons = {
        fault_col: F.when(F.isnull(name), "missing")
        .when(F.col(name) == 0, "zero")
        .when(F.col(name) < 0, "negative")
        for name, fault_col in fault_columns.items()
    }
    return trips.withColumns(reasons).filter(F.coalesce(*reasons).isNotNull())


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Keep trips suitable for speed and tariff calculations, and add their duration as ``minutes``.

    A plausible trip lasts 1 to 180 minutes and covers at most 100 miles.
    """
    is_plausible = has_plausible_duration() & (F.col("trip_distance") <= MAX_TRIP_MILES)
    return trips.filter(is_plausible).withColumn("minutes", duration_minutes())
