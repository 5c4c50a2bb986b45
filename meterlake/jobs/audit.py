"""Compute reconciliation counts for a Silver load and record each run in an audit table."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.measures import sum_or_zero
from meterlake.operators.cleaning import is_clean
from meterlake.operators.labels import UNKNOWN, validate_silver_lookups
from meterlake.operators.lookups import lookup
from meterlake.operators.profiling import append_null_row
from meterlake.sources import sinks
from meterlake.sources.dictionary import get_code_labels
from meterlake.sources.workspace import materialise

_COUNTS_SCHEMA = (
    "file_month date, rows_in bigint, rows_kept bigint, rows_rejected bigint, unmatched_zone bigint, "
    "unknown_listed bigint, unknown_null bigint, unknown_unlisted bigint"
)


def audit_row_counts(
    trips: DataFrame, zones: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Count valid rows, rejected rows and valid rows with missing labels for each monthly file.

    Silver's 'Unknown' payment method has three causes, which are counted separately: the dictionary
    maps the code to 'Unknown', the code is null, or the code is missing from the dictionary.
    """
    counts = trips.groupBy(
        "file_month", is_clean().alias("kept"), "pulocationid", "payment_type"
    ).count()
    counts = lookup(
        counts, zones, "pulocationid", "locationid", {"listed_zone": "locationid"}
    )
    counts = lookup(
        counts,
        get_code_labels(dictionary, "payment_type"),
        "payment_type",
        "code",
        {"method": "description"},
    )
    is_valid = F.col("kept")
    conditions = {
        "rows_in": F.lit(True),
        "rows_kept": is_valid,
        "rows_rejected": ~is_valid,
        "unmatched_zone": is_valid & F.isnull("listed_zone"),
        "unknown_listed": is_valid & (F.col("method") == UNKNOWN),
        "unknown_null": is_valid & F.isnull("payment_type"),
        "unknown_unlisted": is_valid & F.isnotnull("payment_type") & F.isnull("method"),
    }
    return counts.groupBy("file_month").agg(
        *(
            sum_or_zero(F.when(condition, F.col("count"))).alias(name)
            for name, condition in conditions.items()
        )
    )


def audit(
    trips: DataFrame, zones: DataFrame, dictionary: DataFrame, audit_path: str
) -> DataFrame:
    """Append this run's counts, start and end times and outcome to the audit table, and return the counts.

    A failed run appends a single row with null counts.
    """
    start_metadata = {
        "run_id": F.lit(uuid.uuid4().hex),
        "started_at": F.lit(datetime.now(timezone.utc)),
    }

    def append_audit_rows(df: DataFrame, outcome: str) -> None:
        end_metadata = {
            "ended_at": F.lit(datetime.now(timezone.utc)),
            "outcome": F.lit(outcome),
        }
        sinks.append(df.withColumns(start_metadata | end_metadata), audit_path)

    try:
        validate_silver_lookups(zones, dictionary)
        counts = materialise(audit_row_counts(trips, zones, dictionary)).read()
    except Exception:
        append_audit_rows(
            append_null_row(trips.sparkSession.createDataFrame([], _COUNTS_SCHEMA)),
            "failed",
        )
        raise
    append_audit_rows(counts, "succeeded")
    return counts
