"""Enrich trips with human-readable labels for zone ids and codes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from meterlake.operators.lookups import lookup, require_unique
from meterlake.parallel import run_in_parallel
from meterlake.sources.dictionary import get_code_labels
from meterlake.sources.schemas import ZONE_LABELS

# A trip with a null or unmatched code is still a real, paid trip. It is kept under this
# label so that trip counts and revenue are not understated.
UNKNOWN = "Unknown"

LABEL_COLUMNS = {
    "payment_type": "payment_method",
    "ratecodeid": "rate_name",
    "vendorid": "vendor_name",
}


def with_zone(
    trips: DataFrame, zones: DataFrame, id_col: str, /, **labels: str
) -> DataFrame:
    """Append labels for the zone in ``id_col``, e.g. ``pickup_zone="zone"``. Unmatched zones get null."""
    return lookup(trips, zones, id_col, "locationid", labels)


def with_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Append the pickup ``borough``, ``zone`` and ``service_zone``."""
    return with_zone(
        trips, zones, "pulocationid", **{label: label for label in ZONE_LABELS}
    )


def with_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Append the pickup ``borough``."""
    return with_zone(trips, zones, "pulocationid", borough="borough")


def with_code_labels(
    trips: DataFrame, dictionary: DataFrame, *code_cols: str
) -> DataFrame:
    """Append the description of each code column, using 'Unknown' for null or unmatched codes."""
    for code_col in code_cols:
        labels = {LABEL_COLUMNS[code_col]: "description"}
        trips = lookup(
            trips,
            get_code_labels(dictionary, code_col),
            code_col,
            "code",
            labels,
            default=UNKNOWN,
        )
    return trips


def with_silver_labels(
    trips: DataFrame, zones: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Append the Silver layer's label columns: the pickup zone labels, then ``payment_method``."""
    return with_code_labels(with_pickup_zone(trips, zones), dictionary, "payment_type")


def validate_silver_lookups(zones: DataFrame, dictionary: DataFrame) -> None:
    """Raise if either lookup table has duplicate join keys, which would duplicate trips."""
    checks = [
        partial(require_unique, zones, "locationid", "zone ids are"),
        partial(
            require_unique,
            get_code_labels(dictionary, "payment_type"),
            "code",
            "payment codes are",
        ),
    ]
    run_in_parallel(zones.sparkSession, checks)
