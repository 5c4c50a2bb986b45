"""Parse trip history CSV exports: eleven unquoted fields per line, with a header in every file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.parsing import TIME_PATTERN, full_match
from meterlake.sources.schemas import DROPOFF, PICKUP, TRIP_SCHEMA

EXPORT_FIELDS = (
    "vendorid",
    PICKUP,
    DROPOFF,
    "passenger_count",
    "trip_distance",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
)

_INTEGER = "-?[0-9]{1,9}"
_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": rf"{_INTEGER}(?:\.[0-9]++)?",
    "timestamp_ntz": TIME_PATTERN,
}
_TYPES = {name: TRIP_SCHEMA[name].dataType.simpleString() for name in EXPORT_FIELDS}
_LINE_PATTERN = ",".join(
    f"(?:{_PATTERNS[data_type]})?" for data_type in _TYPES.values()
)


def parse_trip_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each well-formed ``line`` into typed columns that replace it. Empty fields become null.

    Only the format is validated here. Plausibility checks belong to the Silver layer.
    """
    fields = (
        F.expr(f"CAST(nullif(_fields[{position}], '') AS {data_type})").alias(name)
        for position, (name, data_type) in enumerate(_TYPES.items())
    )
    valid_df = lines_df.filter(full_match(F.col("line"), _LINE_PATTERN)).withColumn(
        "_fields", F.split("line", ",")
    )
    return valid_df.select(*lines_df.drop("line").columns, *fields)


def find_malformed_trip_lines(lines_df: DataFrame) -> DataFrame:
    """Return malformed lines with a ``problem`` of 'field_count' or 'bad_value', skipping empty lines and headers."""
    line = F.col("line")
    malformed_df = lines_df.filter(
        ~full_match(line, _LINE_PATTERN) & (line != "") & ~line.rlike("(?i)^vendorid,")
    )
    has_expected_field_count = F.size(F.split(line, ",")) == len(EXPORT_FIELDS)
    return malformed_df.withColumn(
        "problem",
        F.when(has_expected_field_count, "bad_value").otherwise("field_count"),
    )
