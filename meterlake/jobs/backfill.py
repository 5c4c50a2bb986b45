"""Backfill historical trips into Bronze from legacy Parquet schemas and CSV exports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType

from meterlake.operators.balancing import rebalance_if_high_fanout
from meterlake.operators.layouts import union_layouts
from meterlake.parallel import run_in_parallel
from meterlake.sources import files, sinks
from meterlake.sources.readers import read_parquet
from meterlake.sources.run_record import RunRecord
from meterlake.sources.trip_csv import find_malformed_trip_lines, parse_trip_lines

# Widened types for the columns whose type differs between schema versions.
UNIFIED_TYPES = {
    "vendorid": LongType(),
    "passenger_count": DoubleType(),
    "ratecodeid": LongType(),
    "payment_type": LongType(),
}


def ingest_layouts(layouts: Mapping[str, DataFrame], bronze_root: str) -> sinks.Stored:
    """Union trips from named schema versions into one schema and write them partitioned by ``file_month``."""
    trips = union_layouts(layouts, UNIFIED_TYPES)
    with RunRecord(trips.sparkSession, bronze_root, "bronze").stage(
        "trips_unified"
    ) as stage:
        rebalanced = rebalance_if_high_fanout(trips, "file_month")
        output = sinks.replace(
            rebalanced, f"{bronze_root}/trips_unified", ["file_month"]
        )
        stage.rows = output.rows
    return output


def ingest_csv_trips(
    lines: DataFrame, bronze_root: str
) -> tuple[sinks.Stored, sinks.Stored]:
    """Write well-formed CSV lines as typed trips and quarantine malformed lines as raw text.

    ``lines`` must have ``line_id``, ``file_name`` and ``line`` columns. Returns the trips and quarantine
    datasets. Malformed lines never fail the job.
    """
    run_record = RunRecord(lines.sparkSession, bronze_root, "bronze")

    def write_dataset(dataset: str, df: DataFrame) -> sinks.Stored:
        with run_record.stage(dataset) as stage:
            output = sinks.replace(df, f"{bronze_root}/{dataset}")
            stage.rows = output.rows
        return output

    write_trips = partial(write_dataset, "trips_csv", parse_trip_lines(lines))
    write_malformed = partial(
        write_dataset,
        "trips_csv_quarantine",
        find_malformed_trip_lines(lines).hint("rebalance"),
    )
    trips, quarantine = run_in_parallel(
        lines.sparkSession, [write_trips, write_malformed]
    )
    return trips, quarantine


def read_history(spark: SparkSession, bronze_root: str) -> dict[str, DataFrame]:
    """Read backfilled trips keyed by layout ('archive' or 'csv'), skipping datasets that do not exist."""
    history = {}
    for layout, dataset in (("archive", "trips_unified"), ("csv", "trips_csv")):
        if files.exists(spark, path := f"{bronze_root}/{dataset}"):
            files.require_complete(spark, path)
            trips = read_parquet(spark, path)
            history[layout] = (
                trips.filter(trips.layout == layout).drop("layout")
                if "layout" in trips.columns
                else trips
            )
    return history
