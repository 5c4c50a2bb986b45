"""Helpers to generate unsorted multi-year trip data and count the partitions each task writes to."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.session import MAX_WRITERS_SETTING, SETTINGS, session_with
from meterlake.sources.schemas import DROPOFF, PICKUP, TRIP_SCHEMA

MAX_WRITERS = int(SETTINGS[MAX_WRITERS_SETTING])
NUM_MONTHS = 36
NUM_ROWS = 10 * NUM_MONTHS


def make_interleaved_trips_df(spark: SparkSession) -> DataFrame:
    """Return valid synthetic trips, interleaved so that each task reads rows from every month."""
    # Disable AQE partition coalescing, which would merge this small dataset into one task after any shuffle.
    session = session_with(
        spark,
        {
            MAX_WRITERS_SETTING: "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    month = F.add_months(
        F.lit(date(2020, 1, 1)), (F.col("id") % NUM_MONTHS).cast("int")
    )
    overrides = {
        "file_month": month,
        PICKUP: month,
        DROPOFF: month,
        "total_amount": F.col("id") + 1,
    }
    columns = (
        overrides.get(field.name, F.lit(1)).cast(field.dataType).alias(field.name)
        for field in TRIP_SCHEMA
    )
    return session.range(NUM_ROWS, numPartitions=2).select(*columns)


def make_single_zone_df(spark: SparkSession) -> DataFrame:
    """Return a lookup table with the single zone used by the interleaved trips."""
    return spark.sql(
        "SELECT 1L AS locationid, 'North' AS borough, 'Harbour' AS zone, 'Boro Zone' AS service_zone"
    )


def max_partitions_per_task(dataset_path: Path | str) -> int:
    """Return the maximum number of partitions written by any one task.

    Counts part files by the task number in their names, so the dataset must come from a single write.
    """
    return max(
        Counter(
            file.name.split("-")[1]
            for file in Path(dataset_path).rglob("part-*.parquet")
        ).values()
    )
