"""Builders for small test inputs. All trips, zones and log lines built with them are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.sources.schemas import CORRECTION_SCHEMA, DROPOFF, PICKUP, TRIP_SCHEMA

NAN, INF = float("nan"), float("inf")
JAN, FEB, MAR, APR = (date(2025, month, 1) for month in (1, 2, 3, 4))
DAY = date(2026, 5, 10)
NEXT_DAY = date(2026, 5, 11)

ZONE_SCHEMA = "locationid bigint, borough string, zone string, service_zone string"
ZONES = [
    (1, "Harbour", "Old Docks", "Core Zone"),
    (2, "Harbour", "Fish Market", "Core Zone"),
    (3, "Uplands", "Airfield", "Airport Zone"),
    (4, "Unknown", "N/A", "N/A"),
]


class Stop(Exception):
    """Raised by a test to interrupt a job at a chosen point."""


def stop(*_arguments: object, **_options: object) -> None:
    """Raise ``Stop``. Patch this over a function to inject a failure at that point in a job."""
    raise Stop


def make_trip(
    pickup: str | datetime | None = "2025-01-15 08:00",
    minutes: float | None = 10,
    **columns: object,
) -> dict:
    """Build a trip record with valid defaults, overridden by ``columns``."""
    pickup_time = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    defaults = {
        "vendorid": 1,
        PICKUP: pickup_time,
        DROPOFF: (
            None
            if pickup_time is None or minutes is None
            else pickup_time + timedelta(minutes=minutes)
        ),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 0.0,
        "tolls_amount": 0.0,
        "total_amount": 10.0,
        "file_month": JAN,
    }
    return dict.fromkeys(TRIP_SCHEMA.names) | defaults | columns


def make_correction(
    correction_id: int, issued_at: str, trip: dict, withdrawn: bool = False
) -> dict:
    """Build a vendor correction record from the corrected ``trip``."""
    return {
        "correction_id": correction_id,
        "issued_at": datetime.fromisoformat(issued_at),
        "withdrawn": withdrawn,
    } | trip


def make_arrow_table(
    rows: Iterable[dict], schema: StructType = TRIP_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_trips_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_corrections_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_trips_df(spark, rows, CORRECTION_SCHEMA)


def make_df(spark: SparkSession, columns: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(columns)
    return make_trips_df(spark, (dict(zip(schema.names, row)) for row in rows), schema)


def make_zones_df(spark: SparkSession, rows: Iterable[Sequence] = ZONES) -> DataFrame:
    return make_df(spark, ZONE_SCHEMA, rows)


def write_trips(
    path: Path,
    rows: Iterable[dict],
    schema: StructType = TRIP_SCHEMA,
    **options: object,
) -> str:
    """Write trips in the vendor delivery format: a single ZSTD Parquet file not written by Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema), path, **{"compression": "zstd", **options}
    )
    return str(path)


def write_zone_csv(path: Path, rows: Iterable[Sequence] = ZONES) -> str:
    """Write the zone lookup in its source format: quoted CSV with a header and CRLF line endings."""
    lines = [
        '"LocationID","Borough","Zone","service_zone"',
        *('{},"{}","{}","{}"'.format(*row) for row in rows),
    ]
    path.write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    return str(path)


def get_data_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map each Parquet file visible to readers under ``folder`` to its modification time."""
    paths = Path(folder).rglob("*.parquet")
    return {
        path: path.stat().st_mtime_ns
        for path in paths
        if not str(path.relative_to(folder)).startswith("_")
    }


def read_clean_rows(data_dir: str) -> list[dict]:
    """Read the clean trips from a raw data directory, for computing expected results in plain Python."""
    rows = pq.read_table(f"{data_dir}/trips.parquet").to_pylist()
    measures = ("trip_distance", "total_amount")
    return [
        row
        for row in rows
        if not any(row[name] is None or row[name] <= 0 for name in measures)
    ]
