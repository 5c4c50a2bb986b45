"""Silver layer: valid trips enriched with pickup zone and payment method labels."""

from __future__ import annotations

from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.errors import LakeError, ReconciliationError
from meterlake.functions.times import pickup_date
from meterlake.jobs.bronze import (
    DATE_PARTS,
    Bronze,
    date_folders,
    folder_date,
    read_partitioned,
    snapshot_id,
    write_dated,
)
from meterlake.jobs.corrections import CorrectionLedger
from meterlake.operators.balancing import rebalance_by_key
from meterlake.operators.cleaning import filter_clean_trips, rejected
from meterlake.operators.labels import validate_silver_lookups, with_silver_labels
from meterlake.parallel import run_in_parallel
from meterlake.sources import files, sinks
from meterlake.sources.listing import list_folders
from meterlake.sources.run_record import RunRecord

TRIPS = "trips_cleaned"
CORRECTIONS = "trips_cleaned_ledger"
VALID_TRIPS = "trips_kept"
QUARANTINE = "trips_quarantine"
BY_PICKUP_DATE = "trips_by_pickup_date"

PREVIEW_COLUMNS = ("borough", "zone", "payment_method", "trip_distance", "total_amount")

_PROCESSED_MARKER = "_processed.json"


def silver_rows(bronze: Bronze) -> DataFrame:
    """Compute the Silver rows from Bronze with one scan, two lookup joins and no shuffle."""
    trips, lookups = run_in_parallel(
        bronze.spark, [bronze.trips, partial(_load_validated_lookups, bronze)]
    )
    return _clean_and_enrich(trips, *lookups)


def build(spark: SparkSession, bronze_root: str, silver_root: str) -> sinks.Stored:
    """Rebuild Silver from all of Bronze as a single unpartitioned dataset."""
    with RunRecord(spark, silver_root, "silver").stage(TRIPS) as stage:
        stored = sinks.replace(
            silver_rows(Bronze(spark, bronze_root)), f"{silver_root}/{TRIPS}"
        )
        stage.rows = stored.rows
    return stored


def update(spark: SparkSession, bronze_root: str, silver_root: str) -> dict[date, int]:
    """Incrementally load missing ingestion dates into Silver, and return the row count written for each.

    Silver mirrors Bronze's date partitions. Each completed partition gets a marker identifying its
    Bronze source files, so partially written or re-ingested dates are reprocessed without reading
    or writing any other date's rows. Completed dates keep their existing labels.

    Dates that have only expired from Bronze are retained. If a snapshot load has replaced them, the
    update fails to avoid double counting.
    """
    bronze = Bronze(spark, bronze_root)
    path = f"{silver_root}/{TRIPS}"
    get_lookups = cache(partial(_load_validated_lookups, bronze))
    row_counts = {}
    with RunRecord(spark, silver_root, "silver_update").stage(TRIPS) as stage:
        if not all(name.startswith("year=") for name in files.children(spark, path)):
            raise LakeError(
                f"{path} was made by a full rebuild or a stream, and has no date folders to extend"
            )
        files.require_complete(spark, bronze.trips_path)
        partitions = sorted(list_folders(spark, bronze.trips_path).collect())
        snapshot = snapshot_id(spark, bronze.trips_path)
        for folder in set(date_folders(spark, path)) - {
            partition.folder for partition in partitions
        }:
            lineage = files.read_json(spark, f"{path}/{folder}/{_PROCESSED_MARKER}")
            if snapshot and snapshot not in (lineage or []):
                raise LakeError(
                    f"a snapshot has replaced {folder} in Bronze; rebuild Silver instead of extending it"
                )
        for partition in partitions:
            marker_path, lineage = f"{path}/{partition.folder}/{_PROCESSED_MARKER}", [
                partition.fingerprint,
                snapshot,
            ]
            if files.read_json(spark, marker_path) != lineage:
                day = folder_date(partition.folder)
                row_counts[day] = write_dated(
                    _clean_and_enrich(bronze.trips(day), *get_lookups()),
                    path,
                    day,
                    keep_history=True,
                )
                files.write_json(spark, marker_path, lineage)
        stage.rows = sum(row_counts.values())
    return row_counts


def read_trips(spark: SparkSession, silver_root: str) -> DataFrame:
    """Read the Silver trips with any corrections applied. Raises if the dataset was only partially written."""
    return ledger(spark, silver_root).applied_to(
        read_partitioned(spark, f"{silver_root}/{TRIPS}")
    )


def ledger(spark: SparkSession, silver_root: str) -> CorrectionLedger:
    """Return the ledger of enriched corrections to Silver trips, which persists across rebuilds."""
    return CorrectionLedger(spark, f"{silver_root}/{CORRECTIONS}")


def correct(
    bronze: Bronze, silver_root: str, corrections: DataFrame, ingest_date: date
) -> int:
    """Add Silver labels to vendor corrections, merge them into the ledger, and return how many took effect."""
    dated = corrections.withColumns(
        {part: F.lit(getattr(ingest_date, part)) for part in DATE_PARTS}
    )
    return ledger(bronze.spark, silver_root).take_in(
        with_silver_labels(dated, *_load_validated_lookups(bronze))
    )


def preview(spark: SparkSession, silver_root: str, rows: int = 10) -> DataFrame:
    """Return the business columns of a few Silver rows to spot-check the enrichment."""
    return read_trips(spark, silver_root).select(*PREVIEW_COLUMNS).limit(rows)


def quarantine(trips: DataFrame, silver_root: str) -> tuple[sinks.Stored, sinks.Stored]:
    """Write valid trips and rejected trips (with rejection reasons) to separate datasets, and return both."""
    spark = trips.sparkSession
    with RunRecord(spark, silver_root, "silver").stage(QUARANTINE) as stage:
        write_valid = partial(
            sinks.replace, filter_clean_trips(trips), f"{silver_root}/{VALID_TRIPS}"
        )
        write_rejected = partial(
            sinks.replace,
            rejected(trips).hint("rebalance"),
            f"{silver_root}/{QUARANTINE}",
        )
        valid, quarantined, stage.rows = run_in_parallel(
            spark, [write_valid, write_rejected, trips.count]
        )
        if valid.rows + quarantined.rows != stage.rows:
            raise ReconciliationError(
                f"{valid.rows} kept and {quarantined.rows} rejected of {stage.rows} trips"
            )
    return valid, quarantined


def write_by_pickup_date(trips: DataFrame, silver_root: str) -> sinks.Stored:
    """Write trips partitioned by pickup date to enable partition pruning on date ranges."""
    balanced = rebalance_by_key(trips.select("*", pickup_date()), "pickup_date")
    return sinks.replace(balanced, f"{silver_root}/{BY_PICKUP_DATE}", ["pickup_date"])


def _load_validated_lookups(bronze: Bronze) -> tuple[DataFrame, DataFrame]:
    zones, dictionary = run_in_parallel(bronze.spark, [bronze.zones, bronze.dictionary])
    validate_silver_lookups(zones, dictionary)
    return zones, dictionary


def _clean_and_enrich(
    bronze_trips: DataFrame, zones: DataFrame, dictionary: DataFrame
) -> DataFrame:
    return with_silver_labels(
        filter_clean_trips(bronze_trips, written_by_spark=True), zones, dictionary
    )
