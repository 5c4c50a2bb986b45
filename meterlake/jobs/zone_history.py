"""Zone lookup as a type 2 slowly changing dimension (SCD), so trips get the labels valid on their pickup date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.errors import DuplicateKeyError, IncompleteDatasetError
from meterlake.functions.times import pickup_date
from meterlake.jobs.zones import upsert_zones
from meterlake.operators.cleaning import filter_clean_trips
from meterlake.operators.lookups import broadcast_if_small
from meterlake.sources import sinks
from meterlake.sources.editions import read_latest_snapshot, write_snapshot
from meterlake.sources.schemas import PICKUP, ZONE_LABELS
from meterlake.sources.workspace import materialise


class ZoneHistory:
    """Zone versions under ``silver_root``, each valid over ``[valid_from, valid_to)``; null means unbounded."""

    def __init__(self, spark: SparkSession, silver_root: str):
        self._spark = spark
        self._path = f"{silver_root}/zone_versions"
        self._trips_path = f"{silver_root}/trips_with_zone_history"

    def versions(self) -> DataFrame:
        """Return one row per zone version."""
        snapshot = read_latest_snapshot(self._spark, self._path)
        if snapshot is None:
            raise IncompleteDatasetError(f"no zone history at {self._path}")
        return snapshot

    def begin(self, zones: DataFrame) -> None:
        """Initialize the history with an unbounded version of each zone. Does nothing if it already exists."""
        if read_latest_snapshot(self._spark, self._path) is None:
            self._store(_as_versions(zones, None))

    def add_edition(self, edition: DataFrame, effective_date: date) -> None:
        """Add a version for each zone that is new or relabelled in a parsed edition of the lookup.

        Other zones are unchanged, so the operation is idempotent. An edition that would change a zone
        before the start of its latest version is rejected.
        """
        versions = self.versions()
        day = F.lit(effective_date)
        changes = upsert_zones(versions.filter(_is_valid_on(day)), edition).filter(
            "status IN ('inserted', 'updated')"
        )
        valid_to = F.when(F.isnotnull("status") & _is_valid_on(day), day).otherwise(
            F.col("valid_to")
        )
        existing = versions.join(
            changes.select("locationid", "status"), "locationid", "left"
        )
        self._store(
            existing.withColumn("valid_to", valid_to)
            .drop("status")
            .union(_as_versions(changes, effective_date))
        )

    def write_trips(self, raw_trips: DataFrame) -> DataFrame:
        """Write and return clean trips joined to their pickup zone as of the pickup date, with nulls if unmatched."""
        join_condition = (
            (F.col("pulocationid") == F.col("locationid"))
            & F.isnotnull(PICKUP)
            & _is_valid_on(pickup_date())
        )
        enriched = filter_clean_trips(raw_trips).join(
            broadcast_if_small(self.versions()), join_condition, "left"
        )
        return sinks.replace(enriched.drop("valid_to"), self._trips_path).read()

    def _store(self, versions: DataFrame) -> None:
        versions = materialise(versions).read()
        next_version = F.lead(F.struct("valid_from")).over(
            Window.partitionBy("locationid").orderBy("valid_from")
        )
        is_sequential = (
            F.col("valid_to") <= next_version["valid_from"]
        ) & ~F.equal_null("valid_from", "valid_to")
        flagged = versions.withColumn(
            "overlaps", next_version.isNotNull() & ~is_sequential.eqNullSafe(True)
        )
        if overlap := flagged.filter("`overlaps`").first():
            raise DuplicateKeyError(
                f"versions of zone {overlap.locationid} would overlap"
            )
        write_snapshot(versions, self._path)


def _as_versions(zones: DataFrame, valid_from: date | None) -> DataFrame:
    bounds = F.lit(valid_from).cast("date").alias("valid_from"), F.lit(None).cast(
        "date"
    ).alias("valid_to")
    return zones.select("locationid", *bounds, *ZONE_LABELS)


def _is_valid_on(day: Column) -> Column:
    return (F.isnull("valid_from") | (F.col("valid_from") <= day)) & (
        F.isnull("valid_to") | (day < F.col("valid_to"))
    )
