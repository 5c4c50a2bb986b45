"""Silver trips table that applies the corrections vendors send after a monthly file.

Corrections are spread across all dates, so rewriting the affected files would rewrite nearly the whole table.
Instead, they are appended to a ledger that is merged on read and periodically compacted into the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.errors import IncompleteDatasetError
from meterlake.operators.balancing import rebalance_if_high_fanout
from meterlake.operators.cleaning import filter_clean_trips
from meterlake.operators.duplicates import (
    apply_corrections,
    latest_corrections,
    newer_corrections,
    filter_matching_trips,
)
from meterlake.sources.pickup_log import PickupLog, build_minute_filter
from meterlake.sources.run_record import RunRecord
from meterlake.sources.schemas import PICKUP
from meterlake.sources.versioned import VersionedTable
from meterlake.sources.workspace import materialise


class CorrectionLedger(PickupLog):
    """Append-only log of the corrections that took effect in each batch.

    Deletes are kept as tombstones, so an older, late-arriving correction can neither overwrite a newer one nor
    restore a deleted trip.
    """

    def take_in(self, corrections: DataFrame) -> int:
        """Append each trip's latest correction if it is newer than the ledger's, and return the number appended."""
        latest = materialise(latest_corrections(corrections)).read()
        if self.batches:
            latest = newer_corrections(
                latest,
                filter_matching_trips(
                    self.read(minutes=build_minute_filter(latest)), latest
                ),
            )
        return self.append(latest)

    def applied_to(self, trips: DataFrame, first_batch: int = 0) -> DataFrame:
        """Apply the batches from ``first_batch`` onward to clean trips that already reflect the earlier ones."""
        pending = self.batches[first_batch:]
        return apply_corrections(trips, self.read(pending)) if pending else trips


class CorrectedTrips:
    """Clean trips under ``silver_root``, partitioned by pickup ``grain`` ('month' or 'day'), and their ledger."""

    def __init__(self, spark: SparkSession, silver_root: str, grain: str = "month"):
        self.stored = VersionedTable(
            spark, f"{silver_root}/trips_corrected", PICKUP, grain
        )
        self.ledger = CorrectionLedger(spark, f"{silver_root}/trips_corrected_ledger")
        self._record = RunRecord(spark, silver_root, "corrections")

    def read(self) -> DataFrame:
        """Return the trips with all merged corrections applied. Corrected rows have a ``correction_id``."""
        return self.ledger.applied_to(
            self.stored.read(), self.stored.progress["ledger"]
        )

    def load(self, raw_trips: DataFrame) -> None:
        """Overwrite the table with the clean rows of ``raw_trips``, reapplying previously merged corrections."""
        with self._record.stage("load") as stage:
            trips = self.ledger.applied_to(
                filter_clean_trips(raw_trips).withColumn(
                    "correction_id", F.lit(None).cast("bigint")
                )
            )
            stage.rows = self._store(
                trips, self.stored.periods, len(self.ledger.batches)
            )

    def merge(self, corrections: DataFrame) -> int:
        """Record updates, inserts and deletes, and return their count. No stored trip is read or written.

        The merge is atomic and idempotent: readers see the previous state until it completes, and an
        interrupted merge can safely be retried.
        """
        with self._record.stage("merge") as stage:
            if not self.stored.exists:
                raise IncompleteDatasetError(
                    f"no trips have been loaded at {self.stored.path}"
                )
            stage.rows = self.ledger.take_in(corrections)
        return stage.rows

    def fold(self) -> int:
        """Compact pending corrections into their periods so reads need no join; return the rewritten row count."""
        with self._record.stage("fold") as stage:
            pending, stage.rows = (
                self.ledger.batches[self.stored.progress.get("ledger", 0) :],
                0,
            )
            if pending:
                periods = self.stored.periods_of(self.ledger.read(pending))
                trips = self.ledger.applied_to(self.stored.read(periods), pending.start)
                stage.rows = self._store(trips, periods, pending.stop)
        return stage.rows

    def _store(self, trips: DataFrame, periods: list[str], batches_applied: int) -> int:
        # Incorrect meter clocks can spread even a single monthly file over many periods.
        balanced = rebalance_if_high_fanout(
            trips.withColumn("_period", self.stored.period()), "_period"
        )
        return self.stored.commit(
            balanced.drop("_period"), periods, regroup=False, ledger=batches_applied
        )
