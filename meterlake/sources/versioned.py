"""Versioned Parquet tables with atomic updates.

Plain Parquet cannot merge into a directory it is reading. Instead, an update writes new files for the
affected period partitions, then publishes a small manifest that maps each period to its directory. The
manifest also stores the job's progress metadata, so data and progress are always consistent.
A table supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.errors import IncompleteDatasetError
from meterlake.sources import files, sinks
from meterlake.sources.workspace import materialise

UNDATED = "undated"
GRAINS = ("day", "month")


class VersionedTable:
    """A table at ``path``, partitioned into periods by the day or month of the ``dated_by`` column."""

    def __init__(
        self, spark: SparkSession, path: str, dated_by: str, grain: str = "month"
    ):
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
        self.path = path
        self._spark = spark
        self._layout = [dated_by, grain]
        self._version = _read_latest_manifest(spark, path) or {
            "number": 0,
            "folders": {},
            "progress": {},
        }
        if self._version.get("layout", self._layout) != self._layout:
            raise ValueError(
                f"{path} is laid out by {self._version['layout']}, not {self._layout}"
            )

    @property
    def commits(self) -> int:
        """The number of commits so far."""
        return self._version["number"]

    @property
    def exists(self) -> bool:
        """Whether anything has been committed."""
        return self.commits > 0

    @property
    def periods(self) -> list[str]:
        """The non-empty periods, each identified by its ISO start date or 'undated'."""
        return sorted(self._version["folders"])

    @property
    def progress(self) -> dict[str, Any]:
        """Progress metadata recorded by commits, such as the inputs applied so far."""
        return self._version["progress"]

    def written_after(self, commit_number: int) -> list[str]:
        """Return the periods last written after the given commit."""
        return [
            period
            for period in self.periods
            if _parse_commit_number(self._version["folders"][period]) > commit_number
        ]

    def periods_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct periods that ``rows`` belong to."""
        return sorted(rows.agg(F.collect_set(self.period())).first()[0])

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the given periods, or all periods by default. Files in other partitions are not opened."""
        return _read_version(
            self._spark, self.path, self._version if self.exists else None, periods
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **progress: Any,
    ) -> list[str]:
        """Rewrite each period in ``changes_df`` by applying ``merge_fn`` to the union of existing and new rows.

        Returns the affected periods.
        """
        staged = materialise(changes_df, F.collect_set(self.period()).alias("periods"))
        periods = sorted(staged.metrics["periods"])
        combined_df = (
            self.read(periods).unionByName(staged.read())
            if self.exists
            else staged.read()
        )
        self.commit(merge_fn(combined_df), periods, **progress)
        return periods

    def commit(
        self,
        rows: DataFrame,
        periods: Collection[str],
        regroup: bool = True,
        **progress: Any,
    ) -> int:
        """Atomically overwrite ``periods`` with ``rows`` and record ``progress``.

        Rows are rebalanced to produce well-sized files. Disable ``regroup`` to skip the shuffle when each
        input file already holds roughly one period. Returns the number of rows written.
        """
        commit_number = self.commits + 1
        commit_dir = f"data/{commit_number}-{uuid.uuid4().hex[:12]}"
        output_df = rows.withColumn("period", self.period())
        if regroup:
            output_df = output_df.hint("rebalance", "period")
        write_result = sinks.replace(
            output_df, f"{self.path}/{commit_dir}", partition_by=["period"]
        )

        partition_names = files.children(self._spark, write_result.path)
        new_partitions = {
            name.removeprefix("period="): f"{commit_dir}/{name}"
            for name in partition_names
        }
        retained_partitions = {
            period: folder
            for period, folder in self._version["folders"].items()
            if period not in periods
        }
        if conflicting_periods := new_partitions.keys() & retained_partitions.keys():
            raise ValueError(
                f"rows fall into stored periods that are not being replaced: {sorted(conflicting_periods)}"
            )
        manifest = {
            "number": commit_number,
            "layout": self._layout,
            "schema": rows.schema.jsonValue(),
            "folders": retained_partitions | new_partitions,
            "progress": self.progress | progress,
        }
        files.write_json(
            self._spark, f"{self.path}/versions/{commit_number:012d}.json", manifest
        )
        self._version = manifest
        return write_result.rows

    def period(self) -> Column:
        """Return the expression that computes a row's period partition value."""
        dated_by, grain = self._layout
        period_start = (
            F.to_date(dated_by) if grain == "day" else F.trunc(dated_by, grain)
        )
        return F.coalesce(period_start.cast("string"), F.lit(UNDATED))


def read_versioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a versioned table. Later commits do not affect the returned DataFrame."""
    return _read_version(spark, path, _read_latest_manifest(spark, path), None)


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List partition directories used only by earlier versions, so a retention policy can expire them."""
    manifest = _read_latest_manifest(spark, path)
    if manifest is None:
        return []
    latest_commit = manifest["number"]
    folders = {
        folder
        for folder in files.list_matching(spark, path, "data/*/period=*")
        if _parse_commit_number(folder) <= latest_commit
    }
    return sorted(
        f"{path}/{folder}" for folder in folders - set(manifest["folders"].values())
    )


def _parse_commit_number(folder: str) -> int:
    return int(folder.removeprefix("data/").partition("-")[0])


def _read_latest_manifest(spark: SparkSession, path: str) -> dict[str, Any] | None:
    manifest_names = files.children(spark, f"{path}/versions")
    return (
        files.read_json(spark, f"{path}/versions/{manifest_names[-1]}")
        if manifest_names
        else None
    )


def _read_version(
    spark: SparkSession,
    path: str,
    manifest: dict[str, Any] | None,
    periods: Collection[str] | None,
) -> DataFrame:
    if manifest is None:
        raise IncompleteDatasetError(f"no finished version of the table at {path}")
    folders = [
        folder
        for period, folder in manifest["folders"].items()
        if periods is None or period in periods
    ]
    reader = spark.read.schema(StructType.fromJson(manifest["schema"]))
    return reader.parquet(
        *(f"{path}/{folder}" for folder in folders), recursiveFileLookup=True
    )
