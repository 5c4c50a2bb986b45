"""Append-only trip datasets that use data skipping for selective lookups.

Each batch is a directory of files sorted by pickup minute. The minute is stored as an integer because
Spark can skip row groups and pages using statistics on numeric columns, but not on TIMESTAMP_NTZ columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.errors import IncompleteDatasetError
from meterlake.functions.times import to_epoch_micros
from meterlake.sources import files, sinks
from meterlake.sources.schemas import PICKUP

MINUTE_COLUMN = "pickup_minute"

_NULL_PICKUP_SENTINEL = -(2**62)
_MAX_RANGES = 64
# From one Parquet page up to the number of rows a task can sort in about 80 MB.
_LEAST_ROWS_PER_FILE = 20_000
_MOST_ROWS_PER_FILE = 250_000
# Earlier than any timestamp, but small enough in magnitude for a double to retain fractional precision.
_EARLIEST_MINUTE = -(2**38)


class PickupLog:
    """An append-only log of numbered batches at ``path``. Supports one writer at a time.

    Range partitioning a new batch samples its rows, so Spark computes them twice. To compute them only once,
    pass ``expected``, an upper bound on the row count of each ``pickup_minute``.
    """

    def __init__(
        self, spark: SparkSession, path: str, expected: Mapping[int, int] | None = None
    ):
        self.spark = spark
        self.path = path
        self.expected = expected

    @property
    def batches(self) -> range:
        """The zero-based ids of the committed batches."""
        return range(len(files.children(self.spark, self.path)))

    def append(self, rows: DataFrame) -> int:
        """Atomically append a batch and return its row count."""
        with_minute = rows.withColumn(MINUTE_COLUMN, pickup_minute())
        digest = F.xxhash64(*rows.columns)
        partitioned = (
            _repartition_by_expected_counts(with_minute, digest, self.expected)
            if self.expected
            else with_minute.repartitionByRange(MINUTE_COLUMN, digest)
        )
        staged = sinks.replace(
            partitioned.sortWithinPartitions(MINUTE_COLUMN),
            f"{self.path}/_draft-{uuid.uuid4().hex}",
        )
        files.move(self.spark, staged.path, f"{self.path}/batch={len(self.batches)}")
        return staged.rows

    def read(
        self, batch_ids: Iterable[int] | None = None, minutes: Column | None = None
    ) -> DataFrame:
        """Read the given batches (all by default), with an optional ``minutes`` filter from ``build_minute_filter``."""
        batch_paths = [
            f"{self.path}/batch={batch_id}"
            for batch_id in (self.batches if batch_ids is None else batch_ids)
        ]
        if not batch_paths:
            raise IncompleteDatasetError(f"no finished batch at {self.path}")
        rows = self.spark.read.parquet(*batch_paths)
        return (rows if minutes is None else rows.filter(minutes)).drop(MINUTE_COLUMN)


def build_minute_filter(trips: DataFrame | Mapping[int, int]) -> Column:
    """Build a predicate for ``PickupLog.read`` that matches at least the pickup minutes in ``trips``.

    Only distinct minutes are collected, so the time span bounds driver memory. The closest minutes are merged
    to limit the number of ranges. Pass precomputed counts per ``pickup_minute`` as ``trips`` to avoid a scan.
    """
    if isinstance(trips, DataFrame):
        minutes = np.sort(
            trips.select(pickup_minute()).distinct().toArrow()[0].to_numpy()
        )
    else:
        minutes = np.sort(list(trips))
    widest_gaps = np.sort(np.argsort(-np.diff(minutes))[: _MAX_RANGES - 1])
    minute_groups = np.split(minutes, widest_gaps + 1)
    ranges = [
        f"{MINUTE_COLUMN} >= {group[0]} AND {MINUTE_COLUMN} <= {group[-1]}"
        for group in minute_groups
        if len(group)
    ]
    # Stored minutes are never null, but the check halves the generated code, which is otherwise too long for the JVM to compile.
    return F.isnotnull(MINUTE_COLUMN) & F.expr(" OR ".join(ranges) or "false")


def pickup_minute() -> Column:
    """Return the pickup time in minutes since the Unix epoch. Nulls map to a sentinel that sorts first."""
    return F.coalesce(
        F.call_function("div", to_epoch_micros(PICKUP), F.lit(60_000_000)),
        F.lit(_NULL_PICKUP_SENTINEL),
    )


def _repartition_by_expected_counts(
    rows: DataFrame, digest: Column, expected: Mapping[int, int]
) -> DataFrame:
    """Range partition by minute and ``digest``, deriving bounds from ``expected`` row counts instead of sampling.

    The digest gives each row a fractional offset within its minute, so a skewed minute can span partitions.
    """
    minutes, counts = np.array(sorted(expected.items())).T
    cumulative_counts = np.cumsum(counts)
    rows_per_core = (
        cumulative_counts[-1] // rows.sparkSession.sparkContext.defaultParallelism + 1
    )
    rows_per_file = np.clip(rows_per_core, _LEAST_ROWS_PER_FILE, _MOST_ROWS_PER_FILE)
    split_offsets = np.arange(rows_per_file, cumulative_counts[-1], rows_per_file)
    if not len(split_offsets):
        return rows.repartition(1)
    indices = np.searchsorted(cumulative_counts, split_offsets)
    bounds = np.unique(
        minutes[indices].clip(_EARLIEST_MINUTE)
        + 1
        - (cumulative_counts[indices] - split_offsets) / counts[indices]
    )

    range_key = F.greatest(MINUTE_COLUMN, F.lit(_EARLIEST_MINUTE)) + (
        digest / 2.0**64 + 0.5
    )
    bucketizer = Bucketizer(
        splits=[-np.inf, *bounds, np.inf], inputCol="_place", outputCol="_file"
    )
    bucketed = bucketizer.transform(rows.withColumn("_place", range_key)).drop("_place")
    return bucketed.repartitionById(len(bounds) + 1, F.col("_file").cast("int")).drop(
        "_file"
    )
