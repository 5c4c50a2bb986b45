"""Parquet writers that count rows while writing, so nothing is cached or scanned twice."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.session import (
    ISOLATION_SETTING,
    MAX_WRITERS_SETTING,
    SETTINGS,
    with_settings,
)
from meterlake.sources import files


@dataclass(frozen=True)
class Stored:
    """The result of a write: output path, schema, row count and any other observed metrics."""

    spark: SparkSession
    path: str
    schema: StructType
    rows: int
    metrics: dict[str, Any]

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        """Read the dataset back from storage, with its columns in the order they were written."""
        return (
            (spark or self.spark)
            .read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )


def replace(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    metrics: Sequence[Column] = (),
    **options: str,
) -> Stored:
    """Overwrite the entire dataset, including partitions not present in ``rows``."""
    return _write(
        rows,
        path,
        "overwrite",
        partition_by,
        metrics,
        partitionOverwriteMode="static",
        **options,
    )


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> Stored:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Spark stages the new files and swaps directories on commit, so a write interrupted before then
    exposes no partial output, and retries are idempotent.
    """
    write_result = _write(
        rows, path, "overwrite", partition_by, partitionOverwriteMode="dynamic"
    )
    files.mark_complete(rows.sparkSession, path)
    return write_result


def append(rows: DataFrame, path: str) -> Stored:
    """Append rows to a dataset, creating it if it does not exist."""
    return _write(rows, path, "append")


def with_concurrent_writers(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with concurrent writers enabled, so writes keep one file open per output partition.

    By default each task buffers and sorts all of its rows, even if they share one partition. With concurrent
    writers it sorts only the rows remaining once it reaches the open file limit. An existing limit is preserved.
    """
    if int(rows.sparkSession.conf.get(MAX_WRITERS_SETTING)) > 0:
        return rows
    return with_settings(
        rows, {key: SETTINGS[key] for key in (MAX_WRITERS_SETTING, ISOLATION_SETTING)}
    )


def reaches_writer_limit(rows: DataFrame, key: str) -> bool:
    """Return whether any task would fall back to sorting in a write partitioned by ``key``. Costs one narrow scan."""
    max_writers = int(rows.sparkSession.conf.get(MAX_WRITERS_SETTING)) or int(
        SETTINGS[MAX_WRITERS_SETTING]
    )
    task_partitions = rows.select(
        F.spark_partition_id().alias("task"), F.col(key).alias("folder")
    ).distinct()
    return (
        not task_partitions.groupBy("task")
        .count()
        .filter(F.col("count") >= max_writers)
        .isEmpty()
    )


def _write(
    rows: DataFrame,
    path: str,
    mode: str,
    partition_by: Sequence[str] = (),
    metrics: Sequence[Column] = (),
    **options: str,
) -> Stored:
    source = with_concurrent_writers(rows) if partition_by else rows
    # Observe last to preserve predicate pushdown and count retried tasks only once.
    observation = Observation()
    observed = source.observe(observation, F.count("*").alias("rows"), *metrics)
    writer = observed.write.mode(mode).options(**{"compression": "snappy", **options})
    writer.partitionBy(*partition_by).parquet(path)
    metric_values = observation.get
    return Stored(
        rows.sparkSession, path, rows.schema, metric_values.pop("rows"), metric_values
    )
