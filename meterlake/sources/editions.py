"""Versioned full snapshots of small tables. All snapshots are retained; readers get the latest committed one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources import files, sinks


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Commit a snapshot with a single rename and read it back. ``df`` may be derived from the previous snapshot."""
    spark = df.sparkSession
    staged = sinks.replace(df.hint("rebalance"), f"{path}/_draft-{uuid.uuid4().hex}")
    snapshot_path = f"{path}/edition={len(files.children(spark, path)):06d}"
    files.move(spark, staged.path, snapshot_path)
    return spark.read.schema(staged.schema).parquet(snapshot_path)


def read_latest_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the latest snapshot, or None if none exists."""
    snapshots = files.children(spark, path)
    return spark.read.parquet(f"{path}/{snapshots[-1]}") if snapshots else None
