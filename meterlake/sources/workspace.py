"""Intermediate tables, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from meterlake.errors import LakeError
from meterlake.session import session_with
from meterlake.sources import sinks

__all__ = [
    "SHARED_FOLDER_SETTING",
    "materialise",
    "session_with",
    "shared_folder",
    "work_folder",
]

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise LakeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterlake-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique staging path for this application under the shared checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/meterlake/{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, *metrics: Column) -> sinks.Stored:
    """Compute ``df`` once and write it to the shared checkpoint directory.

    This truncates the lineage, avoids a second scan when the result is reused, and provides an
    actual size rather than an estimate for broadcast decisions.
    """
    return sinks.replace(df, work_folder(df.sparkSession, "step"), metrics=metrics)
