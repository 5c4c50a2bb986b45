"""Build the Spark session for the CLI and tests, and derive sessions with config overrides."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
ISOLATION_SETTING = "spark.sql.artifact.isolation.enabled"

SETTINGS = {
    # One zone or vendor may account for a third of all trips, so always split skewed shuffle joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An input file of a few megabytes holds many thousands of trips and is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "1m",
    # Let tasks that write to only a few partition directories skip the sort.
    MAX_WRITERS_SETTING: "16",
    # The default, INT96, stores timezone-aware timestamps without column statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming and iterative jobs repeat their plans. With no per-session class loader and a large
    # enough codegen cache, generated code is compiled once and reused.
    ISOLATION_SETTING: "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs; master and sizing are left to spark-submit.

    The settings affect performance only. Results are the same in any session, in any time zone.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the caller's config overridden by ``settings``, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # SparkContext settings are already shared by both sessions and cannot be set again.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind a batch or streaming DataFrame to a new session via a global temp view, without reading or copying data."""
    spark = df.sparkSession
    view_name = f"meterlake_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan, so add a no-op filter to distinguish it from plans the caller has cached.
    df.filter("true").createGlobalTempView(view_name)
    try:
        return session_with(spark, settings).table(
            f"`{spark.conf.get('spark.sql.globalTempDatabase')}`.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
