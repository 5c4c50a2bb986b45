"""Streaming ingestion into the Bronze and Silver layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from meterlake.jobs import silver
from meterlake.jobs.bronze import DATE_PARTS, Bronze, with_ingest_date
from meterlake.operators.cleaning import filter_clean_trips
from meterlake.operators.labels import validate_silver_lookups, with_silver_labels
from meterlake.sources import sinks
from meterlake.sources.run_record import RunRecord
from meterlake.sources.schemas import TRIP_SCHEMA
from meterlake.streaming.batches import append_batch, read_batches, start, start_batches


def start_bronze(
    arrivals: DataFrame,
    bronze_root: str,
    ingest_date: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming trips to Bronze unchanged, partitioned by ``ingest_date`` (default: the batch's date).

    Spark's file sink logs the files of each committed batch, and readers see only those, so every
    file is loaded exactly once. For the same reason, batch loads need a separate Bronze root.

    Unless the session limits concurrent file writers, as ``build_session`` does, the stream runs in a separate
    session. Monitor and stop it through the returned query rather than ``spark.streams``.
    """
    bronze_df = with_ingest_date(arrivals, ingest_date or F.current_date())
    writer = (
        sinks.with_concurrent_writers(bronze_df)
        .writeStream.format("parquet")
        .partitionBy(*DATE_PARTS)
    )
    path = Bronze(arrivals.sparkSession, bronze_root).trips_path
    return start(
        writer.options(path=path, compression="snappy"), bronze_root, "trips", every
    )


def read_bronze(
    spark: SparkSession, bronze_root: str, schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Read the trips written by ``start_bronze`` so far, using the declared schema even if there are none."""
    bronze_schema = StructType(
        [*schema, *(StructField(part, IntegerType()) for part in DATE_PARTS)]
    )
    return spark.read.schema(bronze_schema).parquet(
        Bronze(spark, bronze_root).trips_path
    )


def start_silver(
    arrivals: DataFrame,
    zones: DataFrame,
    data_dictionary: DataFrame,
    silver_root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Clean and label incoming trips, append them to Silver, and record each micro-batch's row count."""
    validate_silver_lookups(zones, data_dictionary)
    run_record = RunRecord(arrivals.sparkSession, silver_root, "silver_stream")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with run_record.stage(f"batch {batch_id}") as stage:
            stage.rows = append_batch(
                batch_df, f"{silver_root}/{silver.TRIPS}", batch_id
            )

    labelled_df = with_silver_labels(
        filter_clean_trips(arrivals), zones, data_dictionary
    )
    return start_batches(labelled_df, process_batch, silver_root, silver.TRIPS, every)


def read_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """Read the trips written by ``start_silver`` so far."""
    return read_batches(spark, f"{silver_root}/{silver.TRIPS}")
