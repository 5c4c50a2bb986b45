"""Deduplicate redelivered records in a stream, with no limit on how late a duplicate can arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.duplicates import aggregate_duplicates, content_hash_bucket
from meterlake.sources.pickup_log import PickupLog, pickup_minute, build_minute_filter
from meterlake.streaming.batches import start_batches

DATASET = "trips_distinct"


def start_dedup(
    arrivals: DataFrame,
    root: str,
    ignore: Sequence[str] = ("file_month",),
    every: str | None = None,
) -> StreamingQuery:
    """Drop the ``ignore`` columns and append each distinct record in the micro-batch where it first appears.

    The output is the stream's only state. Duplicates share a pickup time, so each batch is compared only
    with stored records from the same pickup minutes. The comparison is an aggregation whose task count
    scales with batch size. It treats all NaNs as equal, and 0.0 as equal to -0.0.
    """
    output_log = PickupLog(arrivals.sparkSession, f"{root}/{DATASET}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in output_log.batches:
            return
        minute_counts, bucket_counts = _count_arrivals(batch_df)
        candidates_df = batch_df.withColumn("_is_new", F.lit(True))
        existing_count = 0
        if output_log.batches:
            existing_df = output_log.read(minutes=build_minute_filter(minute_counts))
            existing_count = existing_df.count()
            candidates_df = candidates_df.unionByName(
                existing_df.withColumn("_is_new", F.lit(False))
            )
        is_new = F.bool_and("_is_new").alias("_is_new")
        deduped_df = aggregate_duplicates(
            candidates_df,
            batch_df.columns,
            is_new,
            sizes=bucket_counts,
            distinct_rows=existing_count,
        )
        PickupLog(output_log.spark, output_log.path, expected=minute_counts).append(
            deduped_df.filter("_is_new").drop("_is_new")
        )

    return start_batches(arrivals.drop(*ignore), process_batch, root, DATASET, every)


def read_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Read the deduplicated records written by ``start_dedup`` so far."""
    return PickupLog(spark, f"{root}/{DATASET}").read()


def _count_arrivals(batch_df: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """Count rows per ``pickup_minute`` and per ``content_hash_bucket`` in a single scan.

    The result collected to the driver is bounded by the number of calendar minutes, not by the row count.
    """
    keys_df = batch_df.select(
        pickup_minute().alias("minute"),
        content_hash_bucket(batch_df.columns).alias("bucket"),
    )
    counts = (
        keys_df.groupingSets([["minute"], ["bucket"]], "minute", "bucket")
        .count()
        .toArrow()
    )

    def get_counts_by(key: str) -> dict[int, int]:
        key_counts = counts.select([key, "count"]).drop_null()
        return dict(zip(key_counts[key].to_pylist(), key_counts["count"].to_pylist()))

    return get_counts_by("minute"), get_counts_by("bucket")
