"""Shared streaming helpers: the landing directory source, triggers and idempotent micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from meterlake.errors import LakeError
from meterlake.functions.measures import sum_columns
from meterlake.sources import files, sinks
from meterlake.sources.readers import read_parquet
from meterlake.sources.schemas import TRIP_SCHEMA
from meterlake.sources.versioned import VersionedTable

BATCH_COLUMN = "batch"
_OWNER_MARKER = "_stream.json"

# Limits the work lost if a micro-batch fails while processing a backlog.
FILES_PER_BATCH = 10_000


def read_landing(
    spark: SparkSession,
    path: str,
    schema: StructType = TRIP_SCHEMA,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories using an explicit schema.

    Files must appear atomically: write them elsewhere, or under a name starting with ``_``, then rename.
    """
    # By default Spark ignores files over a week older than the newest one, regardless of when they arrive.
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(path, recursiveFileLookup=True)


def start(
    writer: DataStreamWriter, root: str, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, checkpointing under the output root to keep checkpoint and data together."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", _checkpoint_path(root, name))
        .trigger(**trigger)
        .start()
    )


def start_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    root: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch, for the dataset ``name`` under ``root``.

    Writers detect replays by batch ID, which is only meaningful within one checkpoint. The dataset therefore
    records its query ID, and a batch fails before writing if either the checkpoint or the dataset was lost.
    """
    spark = stream_df.sparkSession
    output_path = f"{root}/{name}"

    def write_if_owner(batch_df: DataFrame, batch_id: int) -> None:
        query_id = files.read_json(spark, f"{_checkpoint_path(root, name)}/metadata")[
            "id"
        ]
        owner_id = files.read_json(spark, f"{output_path}/{_OWNER_MARKER}")
        if (
            owner_id is None
            and batch_id == 0
            and not files.children(spark, output_path)
        ):
            files.write_json(spark, f"{output_path}/{_OWNER_MARKER}", query_id)
        elif owner_id != query_id:
            raise LakeError(
                f"{output_path} does not belong to this checkpoint: restore the lost one, or use a new root"
            )
        write_batch(batch_df, batch_id)

    return start(stream_df.writeStream.foreachBatch(write_if_owner), root, name, every)


def append_batch(df: DataFrame, path: str, batch_id: int) -> int:
    """Append a micro-batch as its own partition. Replaying the batch overwrites that partition."""
    rows_written = sinks.replace_partitions(
        df.withColumn(BATCH_COLUMN, F.lit(batch_id)), path, [BATCH_COLUMN]
    ).rows
    if not rows_written and batch_id == 0:
        sinks.replace(df.limit(0), f"{path}/{BATCH_COLUMN}=0")
    return rows_written


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows of a dataset written by ``append_batch``."""
    files.require_complete(spark, path)
    return read_parquet(spark, path).drop(BATCH_COLUMN)


def is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    """Return whether this batch is already committed to the table, in which case its replay must be skipped."""
    last_batch_id = table.progress.get("batch", -1)
    if batch_id < last_batch_id:
        raise LakeError(
            f"{table.path} is at batch {last_batch_id} but was offered batch {batch_id}: the checkpoint was lost"
        )
    return batch_id == last_batch_id


def add_totals(
    mart: VersionedTable, totals: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a micro-batch's totals to the stored totals with the same keys, exactly once."""
    if not is_batch_applied(mart, batch_id):
        sum_exprs = sum_columns(*(name for name in totals.columns if name not in keys))
        mart.merge(totals, lambda df: df.groupBy(*keys).agg(*sum_exprs), batch=batch_id)


def _checkpoint_path(root: str, name: str) -> str:
    return f"{root}/checkpoints/{name}"
