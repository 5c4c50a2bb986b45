"""Compact the small files in a partitioned dataset without changing its data."""

from __future__ import annotations

import uuid
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from meterlake.errors import LakeError, ReconciliationError
from meterlake.parallel import run_in_parallel
from meterlake.sources import files, sinks
from meterlake.sources.listing import list_folders
from meterlake.sources.readers import read_parquet_merged_schema

TARGET_FILE_BYTES = 256 * 1024 * 1024


class CompactionResult(NamedTuple):
    """Row and file counts for a compacted partition. ``folder`` is relative to the dataset root."""

    folder: str
    n_rows: int
    files_before: int
    files_after: int


def compact(
    spark: SparkSession,
    path: str,
    max_files: int | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[CompactionResult]:
    """Compact partitions with more than ``max_files`` files (default: size / ``target_bytes``, rounded up).

    Files are coalesced without a shuffle, and partitions within the limit are not read. Compacted
    partitions are written to a staging directory and swapped in by rename only after all row counts
    match. Nothing is deleted: the original partitions are kept under ``_compaction`` for rollback.
    No other job may write to the dataset during compaction.

    The dataset's success marker is moved to the staging directory during the swap. If the job fails at
    that point, readers reject the dataset until the next compaction recovers it.
    """
    if files.exists(spark, f"{path}/{files.STREAM_LOG}"):
        raise LakeError(
            f"{path} belongs to a stream, whose log would still name the old files"
        )
    _recover_interrupted_swaps(spark, path)
    file_limit = (
        F.lit(max_files) if max_files else F.ceil(F.col("n_bytes") / target_bytes)
    )
    candidates = (
        list_folders(spark, path)
        .withColumn("quota", file_limit)
        .filter("n_files > quota")
        .collect()
    )
    if any(not partition.folder for partition in candidates):
        raise LakeError(
            f"{path} has no partition folders to swap; recode it to a new place instead"
        )

    staging_dir = f"{path}/{files.COMPACTION_FOLDER}/{uuid.uuid4().hex}"
    results = sorted(
        run_in_parallel(
            spark,
            (
                partial(_compact_partition, spark, path, staging_dir, partition)
                for partition in candidates
            ),
        )
    )
    if results and files.exists(spark, f"{path}/{files.SUCCESS_MARKER}"):
        files.move(
            spark,
            f"{path}/{files.SUCCESS_MARKER}",
            f"{staging_dir}/{files.SUCCESS_MARKER}",
        )
    for folder, *_ in results:
        files.move(
            spark,
            f"{path}/{folder}",
            f"{staging_dir}/old/{_encode_folder_name(folder)}",
        )
        files.move(
            spark,
            f"{staging_dir}/new/{_encode_folder_name(folder)}",
            f"{path}/{folder}",
        )
    _recover_interrupted_swaps(spark, path)
    return results


def _compact_partition(
    spark: SparkSession, path: str, work: str, listed: Row
) -> CompactionResult:
    df = read_parquet_merged_schema(spark, f"{path}/{listed.folder}")
    compacted = sinks.replace(
        df.coalesce(listed.quota),
        f"{work}/new/{_encode_folder_name(listed.folder)}",
        maxRecordsPerFile="0",
    )
    rows_before = df.count()
    rows_after = compacted.read().count()
    if rows_before != rows_after:
        raise ReconciliationError(
            f"compaction turned the {rows_before} rows of {path}/{listed.folder} into {rows_after}"
        )
    return CompactionResult(
        listed.folder,
        rows_after,
        listed.n_files,
        len(files.children(spark, compacted.path)),
    )


def _recover_interrupted_swaps(spark: SparkSession, path: str) -> None:
    """Finish swaps of validated partitions interrupted between their two renames, then restore the success marker."""
    for run_id in files.children(spark, f"{path}/{files.COMPACTION_FOLDER}"):
        staging_dir = f"{path}/{files.COMPACTION_FOLDER}/{run_id}"
        for name in set(files.children(spark, f"{staging_dir}/old")) & set(
            files.children(spark, f"{staging_dir}/new")
        ):
            if not files.exists(spark, f"{path}/{unquote(name)}"):
                files.move(
                    spark, f"{staging_dir}/new/{name}", f"{path}/{unquote(name)}"
                )
        if files.exists(spark, f"{staging_dir}/{files.SUCCESS_MARKER}"):
            files.move(
                spark,
                f"{staging_dir}/{files.SUCCESS_MARKER}",
                f"{staging_dir}/finished",
            )
            files.mark_complete(spark, path)


def _encode_folder_name(folder: str) -> str:
    return quote(folder, safe="")
