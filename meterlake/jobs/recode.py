"""Recompress Parquet files for readers that do not support their codec, and validate the output."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterlake.errors import ReconciliationError, SchemaError
from meterlake.operators.layouts import schema_differences
from meterlake.parallel import run_in_parallel
from meterlake.sources import files, sinks
from meterlake.sources.footers import read_column_chunks
from meterlake.sources.readers import read_parquet_merged_schema, read_parquet

CODECS = ("snappy", "zstd", "gzip", "uncompressed")

# Set explicitly so they apply regardless of the cluster's Parquet defaults.
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "true",
    "parquet.column.statistics.enabled": "true",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecodeResult:
    """The validated copy, its row count, and each column's codec as recorded in the Parquet footers."""

    copy: DataFrame
    rows: int
    codecs: dict[str, str]


def recode(
    spark: SparkSession, source: str, target: str, codec: str = "snappy"
) -> RecodeResult:
    """Rewrite ``source`` to ``target`` with the given codec, one input split at a time and without a shuffle.

    Raises if the copy's schema or row count differs from the source, or if any row group uses a different codec.
    Source partition columns become regular columns in the copy.
    """
    if codec not in CODECS:
        raise ValueError(f"codec must be one of {CODECS}, not {codec!r}")
    files.require_disjoint_paths(spark, source, target)
    source_df = read_parquet_merged_schema(spark, source)
    sinks.replace(source_df, target, compression=codec, **_PARQUET_OPTIONS)

    target_df = read_parquet(spark, target)
    if differences := schema_differences(source_df.schema, target_df.schema):
        raise SchemaError(f"recoding changed the schema: {'; '.join(differences)}")
    log.info("Schema unchanged: %s", target_df.schema.simpleString())

    codecs = read_column_chunks(spark, target).select("column_name", "codec").distinct()
    rows_in, rows_out, column_codecs = run_in_parallel(
        spark, [source_df.count, target_df.count, codecs.collect]
    )
    if rows_in != rows_out:
        raise ReconciliationError(f"recoding turned {rows_in} rows into {rows_out}")
    log.info("Rows converted: %d", rows_out)

    if mismatches := [
        tuple(row) for row in column_codecs if row.codec != codec.upper()
    ]:
        raise ReconciliationError(f"columns are not stored as {codec}: {mismatches}")
    log.info("Stored codecs: %s", dict(sorted(column_codecs)))
    return RecodeResult(target_df, rows_out, dict(column_codecs))
