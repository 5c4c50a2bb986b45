"""Read a dataset's storage metadata from Parquet footers rather than inferring it from file names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.measures import sum_columns
from meterlake.sources.listing import list_data_files

_CHUNK_SCHEMA = "path string, column_name string, codec string, n_values bigint, compressed_bytes bigint"


def read_column_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file, row group and column. Executors read only the footers."""

    # Nested and self-contained, so that executors need pyarrow but not this package.
    def read_footers(batches):
        from urllib.parse import quote

        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow.fs import FileSystem

        for batch in batches:
            for file_path in batch.column("path").to_pylist():
                scheme, _, location = file_path.partition(":")
                uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
                file_system, fs_path = FileSystem.from_uri(uri)
                footer = pq.read_metadata(fs_path, filesystem=file_system)
                row_groups = map(footer.row_group, range(footer.num_row_groups))
                chunks = [
                    {
                        "path": file_path,
                        "column_name": chunk.path_in_schema,
                        "codec": chunk.compression,
                        "n_values": chunk.num_values,
                        "compressed_bytes": chunk.total_compressed_size,
                    }
                    for row_group in row_groups
                    if row_group.num_rows
                    for chunk in map(row_group.column, range(row_group.num_columns))
                ]
                if chunks:
                    yield pa.RecordBatch.from_pylist(chunks)

    return (
        list_data_files(spark, path)
        .select("path")
        .mapInArrow(read_footers, _CHUNK_SCHEMA)
    )


def summarise_codec_usage(spark: SparkSession, path: str) -> DataFrame:
    """Count values, files, chunks and compressed bytes per column and codec."""
    file_stats = (
        read_column_chunks(spark, path)
        .groupBy("column_name", "codec", "path")
        .agg(
            F.count("*").alias("n_chunks"), *sum_columns("n_values", "compressed_bytes")
        )
    )
    return file_stats.groupBy("column_name", "codec").agg(
        *sum_columns("n_values"),
        F.count("*").alias("n_files"),
        *sum_columns("n_chunks", "compressed_bytes"),
    )
