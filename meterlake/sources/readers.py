"""Readers for raw input. A missing path raises Spark's PATH_NOT_FOUND before any job starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.sources import files
from meterlake.sources.file_months import with_file_month

# RFC 4180: a quote inside a quoted field is doubled.
CSV_DIALECT = {"quote": '"', "escape": '"'}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, inferring the schema from one footer plus any partition columns."""
    return spark.read.parquet(path)


def read_parquet_merged_schema(
    spark: SparkSession, path: str, file_month: str | None = None
) -> DataFrame:
    """Read Parquet with schema merging, preserving columns that appear in only some files.

    If ``file_month`` is given, it is passed to ``with_file_month`` and the files may be in any subdirectory.
    """
    if file_month is None:
        return spark.read.parquet(path, mergeSchema=True)
    is_partitioned = any("=" in name for name in files.children(spark, path))
    return with_file_month(
        spark.read.parquet(
            path, mergeSchema=True, recursiveFileLookup=not is_partitioned
        ),
        file_month,
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the raw table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header. Intended for exploration, as schema inference costs an extra pass."""
    return spark.read.csv(path, header=True, inferSchema=True, **CSV_DIALECT)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``line_id``, ``file_name`` and ``line`` columns.

    Ids are unique and increase monotonically within each file, but are not consecutive. They are valid
    for this DataFrame only: a different set of files produces different ids.
    """
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )
