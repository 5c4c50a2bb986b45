"""Report the shapes and schemas of the raw tables as stored in the source files."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.layouts import compare_layouts
from meterlake.operators.profiling import list_columns, shape
from meterlake.plans.inputs import read_raw_trips
from meterlake.sources.readers import read_table

DATASETS = ("trips", "trips_archive", "zones", "data_dictionary")


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each input dataset."""
    return _for_each_dataset(spark, data_dir, shape)


def schema_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of each input dataset with their positions and data types."""
    return _for_each_dataset(spark, data_dir, list_columns)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between current and archived trips, with the number of affected values."""
    return compare_layouts(
        read_raw_trips(spark, data_dir), read_table(spark, data_dir, "trips_archive")
    )


def _for_each_dataset(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    profiles = (
        profile_fn(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name in DATASETS
    )
    return reduce(DataFrame.unionByName, profiles)
