"""Running numpy code inside Spark tasks, on Arrow batches of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Collection
from functools import wraps
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_ARROW_TYPES = {
    "long": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "string": pa.string(),
}


def configure_session(spark: SparkSession) -> None:
    """Make a session fit for Python tasks over long texts. Neither setting changes any result.

    Batches are limited by bytes unless the session sets a limit itself. Workers also look for the
    package where it lies here, so that a checkout runs without being installed.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    folders = [
        folder
        for folder in environment.get("PYTHONPATH", "").split(os.pathsep)
        if folder
    ]
    if root not in folders:
        environment["PYTHONPATH"] = os.pathsep.join([*folders, root])


def make_batch_udf(
    rows: DataFrame, function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """A function of Arrow arrays as a function of columns of ``rows``.

    It must be deterministic. It is declared otherwise only because Spark would else run it again for
    every use of its result.
    """
    configure_session(rows.sparkSession)

    def on_batch(*columns: pa.Array) -> pa.Array:
        return function(*columns)

    on_batch.__name__ = function.__name__
    return F.arrow_udf(on_batch, result_type).asNondeterministic()


def make_scalar_udf(
    rows: DataFrame, function: Callable[..., Any], result_type: str
) -> Callable[..., Column]:
    """``per_batch`` for a function that takes one text at a time and is vectorised within it."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @wraps(function)
    def each_value(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [
                function(*values)
                for values in zip(*(column.to_pylist() for column in columns))
            ],
            arrow_type,
        )

    return make_batch_udf(rows, each_value, result_type)


def utf8(text: str) -> Column:
    """The bytes of a text column, with null as empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def to_arrow_table(schema: str, rows: Collection[tuple]) -> pa.Table:
    """Rows as an Arrow table, for a ``schema`` such as "id long, text binary" of plain types."""
    fields = [field.split() for field in schema.split(",")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[kind])
            for (name, kind), values in zip(fields, columns)
        }
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive runs of the given lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The Arrow lists that ``offsets`` cut out of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and values of Arrow lists. A null list is an empty one."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    ), lists.flatten().to_numpy(zero_copy_only=False)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts 64-bit keys from 0 up, and the sorted keys.

    Where there is room, each key carries its own index through a plain sort, which is several times faster.
    """
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits >= 64:
        order = np.argsort(keys)
        return order, keys.take(order)
    packed = np.sort(keys << bits | np.arange(len(keys)))
    return packed & ((1 << bits) - 1), packed >> bits
