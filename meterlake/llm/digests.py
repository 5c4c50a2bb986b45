"""Compute digests of texts that are split into ordered parts and may be too large to concatenate in one row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from meterlake.llm.tables import materialize
from meterlake.llm.workers import configure_session
from meterlake.operators.skew import join_broadcast_or_salted


def digest_parts(
    parts: DataFrame,
    key: str,
    order_by: str,
    text_columns: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Return one row per ``key``, with the SHA-256 of each of ``text_columns`` and the sum of each of ``sum_columns``.

    Single-part keys are hashed directly. SHA-256 is sequential, so the parts of a multipart key are sorted by
    ``order_by`` and streamed through a single task, which holds one batch in memory at a time.

    ``order_by`` must be unique within a key, and nulls sort first. Null is a valid key. Null text is treated as
    empty and null numbers as 0. Other columns are ignored, and empty input returns no rows.
    """
    coalesced = {name: F.coalesce(name, F.lit("")) for name in text_columns}
    coalesced |= {name: F.coalesce(name, F.lit(0)).cast("long") for name in sum_columns}
    parts = parts.select(key, order_by, *text_columns, *sum_columns).withColumns(
        coalesced
    )
    part_digests = parts.drop(order_by).withColumns(
        {name: F.sha2(name, 256) for name in text_columns}
    )
    multipart_keys = materialize(
        parts.groupBy(key).count().where("count > 1").select(key)
    )
    if not multipart_keys.rows:
        return part_digests
    schema = to_arrow_schema(part_digests.schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_value, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(key)
        ):
            hashers, sums = {
                name: hashlib.sha256() for name in text_columns
            }, dict.fromkeys(sum_columns, 0)
            for row in rows:
                for name in text_columns:
                    hashers[name].update(row[name])
                for name in sum_columns:
                    sums[name] += row[name]
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{key: key_value, **digests, **sums}], schema
            )

    configure_session(parts.sparkSession)
    binary_parts = parts.withColumns(
        {name: F.col(name).cast("binary") for name in text_columns}
    )
    multipart_rows = join_broadcast_or_salted(
        binary_parts, multipart_keys.read(), [key], "left_semi", null_safe=True
    )
    multipart_digests = (
        multipart_rows.repartition(key)
        .sortWithinPartitions(key, order_by)
        .mapInArrow(digest_partition, part_digests.schema)
    )
    return join_broadcast_or_salted(
        part_digests, multipart_keys.read(), [key], "left_anti", null_safe=True
    ).union(multipart_digests)
