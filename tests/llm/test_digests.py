"""Tests that hashing a text in parts gives the same digest as hashing the full text."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from meterlake.llm.digests import digest_parts
from meterlake.sources.workspace import session_with
from tests.comparison import assert_rows, get_physical_plan
from tests.llm import corpora


def compute_digests(spark, rows):
    parts_df = spark.createDataFrame(
        rows, "id long, place long, text string, size int"
    ).withColumn("count", F.lit(0))
    return digest_parts(parts_df, "id", "place", ["text"], ["size"])


def digest(texts):
    return hashlib.sha256("".join(text or "" for text in texts).encode()).hexdigest()


def test_parts_are_hashed_in_order_across_batches(spark):
    parts_by_id = {
        None: corpora.EDGE_CASE_TEXTS,
        1: [f"part {i % 90}" for i in range(500)],
        2: ["alone"],
        3: [None],
    }
    rows = [
        (key, position or None, text, 1)
        for key, parts in parts_by_id.items()
        for position, text in enumerate(parts)
    ]
    random.Random(3).shuffle(rows)
    small_batch_session = session_with(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    assert_rows(
        compute_digests(small_batch_session, rows),
        [(key, digest(parts), len(parts)) for key, parts in parts_by_id.items()],
    )


def test_single_part_texts_avoid_shuffle_and_python_udf(spark):
    result_df = compute_digests(spark, [(1, 0, "one", None), (None, 0, "other", 5)])
    assert "Arrow" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    assert_rows(result_df, [(1, digest(["one"]), 0), (None, digest(["other"]), 5)])


def test_empty_input_returns_no_rows(spark):
    assert compute_digests(spark, []).collect() == []
