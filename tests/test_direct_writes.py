"""Tests that partitioned writes do not buffer a task's entire input, even with Spark's default settings."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from meterlake.jobs.bronze import Bronze
from meterlake.sources import sinks
from meterlake.sources.workspace import session_with
from meterlake.streaming import layers
from tests.builders import DAY
from tests.comparison import assert_rows

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
NUM_ROWS = 60_000


@pytest.fixture
def untuned(spark):
    return session_with(spark, {MAX_WRITERS_KEY: "0"})


def with_write_probe(df, output_dir, marker_path):
    """Wrap ``df`` so a task creates ``marker_path`` if a Parquet file appears in ``output_dir`` before its input ends."""

    def probe_batches(batches):
        yield from batches
        for _ in range(200):
            if any(output_dir.rglob("*.parquet")):
                marker_path.touch()
                return
            time.sleep(0.1)

    return df.mapInArrow(probe_batches, df.schema)


@pytest.mark.parametrize("write", [sinks.replace, sinks.replace_partitions])
def test_partitioned_write_starts_before_input_is_exhausted(untuned, tmp_path, write):
    df = untuned.range(NUM_ROWS, numPartitions=1).withColumn("part", F.col("id") % 12)
    dataset = write(
        with_write_probe(df, tmp_path / "out", tmp_path / "begun"),
        str(tmp_path / "out"),
        ["part"],
    )
    assert (tmp_path / "begun").exists()
    assert_rows(
        dataset.read().groupBy("part").count(),
        [(part, NUM_ROWS // 12) for part in range(12)],
    )


def test_write_with_more_partitions_than_writers_preserves_rows_and_session_state(
    untuned, tmp_path
):
    df = (
        untuned.range(200, numPartitions=1)
        .withColumn("part", F.nullif(F.col("id") % 40, F.lit(7)))
        .cache()
    )
    original_conf = untuned.conf.getAll
    dataset = sinks.replace(df, str(tmp_path), ["part"])

    assert_rows(dataset.read(), df)
    assert (
        dataset.rows == 200
        and dataset.spark is untuned
        and untuned.conf.getAll == original_conf
    )
    assert df.storageLevel.useMemory and not untuned.catalog.listTables("global_temp")
    df.unpersist()


def test_bronze_stream_write_starts_before_input_is_exhausted(untuned, tmp_path):
    untuned.range(NUM_ROWS, numPartitions=1).write.parquet(str(tmp_path / "landing"))
    stream_df = untuned.readStream.schema("id bigint").parquet(
        str(tmp_path / "landing")
    )
    root = tmp_path / "bronze"
    layers.start_bronze(
        with_write_probe(stream_df, root, tmp_path / "begun"), str(root), DAY
    ).awaitTermination()
    assert (tmp_path / "begun").exists()
    assert Bronze(untuned, str(root)).trips(DAY).count() == NUM_ROWS
