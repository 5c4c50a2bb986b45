"""Tests that jobs limit output partitions per task to avoid a sort on write, however many months the input mixes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterlake.jobs import backfill
from meterlake.jobs.corrections import CorrectedTrips
from meterlake.jobs.release import ReleaseGate, QualityRule
from meterlake.jobs.star import StarSchema
from meterlake.operators import balancing
from meterlake.sources.dictionary import read_dictionary
from tests import scattered
from tests.comparison import assert_rows


@pytest.fixture
def trips(spark):
    return scattered.make_interleaved_trips_df(spark)


@pytest.mark.parametrize(
    ("per_task", "shuffled"),
    [(scattered.MAX_WRITERS - 1, False), (scattered.MAX_WRITERS, True)],
)
def test_rebalances_only_when_keys_per_task_including_null_reach_limit(
    spark, per_task, shuffled
):
    df = spark.range(4 * per_task, numPartitions=4).withColumn(
        "key", F.when(F.col("id") % per_task > 0, F.col("id"))
    )
    balanced_df = balancing.rebalance_if_high_fanout(df, "key")
    assert (balanced_df is not df) == shuffled
    assert_rows(balanced_df, df)


def test_backfill_limits_output_partitions_per_task(trips, tmp_path):
    dataset = backfill.ingest_layouts(
        {"current": trips, "archive": trips}, str(tmp_path)
    )
    assert scattered.max_partitions_per_task(dataset.path) < scattered.MAX_WRITERS
    assert_rows(dataset.read().select(*trips.columns), trips.union(trips))


def test_corrected_trips_load_limits_output_partitions_per_task(trips, tmp_path):
    table = CorrectedTrips(trips.sparkSession, str(tmp_path))
    table.load(trips)
    assert scattered.max_partitions_per_task(table.stored.path) < scattered.MAX_WRITERS
    assert_rows(table.read().drop("correction_id"), trips)


def test_release_gate_limits_output_partitions_per_task(trips, tmp_path):
    gate = ReleaseGate(trips.sparkSession, str(tmp_path))
    first_half_filter = "month(file_month) <= 6"
    gate.admit(
        trips,
        scattered.make_single_zone_df(trips.sparkSession),
        [QualityRule("second_half", first_half_filter, 0)],
    )
    for table, predicate in (
        (gate.released, first_half_filter),
        (gate.held, f"NOT {first_half_filter}"),
    ):
        assert scattered.max_partitions_per_task(table.path) < scattered.MAX_WRITERS
        assert_rows(table.read().select(*trips.columns), trips.filter(predicate))


def test_fact_table_load_limits_output_partitions_per_task(trips, tmp_path):
    spark = trips.sparkSession
    star_schema = StarSchema(spark, str(tmp_path))
    assert (
        star_schema.load(
            trips, scattered.make_single_zone_df(spark), read_dictionary(spark, None)
        )
        == scattered.NUM_ROWS
    )
    assert (
        scattered.max_partitions_per_task(tmp_path / "fact_trip")
        < scattered.MAX_WRITERS
    )
    assert_rows(
        star_schema.facts().select("file_month", "total_amount"),
        trips.select("file_month", "total_amount"),
    )
