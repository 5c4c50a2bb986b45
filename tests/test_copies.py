"""Tests that deduplication bounds the number of records per task regardless of input size or skew."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterlake.operators import duplicates
from meterlake.sources import pickup_log
from meterlake.sources.pickup_log import MINUTE_COLUMN, PickupLog
from meterlake.sources.workspace import session_with
from meterlake.streaming import batches, dedup
from tests.builders import (
    FEB,
    JAN,
    NAN,
    get_data_file_mtimes,
    make_trip,
    make_trips_df,
    write_trips,
)
from tests.comparison import assert_rows
from tests.test_scaling import AQE_DISABLED, collect_plan_metric

ROWS_PER_TASK = 50
DISTINCT_TRIPS = [make_trip(fare_amount=float(i)) for i in range(1000)]


@pytest.fixture
def cramped(spark, monkeypatch):
    """Return a session with AQE off and one shuffle partition, so aggregations default to a single task."""
    monkeypatch.setattr(duplicates, "RECORDS_PER_TASK", ROWS_PER_TASK, raising=False)
    return session_with(spark, AQE_DISABLED | {"spark.sql.shuffle.partitions": "1"})


def max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def with_row_counter(df, accumulator):
    """Wrap ``df`` so that ``accumulator`` is incremented each time a row is evaluated."""
    return df.filter(
        F.udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()()
    )


def test_dedup_shuffles_once_before_aggregating_in_bounded_partitions(cramped):
    deduplicated_df = duplicates.deduplicate_trips(
        make_trips_df(cramped, DISTINCT_TRIPS * 2).coalesce(1)
    )
    assert collect_plan_metric(deduplicated_df, "shuffleRecordsWritten") == [2000]
    assert max_partition_size(deduplicated_df) <= 2 * ROWS_PER_TASK
    assert_rows(deduplicated_df, [(*row.values(), 2) for row in DISTINCT_TRIPS])


@pytest.mark.parametrize("times", [1, 500])
def test_dedup_preaggregates_hot_keys_and_ignores_sign_of_nan_and_zero(cramped, times):
    original = make_trip(None, total_amount=NAN, extra=0.0, file_month=JAN)
    duplicate = make_trip(None, total_amount=-NAN, extra=-0.0, file_month=FEB)
    deduplicated_df = duplicates.deduplicate_trips(
        make_trips_df(cramped, DISTINCT_TRIPS[:100] + [duplicate, original] * times)
    )
    deduplicated_df.collect()

    plan_nodes = [deduplicated_df._jdf.queryExecution().executedPlan()]
    shuffled_count = 0
    for node in plan_nodes:
        plan_nodes.extend(
            node.children().apply(i) for i in range(node.children().size())
        )
        if node.metrics().contains("shuffleRecordsWritten"):
            shuffled_count += node.metrics().apply("shuffleRecordsWritten").value()
    assert 101 <= shuffled_count <= 102
    assert_rows(
        deduplicated_df,
        [
            (*original.values(), 2 * times),
            *((*row.values(), 1) for row in DISTINCT_TRIPS[:100]),
        ],
    )


def test_stream_dedup_bounds_partition_size_for_large_batch(
    cramped, tmp_path, monkeypatch
):
    partition_sizes = []
    original_append = PickupLog.append
    monkeypatch.setattr(
        PickupLog,
        "append",
        lambda log, df: partition_sizes.append(max_partition_size(df))
        or original_append(log, df),
    )
    write_trips(
        tmp_path / "landing/1.parquet", DISTINCT_TRIPS + DISTINCT_TRIPS[:1] * 500
    )
    root = str(tmp_path / "lake")
    dedup.start_dedup(
        batches.read_landing(cramped, str(tmp_path / "landing")), root
    ).awaitTermination()

    assert max(partition_sizes) <= 2 * ROWS_PER_TASK
    assert_rows(
        dedup.read_distinct(cramped, root),
        make_trips_df(cramped, DISTINCT_TRIPS).drop("file_month"),
    )


def test_stream_dedup_scans_each_batch_twice_and_handles_edge_case_and_empty_batches(
    cramped, tmp_path
):
    edge_cases = [
        make_trip(None, total_amount=NAN),
        make_trip("9999-12-30"),
        make_trip("1969-12-31 23:59:30"),
        dict.fromkeys(make_trip()),
    ]
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "lake")
    for i, batch in enumerate(
        [[], edge_cases[:2] * 2, edge_cases + DISTINCT_TRIPS[:5], [], edge_cases]
    ):
        write_trips(tmp_path / f"landing/{i}.parquet", batch)
        rows_read = cramped.sparkContext.accumulator(0)
        dedup.start_dedup(
            with_row_counter(batches.read_landing(cramped, landing), rows_read), root
        ).awaitTermination()
        assert rows_read.value == 2 * len(batch)
    assert_rows(
        dedup.read_distinct(cramped, root),
        make_trips_df(cramped, edge_cases + DISTINCT_TRIPS[:5]).drop("file_month"),
    )


def test_stream_dedup_scales_partition_count_with_stored_records_for_small_batch(
    cramped, tmp_path, monkeypatch
):
    partition_counts = []
    original_append = PickupLog.append
    monkeypatch.setattr(
        PickupLog,
        "append",
        lambda log, df: partition_counts.append(df.rdd.getNumPartitions())
        or original_append(log, df),
    )
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "lake")
    for i, batch in enumerate([DISTINCT_TRIPS, DISTINCT_TRIPS[:1]]):
        write_trips(tmp_path / f"landing/{i}.parquet", batch)
        dedup.start_dedup(
            batches.read_landing(cramped, landing), root
        ).awaitTermination()
    assert partition_counts[1] >= len(DISTINCT_TRIPS) / ROWS_PER_TASK


@pytest.mark.parametrize("busy", [None, "2025-01-15 08:00"])
def test_append_with_known_counts_evaluates_once_and_writes_balanced_time_ranges(
    spark, tmp_path, monkeypatch, busy
):
    monkeypatch.setattr(pickup_log, "_MOST_ROWS_PER_FILE", ROWS_PER_TASK)
    uniform_trips = [
        make_trip(f"2025-01-15 {i // 60:02}:{i % 60:02}") for i in range(600)
    ]
    trips_df = make_trips_df(
        spark, uniform_trips + [make_trip(busy, extra=float(i)) for i in range(400)]
    )
    counts_by_minute = dict(
        trips_df.groupBy(pickup_log.pickup_minute()).count().collect()
    )
    log = PickupLog(spark, str(tmp_path), counts_by_minute)
    rows_evaluated = spark.sparkContext.accumulator(0)

    assert (
        log.append(with_row_counter(trips_df, rows_evaluated))
        == rows_evaluated.value
        == 1000
    )
    assert_rows(log.read(), trips_df)
    minutes_by_file = [
        pq.read_table(path)[MINUTE_COLUMN].to_pylist()
        for path in sorted(get_data_file_mtimes(tmp_path))
    ]
    assert max(map(len, minutes_by_file)) <= 2 * ROWS_PER_TASK
    minutes = [minute for file_minutes in minutes_by_file for minute in file_minutes]
    assert minutes == sorted(minutes)
