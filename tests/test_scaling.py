"""Tests for cluster scalability: column pruning, minimal shuffles, broadcast size limits and shared storage."""

from __future__ import annotations

import re
from collections import Counter
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from meterlake.errors import LakeError
from meterlake.jobs.bronze import Bronze, ingest
from meterlake.jobs.silver import silver_rows
from meterlake.operators import balancing, bloom, duplicates, lookups
from meterlake.parallel import run_in_parallel
from meterlake.plans.catalog import named_queries
from meterlake.plans.inputs import read_clean_trips
from meterlake.plans.profiling.estimates import (
    SKETCH_AGGREGATION_SETTINGS,
    estimate_zone_quantiles,
)
from meterlake.sources.workspace import materialise, session_with, shared_folder
from tests.builders import DAY, Stop, stop
from tests.comparison import assert_rows, get_physical_plan

QUERIES = named_queries()
CLEANING_COLUMNS = {"trip_distance", "total_amount"}
AUTO_BROADCAST_DISABLED = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AQE_DISABLED = {"spark.sql.adaptive.enabled": "false"}


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def collect_plan_metric(df, metric: str) -> list[int]:
    """Execute a non-AQE plan and return the metric from each node that reports it, ordered from scan to root."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    values = []
    while not node.children().isEmpty():
        if node.metrics().contains(metric):
            values.insert(0, node.metrics().apply(metric).value())
        node = node.children().head()
    return values


def test_silver_plan_pushes_down_filters_and_uses_two_broadcast_joins(
    spark, tmp_path, odd_dir
):
    ingest(
        spark,
        f"{odd_dir}/trips.parquet",
        f"{odd_dir}/zones.parquet",
        str(tmp_path),
        DAY,
    )
    plan = get_physical_plan(silver_rows(Bronze(spark, str(tmp_path))))
    assert (
        "GreaterThan(trip_distance,0.0)" in plan
        and "GreaterThan(total_amount,0.0)" in plan
    )
    assert operators(plan).count(
        "BroadcastHashJoin"
    ) == 2 and "Exchange" not in operators(plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("gold_daily_trend", {"tpep_pickup_datetime", "pulocationid"}),
        ("gold_revenue_cube", {"tpep_pickup_datetime", "pulocationid", "payment_type"}),
        ("gold_peak_concurrency", {"tpep_pickup_datetime", "tpep_dropoff_datetime"}),
        ("gold_vendor_rates", {"vendorid", "ratecodeid", "store_and_fwd_flag"}),
    ],
)
def test_reports_use_single_pruned_scan_and_aggregate_before_shuffle_or_join(
    spark, odd_dir, name, columns
):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*trip_distance.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns | CLEANING_COLUMNS
    nodes = operators(plan)
    assert set(nodes[: nodes.index("HashAggregate")]) <= {
        "Scan",
        "Filter",
        "Project",
        "Generate",
    }


@pytest.mark.parametrize(
    "name", ["silver_all_labels", "gold_revenue_components", "trip_anomaly_scores"]
)
def test_wide_query_codegen_stays_below_jit_method_size_limit(spark, odd_dir, name):
    generated_code = get_physical_plan(
        QUERIES[name](
            session_with(spark, {"spark.sql.adaptive.enabled": "false"}), odd_dir
        ),
        "codegen",
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_oversized_lookup_falls_back_to_shuffle_join_with_same_result(
    spark, monkeypatch, odd_dir
):
    query = partial(
        QUERIES["silver_all_labels"], session_with(spark, AUTO_BROADCAST_DISABLED)
    )
    broadcast_df = query(odd_dir)
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 10)
    shuffled_df = query(odd_dir)
    assert "Exchange" not in operators(get_physical_plan(broadcast_df))
    assert "BroadcastExchange" not in operators(get_physical_plan(shuffled_df))
    assert_rows(shuffled_df, broadcast_df)


@pytest.mark.parametrize(
    "name",
    [
        "reversal_matching",
        "route_fare_outliers",
        "silver_merge_corrections",
        "exploration_sample",
        "measure_correlations",
    ],
)
def test_data_dependent_broadcasts_fall_back_to_shuffle_joins(
    spark, monkeypatch, odd_dir, name
):
    expected_df = QUERIES[name](spark, odd_dir)
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_ROWS", -1)
    shuffled_df = QUERIES[name](session_with(spark, AUTO_BROADCAST_DISABLED), odd_dir)
    assert "BroadcastExchange" not in operators(get_physical_plan(shuffled_df))
    assert_rows(shuffled_df, expected_df)


@pytest.mark.parametrize(
    ("name", "whole_shuffles"), [("reversal_matching", 0), ("gold_net_revenue", 1)]
)
def test_charges_without_reversals_skip_a_shuffle(
    spark, monkeypatch, tables_root, name, whole_shuffles
):
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", -1)
    materialised_dfs = []
    data_dir = f"{tables_root}/sf0.1"
    monkeypatch.setattr(
        duplicates,
        "materialise",
        lambda df: materialised_dfs.append(df) or materialise(df),
    )
    QUERIES[name](session_with(spark, AUTO_BROADCAST_DISABLED | AQE_DISABLED), data_dir)
    row_threshold = read_clean_trips(spark, data_dir).count() / 10
    shuffle_row_counts = collect_plan_metric(
        materialised_dfs[-1], "shuffleRecordsWritten"
    )
    assert (
        shuffle_row_counts
        and sum(count > row_threshold for count in shuffle_row_counts) == whole_shuffles
    )


@pytest.mark.parametrize("name", ["reversal_matching", "gold_net_revenue"])
def test_reversals_exceeding_bloom_filter_capacity_are_split_by_range(
    spark, monkeypatch, odd_dir, name
):
    expected_df = QUERIES[name](spark, odd_dir)
    monkeypatch.setattr(bloom, "CAPACITY", 25)
    range_split_df = QUERIES[name](spark, odd_dir)
    assert "Union" in get_physical_plan(range_split_df)
    assert_rows(range_split_df, expected_df)


def test_zone_sketches_avoid_sort_based_aggregation_fallback(spark, sample_dir):
    def count_fallbacks(settings):
        quantiles_df = estimate_zone_quantiles(
            read_clean_trips(session_with(spark, AQE_DISABLED | settings), sample_dir)
        )
        return sum(collect_plan_metric(quantiles_df, "numTasksFallBacked"))

    assert count_fallbacks({}) > count_fallbacks(SKETCH_AGGREGATION_SETTINGS) == 0


@pytest.mark.parametrize("hot", [-1, None])
def test_rebalance_splits_identical_rows_across_partitions_only_for_hot_keys(
    spark, monkeypatch, hot
):
    monkeypatch.setattr(balancing, "LEAST_ROWS_PER_TASK", 100)
    no_coalesce_session = session_with(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    key = F.when(F.col("id") % 3 > 0, hot).otherwise(F.col("id") % 100).alias("key")
    balanced_df = balancing.rebalance_by_key(
        no_coalesce_session.range(9000, numPartitions=8).select(key), "key"
    )

    row_counts = Counter(
        balanced_df.withColumn("task", F.spark_partition_id()).collect()
    )
    partitions_per_key = Counter(row.key for row in row_counts)
    assert (
        row_counts.total() == 9000
        and partitions_per_key.pop(hot) > 1
        and set(partitions_per_key.values()) == {1}
    )


def test_task_retry_during_write_does_not_duplicate_or_double_count_rows(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a loss made up for the test")

    dataset = materialise(
        spark.range(50_000, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    )
    assert dataset.rows == dataset.read().count() == 50_000


def test_intermediate_tables_use_configured_checkpoint_dir(spark):
    assert materialise(spark.range(3)).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_creates_and_reuses_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[4]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        shared_folder(session)
        == shared_folder(session)
        == str(next(tmp_path.iterdir()))
    )


def test_parallel_actions_inherit_job_group_and_finish_before_error_propagates(spark):
    context, job_groups = spark.sparkContext, []
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with pytest.raises(Stop):
            run_in_parallel(
                spark,
                [
                    stop,
                    lambda: job_groups.append(
                        context.getLocalProperty("spark.jobGroup.id")
                    ),
                ],
            )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"]
