"""Aggregate job logs into one record per run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.parsing import parse_id
from meterlake.functions.times import seconds
from meterlake.sources.job_log import (
    END_MESSAGE,
    ROWS_MESSAGE,
    START_MESSAGE,
    parse_log_lines,
)
from meterlake.sources.readers import read_table
from meterlake.sources.workspace import materialise

BLOCK_LINES = 1 << 18


def summarise_runs(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Aggregate log lines (``line_id``, ``log_file``, ``line``) into one row per run.

    A run extends to the next start message in its file. Its status is 'failed' if it logged an error,
    even if it later reported success; otherwise 'succeeded' if it logged its end, and 'unfinished' if not.

    Neither a file nor a run has to fit in one task. Each block of ``block_lines`` ids is aggregated
    independently; lines before a block's first start are then assigned to the most recent preceding run.
    """
    message = F.col("message")
    line_id = F.col("line_id")
    is_start = F.col("starts")
    row_count = F.when(
        message.startswith(ROWS_MESSAGE),
        parse_id(F.substr(message, F.lit(len(ROWS_MESSAGE) + 1))),
    )
    events = parse_log_lines(lines).select(
        "log_file",
        "line_id",
        "stamp",
        F.expr(f"line_id div {block_lines:d}").alias("block"),
        (message == START_MESSAGE).alias("starts"),
        row_count.alias("rows"),
        (F.col("level") == "ERROR").alias("failed"),
        (message == END_MESSAGE).alias("ended"),
    )
    block_window = Window.partitionBy("log_file", "block").orderBy("line_id")
    run_events = events.withColumn(
        "start_line_id", F.max(F.when(is_start, line_id)).over(block_window)
    ).withColumns(
        {
            "first_stamp": F.when(is_start, F.col("stamp")),
            "last_line": F.struct("line_id", "stamp"),
            "last_rows": F.when(F.isnotnull("rows"), F.struct("line_id", "rows")),
        }
    )
    agg_exprs = [
        F.max(name).alias(name)
        for name in ("first_stamp", "last_line", "last_rows", "failed", "ended")
    ]
    partial_runs = materialise(
        run_events.groupBy("log_file", "block", "start_line_id").agg(*agg_exprs)
    ).read()

    latest_start = F.max("start_line_id")
    preceding_window = (
        Window.partitionBy("log_file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = partial_runs.groupBy("log_file", "block").agg(
        latest_start.alias("start_line_id")
    )
    open_runs = blocks.withColumn("start_line_id", latest_start.over(preceding_window))
    continuations = (
        partial_runs.filter(F.isnull("start_line_id"))
        .drop("start_line_id")
        .join(open_runs, ["log_file", "block"])
    )

    runs = (
        partial_runs.unionByName(continuations)
        .filter(F.isnotnull("start_line_id"))
        .groupBy("start_line_id", "log_file")
    )
    return runs.agg(*agg_exprs).select(
        "start_line_id",
        "log_file",
        _parse_timestamp("first_stamp").alias("started_at"),
        _parse_timestamp("last_line.stamp").alias("last_seen_at"),
        F.col("last_rows.rows").alias("rows_processed"),
        F.when(F.col("failed"), "failed")
        .when(F.col("ended"), "succeeded")
        .otherwise("unfinished")
        .alias("status"),
    )


def compute_daily_throughput(runs: DataFrame) -> DataFrame:
    """Aggregate run summaries by start date into status counts and the throughput of successful runs."""
    status = F.col("status")
    elapsed = seconds(F.col("last_seen_at") - F.col("started_at"))
    is_measurable = (
        (status == "succeeded") & F.isnotnull("rows_processed") & (elapsed > 0)
    )
    row_count = F.when(is_measurable, F.col("rows_processed").cast("double"))
    run_seconds = F.when(is_measurable, elapsed)
    return runs.groupBy(F.to_date("started_at").alias("run_date")).agg(
        F.count("*").alias("runs"),
        F.count_if(status == "failed").alias("failed_runs"),
        F.count_if(status == "unfinished").alias("unfinished_runs"),
        F.max(run_seconds).alias("longest_seconds"),
        (F.sum(row_count) / F.sum(run_seconds)).alias("rows_per_second"),
    )


def run_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged run's row count and status, including silent failures and unfinished runs."""
    return summarise_runs(read_table(spark, data_dir, "run_log"))


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily failures and rows per second for logged runs, to detect performance regressions."""
    return compute_daily_throughput(run_log_report(spark, data_dir))


def _parse_timestamp(column_name: str) -> Column:
    return F.replace(column_name, F.lit(","), F.lit(".")).cast("timestamp_ntz")
