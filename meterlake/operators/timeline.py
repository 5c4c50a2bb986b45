"""Interval concurrency and gap detection without sorting a whole timeline in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.times import from_epoch_micros, minutes, to_epoch_micros


def concurrency(
    intervals: DataFrame, start_column: str, end_column: str, slot_minutes: int = 30
) -> DataFrame:
    """Count the intervals starting (``started``) and active (``under_way``) at each start time (``instant``).

    Intervals are half-open: [start, end). Time is partitioned into slots, and an interval is counted
    again at the start of each later slot it reaches. A sweep line can then process each slot
    independently, with one row per distinct timestamp.
    """
    slot_micros = F.lit(slot_minutes * 60_000_000)
    start = F.col("begin")
    end = F.col("finish")
    tick = F.col("tick")
    spans = (
        intervals.filter(F.col(end_column) > F.col(start_column))
        .select(to_epoch_micros(start_column), to_epoch_micros(end_column))
        .toDF("begin", "finish")
    )
    event_ticks = F.concat(
        F.array(start, end),
        F.sequence(start - F.pmod(start, slot_micros), end, slot_micros),
    )
    is_start = F.col("role") == 0
    is_end = F.col("role") == 1
    deltas = (
        spans.select(start, F.posexplode(event_ticks).alias("role", "tick"))
        .filter(is_start | (tick > start))
        .groupBy(tick)
        .agg(
            F.count_if(is_start).alias("started"),
            F.sum(F.when(is_end, -1).otherwise(1)).alias("change"),
        )
    )
    slot_window = Window.partitionBy(tick - F.pmod(tick, slot_micros)).orderBy(tick)
    active_counts = deltas.withColumn(
        "under_way", F.sum("change").over(slot_window)
    ).filter(F.col("started") > 0)
    return active_counts.select(
        from_epoch_micros("tick").alias("instant"), "started", "under_way"
    )


def find_gaps(
    events: DataFrame, key: str, time_column: str, longer_than_hours: int
) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each gap between a key's events that exceeds ``longer_than_hours``.

    Such a gap cannot fall within a single clock hour, so only the first and last event of each hour
    need to be sorted.
    """
    if longer_than_hours < 1:
        raise ValueError("pauses are found to a least length of one hour")
    hourly_bounds = events.groupBy(
        key, F.to_date(time_column), F.hour(time_column)
    ).agg(F.min(time_column).alias("earliest"), F.max(time_column).alias("latest"))
    previous_time = F.lag("latest").over(Window.partitionBy(key).orderBy("earliest"))
    gaps = hourly_bounds.select(
        key, previous_time.alias("gap_start"), F.col("earliest").alias("gap_end")
    )
    return gaps.filter(
        F.col("gap_end") - F.col("gap_start") > minutes(longer_than_hours * 60)
    )
