"""Distributed simulation of FIFO queues with a maximum wait, without replaying a whole queue in one task.

Time is partitioned into slots. The queue length at the end of a slot is always its initial length plus a
constant, clamped between two bounds. The first pass computes these three parameters for every slot, a short
fold over each queue's slots derives their initial lengths, and a second pass replays the slots in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.times import from_epoch_micros, to_epoch_micros
from meterlake.sources.workspace import materialise

_MICROS_PER_MINUTE = 60_000_000


def simulate_fifo_queues(
    events: DataFrame, max_wait_minutes: float, slot_minutes: int = 7 * 24 * 60
) -> DataFrame:
    """Return ``requests``, ``served`` and total ``waited_minutes`` per ``queue`` and request ``time``.

    Each event has an integer queue id and is an arrival if ``arrives`` is true, or a request if false. A request
    is matched to the oldest waiting arrival, if any, that came 0 to ``max_wait_minutes`` (inclusive) before it.
    """
    max_wait_micros = round(max_wait_minutes * _MICROS_PER_MINUTE)
    slot_micros = max(slot_minutes * _MICROS_PER_MINUTE, max_wait_micros)

    def replay_slot(
        slot: pa.Table, initial_length: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the start and end indices of the arrivals matched at each tick, and the final queue length."""
        ticks = slot["tick"].to_numpy()
        cum_arrivals = np.append(0, np.cumsum(slot["arrivals"]))
        expired = cum_arrivals[np.searchsorted(ticks, ticks - max_wait_micros)]
        dequeued = [max(cum_arrivals[np.searchsorted(ticks, 0)] - initial_length, 0)]
        enqueued = cum_arrivals[1:].clip(dequeued[0])
        for n_expired, n_enqueued, n_requests in zip(
            expired.tolist(), enqueued.tolist(), slot["requests"].to_pylist()
        ):
            dequeued.append(min(max(dequeued[-1], n_expired) + n_requests, n_enqueued))
        final_length = cum_arrivals[-1] - max(
            dequeued[-1],
            cum_arrivals[np.searchsorted(ticks, slot_micros - max_wait_micros)],
        )
        return np.maximum(dequeued[:-1], expired), np.array(dequeued[1:]), final_length

    def compute_transition(slot: pa.Table) -> pa.Table:
        slot = slot.sort_by("tick")
        in_slot = slot["tick"].to_numpy() >= 0
        net_change = np.sum(slot["arrivals"].to_numpy()[in_slot]) - np.sum(
            slot["requests"]
        )
        min_length, max_length = (
            replay_slot(slot, initial_length)[2]
            for initial_length in (0, np.sum(slot["arrivals"]))
        )
        transition = {"gain": [net_change], "least": [min_length], "most": [max_length]}
        return pa.table(
            {"queue": slot["queue"][:1], "slot": slot["slot"][:1], **transition}
        )

    def serve_requests(slot: pa.Table, initial_state: pa.Table) -> pa.Table:
        slot = slot.sort_by("tick")
        start, end, _ = replay_slot(slot, initial_state["waiting"][0].as_py())
        ticks = slot["tick"].to_numpy()
        arrivals = slot["arrivals"].to_numpy()
        cum_arrivals = np.cumsum(arrivals)
        cum_ticks = np.cumsum(arrivals * ticks)

        def tick_prefix_sum(n_arrivals: np.ndarray) -> np.ndarray:
            index = np.searchsorted(cum_arrivals, n_arrivals)
            return cum_ticks[index] - (cum_arrivals[index] - n_arrivals) * ticks[index]

        # The prefix sums may overflow and wrap around, but their differences are still exact.
        waited_minutes = (
            (end - start) * ticks - tick_prefix_sum(end) + tick_prefix_sum(start)
        ) / _MICROS_PER_MINUTE
        return slot.append_column("served", [end - start]).append_column(
            "waited_minutes", [waited_minutes]
        )

    event_counts = events.groupBy(
        F.col("queue").cast("bigint").alias("queue"),
        to_epoch_micros("time").alias("at"),
    ).agg(
        F.count_if("arrives").alias("arrivals"),
        F.count_if(~F.col("arrives")).alias("requests"),
    )
    # Ticks are offsets from the slot start. Arrivals that may carry over are copied to the next slot with negative ticks.
    tick = F.pmod("at", F.lit(slot_micros))
    slot_events = event_counts.select(
        "queue",
        (F.col("at") - tick).alias("slot"),
        tick.alias("tick"),
        "arrivals",
        "requests",
    )
    slot_events = materialise(slot_events).read()
    carryover = slot_events.filter(
        (F.col("arrivals") > 0) & (F.col("tick") >= slot_micros - max_wait_micros)
    ).withColumns(
        {
            "slot": F.col("slot") + slot_micros,
            "tick": F.col("tick") - slot_micros,
            "requests": F.lit(0),
        }
    )
    slots = slot_events.union(carryover).groupBy("queue", "slot")

    def apply_transition(queue_length: Column, transition: Column) -> Column:
        return F.least(
            F.greatest(queue_length + transition["gain"], transition["least"]),
            transition["most"],
        )

    transitions = slots.applyInArrow(
        compute_transition,
        "queue bigint, slot bigint, gain bigint, least bigint, most bigint",
    )
    prior_slots_window = (
        Window.partitionBy("queue")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_transitions = F.collect_list(F.struct("gain", "least", "most")).over(
        prior_slots_window
    )
    history = transitions.select("queue", "slot", prior_transitions.alias("past"))
    initial_states = history.withColumn(
        "waiting", F.aggregate("past", F.lit(0).cast("bigint"), apply_transition)
    ).drop("past")
    columns_ddl = ", ".join(
        f"{name} bigint" for name in [*slot_events.columns, "served"]
    )
    served = slots.cogroup(initial_states.groupBy("queue", "slot")).applyInArrow(
        serve_requests, f"{columns_ddl}, waited_minutes double"
    )
    requests = served.filter(F.col("requests") > 0).withColumn(
        "at", F.col("slot") + F.col("tick")
    )
    return requests.select(
        "queue",
        from_epoch_micros("at").alias("time"),
        "requests",
        "served",
        "waited_minutes",
    )
