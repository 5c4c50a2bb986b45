"""Tests comparing the congestion fee effect with ordinary least squares, and idle times with a reference FIFO queue."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta

import numpy as np
import pytest

from meterlake.operators import panels
from meterlake.operators.queues import simulate_fifo_queues
from meterlake.plans.models.congestion import (
    congestion_fee_effect,
    estimate_fee_effects,
)
from tests.builders import NAN, make_df, make_trip, make_trips_df
from tests.comparison import assert_rows


def test_fee_effect_matches_ols_with_route_and_date_fixed_effects(spark, monkeypatch):
    monkeypatch.setattr(panels, "_CELLS_PER_BLOCK", 30)
    rng = random.Random(4)
    # Route 8 shares no dates with other routes. Route 7 is untreated: exactly half its post-period trips pay the fee.
    route_days = [(rng.randrange(7), rng.randint(5, 20)) for _ in range(300)] + [
        (7, 14),
        (7, 15),
        (8, 30),
        (8, 31),
    ]
    treatment_flags = [route < 3 and day >= 13 for route, day in route_days]
    outcomes = np.array(
        [
            [rng.randint(5, 40) + 2 * is_treated, rng.randint(5, 60)]
            for is_treated in treatment_flags
        ]
    )
    trips = [
        make_trip(
            datetime(2025, 1, day),
            int(minutes),
            dolocationid=route,
            total_amount=float(amount),
        )
        | {"cbd_congestion_fee": 0.75 if is_treated or (route, day) == (7, 14) else NAN}
        for (route, day), is_treated, (amount, minutes) in zip(
            route_days, treatment_flags, outcomes
        )
    ]
    design_matrix = [
        [is_treated, *np.eye(9)[route], *np.eye(32)[day]]
        for (route, day), is_treated in zip(route_days, treatment_flags)
    ]
    effects = np.linalg.lstsq(np.array(design_matrix), outcomes)[0][0].tolist()

    excluded_trips = [
        make_trip(total_amount=500.01),
        make_trip(trip_distance=NAN),
        make_trip(minutes=181),
        make_trip(pulocationid=None),
    ]
    counts = len(trips), 3, sum(treatment_flags)
    expected = [
        (name, *counts, effect)
        for name, effect in zip(["total_amount", "minutes"], effects)
    ]
    assert_rows(
        estimate_fee_effects(make_trips_df(spark, trips + excluded_trips)), expected
    )


def test_fee_effect_is_null_without_control_routes_or_trips(spark, empty_dir):
    days = "2025-01-02", "2025-01-13"
    trips = [
        make_trip(day, dolocationid=zone, cbd_congestion_fee=1.0)
        for day in days
        for zone in (1, 2)
    ]
    assert_rows(
        estimate_fee_effects(make_trips_df(spark, trips + trips[:1])).drop("outcome"),
        [(5, 2, 2, None)] * 2,
    )
    assert_rows(
        congestion_fee_effect(spark, empty_dir).drop("outcome"), [(0, 0, 0, None)] * 2
    )


@pytest.mark.parametrize("slot_minutes", [1, 25, 100_000])
def test_time_bucketed_queues_match_sequential_simulation(spark, slot_minutes):
    rng = random.Random(5)
    max_wait = timedelta(minutes=10)
    start = datetime(1969, 12, 31, 21)
    events = [
        (
            queue_id,
            start + timedelta(minutes=rng.randrange(400)),
            rng.random() < arrival_probability,
        )
        for queue_id, (arrival_probability, event_count) in enumerate(
            [(0.3, 500), (0.5, 900), (0.8, 500), (0.5, 30)]
        )
        for _ in range(event_count)
    ]
    queues = defaultdict(deque)
    expected = defaultdict(lambda: [0, 0, 0.0])
    for queue_id, event_time, is_arrival in sorted(
        events, key=lambda event: (event[1], not event[2])
    ):
        while queues[queue_id] and event_time - queues[queue_id][0] > max_wait:
            queues[queue_id].popleft()
        if is_arrival:
            queues[queue_id].append(event_time)
            continue
        expected[queue_id, event_time][0] += 1
        if queues[queue_id]:
            expected[queue_id, event_time][1] += 1
            expected[queue_id, event_time][2] += (
                event_time - queues[queue_id].popleft()
            ) / timedelta(minutes=1)

    actual_df = simulate_fifo_queues(
        make_df(spark, "queue int, time timestamp_ntz, arrives boolean", events),
        10,
        slot_minutes,
    )
    assert_rows(actual_df, [(*key, *metrics) for key, metrics in expected.items()])
