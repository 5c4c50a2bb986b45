"""Tests for the zone graph algorithms, using dense linear algebra and Floyd-Warshall as references."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product
from statistics import median_low

import numpy as np
import pytest

from meterlake.operators import graph
from meterlake.plans.network.zone_graph import (
    find_catchments,
    compute_flow_rank,
    compute_shortest_travel_times,
)
from tests.builders import INF, make_trip, make_trips_df
from tests.comparison import assert_rows


def make_route_trip(origin, destination, minutes=10):
    return make_trip(minutes=minutes, pulocationid=origin, dolocationid=destination)


@pytest.fixture(params=["broadcast", "too large to broadcast"])
def any_size(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr("meterlake.operators.lookups.BROADCAST_LIMIT_BYTES", -1)


def test_flow_rank_matches_stationary_distribution(spark, any_size):
    rng = random.Random(3)
    # Zones 6 and 7 are dangling nodes, zone 0 has no incoming edges, and some trips are self-loops.
    routes = [(rng.randrange(6), rng.randint(1, 7)) for _ in range(80)]
    counts = np.zeros((8, 8))
    np.add.at(counts, tuple(zip(*routes)), 1)
    departures = counts.sum(axis=1)
    arrivals = counts.sum(axis=0)
    transition_matrix = np.array(
        [
            0.85 * row / row.sum() + 0.15 / 8 if row.any() else np.full(8, 1 / 8)
            for row in counts
        ]
    )
    scores = np.linalg.matrix_power(transition_matrix, 500)[0]

    trips_df = make_trips_df(
        spark, [make_route_trip(*route) for route in [*routes, (None, 1), (9, None)]]
    )
    assert_rows(
        compute_flow_rank(trips_df),
        zip(range(8), map(int, departures), map(int, arrivals), map(float, scores)),
    )


def test_travel_times_match_shortest_paths_over_median_durations(spark, any_size):
    rng = random.Random(4)
    chain = [(zone, zone + 1, 1 + i) for zone in range(11) for i in range(4)]
    valid_trips = chain + [
        (rng.randrange(9), rng.randrange(12), rng.randint(20, 180)) for _ in range(200)
    ]
    excluded_trips = [
        (0, 11, 0.5),
        (0, 11, 181),
        (0, 11, None),
        (None, 3, 5),
        (20, 20, 5),
    ] * 3 + [(21, 22, 5)] * 2

    durations = defaultdict(list)
    for origin, destination, minutes in valid_trips:
        durations[origin, destination].append(float(minutes))
    edge_weights = {
        (a, b): median_low(times)
        for (a, b), times in durations.items()
        if a != b and len(times) >= 3
    }
    shortest_times = defaultdict(lambda: INF, edge_weights)
    for via, a, b in product(range(12), repeat=3):
        shortest_times[a, b] = min(
            shortest_times[a, b], shortest_times[a, via] + shortest_times[via, b]
        )

    expected = [
        (a, b, time, edge_weights.get((a, b)))
        for (a, b), time in shortest_times.items()
        if a != b and time < INF
    ]
    assert_rows(
        compute_shortest_travel_times(
            make_trips_df(
                spark, [make_route_trip(*trip) for trip in valid_trips + excluded_trips]
            )
        ),
        expected,
    )


def test_catchments_handle_long_chains_and_cycles(spark):
    zone_ids = random.Random(5).sample(range(100, 200), k=80)
    chain, cyclic_chain = zone_ids[:40], zone_ids[40:]
    routes = [
        *zip(chain, chain[1:]),
        *zip(cyclic_chain, [*cyclic_chain[1:], cyclic_chain[17]]),
        (1, 3),
        (1, 2),
    ]

    catchments_df = find_catchments(
        make_trips_df(spark, [make_route_trip(*route) for route in routes])
    ).drop("main_destination")
    assert_rows(
        catchments_df,
        [
            (zone, min(component), len(component))
            for component in (chain, cyclic_chain, [1, 2], [3])
            for zone in component
        ],
    )


def test_shortest_paths_preserves_caller_session_and_config(spark):
    original_conf = spark.conf.getAll
    edges_df = spark.sql("SELECT 1 AS origin, 2 AS destination, 5D AS length")
    assert graph.shortest_paths(edges_df).sparkSession is spark
    assert spark.conf.getAll == original_conf
