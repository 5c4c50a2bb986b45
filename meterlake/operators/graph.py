"""Iterative graph algorithms implemented as repeated joins.

Edges have ``origin`` and ``destination`` columns. State is checkpointed to shared storage every few
iterations, which keeps query plans short and limits recomputation after an executor is lost.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.measures import sum_or_zero
from meterlake.operators.lookups import broadcast_if_small, is_broadcastable
from meterlake.sources.sinks import Stored
from meterlake.sources.workspace import materialise, session_with

_WALK_STEPS = 16
_PATH_STEPS = 4
_JOINED_ROWS_PER_TASK = 250_000


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    With probability ``damping``, the random walk follows an edge chosen by ``weight``; otherwise, and
    from dangling nodes, it teleports to a random node. Iteration stops once the total (L1) error of
    the scores is provably of the order of ``tolerance``.
    """
    endpoints = edges.select(F.col("origin").alias("node"), "weight").union(
        edges.select("destination", F.lit(0))
    )
    nodes = materialise(endpoints.groupBy("node").agg(F.sum("weight").alias("outflow")))
    uniform_prob = 1 / max(nodes.rows, 1)
    stored_transitions = materialise(
        _build_transitions(edges, nodes.read(), uniform_prob)
    )
    session = _get_iteration_session(stored_transitions, stored_transitions.rows)
    transitions = broadcast_if_small(stored_transitions.read(session))
    scores = nodes.read(session).select("node", F.lit(uniform_prob).alias("score"))

    join_cond = F.equal_null("node", "origin")
    flow = F.col("score") * F.col("chance")
    new_score = F.when(F.isnull("destination"), 0.0).otherwise(
        (1 - damping) * uniform_prob
    ) + damping * F.sum(flow)
    # The last iteration before a checkpoint also keeps each node's previous score, the sum of its outgoing flow.
    stack_expr = "stack(2, destination, chance, 0D, origin, 0D, chance) AS (destination, chance, spent)"
    error = 2.0
    while error > tolerance:
        for _ in range(_WALK_STEPS - 1):
            scores = (
                scores.join(transitions, join_cond)
                .groupBy("destination")
                .agg(new_score)
                .toDF("node", "score")
            )
        last_step = (
            scores.join(transitions, join_cond)
            .selectExpr("score", stack_expr)
            .groupBy("destination")
        )
        state = materialise(
            last_step.agg(new_score, F.sum(F.col("score") * F.col("spent"))).toDF(
                "node", "score", "earlier"
            ),
            sum_or_zero(F.abs(F.col("score") - F.col("earlier"))).alias("change"),
            F.sum(F.when(F.isnotnull("node"), F.col("score"))).alias("outside_hub"),
        )
        scores = state.read(session).drop("earlier")
        error = min(
            error * damping**_WALK_STEPS,
            state.metrics["change"] * damping / (1 - damping),
        )

    normalised = F.col("score") / F.lit(state.metrics["outside_hub"])
    return (
        state.read(edges.sparkSession)
        .filter(F.isnotnull("node"))
        .select("node", normalised.alias("score"))
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` from each origin to every other reachable node.

    Runs Bellman-Ford from all origins at once. Each iteration extends only the paths improved by the
    previous one, until no path improves. Edge lengths must be positive.
    """
    stored_extensions = materialise(
        _build_path_extensions(edges), F.count_if(~F.col("improved")).alias("nodes")
    )
    session = _get_iteration_session(
        stored_extensions, stored_extensions.rows * stored_extensions.metrics["nodes"]
    )
    extensions = stored_extensions.read(session)
    paths = extensions.filter(F.col("leg") > 0).toDF(
        "origin", "improved", "destination", "length"
    )
    extensions = broadcast_if_small(extensions)

    min_length = F.min(F.col("length") + F.col("leg"))
    prev_length = F.min(F.when(F.col("leg") == 0, F.col("length")))
    aggregates = [
        min_length.alias("length"),
        (~min_length.eqNullSafe(prev_length)).alias("improved"),
    ]
    while True:
        for _ in range(_PATH_STEPS):
            extended = paths.join(extensions, ["destination", "improved"]).filter(
                F.col("origin") != F.col("next")
            )
            paths = extended.groupBy("origin", F.col("next").alias("destination")).agg(
                *aggregates
            )
        state = materialise(paths, F.count_if("improved").alias("improved"))
        if not state.metrics["improved"]:
            return state.read(edges.sparkSession).drop("improved")
        paths = state.read(session)


def pointer_components(pointers: DataFrame) -> DataFrame:
    """Add the connected ``component`` for a graph where each ``node`` points to at most one ``target``.

    Every target must itself be a node. Following the pointers leads to the component's only cycle,
    whose minimum node is the component id. Pointer jumping doubles the walk length each iteration, so
    n nodes take at most about log2(n) iterations. Once two consecutive segments of a walk have the
    same minimum node, the walk has visited that node twice and has therefore covered the whole cycle.
    """
    initial_cols = {
        "reached": F.coalesce("target", "node"),
        "lowest": F.col("node"),
        "component": F.lit(None),
    }
    walks = materialise(pointers).read().withColumns(initial_cols)
    while True:
        next_segments = walks.select("node", "reached", "lowest").toDF(
            "reached", "beyond", "lowest_beyond"
        )
        doubled = walks.join(broadcast_if_small(next_segments), "reached").select(
            *pointers.columns,
            F.col("beyond").alias("reached"),
            F.least("lowest", "lowest_beyond").alias("lowest"),
            F.col("lowest_beyond").alias("component"),
            F.equal_null("component", "lowest_beyond").alias("settled"),
        )
        state = materialise(doubled, F.count_if("settled").alias("settled"))
        walks = state.read()
        if state.metrics["settled"] == state.rows:
            return walks.select(*pointers.columns, "component")


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, uniform_prob: float
) -> DataFrame:
    """Build the random walk's transitions, with their probabilities in ``chance``.

    Dangling nodes link to a virtual hub (the null node), which links to all other nodes. Dropping the
    hub and renormalising at the end gives the same scores without a global aggregation per iteration.
    """
    hub = F.lit(None)
    return (
        edges.join(nodes, F.col("origin") == F.col("node"))
        .select(
            "origin",
            "destination",
            (F.col("weight") / F.col("outflow")).alias("chance"),
        )
        .union(nodes.filter(F.col("outflow") == 0).select("node", hub, F.lit(1.0)))
        .union(nodes.select(hub, "node", F.lit(uniform_prob)))
    )


def _build_path_extensions(edges: DataFrame) -> DataFrame:
    """Build the extensions per destination: a zero-length self-loop for all paths, outgoing edges for improved ones."""
    outgoing = edges.select("origin", F.lit(True), "destination", "length")
    self_loops = (
        edges.select("destination")
        .distinct()
        .withColumn("improved", F.explode(F.lit([False, True])))
    )
    extensions = outgoing.union(self_loops.select("*", "destination", F.lit(0.0)))
    return extensions.toDF("destination", "improved", "next", "leg")


def _get_iteration_session(transitions: Stored, num_joined_rows: int) -> SparkSession:
    """Return a Spark session suited to chaining many iterations.

    When the transitions are broadcast, joins cannot be skewed and each iteration's size is known.
    Replanning after each shuffle would then cost more than the iteration itself, so AQE is disabled.
    """
    if not is_broadcastable(transitions.read()):
        return transitions.spark
    max_partitions = transitions.spark.sparkContext.defaultParallelism
    num_partitions = min(
        max(math.ceil(num_joined_rows / _JOINED_ROWS_PER_TASK), 1), max_partitions
    )
    return session_with(
        transitions.spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_partitions),
            # Lets all iterations reuse one compiled codegen class.
            "spark.sql.codegen.useIdInClassName": "false",
        },
    )
