"""Connected components using iterative joins, based on Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.tables import join_stored, materialize
from meterlake.sources.sinks import Stored


def connected_components(edges: DataFrame, like: Stored | None = None) -> DataFrame:
    """Map each non-root ``node`` to the ``lowest`` node in its component, given edges to a smaller ``parent``.

    Each iteration links a node's parents to the smallest of them, then applies pointer jumping.
    This halves path lengths, so a chain of n nodes takes about log2(n) iterations. Every iteration is
    materialized; see ``tables.materialize`` for ``like``.
    """
    state = materialize(edges.distinct(), like=like)
    while True:
        min_parents = materialize(
            state.read().groupBy("node").agg(F.min("parent").alias("lowest")),
            like=state,
        )
        child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
            F.col("parent")
        )
        linked = join_stored(state.read(), min_parents, "node").select(
            child.alias("child"), F.col("lowest").alias("node")
        )
        compressed = join_stored(linked, min_parents, "node", "left").select(
            F.col("child").alias("node"),
            F.coalesce("lowest", "node").alias("parent"),
            F.isnotnull("lowest").alias("moved"),
        )
        is_forest = min_parents.rows == state.rows
        deduplicated = compressed.groupBy("node", "parent").agg(
            F.bool_or("moved").alias("moved")
        )
        state = materialize(
            deduplicated, F.count_if("moved").alias("moved"), like=state
        )
        if is_forest and not state.metrics["moved"]:
            return min_parents.read()
