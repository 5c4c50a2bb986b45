"""Difference-in-differences estimation by least squares with unit and period fixed effects.

There can be many units, so their fixed effects are removed in Spark by demeaning. This leaves one
equation per period, a system bounded by the date range, which is solved on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.errors import ConvergenceError
from meterlake.functions.measures import sum_columns
from meterlake.sources.sinks import Stored
from meterlake.sources.workspace import materialise

_CELLS_PER_BLOCK = 20_000
# The effect is not identified if the fixed effects leave less than this fraction of the treatment's variation.
_MIN_RESIDUAL_VARIATION = 1e-9
_TOLERANCE = 1e-12


def treatment_effects(
    cells: DataFrame, unit_cols: Sequence[str], outcomes: Sequence[str]
) -> dict[str, float | None]:
    """Estimate the coefficient of ``treated`` for each outcome, or None if it is not identified.

    Each cell aggregates the ``n`` rows of one unit (keyed by ``unit_cols``) in one integer ``period`` and
    holds the sums of their outcomes. All rows in a cell have the same ``treated`` value, 1 or 0.
    """
    n = F.col("n")
    window = Window.partitionBy(*unit_cols)
    totals = {
        "treated": n * F.col("treated"),
        **{name: F.col(name) for name in outcomes},
    }
    unit_size = F.sum(n).over(window)
    deviations = (
        (total - n * (F.sum(total).over(window) / unit_size)).alias(name)
        for name, total in totals.items()
    )
    demeaned = materialise(
        cells.select(
            *unit_cols,
            "period",
            n,
            (n / F.sqrt(unit_size)).alias("weight"),
            *deviations,
        ),
        *(F.sum(F.col("treated") * F.col(name) / n).alias(name) for name in totals),
    )
    if not demeaned.metrics["treated"]:
        return dict.fromkeys(outcomes)

    periods = (
        demeaned.read()
        .groupBy("period")
        .agg(*sum_columns(*totals))
        .toArrow()
        .sort_by("period")
    )
    edges = _period_edge_weights(demeaned, unit_cols).toArrow()
    endpoints = (
        np.searchsorted(periods["period"].to_numpy(), edges[end].to_numpy())
        for end in ("one", "other")
    )
    period_effects = _solve_laplacian(
        *endpoints, edges["strength"].to_numpy(), periods["treated"].to_numpy()
    )
    adjusted = {
        name: demeaned.metrics[name] - float(period_effects @ periods[name].to_numpy())
        for name in totals
    }
    if adjusted["treated"] <= _MIN_RESIDUAL_VARIATION * demeaned.metrics["treated"]:
        return dict.fromkeys(outcomes)
    return {name: adjusted[name] / adjusted["treated"] for name in outcomes}


def _period_edge_weights(demeaned: Stored, unit_cols: Sequence[str]) -> DataFrame:
    """Compute edge weights between periods that share units (``one`` < ``other``), one matrix product per block."""

    def compute_edges(block: pa.Table) -> pa.Table:
        unit_idx = (
            block.select(unit_cols)
            .to_pandas(integer_object_nulls=True)
            .groupby(list(unit_cols), dropna=False)
            .ngroup()
        )
        periods, period_idx = np.unique(block["period"], return_inverse=True)
        weights = np.zeros((unit_idx.max() + 1, len(periods)))
        weights[unit_idx, period_idx] = block["weight"].to_numpy()
        products = np.triu(weights.T @ weights, 1)
        i, j = products.nonzero()
        return pa.table(
            {"one": periods[i], "other": periods[j], "strength": products[i, j]}
        )

    block_id = F.pmod(
        F.xxhash64(*unit_cols), F.lit(math.ceil(demeaned.rows / _CELLS_PER_BLOCK))
    ).alias("block")
    blocks = (
        demeaned.read()
        .select(block_id, *unit_cols, F.col("period").cast("bigint"), "weight")
        .groupBy("block")
    )
    block_edges = blocks.applyInArrow(
        compute_edges, "one bigint, other bigint, strength double"
    )
    return block_edges.groupBy("one", "other").agg(*sum_columns("strength"))


def _solve_laplacian(
    one: np.ndarray, other: np.ndarray, strength: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve ``L @ x = target`` for the weighted graph Laplacian ``L`` by preconditioned conjugate gradients."""
    size = len(target)
    degree = np.bincount(one, strength, size) + np.bincount(other, strength, size)
    preconditioner = np.divide(1, degree, out=np.zeros(size), where=degree > 0)
    solution, residual = np.zeros(size), target.copy()
    direction = preconditioner * residual
    error = residual @ (preconditioner * residual)
    # Floor the reference error at 1 (one row), so that a target of pure rounding error counts as converged.
    threshold = _TOLERANCE**2 * max(error, 1.0)
    for _ in range(10 * size):
        if error <= threshold:
            return solution
        flow = strength * (direction[one] - direction[other])
        laplacian_product = np.bincount(one, flow, size) - np.bincount(
            other, flow, size
        )
        step_size = error / (direction @ laplacian_product)
        solution += step_size * direction
        residual -= step_size * laplacian_product
        prev_error = error
        error = residual @ (preconditioner * residual)
        direction = preconditioner * residual + error / prev_error * direction
    raise ConvergenceError(f"the constants of {size} periods could not be determined")
