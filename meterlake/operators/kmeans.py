"""Deterministic MLlib k-means with multiple initialisations."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.errors import ConvergenceError
from meterlake.parallel import run_in_parallel
from meterlake.sources.workspace import materialise

MOST_ITERATIONS = 1000

_POINTS_PER_TASK = 100_000


def k_means(
    points: DataFrame, id_col: str, vector: str, k: int, n_init: int = 4
) -> DataFrame:
    """Add each point's ``cluster`` id and its ``squared_distance`` to that cluster's centroid.

    Produces ``k`` clusters, or one per distinct vector if that is fewer. Each of the ``n_init`` runs
    iterates until the assignments stop changing, and the model with the lowest training cost is used.
    """
    stored = materialise(points)
    if not stored.rows:
        return stored.read().withColumns(
            {"cluster": F.lit(0), "squared_distance": F.lit(0.0)}
        )
    vectors = stored.read().withColumn("features", array_to_vector(F.col(vector)))
    # MLlib samples initial centroids by row position, so partitioning and order must depend only on the ids.
    ordered = vectors.repartition(
        math.ceil(stored.rows / _POINTS_PER_TASK), id_col
    ).sortWithinPartitions(id_col)
    # The block solver fails on fewer than k distinct vectors.
    params = {
        "predictionCol": "cluster",
        "k": k,
        "initSteps": k,
        "tol": 1e-12,
        "solver": "row",
    }
    fit_jobs = (
        partial(KMeans(seed=seed, maxIter=MOST_ITERATIONS, **params).fit, ordered)
        for seed in range(n_init)
    )
    best = min(
        run_in_parallel(points.sparkSession, fit_jobs),
        key=lambda model: round(model.summary.trainingCost, 9),
    )
    if best.summary.numIter >= MOST_ITERATIONS:
        raise ConvergenceError(
            f"points still changed their clusters after {MOST_ITERATIONS} iterations"
        )

    centroid = F.get(
        F.lit([centroid.tolist() for centroid in best.clusterCenters()]), "cluster"
    )
    squared_diffs = F.zip_with(vector, centroid, lambda a, b: (a - b) * (a - b))
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return (
        best.transform(vectors)
        .withColumn("squared_distance", squared_distance)
        .drop("features")
    )
