"""Exact top-k inner product search with pivot-based candidate pruning.

Each vector's distances to the pivots are computed once. By the triangle inequality, the largest
difference between a query's and a candidate's pivot distances is a lower bound on the distance between
them, which gives an upper bound on their inner product. Candidates are scored in descending order of that
bound until it falls below the k-th best score. This is LAESA (Micó, Oncina and Vidal, 1994).

Queries and candidates are cogrouped in blocks of bounded size, so neither side is broadcast or collected.
Pruning depends on the data: it is effective for clustered vectors and weak for uniformly distributed ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.tables import (
    group_count,
    hash_bucket,
    deduplicate_by_key,
    materialize,
)
from meterlake.llm.workers import to_list_array, from_list_array, make_batch_udf

_MAX_SCORE = 2**63 - 1
# Upper bounds are padded by this fraction of their squared terms, well above any floating-point error.
_ROUNDING_MARGIN = 1e-9
_INITIAL_BATCH_SIZE = 64


def quantise(
    embeddings: DataFrame, scale: int = 1024, embedding_col: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with components ``floor(scale * x)``; other columns are dropped.

    Rows are dropped if their id or vector is null, or if any component is null or non-finite. The rest are
    deduplicated by id. Components, like scores, saturate at the 64-bit integer limits.
    """
    # Spark orders NaN above infinity, so one comparison excludes both.
    is_valid = F.forall(embedding_col, lambda component: F.abs(component) < math.inf)
    vector = F.transform(
        embedding_col, lambda component: F.floor(component.cast("double") * scale)
    )
    vectors = embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )
    return deduplicate_by_key(vectors, "vec_id", "vector")


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    pivots: int = 32,
    pivot_sample_size: int = 2048,
    candidates_per_block: int = 8192,
    queries_per_block: int = 4096,
) -> DataFrame:
    """Return the top ``k`` candidates per query, or all if there are fewer. Both inputs come from ``quantise``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. The candidate with the query's id is
    excluded, and ties are broken by lowest id. Shorter vectors are zero-padded. If either input is empty, so
    is the result. Pivots are selected from ``pivot_sample_size`` candidates and only affect performance.
    """
    sample = (
        candidates.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(pivot_sample_size)
        .select("vector")
        .toArrow()
    )
    pivot_vectors = _select_farthest_pivots(
        _to_padded_matrix(sample["vector"]).astype(float), pivots
    )

    def compute_pivot_distances(vectors: pa.Array) -> pa.Array:
        points = _to_padded_matrix(vectors, pivot_vectors.shape[1]).astype(float)
        padded_pivots = np.pad(
            pivot_vectors, ((0, 0), (0, points.shape[1] - pivot_vectors.shape[1]))
        )
        distance_matrix = np.stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in padded_pivots], axis=1
        )
        return to_list_array(
            np.arange(len(points) + 1) * len(pivot_vectors), distance_matrix.ravel()
        )

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k)

    distances = make_batch_udf(candidates, compute_pivot_distances, "array<double>")(
        "vector"
    ).alias("distances")
    query_table, candidate_table = (
        materialize(df.select("vec_id", "vector", distances))
        for df in (queries, candidates)
    )
    num_blocks = {
        "query_block": group_count(query_table.rows, queries_per_block),
        "candidate_block": group_count(candidate_table.rows, candidates_per_block),
    }

    def group_by_block_pair(df: DataFrame, block_col: str, other_col: str):
        other_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks[other_col] - 1)))
        return (
            df.withColumn(block_col, hash_bucket("vec_id", num_blocks[block_col]))
            .withColumn(other_col, other_ids)
            .groupBy(*num_blocks)
        )

    block_top_k = (
        group_by_block_pair(query_table.read(), "query_block", "candidate_block")
        .cogroup(
            group_by_block_pair(
                candidate_table.read(), "candidate_block", "query_block"
            )
        )
        .applyInArrow(search_block, "query_id long, vec_id long, score long")
    )
    # Spark applies the rank limit before and after the shuffle, so each task emits at most k rows per query.
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return block_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class PivotTable:
    """A block of candidates indexed by their pivot distances. ``scored`` counts the inner products computed."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._distances = np.ascontiguousarray(distances.T)
        sq_norms = np.square(vectors, dtype=float).sum(axis=1)
        self._squares = sq_norms + _ROUNDING_MARGIN * (
            sq_norms + distances.max(axis=1) ** 2
        )
        self.scored = 0

    def best(
        self, query_id: int, vector: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of a query's top ``k`` candidates."""
        min_distances = np.zeros(len(self._ids))
        for candidate_distances, query_distance in zip(self._distances, distances):
            np.maximum(
                min_distances,
                np.abs(candidate_distances - query_distance),
                out=min_distances,
            )
        sq_norm = np.square(vector, dtype=float).sum()
        upper_bounds = (
            sq_norm
            + _ROUNDING_MARGIN * (sq_norm + distances.max() ** 2)
            + self._squares
            - min_distances**2
        ) / 2
        if sq_norm * self._squares.max() > (_MAX_SCORE / 2) ** 2:
            # Scores may overflow int64, so use Python's arbitrary-precision integers.
            vector = vector.astype(object)
            upper_bounds = upper_bounds.clip(-_MAX_SCORE)
        pending = np.argsort(-upper_bounds)
        pending = pending[self._ids[pending] != query_id]

        ids = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        batch_size = max(k, _INITIAL_BATCH_SIZE)
        while len(pending):
            rows = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            products = (
                (self._vectors[rows] @ vector)
                .clip(-_MAX_SCORE, _MAX_SCORE)
                .astype(np.int64)
            )
            self.scored += len(rows)
            if len(scores) == k:
                rows = rows[products >= scores[-1]]
                products = products[products >= scores[-1]]
            ids = np.append(ids, self._ids[rows])
            scores = np.append(scores, products)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            # Keep candidates whose bound equals the k-th score, since they could win the tie with a lower id.
            pending = pending[upper_bounds[pending] >= scores[-1]]
        return ids, scores


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidate_vectors = _to_padded_matrix(candidates["vector"])
        query_vectors = _to_padded_matrix(queries["vector"], candidate_vectors.shape[1])
        candidate_vectors = np.pad(
            candidate_vectors,
            ((0, 0), (0, query_vectors.shape[1] - candidate_vectors.shape[1])),
        )
        pivot_table = PivotTable(
            candidates["vec_id"].to_numpy(),
            candidate_vectors,
            _to_padded_matrix(candidates["distances"]),
        )
        for query_id, vector, distances in zip(
            queries["vec_id"].to_numpy(),
            query_vectors,
            _to_padded_matrix(queries["distances"]),
        ):
            ids, scores = pivot_table.best(query_id, vector, distances, k)
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sample, using the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(num_pivots - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


def _to_padded_matrix(
    list_array: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    offsets, values = from_list_array(list_array)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
