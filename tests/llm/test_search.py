"""Tests for top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from meterlake.llm.search import PivotTable, quantise, top_inner_products

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def reference_top_k(vectors, k):
    quantised = {
        vec_id: [math.floor(1024 * component) for component in vector]
        for vec_id, vector in vectors.items()
    }
    for query_id, query in quantised.items():
        candidate_ids = quantised.keys() - {query_id}
        scores = sorted(
            (-sum(a * b for a, b in zip(query, quantised[candidate_id])), candidate_id)
            for candidate_id in candidate_ids
        )
        yield from (
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(scores[:k], 1)
        )


def test_handles_ties_duplicates_and_edge_case_vectors_across_blocks(spark):
    rng = random.Random(1)
    vectors = {
        vec_id: [rng.randint(-2, 2) / 3 for _ in range(3)] for vec_id in range(-20, 100)
    }
    vectors |= dict.fromkeys(range(100, 160), [0.5, 0.5, -0.25]) | {
        200: [],
        201: [9.0],
        202: [3e10, 0.0, 1.0, -7.5],
    }
    invalid_rows = [
        (300, None),
        (301, [1.0, None]),
        (302, [math.nan]),
        (303, [-math.inf]),
        (None, [1.0]),
    ]
    input_df = spark.createDataFrame(
        [*vectors.items(), (5, vectors[5]), *invalid_rows], VECTOR_SCHEMA
    )
    valid_df = quantise(input_df.withColumns({"vector": F.lit(0), "score": F.lit(0)}))
    result_df = top_inner_products(
        valid_df, valid_df, k=7, pivots=5, candidates_per_block=90, queries_per_block=70
    )
    assert sorted(result_df.collect()) == sorted(reference_top_k(vectors, 7))


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = quantise(
        spark.createDataFrame([(1, [1.0]), (2, [-0.0001])], VECTOR_SCHEMA)
    )
    assert sorted(top_inner_products(vectors_df, vectors_df).collect()) == [
        (1, 1, 2, -1024),
        (2, 1, 1, -1024),
    ]
    empty_df = vectors_df.limit(0)
    single_vector_df = vectors_df.filter("vec_id = 1")
    for queries_df, candidates_df in [
        (empty_df, vectors_df),
        (vectors_df, empty_df),
        (single_vector_df, single_vector_df),
    ]:
        assert top_inner_products(queries_df, candidates_df).collect() == []


def test_scores_are_clamped_to_int64_range(spark):
    vectors_df = quantise(
        spark.createDataFrame([(1, [1e30]), (2, [1e9]), (3, [-1e30])], VECTOR_SCHEMA)
    )
    result_df = top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df)
    assert sorted(result_df.collect()) == [(1, 1, 2, 2**63 - 1), (1, 2, 3, 1 - 2**63)]


def test_prunes_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(0, 1000, (40, 16)).repeat(200, axis=0)
        + rng.normal(0, 30, (8000, 16))
    ).astype(int)
    distances = np.linalg.norm(vectors[:, None] - vectors[::200], axis=2)
    table = PivotTable(np.arange(8000), vectors, distances)
    for query_id in range(7, 8000, 400):
        expected = [
            vec_id
            for vec_id in np.argsort(-(vectors @ vectors[query_id]), kind="stable")
            if vec_id != query_id
        ][:10]
        assert (
            table.best(query_id, vectors[query_id], distances[query_id], 10)[0].tolist()
            == expected
        )
    assert table.scored < 0.1 * 20 * 8000
