"""Tests for the Jaccard join, MinHash and connected components against an all-pairs reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.llm import tables
from meterlake.llm.components import connected_components
from meterlake.llm.hashing import shingle_hashes
from meterlake.llm.jaccard import jaccard_join
from meterlake.llm.minhash import MinHash
from meterlake.operators import balancing
from tests.llm import corpora

text_strategy = st.lists(
    st.sampled_from(["a", "A", "É", "é", "\0", "longerword", " ", " ", "\x0b", "\xa0"])
).map("".join)


def as_set(df):
    rows = df.collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


@settings(deadline=None, database=None)
@given(text_strategy, text_strategy, st.integers(1, 4))
def test_hashing_preserves_shingle_overlap(left, right, shingle_size):
    hash_sets = [
        set(shingle_hashes(text.encode(), shingle_size)) for text in (left, right)
    ]
    shingle_sets = [corpora.shingle_set(text, shingle_size) for text in (left, right)]
    assert (len(hash_sets[0]), len(hash_sets[0] & hash_sets[1])) == (
        len(shingle_sets[0]),
        len(shingle_sets[0] & shingle_sets[1]),
    )


@pytest.mark.parametrize(("words", "threshold"), [(3, "0.9"), (1, "0.6")])
def test_jaccard_join_finds_all_pairs_with_small_tiles_and_no_broadcast(
    spark, monkeypatch, words, threshold
):
    monkeypatch.setattr(tables, "BROADCAST_LIMIT_ROWS", -1)
    # Include every prefix of one text so that pairs fall exactly on the threshold and span every band boundary.
    prefixes = [" ".join(f"p{i}" for i in range(size)) for size in range(1, 90)]
    texts = dict(enumerate(corpora.generate_near_duplicates(words, 30) + prefixes))
    matches = jaccard_join(
        corpora.documents(spark, texts),
        words,
        float(threshold),
        sets_per_tile=4,
        block_bytes=40_000,
    )
    assert as_set(matches.classes()) == corpora.reference_duplicate_clusters(
        texts, words, threshold
    )

    min_id_by_shingles = {
        corpora.shingle_set(text, words): doc_id
        for doc_id, text in reversed(texts.items())
    }
    overlaps = (
        (
            *sorted([min_id_by_shingles[left], min_id_by_shingles[right]]),
            len(left & right),
            len(left | right),
        )
        for left, right in combinations(min_id_by_shingles, 2)
    )
    assert as_set(matches.pairs()) == {
        pair for pair in overlaps if pair[2] >= Fraction(threshold) * pair[3]
    }


@pytest.mark.parametrize(
    "join", [jaccard_join, MinHash().join], ids=["pigeonhole", "minhash"]
)
def test_joins_handle_edge_cases_and_column_name_collisions(spark, join):
    texts = dict(
        enumerate(
            [
                *corpora.generate_near_duplicates(5),
                *corpora.EDGE_CASE_TEXTS,
                *corpora.EDGE_CASE_TEXTS,
                corpora.LONG_TEXT[99:],
            ],
            -9,
        )
    )
    documents_df = corpora.rows(
        spark, [*texts.items(), (3, texts[3]), (4, None), (None, texts[0])]
    )
    colliding_df = documents_df.withColumns(
        {
            name: F.lit("mine")
            for name in ("component_id", "copies", "key", "fingerprint")
        }
    )
    assert as_set(join(colliding_df).classes()) == corpora.reference_duplicate_clusters(
        texts, 5, "0.8"
    )


@pytest.mark.parametrize(
    "join", [jaccard_join, MinHash().join], ids=["pigeonhole", "minhash"]
)
def test_joins_return_no_rows_for_empty_input(spark, join):
    matches = join(corpora.documents(spark, []))
    assert matches.classes().collect() == matches.pairs().collect() == []


def test_minhash_estimates_jaccard_similarity(spark):
    rng, minhash = random.Random(7), MinHash()
    text = corpora.generate_text(rng, 1500)
    pairs = [
        (text, corpora.apply_random_edits(rng, text, num_edits))
        for num_edits in range(0, 1200, 30)
    ]
    fingerprints_df = minhash.fingerprint(
        spark.createDataFrame(pairs, "one string, other string"),
        {"a": "one", "b": "other"},
    )
    errors = []
    for left, right, estimate in fingerprints_df.select(
        "one", "other", minhash.likeness("a", "b")
    ).collect():
        shingle_sets = corpora.shingle_set(left, 5), corpora.shingle_set(right, 5)
        errors.append(
            estimate
            - len(shingle_sets[0] & shingle_sets[1])
            / len(shingle_sets[0] | shingle_sets[1])
        )
    assert max(map(abs, errors)) < 0.16
    assert abs(sum(errors) / len(errors)) < 0.05


def test_fingerprint_handles_edge_case_texts(spark):
    documents_df = corpora.rows(
        spark, [(None, text) for text in corpora.EDGE_CASE_TEXTS * 2]
    ).withColumn("fingerprint", F.lit(0))
    rows = [
        (row.text, bytes(row.fingerprint))
        for row in MinHash().fingerprint(documents_df).collect()
    ]
    fingerprint_by_text = dict(rows)
    assert len(rows) == 2 * len(set(rows))
    assert (
        fingerprint_by_text[None]
        == fingerprint_by_text[""]
        == fingerprint_by_text[" \t\n"]
    )
    assert len(set(fingerprint_by_text.values())) == len(corpora.EDGE_CASE_TEXTS) - 2
    assert MinHash().fingerprint(documents_df.limit(0)).collect() == []


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(8).sample(range(200), 200)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])] + [
        (999, node) for node in range(900, 999)
    ]
    component_by_node = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, parent long")
        ).collect()
    )
    assert component_by_node == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        range(901, 1000), 900
    )


def test_salted_joins_preserve_skewed_duplicate_clusters(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_LIMIT_ROWS", -1)
    monkeypatch.setattr(balancing, "LEAST_ROWS_PER_TASK", 1)
    base_text = " ".join(f"w{i}" for i in range(60))
    texts = dict(
        enumerate(
            [base_text] * 60
            + [f"{base_text} end{i}" for i in range(60)]
            + corpora.EDGE_CASE_TEXTS
        )
    )
    matches = jaccard_join(corpora.documents(spark, texts), sets_per_tile=16)
    assert as_set(matches.classes()) == corpora.reference_duplicate_clusters(
        texts, 5, "0.8"
    )
