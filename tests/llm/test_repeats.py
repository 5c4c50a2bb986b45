"""Tests for suffix arrays, LCP interval trees and repeated passage removal against brute-force references."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.llm import repeats, tables
from meterlake.llm.repeats import remove_repeats, repeat_groups
from meterlake.llm.suffix_array import LcpIntervalTree
from meterlake.operators import balancing
from tests.llm import corpora

short_texts_strategy = st.lists(st.text("ab\0", max_size=30), min_size=1, max_size=5)


def collect_removals(df):
    return {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    }


def reference_maximal_repeats(texts, min_length):
    occurrences_by_substring = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences_by_substring[text[start:end]].add((doc_id, start))

    def is_maximal(adjacent_chars):
        return len(set(adjacent_chars)) > 1 or "" in adjacent_chars

    return {
        (len(substring), frozenset(occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if len(occurrences) > 1
        and is_maximal([texts[doc_id][:start][-1:] for doc_id, start in occurrences])
        and is_maximal(
            [
                texts[doc_id][start + len(substring) :][:1]
                for doc_id, start in occurrences
            ]
        )
    }


@settings(deadline=None, database=None)
@given(short_texts_strategy, st.integers(1, 9))
def test_lcp_tree_finds_all_occurrences_of_every_maximal_repeat(texts, min_length):
    tree = LcpIntervalTree(
        [text.encode() for text in texts], np.arange(len(texts)), min_length
    )
    actual = [
        (length, frozenset(zip(doc_ids, offsets)))
        for length, doc_ids, offsets in tree.maximal_repeats()
    ]
    assert len(actual) == len(set(actual))
    assert set(actual) == reference_maximal_repeats(texts, min_length)


@settings(deadline=None, database=None)
@given(short_texts_strategy, st.integers(1, 9))
def test_lcp_tree_finds_spans_repeated_from_earlier_documents(texts, min_length):
    tree = LcpIntervalTree(
        [text.encode() for text in texts], -np.arange(len(texts)), min_length
    )
    removals = corpora.reference_repeat_removal(
        {-i: text for i, text in enumerate(texts)}, min_length
    )
    assert set(zip(*tree.later_occurrences())) == {
        (-doc_id, *span) for doc_id, (spans, _) in removals.items() for span in spans
    }


def test_remove_repeats_matches_hand_computed_example(spark):
    texts = {
        5: "abcdef",
        -2: "xxbcdexx",
        9: "cdefxxbc",
        11: "qrstqrst",
        12: "ab",
        13: "cd",
    }
    assert collect_removals(
        remove_repeats(corpora.documents(spark, texts), min_length=4)
    ) == {
        -2: ([], b"xxbcdexx"),
        5: ([(1, 5)], b"af"),
        9: ([(0, 8)], b""),
        11: ([], b"qrstqrst"),
        12: ([], b"ab"),
        13: ([], b"cd"),
    }


def test_handles_edge_cases_and_column_name_collisions(spark):
    texts = dict(
        enumerate(
            [
                *corpora.generate_near_duplicates(1),
                *corpora.EDGE_CASE_TEXTS,
                *corpora.EDGE_CASE_TEXTS,
                "x" * 60 + "y",
            ]
        )
    )
    documents_df = corpora.rows(
        spark, [*texts.items(), (3, texts[3]), (4, ""), (None, texts[0])]
    )
    colliding_df = documents_df.withColumns(
        {name: F.lit("mine") for name in ("removed", "kept", "home", "start", "block")}
    )
    result_df = remove_repeats(colliding_df, block_bytes=50_000).cache()
    assert result_df.count() == len(texts)
    assert collect_removals(result_df) == corpora.reference_repeat_removal(texts, 50)
    assert result_df.select("home", "start", "block").distinct().collect() == [
        ("mine",) * 3
    ]


def test_frequent_passage_is_split_across_bounded_suffix_arrays(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_LIMIT_ROWS", -1)
    monkeypatch.setattr(balancing, "LEAST_ROWS_PER_TASK", 1)
    rng = random.Random(2)
    passage = corpora.generate_text(rng, 7)
    texts = {
        doc_id: f"{corpora.generate_text(rng, 6)} {passage} {corpora.generate_text(rng, 6, 3)}"
        for doc_id in range(400)
    }
    documents_df = corpora.documents(spark, texts)
    assert collect_removals(
        remove_repeats(documents_df, home_bytes=4000, block_bytes=9000)
    ) == corpora.reference_repeat_removal(texts, 50)
    _, grouped_segments = repeats._partition_segments(documents_df, 50, 4000, 9000)
    assert (
        grouped_segments.agg(F.sum(F.length("text")).alias("bytes"))
        .agg(F.max("bytes"))
        .first()[0]
        < 8000
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    # The leading characters share their last byte and the trailing characters share their first two,
    # so the byte-level match starts and ends mid-character.
    documents_df = corpora.documents(spark, ["ämatch€", "¤match₭"])
    assert collect_removals(remove_repeats(documents_df, 5))[1] == (
        [(1, 9)],
        b"\xc2\xad",
    )
    assert collect_removals(remove_repeats(documents_df, 5, whole_characters=True))[
        1
    ] == ([(2, 7)], "¤₭".encode())


def test_repeat_groups_include_all_occurrences_of_nested_repeats(spark):
    rng = random.Random(3)
    inner = corpora.generate_text(rng, 30)
    suffix = corpora.generate_text(rng, 40)
    texts = [
        f"A{inner}-{suffix}A",
        f"BB{inner}B",
        f"CCC{inner}-{suffix}C{inner}",
        f"BB{inner}B",
        "unrelated " * 20,
    ]
    groups = defaultdict(set)
    for row in repeat_groups(
        corpora.documents(spark, texts), block_bytes=500
    ).collect():
        groups[row.repeat_id, row.length].add((row.doc_id, row.start))

    def make_group_key(text):
        return hashlib.sha256(text.encode()).hexdigest(), len(text)

    assert groups == {
        make_group_key(inner): {
            (0, 1),
            (1, 2),
            (2, 3),
            (2, len(texts[2]) - len(inner)),
            (3, 2),
        },
        make_group_key(f"{inner}-{suffix}"): {(0, 1), (2, 3)},
        make_group_key(texts[1]): {(1, 0), (3, 0)},
    }


@pytest.mark.parametrize("operator", [remove_repeats, repeat_groups])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(corpora.documents(spark, [])).collect() == []
