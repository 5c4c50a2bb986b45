"""Tests for token counting, encoding and decoding against the tokenizers library and a reference BPE."""

from __future__ import annotations

import json
import random
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterlake.llm.bpe_automaton import TokenAutomaton
from meterlake.llm.encoding import Decoder, Encoder, decode, encode, round_trip
from meterlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from meterlake.llm.token_counts import TokenCounter, count_tokens
from meterlake.llm.vocabulary import FragmentCache, Vocabulary, tokenizer_file
from tests.llm import corpora

both_tokenizers = pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])

EDGE_CASE_FRAGMENTS = [
    *"asA'l1.<= \n\t\x1c\x85\xa0 ̸́éÉ×ßΣİ",
    "re",
    "</w>",
    "<|endoftext|>",
    "<|startoftext|>",
]
edge_case_texts_strategy = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text()
)


@cache
def tools(name):
    vocabulary = Vocabulary.load(tokenizer_file(name))
    return (
        Tokenizer.from_file(tokenizer_file(name)),
        TokenCounter(vocabulary),
        Encoder(vocabulary),
        Decoder(vocabulary),
    )


def reference_bpe_merge(word, merges):
    for left, right, merged in merges:
        tokens = []
        for token in word:
            if tokens and (tokens[-1], token) == (left, right):
                tokens[-1] = merged
            else:
                tokens.append(token)
        word = tokens
    return word


@both_tokenizers
@settings(deadline=None, database=None, max_examples=300)
@given(edge_case_texts_strategy)
def test_matches_reference_tokenizer_on_edge_case_texts(name, texts):
    reference_tokenizer, counter, encoder, decoder = tools(name)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    offsets, ids = encoder.encode([text.encode() for text in texts])
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert counter.count([text.encode() for text in texts]).to_pylist() == list(
        map(len, expected)
    )
    assert decoder.decode(offsets, ids).to_pylist() == reference_tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_reference_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    merges = [
        (rng.randrange(merged), rng.randrange(merged), merged)
        for merged in range(2, 14)
    ]
    automaton = TokenAutomaton([0, 1], merges)
    for word in (
        word for length in range(10) for word in product([0, 1], repeat=length)
    ):
        assert automaton.encode(word) == reference_bpe_merge(word, merges)


@both_tokenizers
def test_handles_edge_cases_and_column_name_collisions(spark, name):
    path = tokenizer_file(name)
    reference_tokenizer = tools(name)[0]
    documents_df = corpora.rows(
        spark, [(None, text) for text in corpora.EDGE_CASE_TEXTS * 2]
    )
    colliding_df = documents_df.withColumns(
        {column: F.lit("mine") for column in ("ids", "n_tokens", "decoded", "other")}
    )
    decoded_df = decode(
        encode(count_tokens(colliding_df, path), path), path
    ).withColumnRenamed("decoded", "decoded_apart")
    result_rows = round_trip(decoded_df, path).collect()
    assert len(result_rows) == 2 * len(corpora.EDGE_CASE_TEXTS)
    for row in result_rows:
        ids = reference_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.n_tokens, row.other) == (ids, len(ids), "mine")
        assert row.packed_ids == b"".join(
            token_id.to_bytes(4, "little") for token_id in ids
        )
        assert (
            row.decoded
            == row.decoded_apart
            == reference_tokenizer.decode(ids, skip_special_tokens=False)
        )


def test_null_and_unknown_ids_are_skipped(spark):
    ids_df = spark.createDataFrame(
        [[None], [[]], [[0, None, -1, 10**6, 1]]], "ids array<int>"
    )
    assert [
        row.decoded for row in decode(ids_df, tokenizer_file(WORD_TOKENIZER)).collect()
    ] == ["", "", '! "']


@pytest.mark.parametrize("operator", [count_tokens, encode, round_trip])
def test_empty_input_returns_no_rows(spark, operator):
    assert (
        operator(corpora.documents(spark, []), tokenizer_file(BYTE_TOKENIZER)).collect()
        == []
    )


def test_full_cache_evicts_rare_fragments_and_returns_correct_results():
    cache_misses = []
    length_cache = FragmentCache(
        lambda fragment: cache_misses.append(fragment) or len(fragment),
        pa.int32(),
        capacity=4,
    )
    for size in range(2, 20):
        assert length_cache.results(
            pa.array([b"a", b"b" * size, b"a"])
        ).to_pylist() == [1, size, 1]
    assert length_cache.results(pa.array([b"bb"])).to_pylist() == [2]
    assert (cache_misses.count(b"a"), cache_misses.count(b"bb")) == (1, 2)


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_text("utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported kind"):
        Vocabulary.load(str(tmp_path / "other.json"))
