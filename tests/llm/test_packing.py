"""Tests for sequence packing against sequential best-fit decreasing, and for reconstructing packed documents."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterlake.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from meterlake.llm.queries import WORD_TOKENIZER
from meterlake.llm.vocabulary import tokenizer_file
from tests.llm import corpora


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


def get_validated_sequence_lengths(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sorted token counts."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sorted(sequence_lengths.values())


def best_fit_decreasing(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        if candidate_loads:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


@pytest.fixture(scope="module")
def lengths():
    """Return piece lengths, two thirds log-normally distributed and one third identical."""
    rng = random.Random(1)
    return [min(int(rng.lognormvariate(3.5, 0.9)) + 1, 200) for _ in range(2000)] + [
        37
    ] * 1000


def test_single_sweep_matches_best_fit_decreasing(spark, lengths):
    assert get_validated_sequence_lengths(
        pack_pieces(make_pieces_df(spark, lengths), 200).collect(), 200
    ) == best_fit_decreasing(lengths, 200)


def test_multiple_sweeps_approximate_best_fit_and_are_independent_of_partitioning(
    spark, lengths
):
    pieces_df = make_pieces_df(spark, lengths)
    packed_rows, repartitioned_rows = (
        pack_pieces(df, 200, rows_per_sweep=250).collect()
        for df in (pieces_df, pieces_df.repartition(7))
    )
    assert sorted(row.doc_id for row in packed_rows) == list(range(len(lengths)))
    assert len(get_validated_sequence_lengths(packed_rows, 200)) <= 1.01 * len(
        best_fit_decreasing(lengths, 200)
    )
    assert sorted(packed_rows) == sorted(repartitioned_rows)


def test_edge_case_documents_round_trip_through_packing(spark):
    path = tokenizer_file(WORD_TOKENIZER)
    texts = dict(enumerate([*corpora.EDGE_CASE_TEXTS, "a " * 511, "a " * 512]))
    documents_df = corpora.rows(
        spark, [*texts.items(), (3, texts[3]), (None, "nameless")]
    ).withColumn("piece", F.lit("mine"))
    packed_df = pack_pieces(
        tokenize_and_split(documents_df, path, 1, 512).withColumn(
            "offset", F.lit("mine")
        ),
        512,
    )
    sequences = dict(assemble_sequences(packed_df).drop("offsets").collect())
    plan = packed_df.drop("ids").collect()
    get_validated_sequence_lengths(plan, 512)

    restored_ids = defaultdict(list)
    for row in sorted(plan):
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert row.start == 512 * row.piece == len(restored_ids[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        restored_ids[row.doc_id] += ids
    reference_tokenizer = Tokenizer.from_file(path)
    assert restored_ids == {
        doc_id: [*reference_tokenizer.encode(text or "").ids, 1]
        for doc_id, text in texts.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                corpora.documents(spark, []), tokenizer_file(WORD_TOKENIZER), 1
            )
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 201])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 200"):
        pack_pieces(make_pieces_df(spark, [5, length]), 200)
