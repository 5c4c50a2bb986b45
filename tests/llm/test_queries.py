"""Tests for the corpus queries on realistic data, and for the pipeline on test cases derived from that data."""

from __future__ import annotations

import hashlib
import zlib
from functools import cache

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from meterlake.llm import queries
from meterlake.llm.tables import materialize
from meterlake.llm.vocabulary import tokenizer_file
from meterlake.sources.readers import read_table
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm import corpora


@cache
def texts_in(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def digest(data):
    return hashlib.sha256(data).hexdigest()


def test_token_counts_and_encodings_match_reference_tokenizers(spark, sample_dir):
    byte_tokenizer = Tokenizer.from_file(tokenizer_file(queries.BYTE_TOKENIZER))
    word_tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    expected_counts, expected_digests = [], []
    for doc_id, text in texts_in(sample_dir).items():
        count = len(byte_tokenizer.encode(text).ids)
        ids = word_tokenizer.encode(text).ids
        expected_counts.append((doc_id, len(text.encode()), count, count > 1024))
        decoded = word_tokenizer.decode(ids, skip_special_tokens=False)
        expected_digests.append(
            (doc_id, len(ids), digest(np.array(ids, "<u4")), digest(decoded.encode()))
        )
    assert_rows(queries.document_token_counts(spark, sample_dir), expected_counts)
    assert_rows(queries.encoding_digests(spark, sample_dir), expected_digests)


def test_repeated_passages_match_brute_force(spark, sample_dir):
    texts = texts_in(sample_dir)
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            digest(retained_bytes),
        )
        for doc_id, (spans, retained_bytes) in corpora.reference_repeat_removal(
            texts, 50
        ).items()
    ]
    assert_rows(queries.repeated_passage_cuts(spark, sample_dir), expected)


def test_near_duplicate_components_match_brute_force(spark, sample_dir):
    expected = corpora.reference_duplicate_clusters(texts_in(sample_dir), 3, "0.9")
    assert_rows(queries.near_duplicate_components(spark, sample_dir), expected)


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create("embeddings")
    assert_matches_sql(
        queries.nearest_embeddings(spark, sample_dir),
        connection,
        queries.NEAREST_EMBEDDINGS_SQL,
    )


def test_packed_sequence_count_is_near_lower_bound(spark, sample_dir):
    plan_df = queries.document_packing(spark, sample_dir)
    num_tokens, num_sequences = plan_df.agg(
        F.sum("length"), F.countDistinct("sequence_id")
    ).first()
    assert num_tokens / 4096 <= num_sequences <= 1.01 * num_tokens / 4096 + 1


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_held_out_recall_is_high_for_both_classes(
    spark, tables_root, query, label, folds, fold
):
    data_dir = f"{tables_root}/sf0.1"
    scored_pdf = (
        query(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert (
        (held_out_pdf.predicted == held_out_pdf[label])
        .groupby(held_out_pdf[label])
        .mean()
        > 0.9
    ).all()


def test_toxicity_model_trained_on_small_sample_generalizes_to_another_corpus(
    spark, sample_dir, tables_root
):
    documents_df, labels_df = (
        read_table(spark, f"{tables_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    unseen_df = documents_df.join(
        read_table(spark, sample_dir, "documents"), "text", "left_anti"
    ).join(labels_df, "doc_id")
    positive_rate_by_label = dict(
        queries.toxicity_model(spark, sample_dir)
        .score(unseen_df)
        .groupBy("toxic")
        .avg("predicted")
        .collect()
    )
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.005


def test_each_pipeline_stage_removes_only_targeted_content(spark, sample_dir):
    labelled_df = read_table(spark, sample_dir, "documents").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    clean_rows = (
        labelled_df.where(
            "quality = 1 AND toxic = 0 AND lang = 'en' AND n_chars > 3000"
        )
        .orderBy("doc_id")
        .take(4)
    )
    # Take every other word of each clean document so the result shares no passage with any other text.
    first, second, third, passage = (
        " ".join(row.text.split()[40:400:2]) for row in clean_rows
    )
    texts = {
        1: first,
        2: f"{second} é{passage}",
        3: f"{third} ©{passage}",
        4: first,
        5: f"{first} the end",
        # Synthetic toxic and low-quality examples.
        6: f"{second} stupid idiot and worthless pathetic moron",
        7: "### ".join(third.split()),
    }
    colliding_columns = {
        name: F.lit("mine")
        for name in ("score", "predicted", "removed", "kept", "own", "component_id")
    }
    input_df = corpora.rows(spark, [*texts.items(), (1, first), (None, third)])
    documents_df = input_df.withColumn("n_chars", F.length("text").cast("long"))
    documents_df, retained_ids_by_stage = (
        documents_df.withColumns(colliding_columns),
        [],
    )
    expected_dtypes = documents_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, sample_dir)).read()
        retained_ids_by_stage.append(
            {row.doc_id for row in documents_df.collect()} - {None}
        )
        assert documents_df.dtypes == expected_dtypes

    assert retained_ids_by_stage == [
        {1, 2, 3, 4, 5, 7},
        {1, 2, 3, 4, 5},
        {1, 2, 3},
        {1, 2, 3},
    ]
    expected_texts = {1: first, 2: texts[2], 3: f"{third} ©"}
    assert_rows(
        documents_df,
        [
            (doc_id, text, len(text), *["mine"] * len(colliding_columns))
            for doc_id, text in expected_texts.items()
        ],
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(
            spark, documents_df, sample_dir
        ).collect()
    } == {1, 2, 3}


def test_deduplication_stages_preserve_null_and_empty_texts(spark, sample_dir):
    documents_df = corpora.documents(
        spark, [None, None, "", "", corpora.LONG_TEXT, corpora.LONG_TEXT[:999]]
    )
    assert_rows(
        corpus_pipeline.drop_near_duplicates(spark, documents_df, sample_dir),
        documents_df,
    )
    assert_rows(
        corpus_pipeline.cut_repeated_passages(spark, documents_df, sample_dir),
        documents_df.where("doc_id < 5"),
    )


def test_pipeline_returns_no_rows_for_empty_input(spark, sample_dir, tmp_path):
    for table in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
