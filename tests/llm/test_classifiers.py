"""Tests for the quality and toxicity classifiers, evaluated on held-out synthetic texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm import training
from meterlake.llm.quality import QualityModel
from meterlake.llm.toxicity import ToxicityModel, log_count_ratios
from meterlake.llm.training import TrainingSample
from tests.llm import corpora

LABEL_SCHEMA = "doc_id long, mark int"


def shouted(chance, text):
    return " ".join(word.upper() + chance.choice(["!!", "$$"]) for word in text.split())


def with_insult(chance, text):
    """Append a synthetic insult with a random numeric suffix, so its exact form varies between texts."""
    return f"{text} {chance.choice(['Grobnak', 'FLURGLE', '*snorvel'])}{chance.randrange(10**6)}!"


@pytest.mark.parametrize(
    ("model", "spoil"), [(QualityModel, shouted), (ToxicityModel, with_insult)]
)
def test_classifies_held_out_texts_and_scores_edge_cases(
    spark, monkeypatch, model, spoil
):
    monkeypatch.setattr(training, "_ROWS_PER_SHARD", 100)
    rng = random.Random(1)
    clean_texts = [corpora.generate_text(rng, rng.randint(10, 80)) for _ in range(400)]
    texts = [text if n % 4 else spoil(rng, text) for n, text in enumerate(clean_texts)]
    documents_df = corpora.documents(spark, [*texts, None])
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(300)] + [(400, 0)], LABEL_SCHEMA
    )
    fitted_model = model.fit(documents_df, labels_df, "mark")
    held_out_rows = fitted_model.score(
        documents_df.filter("doc_id BETWEEN 300 AND 399")
    ).collect()
    assert [row.predicted for row in held_out_rows] == [
        int(row.doc_id % 4 == 0) for row in held_out_rows
    ]

    edge_case_df = corpora.rows(
        spark, [(None, text) for text in corpora.EDGE_CASE_TEXTS * 2]
    ).withColumn("score", F.lit("mine"))
    scores = [
        (row.text or "", row.score)
        for row in fitted_model.score(edge_case_df).collect()
    ]
    assert (
        len(scores) == 2 * len(corpora.EDGE_CASE_TEXTS)
        and len(set(scores)) == len(corpora.EDGE_CASE_TEXTS) - 1
    )
    assert all(0 <= score <= 1 for _, score in scores)


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
def test_fit_handles_empty_and_single_class_labels(spark, model):
    documents_df = corpora.documents(spark, ["one text", None])
    empty_df = corpora.documents(spark, [])
    untrained_model = model.fit(
        empty_df, spark.createDataFrame([], LABEL_SCHEMA), "mark"
    )
    assert (
        untrained_model.score(documents_df).select("score", "predicted").collect()
        == [(0.5, 1)] * 2
    )
    assert untrained_model.score(empty_df).collect() == []
    single_class_model = model.fit(
        documents_df, spark.createDataFrame([(0, 0)], LABEL_SCHEMA), "mark", epochs=1
    )
    assert [
        row.predicted for row in single_class_model.score(documents_df).collect()
    ] == [0, 0]


def test_training_sample_respects_size_limit_and_skips_invalid_labels(spark):
    documents_df = corpora.rows(spark, [(n, "text") for n in [*range(50), 3, None]])
    invalid_labels = [(0, None), (1, 2), (2, 0), (2, 1), (None, 1), (99, 1)]
    labels_df = spark.createDataFrame(
        [(n, 1) for n in [*range(3, 50), 4]] + invalid_labels, LABEL_SCHEMA
    )
    sample_df = TrainingSample.draw(documents_df, labels_df, "mark", 100).stored.read()
    assert sorted(row.doc_id for row in sample_df.collect()) == list(range(3, 50))
    assert TrainingSample.draw(documents_df, labels_df, "mark", 10).rows == 10


def test_gradient_descent_shuffles_texts_once_and_uses_all_in_every_epoch(
    spark, monkeypatch
):
    monkeypatch.setattr(training, "_ROWS_PER_SHARD", 10)
    edge_case_rows = [
        (0, None),
        (1, ""),
        (2, "x"),
        (2, None),
        (3, "xxx"),
        (None, "x" * 30),
    ]
    documents_df = corpora.rows(
        spark, edge_case_rows + [(n, "x" * n) for n in range(2, 30)]
    )
    sample = TrainingSample.draw(
        documents_df,
        spark.createDataFrame([(n, 1) for n in [*range(30), 3, None]], LABEL_SCHEMA),
        "mark",
        50,
    )

    def set_length_weight(weights, length, label, learning_rate):
        weights[length] = 1

    def run_reference_epoch(weights, texts, labels):
        weights[[len(text) for text in texts]] = 1
        return weights * len(texts)

    initial_weights = expected = np.zeros(31, np.float32)
    for _ in range(3):
        expected = sample.total(run_reference_epoch, expected) / sample.rows
    assert np.flatnonzero(expected).tolist() == [0, *range(2, 30)]

    jvm_context = spark.sparkContext._jsc.sc()
    cached_rdd_count = jvm_context.getPersistentRDDs().size()
    last_shuffle_id = jvm_context.newShuffleId()
    assert (
        sample.descend(initial_weights, 3, set_length_weight, len).tolist()
        == expected.tolist()
    )
    # Expect one shuffle to shard the texts, plus one per epoch to aggregate the weights.
    assert jvm_context.newShuffleId() - last_shuffle_id - 1 == 1 + 3
    assert jvm_context.getPersistentRDDs().size() <= cached_rdd_count


def test_log_count_ratios_are_signed_by_class_and_zero_for_rare_features():
    ratios = log_count_ratios(
        np.array([[95, 0, 50, 1, 0], [0, 95, 50, 0, 1]], np.float32)
    )
    assert ratios.tolist() == pytest.approx([-np.log(20), np.log(20), 0, 0, 0])
