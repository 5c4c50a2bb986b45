"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams" (2012). N-grams are extracted within words, ignoring case
and punctuation, so that they also match inflected and stylised forms. Each feature is the square root of
an n-gram's length-normalised frequency, so a single word carries less weight in a long text than in a short one.
The ratios are computed from the same features, and SGD is initialised with the naive Bayes model (uniform
weights). Both choices matter most when labelled data is scarce.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from meterlake.llm.hashing import character_gram_buckets
from meterlake.llm.training import SAMPLE_ROWS, TrainingSample, with_prediction
from meterlake.llm.workers import make_scalar_udf, utf8

_BUCKET_BITS = 20
_GRAM_LENGTHS = (4, 5, 6, 7, 8)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

# Additive smoothing: a pseudocount per n-gram that raises its likelihood equally in both classes.
_SMOOTHING = 10
# G-test critical value at p = 0.001. N-grams below this threshold get a ratio of 0.
_MIN_EVIDENCE = 10.83
# Frequencies are per _RATE_BYTES bytes, with _PADDING_BYTES added to each text's length.
_RATE_BYTES, _PADDING_BYTES = 2000, 300
# Cap on a single text's contribution to an n-gram's class count.
_MAX_COUNT_PER_TEXT = 3
_INITIAL_WEIGHT = 0.05
_BIAS_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """The log-count ratio and the learned weight of each hashed n-gram. The last weight is the bias."""

    ratios: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        sample_rows: int = SAMPLE_ROWS,
        epochs: int = 4,
        learning_rate: float = 0.05,
    ) -> ToxicityModel:
        """Train on the full text of at most ``sample_rows`` labelled documents; see ``TrainingSample.draw``.

        With no labelled documents, every score is 0.5. With only one class, that class is always predicted.
        """
        sample = TrainingSample.draw(documents, labels, label_col, sample_rows)
        ratios = log_count_ratios(
            sample.total(_count_ngrams, np.zeros((2, 2**_BUCKET_BITS), np.float32))
        )

        def sgd_step(
            weights: np.ndarray,
            example: tuple[np.ndarray, np.ndarray],
            label: int,
            lr_scale: float,
        ) -> None:
            ngrams, values = example
            scaled_error = lr_scale * (
                label - _predict_probability(weights, ngrams, values)
            )
            weights[ngrams] += learning_rate * scaled_error * values
            weights[-1] += _BIAS_LEARNING_RATE * scaled_error

        nb_weights = np.append(np.full(len(ratios), _INITIAL_WEIGHT), 0).astype(
            np.float32
        )
        ratios_bc = documents.sparkSession.sparkContext.broadcast(ratios)
        return cls(
            ratios,
            sample.descend(
                nb_weights,
                epochs,
                sgd_step,
                lambda text: _features(text, ratios_bc.value),
            ),
        )

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1 given the full text, and ``predicted``.

        Null and empty texts are scored using only the bias. All rows, including duplicates, and all
        columns are preserved; existing ``score`` and ``predicted`` columns are overwritten.
        """
        model_bc = documents.sparkSession.sparkContext.broadcast(self)

        def predict(text: bytes) -> float:
            return _predict_probability(
                model_bc.value.weights, *_features(text, model_bc.value.ratios)
            )

        return with_prediction(
            documents.withColumn(
                "score", make_scalar_udf(documents, predict, "double")(utf8(text_col))
            )
        )


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each n-gram's log-likelihood ratio of class 1 to class 0 from its per-class counts."""
    class_totals = counts.sum(axis=1, keepdims=True)
    if not class_totals.all():
        return np.zeros(counts.shape[1], np.float32)
    class_fractions = class_totals / class_totals.sum()
    g_statistic = 2 * (
        counts * np.log(counts.clip(1) / (class_fractions * counts.sum(axis=0).clip(1)))
    ).sum(axis=0)
    likelihoods = (counts + _SMOOTHING * class_fractions) / class_totals
    return np.log(likelihoods[1] / likelihoods[0]) * (g_statistic >= _MIN_EVIDENCE)


def _hash_ngrams(text: bytes) -> np.ndarray:
    words = text.translate(_PUNCTUATION_TO_SPACE).decode(errors="replace").lower()
    return character_gram_buckets(words, _GRAM_LENGTHS, _BUCKET_BITS)


def _sqrt_frequencies(occurrences: np.ndarray, text: bytes) -> np.ndarray:
    return np.sqrt(occurrences * _RATE_BYTES / (len(text) + _PADDING_BYTES))


def _count_ngrams(
    counts: np.ndarray, texts: list[bytes], labels: list[int]
) -> np.ndarray:
    for text, label in zip(texts, labels):
        ngrams, occurrences = np.unique(_hash_ngrams(text), return_counts=True)
        counts[label, ngrams] += _sqrt_frequencies(occurrences, text).clip(
            max=_MAX_COUNT_PER_TEXT
        )
    return counts


def _features(text: bytes, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ngrams = _hash_ngrams(text)
    ngrams, occurrences = np.unique(
        ngrams[ratios.take(ngrams) != 0], return_counts=True
    )
    return ngrams, ratios[ngrams] * _sqrt_frequencies(occurrences, text)


def _predict_probability(
    weights: np.ndarray, ngrams: np.ndarray, values: np.ndarray
) -> float:
    return (1 + math.tanh((weights[ngrams] @ values + weights[-1]) / 2)) / 2
