"""A quality classifier based on learned subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into a shared embedding table. A document is
represented by the mean of its embeddings, and a softmax layer maps that to class probabilities. Both
layers are trained with stochastic gradient descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from meterlake.llm.hashing import (
    character_gram_buckets,
    sequence_hashes,
    top_bits,
    word_hashes,
)
from meterlake.llm.training import SAMPLE_ROWS, TrainingSample, with_prediction
from meterlake.llm.workers import make_scalar_udf, run_starts, utf8

_BUCKET_BITS = 17
_GRAM_LENGTHS = (2, 3, 4)
_NUM_CLASSES = 2
# Two special tokens have reserved rows. The end-of-text token carries more weight in shorter texts. The
# repeated-bigram token stands in for each duplicate bigram, since mean pooling cannot otherwise capture repetition.
_END = 2**_BUCKET_BITS
_REPEATED_PAIR = 2**_BUCKET_BITS + 1
_VOCAB_SIZE = _REPEATED_PAIR + 1


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier with one embedding per hashed token and one output weight vector per class."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        sample_rows: int = SAMPLE_ROWS,
        embedding_dim: int = 8,
        epochs: int = 5,
        learning_rate: float = 0.1,
    ) -> QualityModel:
        """Train on the full text of at most ``sample_rows`` labelled documents; see ``TrainingSample.draw``.

        With no labelled documents, every score is 0.5.
        """

        def sgd_step(
            weights: np.ndarray,
            features: tuple[np.ndarray, np.ndarray],
            target: int,
            lr_scale: float,
        ) -> None:
            tokens, frequencies = features
            vectors = weights.take(tokens, axis=0)
            output = weights[_VOCAB_SIZE:]
            mean_embedding = frequencies @ vectors
            error = -_softmax(output @ mean_embedding)
            error[target] += 1
            error *= learning_rate * lr_scale
            # Scale the update so the mean embedding moves by one full step regardless of the token count.
            weights[tokens] = vectors + np.outer(
                frequencies / (frequencies @ frequencies), error @ output
            )
            output += np.outer(error, mean_embedding)

        weights = np.zeros((_VOCAB_SIZE + _NUM_CLASSES, embedding_dim), np.float32)
        weights[_VOCAB_SIZE:] = np.random.default_rng(0).normal(
            0, embedding_dim**-0.5, (_NUM_CLASSES, embedding_dim)
        )
        weights = TrainingSample.draw(documents, labels, label, sample_rows).descend(
            weights, epochs, sgd_step, _token_frequencies
        )
        return cls(weights[:_VOCAB_SIZE], weights[_VOCAB_SIZE:])

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1 given the full text, and ``predicted``.

        Null or empty text is scored on the end-of-text token alone. All rows, including duplicates, and
        all input columns are preserved; existing columns with the output names are overwritten.
        """
        # Mean pooling and the output layer are both linear, so per-token logits can be precomputed once.
        token_logits = documents.sparkSession.sparkContext.broadcast(
            self.output @ self.embeddings.T
        )

        def predict_proba(text: bytes) -> float:
            return _softmax(
                token_logits.value.take(_hash_tokens(text), axis=1).mean(
                    axis=1, dtype=float
                )
            )[1]

        return with_prediction(
            documents.withColumn(
                "score", make_scalar_udf(documents, predict_proba, "double")(utf8(text))
            )
        )


def _hash_tokens(text: bytes) -> np.ndarray:
    words = word_hashes(text)
    bigrams = np.sort(sequence_hashes(words, 2))
    unique_bigrams = bigrams[run_starts(bigrams)]
    special_tokens = np.repeat(
        np.int32([_END, _REPEATED_PAIR]), [1, len(bigrams) - len(unique_bigrams)]
    )
    char_ngrams = character_gram_buckets(
        text.decode(errors="replace"), _GRAM_LENGTHS, _BUCKET_BITS
    )
    return np.concatenate(
        [
            top_bits(words, _BUCKET_BITS),
            top_bits(unique_bigrams, _BUCKET_BITS),
            char_ngrams,
            special_tokens,
        ]
    )


def _token_frequencies(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    tokens, counts = np.unique(_hash_tokens(text), return_counts=True)
    return tokens, (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
