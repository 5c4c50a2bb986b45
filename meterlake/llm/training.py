"""Labelled training samples and distributed stochastic gradient descent (SGD)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.tables import (
    group_count,
    hash_bucket,
    join_by_id,
    deduplicate_by_key,
    materialize,
)
from meterlake.llm.workers import (
    to_list_array,
    from_list_array,
    configure_session,
    utf8,
)
from meterlake.sources.sinks import Stored

SAMPLE_ROWS = 20_000

_ROWS_PER_SHARD = 2_500
_MIN_STEPS_PER_EPOCH = 2_000
_VALUES_PER_SLICE = 1 << 16

ShardFunction = Callable[[np.ndarray, list[bytes], list[int]], np.ndarray]


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC-32 of ``doc_id`` as a string. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add ``predicted``: 1 where ``score`` is at least 0.5, else 0."""
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


@dataclass(frozen=True)
class TrainingSample:
    """Labelled texts materialized to shared storage and split into shards, one per task."""

    stored: Stored

    @classmethod
    def draw(
        cls, documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
    ) -> TrainingSample:
        """Sample up to ``max_rows`` documents by a hash of ``doc_id``, with their labels from ``label_col``.

        Labels other than 0 and 1 are ignored, as are documents with conflicting labels.
        """
        valid_df = labels.filter(F.col(label_col).isin(0, 1)).select(
            "doc_id", F.col(label_col).cast("int").alias("label")
        )
        label_range_df = valid_df.groupBy("doc_id").agg(
            F.min("label").alias("label"), F.max("label").alias("highest")
        )
        eligible_df = label_range_df.filter("label = highest").join(
            documents.select("doc_id"), "doc_id", "left_semi"
        )
        sampled_labels = materialize(
            eligible_df.orderBy(F.hash("doc_id"), "doc_id")
            .limit(max_rows)
            .drop("highest")
        )
        texts_df = deduplicate_by_key(
            documents.select("doc_id", utf8("text").alias("text")), "doc_id", "text"
        )
        return cls(materialize(join_by_id(texts_df, sampled_labels)))

    @property
    def rows(self) -> int:
        """The number of labelled texts."""
        return self.stored.rows

    @cached_property
    def _dealt(self) -> DataFrame:
        """The sample with a ``shard`` column, repartitioned to one partition per shard."""
        shards = group_count(self.rows, _ROWS_PER_SHARD)
        return (
            self.stored.read()
            .withColumn("shard", hash_bucket("doc_id", shards))
            .repartitionById(shards, "shard")
        )

    def total(self, shard_fn: ShardFunction, initial: np.ndarray) -> np.ndarray:
        """Sum ``shard_fn(initial, texts, labels)`` over all shards. The result has the shape of ``initial``.

        Results are summed per slice on the executors, so the driver collects one array regardless of shard count.
        """
        if not self.rows:
            return np.zeros(initial.shape, np.float32)
        spark = self.stored.spark
        configure_session(spark)
        initial_bc = spark.sparkContext.broadcast(initial)

        def process_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("doc_id")
            result = shard_fn(
                initial_bc.value.copy(),
                shard["text"].to_pylist(),
                shard["label"].to_pylist(),
            )
            starts = np.arange(0, result.size, _VALUES_PER_SLICE)
            slices = to_list_array(
                np.append(starts, result.size), result.astype(np.float32).ravel()
            )
            return pa.table({"start": starts, "numbers": slices})

        def sum_slices(slices: pa.Table) -> pa.Table:
            values = from_list_array(slices["numbers"])[1].reshape(len(slices), -1)
            # Sort first so that floating-point rounding does not depend on shard arrival order.
            return pa.table(
                {
                    "start": slices["start"][:1],
                    "numbers": [np.sort(values, axis=0).sum(axis=0).tobytes()],
                }
            )

        partials_df = self._dealt.groupBy("shard").applyInArrow(
            process_shard, "start long, numbers array<float>"
        )
        sums = sorted(
            partials_df.groupBy("start")
            .applyInArrow(sum_slices, "start long, numbers binary")
            .collect()
        )
        initial_bc.destroy()
        return np.concatenate(
            [np.frombuffer(row.numbers, np.float32) for row in sums]
        ).reshape(initial.shape)

    def descend(
        self, weights: np.ndarray, epochs: int, step_fn: Callable, feature_fn: Callable
    ) -> np.ndarray:
        """Train with local SGD: in each epoch, all shards start from the same weights and their results are averaged.

        ``step_fn(weights, feature_fn(text), label, lr_scale)`` updates the weights in place; the learning rate
        multiplier ``lr_scale`` decays from 1 to 0. The texts are shuffled once and persisted to executor disk
        between epochs. Lost partitions are recomputed.
        """
        if not self.rows:
            return weights

        def train_shard(
            epoch: int, local_weights: np.ndarray, texts: list[bytes], labels: list[int]
        ) -> np.ndarray:
            examples = list(map(feature_fn, texts))
            for index, progress in _shuffled_steps(len(texts), epoch):
                step_fn(
                    local_weights,
                    examples[index],
                    labels[index],
                    1 - (epoch + progress) / epochs,
                )
            return local_weights * len(texts)

        self._dealt.persist(StorageLevel.DISK_ONLY)
        try:
            for epoch in range(epochs):
                weights = self.total(partial(train_shard, epoch), weights) / self.rows
        finally:
            self._dealt.unpersist()
        return weights


def _shuffled_steps(rows: int, seed: int) -> Iterator[tuple[int, float]]:
    """Yield shuffled row indices with the fraction of the epoch completed. Small shards get multiple passes."""
    rng = np.random.default_rng(seed)
    indices = np.concatenate(
        [rng.permutation(rows) for _ in range(group_count(_MIN_STEPS_PER_EPOCH, rows))]
    )
    return ((index, step / len(indices)) for step, index in enumerate(indices))
