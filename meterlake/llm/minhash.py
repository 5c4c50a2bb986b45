"""MinHash fingerprints (Broder, 1997) and near-duplicate detection by LSH banding.

Each permutation multiplies the 32-bit shingle hashes by an odd number, following the universal hash family
of Dietzfelbinger et al. (1997). The fraction of permutations under which two sets have the same minimum estimates
their Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.hashing import GOLDEN_GAMMA, mix64, shingle_hashes
from meterlake.llm.linking import (
    SETS_PER_TILE,
    SHINGLE_WORDS,
    THRESHOLD,
    SimilarityJoinResult,
    ShingleSets,
    threshold_to_fraction,
)
from meterlake.llm.tables import materialize
from meterlake.llm.workers import make_batch_udf, utf8

_BYTES_PER_MINHASH = 4
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """Computes signatures of ``bands * rows`` MinHash values over shingles of length ``words``.

    A pair with similarity s collides in at least one band with probability 1 - (1 - s ** rows) ** bands. With the
    defaults, the false negative rate is 1 in 20,000 at a similarity of 0.8, and lower above that.
    """

    words: int = SHINGLE_WORDS
    bands: int = 25
    rows: int = 5

    def fingerprint(
        self, documents: DataFrame, columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add the binary signature of each full text; ``columns`` maps output column names to text columns.

        The default maps ``fingerprint`` to ``text``. Identical texts get the same signature, as do all texts without
        words, including nulls. All rows and columns are preserved; existing output columns are overwritten.
        """
        columns = columns or {"fingerprint": "text"}

        def compute_signatures(*text_arrays: pa.Array) -> pa.Array:
            cached_signature = cache(self._signature)
            rows = zip(
                *(map(cached_signature, column.to_pylist()) for column in text_arrays)
            )
            return pa.array(list(rows), pa.list_(pa.binary()))

        first_output_col = next(iter(columns))
        signature_udf = make_batch_udf(documents, compute_signatures, "array<binary>")
        signatures_df = documents.withColumn(
            first_output_col, signature_udf(*map(utf8, columns.values()))
        )
        return signatures_df.withColumns(
            {name: F.col(first_output_col)[idx] for idx, name in enumerate(columns)}
        )

    def likeness(self, left_col: str, right_col: str) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, between two fingerprint columns."""

        def minhashes_match(start: Column) -> Column:
            return F.substring(left_col, start, _BYTES_PER_MINHASH) == F.substring(
                right_col, start, _BYTES_PER_MINHASH
            )

        return F.size(F.filter(self._starts(1), minhashes_match)) / (
            self.bands * self.rows
        )

    def join(
        self,
        documents: DataFrame,
        threshold: float = THRESHOLD,
        sets_per_tile: int = SETS_PER_TILE,
    ) -> SimilarityJoinResult:
        """Link documents that share an LSH band and have an exact Jaccard similarity of at least ``threshold``.

        Null, empty and blank texts never match. Rows with a null ``doc_id`` are dropped, the rest are
        deduplicated by ``doc_id``, and columns other than ``doc_id`` and ``text`` are ignored.
        """
        threshold_fraction = threshold_to_fraction(threshold)
        sets = ShingleSets.of(documents, self.words)
        band_keys = F.transform(
            self._starts(self.rows),
            lambda start: F.xxhash64(
                start, F.substring("fingerprint", start, _BYTES_PER_MINHASH * self.rows)
            ),
        )
        band_keys_df = self.fingerprint(sets.representatives()).select(
            "doc_id", band_keys.alias("keys")
        )
        non_empty_df = materialize(
            band_keys_df.join(
                sets.sizes.read().filter("n_shingles > 0").drop("digest"), "doc_id"
            )
        ).read()
        keys_df = non_empty_df.selectExpr(
            "doc_id",
            "n_shingles",
            "explode(keys) AS key",
            "true AS probes",
            "true AS posts",
        )
        return SimilarityJoinResult.among(
            sets, sets.representatives(), keys_df, threshold_fraction, sets_per_tile
        )

    def _signature(self, text: bytes) -> bytes:
        shingles = shingle_hashes(text, self.words).astype(np.uint32)
        minhashes = np.full(len(self._factors), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = self._factors * shingles[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(minhashes, permuted.min(axis=1), out=minhashes)
        return minhashes.astype(">u4").tobytes()

    @cached_property
    def _factors(self) -> np.ndarray:
        """Permutation multipliers, generated deterministically so fingerprints stay comparable across runs."""
        multipliers = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).astype(np.uint32)
        return multipliers[:, None] | 1

    def _starts(self, n_minhashes: int) -> Column:
        """Return the 1-based byte offset of each group of ``n_minhashes`` values in a signature."""
        return F.sequence(
            F.lit(1),
            F.lit(_BYTES_PER_MINHASH * self.bands * self.rows),
            F.lit(_BYTES_PER_MINHASH * n_minhashes),
        )
