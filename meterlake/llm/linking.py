"""Candidate verification and near-duplicate clustering, shared by the similarity joins.

Documents with identical shingle sets are first deduplicated, keeping the smallest id. A join then supplies
each set's index keys (``posts``) and probe keys (``probes``). Joining on those directly would emit a row
for every pair in a near-duplicate cluster. Instead, sets are partitioned into tiles of bounded size, with
similar sets co-located. Two tiles are paired in one task if one probes a key that the other indexes, and the task
verifies their candidate pairs without materializing them. Each pair is verified in exactly one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from meterlake.llm.components import connected_components
from meterlake.llm.hashing import shingle_hashes
from meterlake.llm.tables import (
    hash_bucket,
    join_by_id,
    join_stored,
    deduplicate_by_key,
    materialize,
)
from meterlake.llm.workers import (
    from_list_array,
    lengths_to_offsets,
    make_scalar_udf,
    utf8,
)
from meterlake.sources.sinks import Stored

SHINGLE_WORDS, THRESHOLD = 5, 0.8
SETS_PER_TILE = 512

# A set with more shingles than this counts as multiple sets toward its tile's capacity.
_SHINGLES_PER_SET = 512


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a threshold such as 0.9 to a fraction, so that pairs exactly at the threshold match."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator()


@dataclass(frozen=True)
class ShingleSets:
    """The word shingle sets of a corpus; see ``hashing.shingle_hashes``.

    Null texts are treated as empty. Rows with a null ``doc_id`` are dropped, the rest are deduplicated by
    ``doc_id``, and columns other than ``doc_id`` and ``text`` are ignored.
    """

    words: int
    texts: DataFrame
    sizes: Stored
    copies: Stored

    @classmethod
    def of(cls, documents: DataFrame, shingle_size: int) -> ShingleSets:
        """Compute the size of each shingle set and detect identical sets by a 128-bit digest."""

        def compute_size_and_digest(text: bytes) -> dict:
            hashes = shingle_hashes(text, shingle_size)
            return {
                "n_shingles": len(hashes),
                "digest": hashlib.sha256(hashes).digest()[:16],
            }

        texts_df = deduplicate_by_key(
            documents.select(F.col("doc_id").cast("long"), utf8("text").alias("text")),
            "doc_id",
            "text",
        )
        summary_col = make_scalar_udf(
            texts_df, compute_size_and_digest, "n_shingles long, digest binary"
        )("text")
        sizes = materialize(
            texts_df.select("doc_id", summary_col.alias("set")).select(
                "doc_id", "set.*"
            )
        )
        by_digest = sizes.read().filter("n_shingles > 0").groupBy("digest")
        duplicate_groups_df = by_digest.agg(
            F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
        ).filter("copies > 1")
        duplicates_df = join_stored(
            sizes.read(), materialize(duplicate_groups_df, like=sizes), "digest"
        ).select("doc_id", "set_id", "copies")
        return cls(
            shingle_size, texts_df, sizes, materialize(duplicates_df, like=sizes)
        )

    def members(self) -> DataFrame:
        """Return each ``doc_id`` with its ``n_shingles``, its representative ``set_id``, and that set's ``copies``."""
        return self._with_set(self.sizes.read().drop("digest"))

    def representatives(self) -> DataFrame:
        """Return the ``doc_id``, ``text`` and number of ``copies`` of each distinct set."""
        return self._with_set(self.texts).filter("doc_id = set_id").drop("set_id")

    def _with_set(self, df: DataFrame) -> DataFrame:
        defaults = {
            "set_id": F.coalesce("set_id", "doc_id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
        return join_by_id(df, self.copies, "left").withColumns(defaults)


@dataclass(frozen=True)
class SimilarityJoinResult:
    """The result of a similarity join, available as document clusters or as pairs of sets."""

    sets: ShingleSets
    threshold: Fraction
    meetings: GroupedData

    @classmethod
    def among(
        cls,
        sets: ShingleSets,
        texts_df: DataFrame,
        keys_df: DataFrame,
        threshold: Fraction,
        sets_per_tile: int,
    ) -> SimilarityJoinResult:
        """Group ``texts_df``, some or all of the representatives, into tile pairs for verification.

        Each row of ``keys_df`` has ``doc_id``, ``n_shingles``, ``key``, and the flags ``probes`` and ``posts``.
        A pair is a candidate if the larger set (the higher ``doc_id`` on ties) probes an index key of the other.
        """
        role_aggs = [F.bool_or(role).alias(role) for role in ("probes", "posts")]
        key_stats_df = keys_df.groupBy("key").agg(
            F.min("doc_id").alias("lowest"),
            F.max("doc_id").alias("highest"),
            *role_aggs,
        )
        matched_keys = materialize(
            key_stats_df.filter("probes AND posts AND lowest < highest").select(
                "key", "lowest"
            ),
            like=sets.sizes,
        )
        # A set's family is the minimum doc_id across its keys. It only affects tile assignment.
        keys_by_set = materialize(
            join_stored(keys_df, matched_keys, "key")
            .groupBy("doc_id", "n_shingles")
            .agg(
                F.min("lowest").alias("family"),
                F.collect_list(F.struct("key", "probes", "posts")).alias("keys"),
            )
        )
        family_weight = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SET))
        tile_counts_df = (
            keys_by_set.read()
            .groupBy("family")
            .agg(F.ceil(family_weight / sets_per_tile).alias("tiles"))
        )
        oversized_families = materialize(
            tile_counts_df.filter("tiles > 1"), like=keys_by_set
        )
        tile_id = F.xxhash64(
            "family", hash_bucket("doc_id", F.coalesce("tiles", F.lit(1)))
        ).alias("tile")
        tiled_df = join_stored(
            keys_by_set.read(), oversized_families, "family", "left"
        ).select("doc_id", tile_id, F.inline("keys"))

        tile_keys_df = (
            tiled_df.groupBy("key", "tile")
            .agg(*role_aggs)
            .toDF("key", "host", "host_probes", "host_posts")
        )
        assignments_df = (
            join_stored(tiled_df, materialize(tile_keys_df, like=matched_keys), "key")
            .filter("(probes AND host_posts) OR (posts AND host_probes)")
            .groupBy("doc_id", "tile", "host")
            .agg(
                *(
                    F.collect_list(F.when(F.col(role), F.col("key"))).alias(role)
                    for role in ("probes", "posts")
                )
            )
        )
        tile_pair_cols = {
            "one": F.least("tile", "host"),
            "other": F.greatest("tile", "host"),
        }
        candidates_df = assignments_df.join(
            join_by_id(texts_df, keys_by_set, "left_semi"), "doc_id"
        )
        return cls(
            sets,
            threshold,
            candidates_df.withColumns(tile_pair_cols).groupBy(*tile_pair_cols),
        )

    def classes(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

        ``component_id`` is the smallest id in the connected component. Links are counted between documents,
        including duplicates. Documents without words never match, not even each other.
        """
        shingle_size = self.sets.words
        threshold = self.threshold

        def compute_local_components(tile_pair: pa.Table) -> pa.Table:
            tile_pair = tile_pair.sort_by("doc_id")
            ids = tile_pair["doc_id"].to_numpy()
            copies = tile_pair["copies"].to_numpy()
            link_counts = np.zeros(len(ids), np.int64)
            roots = np.arange(len(ids))
            for row, matches, _, _ in _verify_candidates(
                tile_pair, shingle_size, threshold
            ):
                link_counts[row] += copies[matches].sum()
                link_counts[matches] += copies[row]
                merge_mask = np.zeros(len(ids), bool)
                merge_mask[roots[matches]] = merge_mask[roots[row]] = True
                roots[merge_mask[roots]] = merge_mask.argmax()
            return pa.table(
                {"node": ids, "parent": ids[roots], "links": link_counts}
            ).filter(link_counts > 0)

        local_components = materialize(
            self.meetings.applyInArrow(
                compute_local_components, "node long, parent long, links long"
            ),
            like=self.sets.sizes,
        )
        roots_df = connected_components(
            local_components.read().filter("parent < node").drop("links"),
            like=local_components,
        )
        link_counts_df = (
            local_components.read().groupBy("node").agg(F.sum("links").alias("links"))
        )
        linked_sets = materialize(
            link_counts_df.join(roots_df, "node", "left").withColumnRenamed(
                "node", "set_id"
            ),
            like=local_components,
        )
        clusters_df = join_stored(
            self.sets.members(), linked_sets, "set_id", "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("lowest", "set_id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        return materialize(clusters_df, like=self.sets.sizes).read()

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct sets once: ``left_id`` < ``right_id``, ``n_common`` and ``n_union``.

        Use ``sets.members()`` to map the set ids back to documents.
        """
        shingle_size = self.sets.words
        threshold = self.threshold
        column_names = ["left_id", "right_id", "n_common", "n_union"]

        def list_pairs(tile_pair: pa.Table) -> pa.Table:
            ids = tile_pair["doc_id"].to_numpy()
            pairs = [np.zeros((4, 0), np.int64)]
            for row, matches, n_common, n_union in _verify_candidates(
                tile_pair, shingle_size, threshold
            ):
                pairs.append(
                    [
                        np.minimum(ids[row], ids[matches]),
                        np.maximum(ids[row], ids[matches]),
                        n_common,
                        n_union,
                    ]
                )
            return pa.table(list(np.concatenate(pairs, axis=1)), column_names)

        return materialize(
            self.meetings.applyInArrow(
                list_pairs, ", ".join(f"{name} long" for name in column_names)
            )
        ).read()


def _verify_candidates(
    tile_pair: pa.Table, shingle_size: int, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row, matching rows, intersection sizes, union sizes) for each set that matches smaller sets."""
    shingle_bitmaps = _build_bitmaps(
        *_assign_shingle_ids(tile_pair["text"].to_pylist(), shingle_size)
    )
    sizes = np.bitwise_count(shingle_bitmaps).sum(axis=1, dtype=np.int64)
    offsets, keys = from_list_array(
        pa.chunked_array([*tile_pair["probes"].chunks, *tile_pair["posts"].chunks])
    )
    probe_bitmaps, index_bitmaps = np.split(
        _build_bitmaps(offsets, np.unique(keys, return_inverse=True)[1]), 2
    )
    tiles = tile_pair["tile"].to_numpy()
    paired_tiles = tile_pair["host"].to_numpy()

    order = np.lexsort((tile_pair["doc_id"].to_numpy(), sizes))
    for rank, row in enumerate(order):
        smaller_rows = order[:rank][tiles[order[:rank]] == paired_tiles[row]]
        candidates = smaller_rows[
            _intersection_sizes(index_bitmaps, smaller_rows, probe_bitmaps[row]) > 0
        ]
        n_common = _intersection_sizes(
            shingle_bitmaps, candidates, shingle_bitmaps[row]
        )
        n_union = sizes[row] + sizes[candidates] - n_common
        is_match = n_common * threshold.denominator >= n_union * threshold.numerator
        if is_match.any():
            yield row, candidates[is_match], n_common[is_match], n_union[is_match]


def _assign_shingle_ids(
    texts: list[bytes], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and dictionary-encoded shingle ids. Compares the actual words, not hashes."""
    word_arrays = [pa.array(text.lower().split(), pa.binary()) for text in texts]
    word_ids = pa.concat_arrays(word_arrays).dictionary_encode().indices.to_numpy()
    padding = np.full(shingle_size, -1, np.int32)
    shingles = [
        sliding_window_view(
            np.append(doc_word_ids, padding[len(doc_word_ids) :]), shingle_size
        )
        for doc_word_ids in np.split(
            word_ids, np.cumsum(list(map(len, word_arrays)))[:-1]
        )
    ]
    all_shingles = np.concatenate(shingles)
    packed = pa.Array.from_buffers(
        pa.binary(4 * shingle_size),
        len(all_shingles),
        [None, pa.py_buffer(all_shingles.tobytes())],
    )
    return (
        lengths_to_offsets(list(map(len, shingles))),
        packed.dictionary_encode().indices.to_numpy(),
    )


def _build_bitmaps(offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Encode each list of small integer ids, delimited by ``offsets``, as one bitmap row."""
    bitmaps = np.zeros((len(offsets) - 1, ids.max() // 64 + 1), np.uint64)
    rows = np.repeat(np.arange(len(bitmaps)), np.diff(offsets))
    np.bitwise_or.at(
        bitmaps, (rows, ids // 64), np.uint64(1) << (ids % 64).astype(np.uint64)
    )
    return bitmaps


def _intersection_sizes(
    bitmaps: np.ndarray, rows: np.ndarray, query_bitmap: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(bitmaps[rows] & query_bitmap).sum(axis=1, dtype=np.int64)
