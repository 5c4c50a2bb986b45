"""Exact Jaccard self-join on word shingles, using universe partitioning and the pigeonhole principle.

See Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins" (2015).
Similar sets differ in at most H shingles, where H is derived from their sizes. For each size band,
shingles are hashed into more than H segments. A set is indexed in its own band by its subset in each
segment and by that subset's 1-deletion neighborhood (the subset with any one shingle removed).

A set probes every band that may contain a smaller match. Each segment is allocated zero, one or two probe
steps: the first finds sets with an identical subset, and the second those that differ by one shingle. A set that
is not found differs by at least the total step count, so any H + 1 steps find all matches and the cheapest are
chosen. This avoids hot keys, such as the subsets of boilerplate shared by many documents.

Most sets have more than H unique subsets and are pruned before any deletions are indexed.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.hashing import shingle_hashes
from meterlake.llm.linking import (
    SETS_PER_TILE,
    SHINGLE_WORDS,
    THRESHOLD,
    SimilarityJoinResult,
    ShingleSets,
    threshold_to_fraction,
)
from meterlake.llm.shared_keys import (
    BLOCK_BYTES,
    Keys,
    SharedKeys,
    block_count,
    with_shared_keys,
)
from meterlake.llm.tables import join_stored, materialize
from meterlake.llm.workers import lengths_to_offsets, to_arrow_table
from meterlake.sources.sinks import Stored

_BAND_RATIO = 1.5
# Use more segments than required so that even the largest sets in a band can choose which to probe.
_SEGMENT_SLACK_FACTOR = 1.15
# Deletions produce several times as many keys per text, so shrink the blocks by this factor.
_DELETION_BLOCKS = 4
_ENTRY_SCHEMA = "n_shingles long, band long, indexed boolean, spare_steps long"


class _SizeBand(NamedTuple):
    """Index and probe parameters of the size band with upper bound ``top``, for sets of a given size."""

    top: int
    segments: int
    indexed: bool
    # Maximum symmetric difference from a match in this band of equal or smaller size, and from any match.
    from_smaller: int
    from_any: int


def jaccard_join(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    sets_per_tile: int = SETS_PER_TILE,
    block_bytes: int = BLOCK_BYTES,
) -> SimilarityJoinResult:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    There are no false negatives, and each link is verified on the actual words. Null, empty and blank texts never
    match. Rows with a null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and columns other than
    ``doc_id`` and ``text`` are ignored. ``sets_per_tile`` and ``block_bytes`` bound task memory and do not affect
    the result.
    """
    share = threshold_to_fraction(threshold)
    sets = ShingleSets.of(documents, words)
    candidates_df = materialize(
        _prefilter_candidates(
            sets.representatives(), words, share, block_count(sets.texts, block_bytes)
        )
    ).read()
    n_blocks = block_count(candidates_df, block_bytes // _DELETION_BLOCKS)
    signatures = materialize(_shared_signatures(candidates_df, words, share, n_blocks))
    return SimilarityJoinResult.among(
        sets, candidates_df, _allocate_probe_keys(signatures), share, sets_per_tile
    )


def _prefilter_candidates(
    texts_df: DataFrame, words: int, share: Fraction, n_blocks: int
) -> DataFrame:
    """Return the texts that share enough subsets with other texts, in at least one band, to possibly match."""

    def filter_block(block: pa.Table, shared_keys: SharedKeys) -> pa.Table:
        entries, keys, entry_idx, _ = _compute_signatures(
            block["text"].to_pylist(), words, share, deletions=False
        )
        unshared_counts = np.bincount(
            entry_idx.compress(~shared_keys.look_up(keys.values)[0]),
            minlength=len(entries),
        )
        candidate_rows = np.unique(
            entries["row"].to_numpy()[unshared_counts <= entries["from_any"].to_numpy()]
        )
        return block.drop_columns("block").take(candidate_rows)

    def extract_subset_keys(texts: list[bytes]) -> Keys:
        return _compute_signatures(texts, words, share, deletions=False)[1]

    return with_shared_keys(
        texts_df,
        extract_subset_keys,
        filter_block,
        "doc_id long, text binary, copies long",
        n_blocks,
    )


def _shared_signatures(
    texts_df: DataFrame, words: int, share: Fraction, n_blocks: int
) -> DataFrame:
    """Return one row per subset or deletion signature shared with another set. Two deletions do not match."""

    def select_shared_signatures(block: pa.Table, shared_keys: SharedKeys) -> pa.Table:
        entries, keys, entry_idx, segment_ids = _compute_signatures(
            block["text"].to_pylist(), words, share, deletions=True
        )
        (shared_idx,) = shared_keys.look_up(keys.values)[0].nonzero()
        columns = {
            name: entries[name].take(entry_idx[shared_idx])
            for name in ("n_shingles", "band", "indexed", "spare_steps")
        }
        columns |= {
            "segment": segment_ids[shared_idx],
            "deleted": ~keys.active[shared_idx],
            "key": keys.values[shared_idx].view(np.int64),
        }
        return pa.table(
            {"doc_id": block["doc_id"].take(keys.rows[shared_idx]), **columns}
        )

    def extract_signature_keys(texts: list[bytes]) -> Keys:
        return _compute_signatures(texts, words, share, deletions=True)[1]

    schema = f"doc_id long, {_ENTRY_SCHEMA}, segment long, deleted boolean, key long"
    return with_shared_keys(
        texts_df, extract_signature_keys, select_shared_signatures, schema, n_blocks
    )


def _allocate_probe_keys(signatures: Stored) -> DataFrame:
    """Return each set's index keys and the cheapest probe keys sufficient to find all its matches.

    Each signature has two posting lists: its key lists the sets that have it as a subset, and the key's bitwise
    complement lists those that have it after a deletion. A step's cost is the total length of the lists it reads.
    """
    key = F.col("key")
    is_deletion = F.col("deleted")
    is_indexed = F.col("indexed")
    step = F.col("step")
    key_counts_df = (
        signatures.read()
        .groupBy("key")
        .agg(
            F.count_if(is_indexed & ~is_deletion).alias("subsets"),
            F.count_if(is_indexed & is_deletion).alias("deletions"),
            ((F.count("*") > 1) & ~F.bool_and(is_deletion)).alias("matched"),
        )
    )
    posting_counts = materialize(
        key_counts_df.filter("matched").drop("matched"), like=signatures
    )
    matched_df = materialize(
        join_stored(signatures.read(), posting_counts, "key")
    ).read()
    index_key = F.when(is_deletion, F.bitwise_not(key)).otherwise(key).alias("key")
    postings_df = matched_df.filter(is_indexed).select(
        "doc_id", "n_shingles", index_key, F.lit(False).alias("probes")
    )

    self_count = (is_indexed & ~is_deletion).cast("long")
    subset_lookup = [1 + is_deletion.cast("int"), key, F.col("subsets") - self_count]
    deletion_lookup = [
        F.lit(2),
        F.bitwise_not(key),
        F.when(~is_deletion, F.col("deletions")),
    ]
    segment_cols = ["doc_id", "n_shingles", "band", "spare_steps", "segment"]
    lookups_df = matched_df.select(
        *segment_cols,
        F.stack(F.lit(2), *subset_lookup, *deletion_lookup).alias(
            "step", "key", "cost"
        ),
    )
    first_cost, second_cost = (
        F.sum(F.when(step == step_number, F.col("cost"))) for step_number in (1, 2)
    )
    # Step 2 requires step 1, so its cost is floored at that of step 1. Zero-cost steps produce no row.
    segment_costs_df = (
        lookups_df.filter("cost > 0")
        .repartition("doc_id")
        .groupBy(*segment_cols)
        .agg(
            F.array(first_cost, F.greatest(first_cost, second_cost)).alias("costs"),
            F.array(
                *(
                    F.collect_list(F.when(step == step_number, key))
                    for step_number in (1, 2)
                )
            ).alias("keys"),
        )
    )
    steps_df = segment_costs_df.select(
        "*", F.posexplode("costs").alias("step", "cost")
    ).filter("cost > 0")
    cost_desc_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("cost"), F.desc("step"), "segment"
    )
    selected_steps_df = steps_df.withColumn(
        "place", F.row_number().over(cost_desc_window)
    ).filter("place > spare_steps")
    probes_df = selected_steps_df.select(
        "doc_id", "n_shingles", F.explode(F.col("keys")[step]), F.lit(True)
    )
    return materialize(
        postings_df.union(probes_df).withColumn("posts", ~F.col("probes"))
    ).read()


@lru_cache(maxsize=1 << 16)
def _get_size_bands(size: int, share: Fraction) -> list[_SizeBand]:
    """Return the bands in which a set of this size may find, or be found by, a non-identical match."""
    numerator, denominator = share.as_integer_ratio()
    bands, prev_max_size = [], 0
    while prev_max_size < size:
        max_size = math.floor(prev_max_size * _BAND_RATIO) + 1
        max_diff_smaller = (
            (denominator - numerator)
            * (size + min(size, max_size))
            // (denominator + numerator)
        )
        max_diff_any = (
            (denominator - numerator) * size // numerator
            if max_size >= size
            else max_diff_smaller
        )
        if denominator * max_size >= numerator * size and max_diff_any:
            n_segments = math.ceil(
                _SEGMENT_SLACK_FACTOR
                * ((denominator - numerator) * max_size // numerator + 1)
            )
            bands.append(
                _SizeBand(
                    max_size,
                    n_segments,
                    max_size >= size,
                    max_diff_smaller,
                    max_diff_any,
                )
            )
        prev_max_size = max_size
    return bands


def _compute_subset_keys(
    shingles: np.ndarray, band: _SizeBand
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subset key of each segment and the segment id of each shingle.

    A key is the sum of the shingle hashes and a per-segment seed, so deleting a shingle subtracts its hash.
    """
    segment_ids = ((shingles >> 32) * band.segments >> 32).view(np.int64)
    keys = np.arange(band.top << 32, (band.top << 32) + band.segments, dtype=np.uint64)
    np.add.at(keys, segment_ids, shingles)
    return keys, segment_ids


def _compute_signatures(
    texts: list[bytes], words: int, share: Fraction, deletions: bool
) -> tuple[pa.Table, Keys, np.ndarray, np.ndarray]:
    """Return one entry per (set, band), the keys (active for subsets), and each key's entry index and segment id."""
    entries = []
    keys = [np.zeros(0, np.uint64)]
    key_segments = [np.zeros(0, np.int64)]
    subset_counts = []
    for row, text in enumerate(texts):
        shingles = shingle_hashes(text, words)
        for band in _get_size_bands(len(shingles), share):
            subset_keys, segment_ids = _compute_subset_keys(shingles, band)
            keys.append(
                np.append(subset_keys, subset_keys[segment_ids] - shingles)
                if deletions
                else subset_keys
            )
            key_segments.append(
                np.append(np.arange(band.segments), segment_ids)
                if deletions
                else np.arange(band.segments)
            )
            subset_counts.append(band.segments)
            spare_steps = 2 * band.segments - (band.from_smaller + 1)
            entries.append(
                (row, band.from_any, len(shingles), band.top, band.indexed, spare_steps)
            )
    key_counts = np.array(list(map(len, keys[1:])), np.int64)
    entry_idx = np.arange(len(entries)).repeat(key_counts)
    entry_table = to_arrow_table(f"row long, from_any long, {_ENTRY_SCHEMA}", entries)
    is_subset = (
        np.arange(len(entry_idx))
        < (lengths_to_offsets(key_counts)[:-1] + subset_counts).take(entry_idx)
        if deletions
        else None
    )
    rows = entry_table["row"].to_numpy().take(entry_idx)
    return (
        entry_table,
        Keys(np.concatenate(keys), rows, is_subset),
        entry_idx,
        np.concatenate(key_segments),
    )
