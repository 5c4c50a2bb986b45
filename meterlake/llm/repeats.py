"""Exact substring deduplication across documents, using suffix arrays that each fit in one task.

The corpus is partitioned so that identical windows of ``min_length`` bytes are always co-located:

1. A window's anchor (minimizer) is the minimum hash of its shorter substrings, so identical windows have
   the same anchor.
2. A window is unique if its anchor occurs in no other document. Otherwise its partition key (``home``) is
   the first document with that anchor. Consecutive windows with the same partition key form a segment, so
   a repeated passage is shuffled once as a single record, and unique text is never sorted.
3. Identical segments are deduplicated before the shuffle. A partition that is still too large for a task
   is split by anchor, then by window hash, which cannot be a hot key after deduplication.
4. Each partition's segments are indexed in an enhanced suffix array, whose LCP interval tree gives the repeats.

Hashes only determine where text is compared, so collisions cost time but never change the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from meterlake.llm.hashing import GOLDEN_GAMMA, mix64, sequence_hashes
from meterlake.llm.shared_keys import (
    BLOCK_BYTES,
    Keys,
    SharedKeys,
    block_count,
    with_shared_keys,
)
from meterlake.llm.suffix_array import LcpIntervalTree
from meterlake.llm.tables import (
    group_count,
    hash_bucket,
    join_stored,
    deduplicate_by_key,
    materialize,
)
from meterlake.llm.workers import (
    lengths_to_offsets,
    make_scalar_udf,
    run_starts,
    to_arrow_table,
    utf8,
)

MIN_LENGTH = 50
# Suffix sorting uses about 35 bytes of memory per byte of text.
PARTITION_BYTES = 4 << 20

# Small partitions share a suffix array, whose typical size is the partition limit divided by this value.
_ARRAYS_PER_LIMIT = 32
_WINDOW_BATCH_SIZE = 1 << 14
_SEGMENT_SCHEMA = "doc_id long, start long, home long, text binary"
_SEGMENT_COLUMNS = [field.split()[0] for field in _SEGMENT_SCHEMA.split(",")]


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    home_bytes: int = PARTITION_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from each ``text`` all substrings of at least ``min_length`` bytes that also occur in a lower ``doc_id``.

    Adds ``removed``, the maximal removed spans as ``start`` and ``end`` UTF-8 byte offsets, and ``kept``, the
    remaining bytes. Matches are computed on the original input and never cross document boundaries; text repeated
    only within one document is retained. With ``whole_characters``, spans shrink so that ``kept`` is valid UTF-8.

    Null text is treated as empty. Rows with a null id are dropped, and the rest are deduplicated by id. Other
    columns pass through; existing columns with the output names are overwritten. ``home_bytes`` and
    ``block_bytes`` bound per-task memory and do not affect the result.
    """
    documents = deduplicate_by_key(documents, "doc_id", "text")
    segments, partitions = _partition_segments(
        documents, min_length, home_bytes, block_bytes
    )
    schema = "digest binary, first_doc long, whole boolean, begin long, end long"

    def find_spans(partition: pa.Table) -> pa.Table:
        texts = partition["text"].to_pylist()
        first_docs = partition["first_doc"].to_numpy()
        # A segment shared by several documents is a full duplicate. Spans from the tree apply to its first document.
        spans = [
            (row, True, 0, len(texts[row]))
            for row in np.flatnonzero(partition["last_doc"].to_numpy() > first_docs)
        ]
        spans += (
            (row, False, *span)
            for row, *span in zip(
                *LcpIntervalTree(texts, first_docs, min_length).later_occurrences()
            )
        )
        digests = [hashlib.sha256(text).digest() for text in texts]
        return to_arrow_table(
            schema, [(digests[row], first_docs[row], *span) for row, *span in spans]
        )

    doc_id = F.col("doc_id")
    first_doc = F.col("first_doc")
    matches = join_stored(
        segments, materialize(partitions.applyInArrow(find_spans, schema)), "digest"
    )
    matches = matches.filter(
        F.when(F.col("whole"), doc_id > first_doc).otherwise(doc_id == first_doc)
    )
    span = F.array(F.col("start") + F.col("begin"), F.col("start") + F.col("end"))
    spans = materialize(
        matches.groupBy("doc_id").agg(F.flatten(F.collect_list(span)).alias("removed"))
    )

    def deduplicate_text(text: bytes, span_bounds: list[int] | None) -> dict:
        return _remove_spans(text, span_bounds or [], whole_characters)

    base = documents.drop("removed", "kept")
    result = make_scalar_udf(
        base,
        deduplicate_text,
        "removed array<struct<start long, end long>>, kept binary",
    )(utf8("text"), "removed")
    return (
        base.join(spans.read(), "doc_id", "left")
        .withColumn("kept", result)
        .withColumns({"removed": F.col("kept.removed"), "kept": F.col("kept.kept")})
    )


def repeat_groups(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    home_bytes: int = PARTITION_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the maximal repeats of at least ``min_length`` bytes that occur in two or more documents.

    Returns one row per occurrence in the corpus: ``repeat_id`` (the SHA-256 of the bytes), ``length``,
    ``doc_id`` and ``start``. A repeat that spans several partitions, such as one quoting an earlier passage,
    is returned as overlapping parts, each with all its occurrences. Nulls and duplicate ids are handled as
    in ``remove_repeats``.
    """
    segments, partitions = _partition_segments(
        deduplicate_by_key(documents, "doc_id", "text"),
        min_length,
        home_bytes,
        block_bytes,
    )
    schema = "repeat_id string, length long, digest binary, begin long"

    def list_repeats(partition: pa.Table) -> pa.Table:
        texts, rows = partition["text"].to_pylist(), set()
        digests = [hashlib.sha256(text).digest() for text in texts]
        repeats = [(len(text), [row], [0]) for row, text in enumerate(texts)]
        repeats += LcpIntervalTree(
            texts, partition["first_doc"].to_numpy(), min_length
        ).maximal_repeats()
        for length, text_indices, offsets in repeats:
            repeat_id = hashlib.sha256(
                texts[text_indices[0]][offsets[0] : offsets[0] + length]
            ).hexdigest()
            rows.update(
                (repeat_id, length, digests[text_index], offset)
                for text_index, offset in zip(text_indices, offsets)
            )
        return to_arrow_table(schema, rows)

    matches = join_stored(
        segments, materialize(partitions.applyInArrow(list_repeats, schema)), "digest"
    )
    occurrences = materialize(
        matches.select(
            "repeat_id",
            "length",
            "doc_id",
            (F.col("start") + F.col("begin")).alias("start"),
        )
    )
    multi_doc_flags = (
        occurrences.read()
        .groupBy("repeat_id")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("several"))
    )
    return join_stored(
        occurrences.read(),
        materialize(multi_doc_flags.filter("several")),
        "repeat_id",
        "left_semi",
    )


def _partition_segments(
    documents: DataFrame, min_length: int, home_bytes: int, block_bytes: int
) -> tuple[DataFrame, GroupedData]:
    """Return the location of every segment, and the distinct segments grouped so that no partition spans groups."""
    if min_length < 1:
        raise ValueError("min_length must be positive")

    def extract_anchors(texts: list[bytes]) -> Keys:
        return _anchor_runs(texts, min_length)[0]

    def build_segments(block: pa.Table, shared_keys: SharedKeys) -> pa.Table:
        texts = block["text"].to_pylist()
        anchors, starts, ends = _anchor_runs(texts, min_length)
        is_shared, partition_keys = shared_keys.look_up(anchors.values)
        rows, starts, ends, partition_keys = (
            column.compress(is_shared)
            for column in (anchors.rows, starts, ends, partition_keys)
        )
        is_start = np.ones(len(rows), bool)
        is_start[1:] = (
            (rows[1:] != rows[:-1])
            | (starts[1:] != ends[:-1])
            | (partition_keys[1:] != partition_keys[:-1])
        )
        rows, starts, ends = (
            rows[is_start],
            starts[is_start],
            ends[np.roll(is_start, -1)] + min_length - 1,
        )
        substrings = [
            texts[row][start:end]
            for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist())
        ]
        return pa.table(
            [
                block["doc_id"].take(rows),
                starts,
                partition_keys[is_start],
                pa.array(substrings, pa.binary()),
            ],
            _SEGMENT_COLUMNS,
        )

    texts = documents.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    pending = with_shared_keys(
        texts,
        extract_anchors,
        build_segments,
        _SEGMENT_SCHEMA,
        block_count(texts, block_bytes),
    )
    derived_columns = {
        "digest": F.unhex(F.sha2("text", 256)),
        "bytes": F.length("text"),
    }
    partitioned, total_bytes = None, 0
    for partitioner in (_window_anchors, _window_hashes, None):
        segments = materialize(pending.withColumns(derived_columns)).read()
        sizes = (
            segments.select("home", "digest", "bytes")
            .distinct()
            .groupBy("home")
            .agg(F.sum("bytes").alias("load"))
        )
        needs_split = (F.col("load") > home_bytes) & F.lit(partitioner is not None)
        unsplit_bytes = F.sum(F.when(~needs_split, F.col("load"))).alias("rest")
        sizes = materialize(
            sizes, F.count_if(needs_split).alias("large"), unsplit_bytes
        )
        total_bytes += sizes.metrics["rest"] or 0
        if sizes.metrics["large"]:
            oversized = materialize(sizes.read().filter(needs_split))
            split = partial(
                _split_segments, homes_of=partitioner, min_length=min_length
            )
            pending = join_stored(segments, oversized, "home", "left_semi").mapInArrow(
                split, _SEGMENT_SCHEMA
            )
            segments = join_stored(segments, oversized, "home", "left_anti")
        partitioned = (
            segments if partitioned is None else partitioned.unionByName(segments)
        )
        if not sizes.metrics["large"]:
            break

    doc_id_bounds = F.min("doc_id").alias("first_doc"), F.max("doc_id").alias(
        "last_doc"
    )
    distinct_segments = partitioned.groupBy("home", "text").agg(*doc_id_bounds)
    num_arrays = group_count(total_bytes * _ARRAYS_PER_LIMIT, home_bytes)
    grouped = distinct_segments.withColumn(
        "array", hash_bucket("home", num_arrays)
    ).groupBy("array")
    return partitioned.select("doc_id", "start", "digest"), grouped


def _split_segments(
    batches: Iterator[pa.RecordBatch],
    homes_of: Callable[[bytes, int], np.ndarray],
    min_length: int,
) -> Iterator[pa.RecordBatch]:
    """Split segments into runs of consecutive windows that ``homes_of`` maps to the same partition key."""
    for batch in batches:
        for segment in batch.to_pylist():
            text = segment["text"]
            partition_keys = homes_of(text, min_length).view(np.int64)
            starts = run_starts(partition_keys)
            substrings = [
                text[start : end + min_length - 1]
                for start, end in zip(starts, [*starts[1:], len(partition_keys)])
            ]
            columns = [
                np.full(len(starts), segment["doc_id"]),
                segment["start"] + starts,
                partition_keys[starts],
                substrings,
            ]
            yield pa.record_batch(columns, _SEGMENT_COLUMNS)


def _anchor_runs(
    texts: list[bytes], min_length: int
) -> tuple[Keys, np.ndarray, np.ndarray]:
    """For each run of windows sharing an anchor, return the anchor and the run's start and end offsets in its text."""
    joined = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    num_windows = max(len(joined) - min_length + 1, 0)
    anchors = [np.zeros(0, np.uint64)]
    is_start = np.zeros(len(joined) + 1, bool)
    is_start[offsets] = is_start[(offsets - min_length + 1).clip(0)] = True
    for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        hashes = _window_anchors(
            joined[batch_start : batch_start + _WINDOW_BATCH_SIZE + min_length - 1],
            min_length,
        )
        is_start[batch_start] = True
        is_start[batch_start + 1 : batch_start + len(hashes)] |= (
            hashes[1:] != hashes[:-1]
        )
        anchors.append(
            hashes.compress(is_start[batch_start : batch_start + len(hashes)])
        )
    run_bounds = np.append(np.flatnonzero(is_start[:num_windows]), num_windows)
    rows = np.arange(len(texts)).repeat(
        np.diff(np.searchsorted(run_bounds[:-1], offsets))
    )
    (valid_runs,) = (run_bounds[:-1] + min_length <= offsets[1:].take(rows)).nonzero()
    keys = Keys(np.concatenate(anchors).take(valid_runs), rows.take(valid_runs))
    return (
        keys,
        run_bounds.take(valid_runs) - offsets.take(keys.rows),
        run_bounds[1:].take(valid_runs) - offsets.take(keys.rows),
    )


def _window_anchors(text: bytes, min_length: int) -> np.ndarray:
    """Return each window's minimum hash over substrings of about two thirds its length.

    Both the substring hashes and the sliding-window minimum are computed by doubling.
    """
    width = 8 if min_length >= 12 else 1
    byte_ngrams = np.ndarray(
        max(len(text) - width + 1, 0), f"<u{width}", text, strides=(1,)
    )
    hashes = mix64(byte_ngrams.astype(np.uint64))
    while 3 * width <= min_length:
        hashes = hashes[:-width] * (GOLDEN_GAMMA + 2 * width) + hashes[width:]
        width = 2 * width
    covered = 1
    hashes_per_window = min_length - width + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _window_hashes(text: bytes, min_length: int) -> np.ndarray:
    return sequence_hashes(
        mix64(np.frombuffer(text, np.uint8).astype(np.uint64)), min_length
    )


def _remove_spans(text: bytes, span_bounds: list[int], whole_characters: bool) -> dict:
    def splits_character(position: int) -> bool:
        return whole_characters and position < len(text) and text[position] >> 6 == 0b10

    merged_spans: list[list[int]] = []
    for start, end in sorted(zip(span_bounds[::2], span_bounds[1::2])):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        else:
            merged_spans.append([start, end])
    removed_spans, retained_parts, cursor = [], [], 0
    for start, end in merged_spans:
        while splits_character(start):
            start += 1
        while end > start and splits_character(end):
            end -= 1
        if start < end:
            removed_spans.append({"start": start, "end": end})
            retained_parts.append(text[cursor:start])
            cursor = end
    return {
        "removed": removed_spans,
        "kept": b"".join([*retained_parts, text[cursor:]]),
    }
