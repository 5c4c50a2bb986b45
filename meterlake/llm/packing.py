"""Pack tokenized documents into training sequences using bulk-synchronous best-fit bin packing.

Pieces are placed longest first, one length band per superstep. A gap is the free space left in a sequence.

1. The band's pieces and the gaps large enough to hold one are range-partitioned, sorted by size and ranked.
2. Pieces of similar length compete for the same gaps. To avoid conflicts, both are assigned to n sweeps
   round-robin by rank, so no gap is allocated twice and each sweep gets the full range of sizes.
3. The sweeps run in parallel. In rank order, each piece takes the smallest gap that fits it, or starts
   a new sequence if there is none.
4. The updated gaps are materialized and merged back for the next band.

With one sweep this is exactly best-fit decreasing. With n, a piece starts from a gap within n ranks of the
global best fit. No task holds more than one sweep's rows, even when many pieces have the same length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.encoding import broadcast_encoder
from meterlake.llm.tables import group_count, deduplicate_by_key, materialize
from meterlake.llm.workers import (
    to_list_array,
    lengths_to_offsets,
    configure_session,
    utf8,
)

SEQUENCE_TOKENS = 4096

_BAND_RATIO = 4
# Rows with a null doc_id are gaps. The size is the remaining capacity for a gap and the length for a piece.
_PLACEMENT_SCHEMA = "doc_id long, piece int, size long, sequence_id long, offset long"
# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITION_BITS = 33


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split only the documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document), ``length``,
    ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers) and, if ``with_ids`` is set, ``ids``.
    A null or empty text yields one piece containing only the EOS token. Rows with a null ``doc_id`` are
    dropped, the rest are deduplicated by ``doc_id``, and other columns are ignored.
    """
    configure_session(documents.sparkSession)
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_offsets, ids = encoder.value.encode(batch["text"].to_pylist())
            ids, doc_offsets = np.insert(ids, doc_offsets[1:], eos_id).astype(
                "<i4", copy=False
            ), doc_offsets + np.arange(len(doc_offsets))
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            row_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = (
                np.arange(len(row_idx)) - lengths_to_offsets(piece_counts)[row_idx]
            )
            piece_offsets = np.append(
                doc_offsets[row_idx] + piece_idx * capacity, len(ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": np.diff(piece_offsets),
                "ids_crc32": np.array(
                    [
                        zlib.crc32(ids[start:end])
                        for start, end in zip(piece_offsets, piece_offsets[1:])
                    ],
                    np.int64,
                ),
            }
            yield pa.record_batch(
                columns
                | ({"ids": to_list_array(piece_offsets, ids)} if with_ids else {})
            )

    texts_df = deduplicate_by_key(
        documents.select(F.col("doc_id").cast("long"), utf8("text").alias("text")),
        "doc_id",
        "text",
    )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return texts_df.mapInArrow(
        split_into_pieces, f"{schema}, ids array<int>" if with_ids else schema
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS, rows_per_sweep: int = 20_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Pieces are keyed by ``doc_id`` and ``piece``, which also break ties on ``length``, so the result does not
    depend on partitioning. Other columns pass through, and existing output columns are overwritten. Empty input
    yields no rows. Raises ``ValueError`` if a piece has a null key or lacks a length from 1 to ``capacity``.
    """
    spark = pieces_df.sparkSession
    configure_session(spark)
    length = F.col("length")
    bands = _get_length_bands(capacity)
    has_key = F.isnotnull("doc_id") & F.isnotnull("piece")
    band_counts = F.array(
        *(F.count_if(has_key & length.between(*band)) for band in bands)
    )
    stored_pieces = materialize(
        pieces_df.drop("sequence_id", "offset"), band_counts.alias("per_band")
    )
    if sum(stored_pieces.metrics["per_band"]) != stored_pieces.rows:
        raise ValueError(
            f"every piece needs a doc_id, a number and a length from 1 to {capacity}"
        )

    gaps_df = spark.createDataFrame([], _PLACEMENT_SCHEMA)
    placement_dfs = [gaps_df]
    n_gaps = 0
    base_sequence_id = 0
    for (min_length, max_length), n_pieces in zip(
        bands, stored_pieces.metrics["per_band"]
    ):
        if not n_pieces:
            continue
        band_df = (
            stored_pieces.read()
            .filter(length.between(min_length, max_length))
            .select("doc_id", "piece", length.alias("size"))
        )
        is_usable = F.col("size") >= min_length
        gaps_and_pieces_df = gaps_df.filter(is_usable).unionByName(
            band_df, allowMissingColumns=True
        )
        ranked_df, n_rows = _rank(
            gaps_and_pieces_df, group_count(n_pieces + n_gaps, rows_per_sweep)
        )
        packed_df = _run_packing_sweeps(
            ranked_df, group_count(n_rows, rows_per_sweep), capacity, base_sequence_id
        )
        band_result = materialize(
            packed_df, F.count_if(F.isnull("doc_id")).alias("gaps")
        )
        placement_dfs.append(band_result.read().filter(F.isnotnull("doc_id")))
        gaps_df = gaps_df.filter(~is_usable).union(
            band_result.read().filter(F.isnull("doc_id"))
        )
        n_gaps += band_result.metrics["gaps"] - (n_rows - n_pieces)
        base_sequence_id += n_rows
    return stored_pieces.read().join(
        reduce(DataFrame.union, placement_dfs).drop("size"), ["doc_id", "piece"]
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` of each ``sequence_id`` and the start ``offsets`` of its pieces."""
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    return sequences_df.select(
        "sequence_id",
        F.flatten("pieces.ids").alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _get_length_bands(capacity: int) -> list[tuple[int, int]]:
    """Return the minimum and maximum piece length for each superstep."""
    bands = []
    while capacity:
        bands.append((capacity // _BAND_RATIO + 1, capacity))
        capacity //= _BAND_RATIO
    return bands


def _rank(gaps_and_pieces_df: DataFrame, n_partitions: int) -> tuple[DataFrame, int]:
    """Add a global 0-based ``rank`` (gaps, then pieces, each by descending size) and also return the row count."""
    sort_cols = [
        F.isnotnull("doc_id"),
        F.desc("size"),
        "sequence_id",
        "doc_id",
        "piece",
    ]
    sorted_df = gaps_and_pieces_df.repartitionByRange(
        n_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    stored = materialize(sorted_df.withColumn("place", F.monotonically_increasing_id()))
    partition_id = F.shiftright("place", _POSITION_BITS).cast("int")
    partition_sizes = dict(stored.read().groupBy(partition_id).count().collect())
    partition_offsets = lengths_to_offsets(
        [partition_sizes.get(idx, 0) for idx in range(max(partition_sizes) + 1)]
    )
    rank = F.lit(partition_offsets)[partition_id] + F.col("place") % (
        1 << _POSITION_BITS
    )
    return stored.read().withColumn("rank", rank).drop("place"), stored.rows


def _run_packing_sweeps(
    ranked_df: DataFrame, n_sweeps: int, capacity: int, base_sequence_id: int
) -> DataFrame:
    """Return the placed pieces and remaining gaps. A new sequence's id is derived from its first piece's rank."""

    def pack_best_fit(gaps_and_pieces: pa.Table) -> pa.Table:
        gaps, output_rows = _FreeSpaceIndex(), []
        for row in gaps_and_pieces.sort_by("rank").to_pylist():
            if row["doc_id"] is None:
                gaps.add(row["size"], row["sequence_id"])
                continue
            free_space, sequence_id = gaps.take_successor(row["size"]) or (
                capacity,
                base_sequence_id + row["rank"],
            )
            output_rows.append(
                row | {"sequence_id": sequence_id, "offset": capacity - free_space}
            )
            gaps.add(free_space - row["size"], sequence_id)
        output_rows += (
            {"size": size, "sequence_id": sequence_id} for size, sequence_id in gaps
        )
        return pa.Table.from_pylist(
            output_rows, gaps_and_pieces.drop_columns(["rank", "sweep"]).schema
        )

    partitioned_df = ranked_df.withColumn(
        "sweep", F.col("rank") % n_sweeps
    ).repartition(n_sweeps, "sweep")
    return partitioned_df.groupBy("sweep").applyInArrow(
        pack_best_fit, _PLACEMENT_SCHEMA
    )


class _FreeSpaceIndex:
    """Partially filled sequences, indexed by remaining capacity."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def __iter__(self) -> Iterator[tuple[int, int]]:
        return (
            (size, sequence_id)
            for size in self._sizes
            for sequence_id in self._sequences[size]
        )

    def add(self, size: int, sequence_id: int) -> None:
        if size:
            if not self._sequences[size]:
                insort(self._sizes, size)
            self._sequences[size].append(sequence_id)

    def take_successor(self, length: int) -> tuple[int, int] | None:
        """Pop the smallest gap of at least ``length`` and return its size and sequence id, or None if none fits."""
        idx = bisect_left(self._sizes, length)
        if idx == len(self._sizes):
            return None
        size = self._sizes[idx]
        if len(self._sequences[size]) == 1:
            del self._sizes[idx]
        return size, self._sequences[size].pop()
