"""Find which of each text's hashed keys also occur in another document, and the first document containing each.

There may be a key for every few bytes of the corpus, so keys are shuffled as arrays rather than rows. Texts
are hash-partitioned into blocks. A block sends each distinct key once to the bucket that owns it, and the
response lists only the shared keys. Even for a hot key, the bucket receives at most one entry per block.

Keys are reduced to a bucket id and a 32-bit fingerprint. The bucket count scales with the corpus, so the
false positive rate stays at about one key in a few thousand at any size. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.hashing import mix64
from meterlake.llm.tables import group_count, hash_bucket
from meterlake.llm.workers import (
    to_list_array,
    from_list_array,
    configure_session,
    run_starts,
    sort_with_order,
)

BLOCK_BYTES = 8 << 20
_ROW_BYTES = 64


class Keys(NamedTuple):
    """The 64-bit keys extracted from a batch of texts, each with the row index of its source text.

    If the ``active`` mask is given, a key counts as shared only when it is active in at least one text.
    """

    values: np.ndarray
    rows: np.ndarray
    active: np.ndarray | None = None


class SharedKeys:
    """A lookup table of one block's shared keys, built from the bucket responses."""

    def __init__(self, responses: pa.Table, num_buckets: int) -> None:
        offsets, keys = from_list_array(responses["keys"])
        slots = np.repeat(
            responses["bucket"].to_numpy(), np.diff(offsets)
        ) << 32 | keys.view(np.uint32)
        self._slots = pa.array(slots)
        self._first_docs = np.append(from_list_array(responses["first_docs"])[1], 0)
        self._buckets = num_buckets

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each key is shared and, for shared keys, the lowest ``doc_id`` containing it."""
        indices = (
            pc.index_in(_slots(keys, self._buckets), self._slots)
            .fill_null(-1)
            .to_numpy()
        )
        return indices >= 0, self._first_docs.take(indices)


def block_count(texts: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks of about ``block_bytes`` needed for the binary ``text`` column."""
    return group_count(
        texts.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0], block_bytes
    )


def with_shared_keys(
    texts: DataFrame,
    extract_keys: Callable[[list[bytes]], Keys],
    process_block: Callable[[pa.Table, SharedKeys], pa.Table],
    schema: str,
    num_groups: int,
) -> DataFrame:
    """Apply ``process_block`` to each block of ``texts`` and its shared keys.

    Rows must have a unique ``doc_id`` and a binary ``text``. ``num_groups`` sets both the block and bucket counts.
    """
    configure_session(texts.sparkSession)

    def build_requests(block: pa.Table) -> pa.Table:
        keys = extract_keys(block["text"].to_pylist())
        slots = _slots(keys.values, num_groups)
        order, starts, first_docs, last_docs = _group_by_key(
            slots, block["doc_id"].to_numpy().take(keys.rows)
        )
        slots = slots.take(order.take(starts))
        payload = {
            "keys": slots.astype(np.int32),
            "first_docs": first_docs,
            "several": first_docs != last_docs,
        }
        payload["active"] = np.ones(len(starts), bool)
        if keys.active is not None:
            payload["active"] = np.logical_or.reduceat(keys.active.take(order), starts)
        return _batch_by_receiver(
            "bucket", slots >> 32, "block", block["block"][0].as_py(), payload
        )

    def build_responses(requests: pa.Table) -> pa.Table:
        offsets, keys = from_list_array(requests["keys"])
        slots = keys.view(np.uint32).astype(np.int64)
        order, starts, first_docs, last_docs = _group_by_key(
            slots, from_list_array(requests["first_docs"])[1]
        )
        group_ids = np.empty(len(keys), np.int64)
        group_ids[order] = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(keys))
        )
        is_shared = (first_docs != last_docs)[group_ids] | from_list_array(
            requests["several"]
        )[1]
        if not (is_active := from_list_array(requests["active"])[1]).all():
            is_shared &= np.logical_or.reduceat(is_active.take(order), starts).take(
                group_ids
            )
        senders = np.repeat(requests["block"].to_numpy(), np.diff(offsets))[is_shared]
        payload = {
            "keys": keys[is_shared],
            "first_docs": first_docs[group_ids[is_shared]],
        }
        return _batch_by_receiver(
            "block", senders, "bucket", requests["bucket"][0].as_py(), payload
        )

    # Both passes over the blocks reuse the same shuffle.
    blocks = texts.withColumn(
        "block", hash_bucket("doc_id", num_groups).cast("long")
    ).groupBy("block")
    message_schema = "bucket long, block long, keys array<int>, first_docs array<long>"
    requests = blocks.applyInArrow(
        build_requests,
        f"{message_schema}, several array<boolean>, active array<boolean>",
    )
    responses = (
        requests.groupBy("bucket")
        .applyInArrow(build_responses, message_schema)
        .groupBy("block")
    )
    return blocks.cogroup(responses).applyInArrow(
        lambda block, response: process_block(block, SharedKeys(response, num_groups)),
        schema,
    )


def _slots(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each key to an int64 with its bucket id in the high 32 bits and its fingerprint in the low 32 bits."""
    hashes = mix64(keys)
    hashes -= hashes // (num_buckets << 32) * (num_buckets << 32)
    return hashes.view(np.int64)


def _group_by_key(keys: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the keys' sort order and, per distinct key, its start index in that order and its min and max doc id."""
    order, keys = sort_with_order(keys)
    starts = run_starts(keys)
    doc_ids = doc_ids.take(order)
    # Most keys occur once, so only the duplicate entries are reduced.
    (duplicates,) = (keys[1:] == keys[:-1]).nonzero()
    group_ids = duplicates - np.arange(len(duplicates))
    min_doc_ids = doc_ids.take(starts)
    max_doc_ids = doc_ids.take(starts)
    np.minimum.at(min_doc_ids, group_ids, doc_ids[1:].take(duplicates))
    np.maximum.at(max_doc_ids, group_ids, doc_ids[1:].take(duplicates))
    return order, starts, min_doc_ids, max_doc_ids


def _batch_by_receiver(
    receiver_col: str,
    receivers: np.ndarray,
    sender_col: str,
    sender: int,
    payload: dict[str, np.ndarray],
) -> pa.Table:
    """Pack each run of consecutive entries with the same receiver into one row of list columns."""
    starts = run_starts(receivers)
    columns = {
        name: to_list_array(np.append(starts, len(receivers)), values)
        for name, values in payload.items()
    }
    return pa.table(
        {
            receiver_col: receivers[starts],
            sender_col: np.full(len(starts), sender),
            **columns,
        }
    )
