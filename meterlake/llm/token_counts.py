"""Byte-pair encoding (BPE) token counts using a heap and a linked list, without emitting token ids."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlake.llm.vocabulary import FragmentCache, Vocabulary
from meterlake.llm.workers import lengths_to_offsets, make_batch_udf, utf8

_TOMBSTONE = -1


def count_tokens(
    documents: DataFrame, tokenizer_path: str, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, without adding BOS or EOS tokens.

    A special token that appears in a text counts as one token. Null and empty texts count as 0.
    All rows, including duplicates, and all columns are preserved; an existing ``n_tokens`` is overwritten.
    """
    counter = documents.sparkSession.sparkContext.broadcast(
        TokenCounter(Vocabulary.load(tokenizer_path))
    )

    def token_counts(texts: pa.Array) -> pa.Array:
        return counter.value.count(texts.to_pylist())

    return documents.withColumn(
        "n_tokens", make_batch_udf(documents, token_counts, "long")(utf8(text))
    )


class TokenCounter:
    """Counts BPE tokens, caching the count for each distinct text fragment."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._splitter = vocabulary.splitter
        self._merges = vocabulary.merges
        self._ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self._cache = FragmentCache(self._count_fragment, pa.int32())

    def count(self, texts: list[bytes]) -> pa.Array:
        """Return the number of tokens in each text."""
        offsets, fragments = self._splitter.fragments(texts)
        return pa.array(
            np.diff(
                lengths_to_offsets(self._cache.results(fragments).to_numpy())[offsets]
            )
        )

    def _count_fragment(self, fragment: bytes) -> int:
        return sum(
            len(word) - self._count_merges(word)
            for word in self._splitter.words(fragment)
        )

    def _count_merges(self, word: list[int]) -> int:
        """Count the BPE merges in a word, merging the lowest-rank adjacent pair first (leftmost on ties).

        Each merge unlinks the right symbol. Stale heap entries are skipped when popped.
        """
        get_rank = self._ranks.get
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(word, word[1:])))
            if rank is not None
        ]
        heapify(heap)
        # One sentinel terminates both ends of the list, since index -1 wraps to the last element.
        symbols = [*word, _TOMBSTONE]
        prev_links = list(range(-1, len(word)))
        next_links = list(range(1, len(word) + 2))
        num_merges = 0
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = self._merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            num_merges += 1
            symbols[pos], symbols[right_pos] = merged, _TOMBSTONE
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return num_merges
