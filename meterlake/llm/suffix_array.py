"""Enhanced suffix array and longest common prefix (LCP) interval tree for the texts in one task.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004). An LCP interval
holds all suffixes that share a right-maximal prefix, one that cannot be extended without losing an occurrence.
If the interval is also left-diverse (the preceding bytes differ), that prefix is a maximal repeat.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from meterlake.llm.workers import lengths_to_offsets, run_starts, sort_with_order

# Symbols are byte values plus two. Separators delimit every text and never match, not even each other.
_SEPARATOR = 1
_SYMBOL_BITS, _SYMBOLS_PER_KEY = 9, 7
# Sentinel for a left-diverse interval, whose suffixes are not all preceded by the same byte.
_DIVERSE = _SEPARATOR
_COMPARISON_BATCH_SIZE = _SUFFIXES_AT_ONCE = 1 << 16


@dataclass(slots=True)
class _LcpInterval:
    """The suffixes in the range ``[first, end)``, which share a prefix of ``length`` bytes."""

    length: int
    first: int
    end: int = 0
    left: int = 0
    oldest: float = math.inf
    parent: _LcpInterval | None = None
    # The nearest ancestor containing a suffix with a lower doc id than any in this interval.
    older: _LcpInterval | None = None

    def include(self, left_symbol: int, doc_id: float) -> None:
        self.left = left_symbol if self.left in (0, left_symbol) else _DIVERSE
        if doc_id < self.oldest:
            self.oldest = doc_id


class LcpIntervalTree:
    """An index of the repeats of at least ``min_length`` bytes in ``texts``. A lower doc id marks an earlier text."""

    def __init__(
        self, texts: Sequence[bytes], doc_ids: np.ndarray, min_length: int
    ) -> None:
        self._starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        symbols = (
            np.frombuffer(b"\0" + b"\0".join(texts) + b"\0", np.uint8).astype(np.uint16)
            + 2
        )
        symbols[self._starts - 1] = _SEPARATOR
        suffix_array = build_suffix_array(symbols)
        lcp, left_differs = build_lcp_array(symbols, suffix_array)

        # Skip runs of matching suffixes that are all preceded by the same byte, as they contain no maximal repeat.
        lcp[lcp < min_length] = 0
        run_ids = np.cumsum(lcp == 0, dtype=np.int32)
        is_left_diverse = np.zeros(run_ids[-1] + 1, bool)
        is_left_diverse[run_ids[left_differs & (lcp > 0)]] = True
        candidates = np.flatnonzero(is_left_diverse.take(run_ids))
        self._suffixes = suffix_array[candidates]
        self._common = lcp[candidates]
        self._lefts = symbols[self._suffixes - 1]
        self._ages = doc_ids

    def maximal_repeats(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the length of each maximal repeat, with the text indices and offsets of all its occurrences."""
        for suffixes, _, intervals, _ in self._subtrees():
            for interval in intervals:
                if interval.left == _DIVERSE:
                    yield interval.length, *self._locate(
                        suffixes[interval.first : interval.end]
                    )

    def later_occurrences(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of each span covered by maximal repeats also found in an earlier text.

        Only the longest of the nested repeats starting at each position is used, so this runs in linear
        time even when enumerating all occurrences would not.
        """

        def iter_longest_match_lengths() -> Iterator[int]:
            for _, doc_ids, intervals, innermost in self._subtrees():
                for interval in reversed(intervals):
                    parent = interval.parent
                    interval.older = (
                        parent if parent.oldest < interval.oldest else parent.older
                    )
                for interval, doc_id in zip(innermost, doc_ids):
                    repeat = interval if interval.oldest < doc_id else interval.older
                    yield repeat.length if repeat and repeat.left == _DIVERSE else 0

        lengths = np.fromiter(iter_longest_match_lengths(), np.int32)
        starts, ends = _merge_spans(
            self._suffixes[lengths > 0], (self._suffixes + lengths)[lengths > 0]
        )
        text_indices, offsets = self._locate(starts)
        return text_indices, offsets, offsets + ends - starts

    def _subtrees(
        self,
    ) -> Iterator[tuple[np.ndarray, list[int], list[_LcpInterval], list[_LcpInterval]]]:
        """Yield suffixes, their doc ids and the ``_build_lcp_intervals`` output, in batches of whole runs to limit memory."""
        run_offsets = np.flatnonzero(self._common == 0)
        split_points = run_offsets[run_starts(run_offsets // _SUFFIXES_AT_ONCE)][1:]
        columns = (
            np.split(column, split_points)
            for column in (self._suffixes, self._common, self._lefts)
        )
        for suffixes, lcp, left_symbols in zip(*columns):
            doc_ids = self._ages[self._locate(suffixes)[0]].tolist()
            yield suffixes, doc_ids, *_build_lcp_intervals(
                lcp.tolist(), left_symbols.tolist(), doc_ids
            )

    def _locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text_indices = np.searchsorted(self._starts, positions, side="right") - 1
        return text_indices, positions - self._starts[text_indices]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Only suffixes that are still tied are re-sorted, in batches.

    Refining a rank early is safe because it can only distinguish more suffixes (Larsson and Sadakane, 2007).
    """
    size, depth = len(symbols), _SYMBOLS_PER_KEY
    padded, keys = np.pad(symbols, (0, depth)), np.zeros(size, np.int64)
    for shift in range(depth):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + size]
    suffix_array = np.arange(size, dtype=np.int32)
    rank = np.zeros(size + 1, np.int32)

    def refine(
        indices: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Sort the suffixes at the given suffix array indices, and return the indices that are still tied."""
        order, keys = sort_with_order(keys)
        suffix_array[indices] = suffixes = suffixes.take(order)
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(indices * is_boundary[:-1]) + 1
        return indices.compress(~(is_boundary[:-1] & is_boundary[1:])).astype(np.int32)

    def refine_by_next_rank(indices: np.ndarray) -> np.ndarray:
        indices = indices.astype(np.intp)
        suffixes = suffix_array.take(indices).astype(np.intp)
        return refine(
            indices,
            suffixes,
            rank.take(suffixes) * np.int64(size + 1) + rank[depth:].take(suffixes),
        )

    tied = refine(suffix_array.copy(), suffix_array.copy(), keys)
    del keys
    while len(tied):
        # A suffix's rank is the start index of its tie group, plus one.
        split_points = np.searchsorted(
            tied, rank[suffix_array[tied[::_SUFFIXES_AT_ONCE]]] - 1
        )
        tied = np.concatenate(
            [
                refine_by_next_rank(indices)
                for indices in np.split(tied, split_points)
                if len(indices)
            ]
        )
        depth *= 2
    return suffix_array


def build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's LCP with its predecessor in ``suffix_array``, and whether their preceding symbols differ.

    Where those symbols match, the LCP is one less than at the previous text position, so only the remaining
    (irreducible) values need a direct comparison.
    """
    left_symbols = symbols.take(suffix_array - 1)
    left_differs = np.concatenate([[True], left_symbols[1:] != left_symbols[:-1]]) | (
        left_symbols == _SEPARATOR
    )
    irreducible = np.flatnonzero(left_differs)
    match_ends = np.zeros(len(symbols), np.int32)
    match_ends[suffix_array[irreducible]] = suffix_array[irreducible] + _match_lengths(
        symbols, suffix_array[irreducible], suffix_array[irreducible - 1]
    )
    return (
        np.maximum.accumulate(match_ends).take(suffix_array) - suffix_array,
        left_differs,
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them sorted by start."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def _build_lcp_intervals(
    lcp: list[int], left_symbols: list[int], doc_ids: list[int]
) -> tuple[list[_LcpInterval], list[_LcpInterval]]:
    """Return all LCP intervals in post-order and each suffix's innermost one, in one pass with a stack of open intervals."""
    intervals = []
    innermost = []
    stack = [_LcpInterval(0, 0)]
    for index, (next_lcp, left_symbol, doc_id) in enumerate(
        zip([*lcp[1:], 0], left_symbols, doc_ids)
    ):
        if next_lcp > stack[-1].length:
            stack.append(_LcpInterval(next_lcp, index))
        stack[-1].include(left_symbol, doc_id)
        innermost.append(stack[-1])
        while stack[-1].length > next_lcp:
            closed = stack.pop()
            if next_lcp > stack[-1].length:
                stack.append(_LcpInterval(next_lcp, closed.first))
            closed.end, closed.parent = index + 1, stack[-1]
            stack[-1].include(closed.left, closed.oldest)
            intervals.append(closed)
    return intervals, innermost


def _match_lengths(
    symbols: np.ndarray, suffixes_a: np.ndarray, suffixes_b: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes.

    Compares one symbol at a time while many pairs remain, then blocks of symbols for the last few pairs.
    """
    lengths, pairs, depth = (
        np.zeros(len(suffixes_a), np.int32),
        np.arange(len(suffixes_a), dtype=np.int32),
        0,
    )
    masked_symbols = np.where(symbols == _SEPARATOR, 0, symbols)
    while len(pairs) > _COMPARISON_BATCH_SIZE // 16:
        is_equal = symbols[depth:].take(suffixes_a) == masked_symbols[depth:].take(
            suffixes_b
        )
        pairs, suffixes_a, suffixes_b = (
            column.compress(is_equal) for column in (pairs, suffixes_a, suffixes_b)
        )
        lengths[pairs] = depth = depth + 1
    while len(pairs):
        offsets = depth + np.arange(_COMPARISON_BATCH_SIZE // len(pairs))
        symbols_a = symbols.take(suffixes_a[:, None] + offsets, mode="clip")
        is_equal = symbols_a == masked_symbols.take(
            suffixes_b[:, None] + offsets, mode="clip"
        )
        lengths[pairs], depth, all_equal = (
            depth + is_equal.argmin(axis=1),
            depth + len(offsets),
            is_equal.all(axis=1),
        )
        pairs, suffixes_a, suffixes_b = (
            pairs[all_equal],
            suffixes_a[all_equal],
            suffixes_b[all_equal],
        )
    return lengths
