"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from one state with a self-loop for every symbol. The gadget for merging ``u`` and
``v`` adds an arc ``uv`` parallel to every path ``u, v``, then redirects the ``u`` arcs to a copy of their
target state without the ``v`` arc.

Two properties keep the transition table small. All arcs with the same label share a target, so a state is
just its set of outgoing labels. A state that lacks an arc also lacks any added parallel to it later, so
labels can be numbered such that each gadget removes one contiguous range.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Collection, Sequence

Merge = tuple[int, int, int]
_NO_TOKEN = -1


class TokenAutomaton:
    """BPE automaton over ``symbols``, built from ``merges`` given as (left, right, merged) token ids."""

    def __init__(self, symbols: Collection[int], merges: Sequence[Merge]) -> None:
        self._column, pending_end = _assign_token_columns(symbols, merges)
        # Each label's target state, stored as the sorted bounds of the column ranges that have no arc.
        self._target = dict.fromkeys([_NO_TOKEN, *symbols], array("I"))
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for left, right, merged in merges:
            if (
                left in token_symbols
                and right in token_symbols
                and self.has_arc(left, right)
            ):
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
                self._target[merged] = self._target[right]
                self._target[left] = _remove_arcs(
                    self._target[left], self._column[right], pending_end[right]
                )
            pending_end[left] = self._column[merged]
        self._index_labels(token_symbols)

    def has_arc(self, prev_label: int, label: int) -> bool:
        """Return whether the state reached by ``prev_label`` has an outgoing arc for ``label``."""
        return not bisect_right(self._target[prev_label], self._column[label]) & 1

    def encode(self, word: Sequence[int]) -> list[int]:
        """Return the token ids along the unique path that matches ``word``.

        Uses greedy longest match with backtracking. Every prefix of the word has exactly one path,
        so no position is reached twice and encoding runs in linear time.
        """
        target = self._target
        column = self._column
        shorter = self._shorter
        length = self._length
        children = self._children
        label_at = self._label_at
        path, position, end = [_NO_TOKEN], 0, len(word)
        while position < end:
            node, lookahead = 0, position
            while lookahead < end and (child := children[word[lookahead]].get(node)):
                node, lookahead = child, lookahead + 1
            label = label_at[node]
            while (
                label == _NO_TOKEN or bisect_right(target[path[-1]], column[label]) & 1
            ):
                if label == _NO_TOKEN:
                    label = path.pop()
                    position -= length[label]
                label = shorter[label]
            path.append(label)
            position += length[label]
        return path[1:]

    def _index_labels(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build the label trie, indexed by symbol and node. Each node stores the longest label that is its prefix."""
        width = len(self._column)
        self._children: dict[int, dict[int, int]] = defaultdict(dict)
        self._label_at = array("i", [_NO_TOKEN])
        self._shorter, self._length = array("i", [_NO_TOKEN] * width), array(
            "i", [0] * width
        )
        for label, symbols in sorted(
            token_symbols.items(), key=lambda item: len(item[1])
        ):
            node = 0
            for symbol in symbols:
                child = self._children[symbol].setdefault(node, len(self._label_at))
                if child == len(self._label_at):
                    self._label_at.append(self._label_at[node])
                node = child
            self._shorter[label], self._length[label] = self._label_at[node], len(
                symbols
            )
            self._label_at[node] = label


def _assign_token_columns(
    symbols: Collection[int], merges: Sequence[Merge]
) -> tuple[array, dict[int, int]]:
    """Assign columns in preorder: each token, then the tokens that extend it to the right, latest merge first.

    Also returns the exclusive end column of each token's subtree.
    """
    subtree_size = dict.fromkeys(symbols, 1)
    for left, right, merged in merges:
        if (
            left not in subtree_size
            or right not in subtree_size
            or merged in subtree_size
        ):
            raise ValueError("each merge must make a new token out of earlier ones")
        subtree_size[merged] = 1
    for left, _, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]

    column = array("I", [0] * (max(subtree_size) + 1))
    free_end = {}
    offset = 0
    for symbol in sorted(symbols):
        column[symbol] = offset
        free_end[symbol] = offset = offset + subtree_size[symbol]
    for left, _, merged in merges:
        free_end[merged] = free_end[left]
        column[merged] = free_end[left] = free_end[left] - subtree_size[merged]
    return column, {token: column[token] + size for token, size in subtree_size.items()}


def _remove_arcs(state: array, start: int, end: int) -> array:
    """Return a copy of ``state`` without the arcs in columns ``[start, end)``."""
    low = bisect_left(state, start)
    high = bisect_right(state, end)
    bounds = [bound for bound, index in ((start, low), (end, high)) if index % 2 == 0]
    return state[:low] + array("I", bounds) + state[high:]
