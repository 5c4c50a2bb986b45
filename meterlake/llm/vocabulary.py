"""BPE vocabularies in the JSON format of the tokenizers library, and pre-tokenisation of texts into words.

Words are split by the normaliser and pre-tokeniser defined in the tokenizer file, so its Unicode rules apply.
BPE merging is implemented in ``token_counts`` and ``bpe_automaton``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterlake.llm.workers import lengths_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_SYMBOL = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}

# Pipelines for which ``_find_split_points`` returns valid word boundaries: the byte-level default, and
# the one used by lowercasing vocabularies with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUPPORTED_PIPELINES = [
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
]
# Fast path: most fragments are a space followed by Latin-1 letters, which these pipelines treat as one word.
_LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]){1,64}")
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(directory, name)


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and their ids; ``merges`` holds (left, right, merged) token ids in rank order."""

    ids: dict[str, int]
    merges: list[tuple[int, int, int]]
    decodes_bytes: bool
    splitter: PreTokenizer

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a tokenizer file on the driver. Raise ``ValueError`` if it uses unsupported options."""
        config = json.loads(Path(path).read_text("utf-8"))
        _require_supported(config, path)
        ids = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        pre_tokenizer = PreTokenizer(config)
        return cls(
            ids | pre_tokenizer.special,
            merges,
            config["decoder"] is not None,
            pre_tokenizer,
        )

    def spelling(self, token: str) -> bytes:
        """Return the decoded bytes of a token."""
        if self.decodes_bytes and all(symbol in _BYTE_OF_SYMBOL for symbol in token):
            return bytes(_BYTE_OF_SYMBOL[symbol] for symbol in token)
        return token.encode()


class PreTokenizer:
    """Splits text into words of unmerged symbols. Each special token becomes a single-symbol word."""

    def __init__(self, config: dict) -> None:
        ids = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alphabet = sorted(_BYTE_OF_SYMBOL, key=_BYTE_OF_SYMBOL.get)
        self._inner = [ids[symbol] for symbol in alphabet]
        self._final = [ids[symbol + suffix] for symbol in alphabet]
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})".encode()
        )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

    def symbols(self) -> set[int]:
        """Return the ids of all base tokens (those not produced by a merge)."""
        return {*self._inner, *self._final, *self.special.values()}

    def words(self, text: bytes) -> list[list[int]]:
        """Split text into words and return the symbol ids of each."""
        if _LATIN_WORD.fullmatch(text):
            return [
                self._spell(
                    text
                    if self._normalizer is None
                    else text.lstrip().decode().lower().encode()
                )
            ]
        words = []
        for index, part in enumerate(self._special_pattern.split(text)):
            part = part.decode(errors="replace")
            if index % 2:
                words.append([self.special[part]])
                continue
            if self._normalizer is not None:
                part = self._normalizer.normalize_str(part)
            for word, _ in self._pre_tokenizer.pre_tokenize_str(part):
                words.append(self._spell(bytes(map(_BYTE_OF_SYMBOL.get, word))))
        return words

    def fragments(self, texts: Sequence[bytes]) -> tuple[np.ndarray, pa.Array]:
        """Split texts into roughly word-sized fragments that tokenise the same in isolation as in context.

        Returns ``(offsets, fragments)``, where the offsets delimit each text's fragments.
        """
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        split_mask = _find_split_points(joined)
        # Do not split whitespace at the end of a text or before a special token.
        split_mask[text_offsets - 1] = False
        for match in self._special_pattern.finditer(joined):
            split_mask[max(match.start() - 1, 0) : match.end()] = False
        split_mask[text_offsets] = True
        splits = np.flatnonzero(split_mask).astype(np.int32)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(joined)]
        return np.searchsorted(splits, text_offsets), pa.Array.from_buffers(
            pa.binary(), len(splits) - 1, buffers
        )

    def _spell(self, word: bytes) -> list[int]:
        byte_to_id = self._inner
        symbols = [byte_to_id[byte] for byte in word]
        symbols[-1] = self._final[word[-1]]
        return symbols


class FragmentCache:
    """Caches a function's results per text fragment in Arrow arrays, so that cache hits need no Python call.

    When the cache exceeds ``capacity`` fragments, the least frequently used are evicted down to half capacity.
    """

    def __init__(
        self,
        function: Callable[[bytes], object],
        result_type: pa.DataType,
        capacity: int = 1 << 20,
    ) -> None:
        self._function = function
        self._capacity = capacity
        self._known = pa.array([], pa.binary())
        self._results = pa.array([], result_type)
        self._uses = np.zeros(0, np.int32)

    def results(self, fragments: pa.Array) -> pa.Array:
        """Return the function's result for each fragment, computing and caching any misses."""
        encoded = fragments.dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._known, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dictionary_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices[hits]] = hits
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))

        computed = pa.array(map(self._function, misses.to_pylist()), self._results.type)
        self._known, self._results = pa.concat_arrays(
            [self._known, misses]
        ), pa.concat_arrays([self._results, computed])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        results = self._results.take(cache_indices).take(encoded.indices)
        if len(self._known) > self._capacity:
            retained_indices = np.argsort(self._uses, kind="stable")[
                -(self._capacity // 2) :
            ]
            self._known, self._results = self._known.take(
                retained_indices
            ), self._results.take(retained_indices)
            self._uses = self._uses[retained_indices] // 2
        return results


def _find_split_points(text: bytes) -> np.ndarray:
    """Return a mask of the byte offsets that are word boundaries regardless of the wider context.

    These fall between an ASCII letter and an ASCII non-letter, and before the last
    character of a whitespace run.
    """
    codes = np.frombuffer(text, np.uint8)
    is_letter = (codes | 0x20) - np.uint8(ord("a")) < 26
    is_space = (codes == ord(" ")) | (codes == ord("\n"))
    is_non_space = np.frombuffer(
        text.translate(
            bytes(byte not in _WHITESPACE_LEAD_BYTES for byte in range(256))
        ),
        bool,
    )
    split_mask = np.zeros(len(text) + 1, bool)
    split_mask[1:-1] = is_letter[:-1] & ~is_letter[1:] & (codes[1:] < 0x80)
    split_mask[:-2] |= is_space[:-1] & is_non_space[1:]
    return split_mask


def _require_supported(config: dict, path: str) -> None:
    model = config["model"]
    decoder = config["decoder"]
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    steps = steps + pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    is_supported = (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and [
            {key: step[key] for key in step if key != "trim_offsets"} for step in steps
        ]
        in _SUPPORTED_PIPELINES
        and (decoder is None or decoder["type"] == "ByteLevel")
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a byte-pair tokenizer of a supported kind")
