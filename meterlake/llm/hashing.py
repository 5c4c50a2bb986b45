"""Vectorized hashing of words, shingles and character n-grams.

A word is a run of bytes other than ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# SplitMix64 increment, multipliers and shifts, stored as arrays to avoid conversion on each use.
GOLDEN_GAMMA = np.array(0x9E3779B97F4A7C15, np.uint64)
_FIRST = np.array(0xBF58476D1CE4E5B9, np.uint64)
_SECOND = np.array(0x94D049BB133111EB, np.uint64)
_SHIFTS = [np.array(bits, np.uint64) for bits in (30, 27, 31)]

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_CHUNK_DTYPE = np.dtype("S16")
_MASKS = np.array(
    [b"\xff" * count for count in range(_CHUNK_DTYPE.itemsize + 1)], _CHUNK_DTYPE
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on every input bit."""
    values = values ^ (values >> _SHIFTS[0])
    values *= _FIRST
    values ^= values >> _SHIFTS[1]
    values *= _SECOND
    values ^= values >> _SHIFTS[2]
    return values


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word. Nearly all words fit in 16 bytes and take the vectorized path."""
    is_word_byte = np.frombuffer(b"\0" + text.translate(_IS_WORD_BYTE) + b"\0", bool)
    (boundaries,) = (is_word_byte[1:] != is_word_byte[:-1]).nonzero()
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    chunks = np.ndarray(
        len(text) + 1, _CHUNK_DTYPE, text + bytes(_CHUNK_DTYPE.itemsize), strides=(1,)
    )[starts].view("<u8")
    chunks &= _MASKS.take(lengths, mode="clip").view("<u8")
    hashes = mix64(
        mix64(chunks[::2] + lengths.view(np.uint64) * GOLDEN_GAMMA) + chunks[1::2]
    )
    for word_idx in (lengths > _CHUNK_DTYPE.itemsize).nonzero()[0].tolist():
        hashes[word_idx] = xxh3_64_intdigest(
            text[boundaries[2 * word_idx] : boundaries[2 * word_idx + 1]]
        )
    return hashes


def sequence_hashes(item_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a polynomial hash of each sliding window of ``window_size`` 64-bit hashes."""
    n_windows = max(len(item_hashes) - window_size + 1, 0)
    hashes = item_hashes[:n_windows]
    for offset in range(1, window_size):
        hashes = hashes * GOLDEN_GAMMA + item_hashes[offset : offset + n_windows]
    return hashes


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words; a text without words yields none.
    """
    hashes = word_hashes(text.lower())
    return distinct(sequence_hashes(hashes, min(shingle_size, len(hashes))))


def character_gram_buckets(
    text: str, ngram_sizes: Sequence[int], bits: int
) -> np.ndarray:
    """Hash the character n-grams of each word, padded with a space on both sides, into ``2 ** bits`` buckets."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    is_word_char = code_points > ord(" ")
    within_word = np.ones(len(code_points) + 1, bool)
    hashes = np.full(len(code_points) + 1, GOLDEN_GAMMA)
    buckets = []
    for n in range(1, max(ngram_sizes) + 1):
        hashes = (hashes[:-1] ^ code_points[n - 1 :]) * _FIRST
        within_word = within_word[:-1] & (is_word_char[n - 2 : -1] if n > 2 else True)
        if n in ngram_sizes:
            buckets.append(top_bits(hashes, bits).compress(within_word))
    return np.concatenate(buckets)


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit hashes to bucket indices below ``2 ** bits`` using their most significant bits."""
    return (hashes >> (64 - bits)).astype(np.int32)
