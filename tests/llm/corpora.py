"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations, groupby

from pyspark.sql import DataFrame, SparkSession

LONG_TEXT = " ".join(f"w{i * 7919 % 50021}" for i in range(60_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "\0",
    "Ünïcödé ΑΣ İ 中文 😀 é",
    "x" * 20_001,
    LONG_TEXT,
]


def documents(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame, using the mapping keys as IDs or else sequential IDs starting at 0."""
    return rows(
        spark, texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    )


def rows(
    spark: SparkSession, pairs: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(pairs), "doc_id long, text string")


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word insertions, substitutions or deletions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.choice([rng.randrange(len(words) + 1), max(len(words) - 1, 0)])
        words[index : index + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def generate_near_duplicates(seed: int, num_groups: int = 14) -> list[str]:
    """Generate groups of exact and near-duplicate texts of varying length, shuffled. Some share a suffix."""
    rng, texts = random.Random(seed), []
    suffix = generate_text(rng, 25)
    for _ in range(num_groups):
        text = generate_text(
            rng, rng.choice([2, 9, 13, 24, 40, 75, 160, 600])
        ) + rng.choice(["", f" {suffix}"])
        for _ in range(rng.randrange(1, 16)):
            texts.append(apply_random_edits(rng, text, rng.randrange(4)))
            text = rng.choice([text, texts[-1]])
    rng.shuffle(texts)
    return texts


def shingle_set(text: str | None, shingle_size: int) -> frozenset[tuple[str, ...]]:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return frozenset(
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    )


def reference_duplicate_clusters(
    texts: Mapping[int, str | None], shingle_size: int, threshold: str
) -> set[tuple[int, int, int, int]]:
    """Return each document's ID, shingle count, connected component and degree, using all-pairs Jaccard similarity."""
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    components, degrees, min_similarity = (
        {doc_id: doc_id for doc_id in shingles},
        dict.fromkeys(shingles, 0),
        Fraction(threshold),
    )
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and overlap >= min_similarity * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            degrees[left_id] += 1
            degrees[right_id] += 1
            min_label, max_label = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return {
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    }


def reference_repeat_removal(
    texts: Mapping[int, str | None], window_size: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return each document's removed spans and remaining bytes after dropping windows seen in earlier documents."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        removed_offsets = {
            start + i
            for start, window in enumerate(windows)
            if window in seen
            for i in range(window_size)
        }
        spans = (
            list(span)
            for is_removed, span in groupby(
                range(len(data)), removed_offsets.__contains__
            )
            if is_removed
        )
        remaining_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )
        results[doc_id] = [(span[0], span[-1] + 1) for span in spans], remaining_bytes
        seen.update(windows)
    return results
