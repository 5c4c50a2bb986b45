"""A Bloom filter built from Spark expressions, for filtering rows before a shuffle."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.sources.workspace import materialise

# Each key sets a few bits in one 64-bit word. The false positive rate is about 2% up to capacity.
_BITS_PER_KEY, _KEYS_PER_WORD = 4, 6
_MAX_WORDS = 1 << 21
CAPACITY = _MAX_WORDS * _KEYS_PER_WORD


def bloom_might_contain(digest: Column, digests_df: DataFrame, expected: int) -> Column:
    """Test whether the 64-bit ``digest`` might be in the single-column ``digests_df``.

    There are no false negatives and few false positives. The filter is sized for the ``expected``
    number of keys and capped at 16 MB.
    """
    num_words = min(max(math.ceil(expected / _KEYS_PER_WORD), 1), _MAX_WORDS)

    def word_index(key: Column) -> Column:
        return (F.shiftrightunsigned(key, 6 * _BITS_PER_KEY) % num_words).cast("int")

    def bit_mask(key: Column) -> Column:
        positions = (
            F.shiftright(key, 6 * bit).bitwiseAND(63).cast("int")
            for bit in range(_BITS_PER_KEY)
        )
        return reduce(
            Column.bitwiseOR,
            (
                F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
                for pos in positions
            ),
        )

    digest_col = F.col(digests_df.columns[0])
    zeros_df = digests_df.sparkSession.range(num_words, numPartitions=1).select(
        "id", F.lit(0)
    )
    masks_df = digests_df.select(
        word_index(digest_col).alias("word"), bit_mask(digest_col).alias("bits")
    ).union(zeros_df)
    words_df = masks_df.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitset = materialise(
        words_df.agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "words"
            )
        )
    )
    return F.get(bitset.read().scalar(), word_index(digest)).bitwiseAND(
        bit_mask(digest)
    ) == bit_mask(digest)
