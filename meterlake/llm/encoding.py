"""Encode text to token ids with a byte-pair encoding (BPE) automaton, and decode ids back to text."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.bpe_automaton import TokenAutomaton
from meterlake.llm.vocabulary import FragmentCache, Vocabulary
from meterlake.llm.workers import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    make_batch_udf,
    utf8,
)


def encode(documents: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add an ``ids`` column with each text's token ids, without truncation or BOS/EOS tokens.

    Special tokens that appear literally in a text map to their own ids. Null and empty texts yield no ids.
    All rows, including duplicates, and all columns are preserved; an existing ``ids`` column is overwritten.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(*encoder.value.encode(texts.to_pylist()))

    return documents.withColumn(
        "ids", make_batch_udf(documents, encode_batch, "array<int>")(utf8(text))
    )


def decode(
    encoded_df: DataFrame, tokenizer_path: str, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each token id list, including special tokens.

    A tokenizer with a byte-level decoder restores the original text. Without a decoder, the raw tokens are
    joined with spaces. Null and unknown ids are skipped, and a null list decodes to an empty string.
    All rows and columns are preserved; an existing ``decoded`` column is overwritten.
    """
    decoder = encoded_df.sparkSession.sparkContext.broadcast(
        Decoder(Vocabulary.load(tokenizer_path))
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decoder.value.decode(*from_list_array(id_lists))

    return encoded_df.withColumn(
        "decoded", make_batch_udf(encoded_df, decode_batch, "string")(ids_col)
    )


def round_trip(
    documents: DataFrame, tokenizer_path: str, text: str = "text"
) -> DataFrame:
    """Encode and decode in a single UDF, so each task needs one Python worker instead of two.

    Adds or overwrites ``decoded`` and ``packed_ids``. The latter holds the ids as little-endian 32-bit
    integers, the format of training token files.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    decoder = documents.sparkSession.sparkContext.broadcast(
        Decoder(Vocabulary.load(tokenizer_path))
    )

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        offsets, ids = encoder.value.encode(texts.to_pylist())
        buffers = [
            None,
            pa.py_buffer(4 * offsets.astype(np.int32)),
            pa.py_buffer(ids.astype("<u4")),
        ]
        packed_ids = pa.Array.from_buffers(pa.binary(), len(texts), buffers)
        return pa.StructArray.from_arrays(
            [packed_ids, decoder.value.decode(offsets, ids)], ["packed_ids", "decoded"]
        )

    result_col = make_batch_udf(
        documents, round_trip_batch, "packed_ids binary, decoded string"
    )(utf8(text))
    return documents.withColumn("decoded", result_col).withColumns(
        {name: F.col("decoded")[name] for name in ("packed_ids", "decoded")}
    )


class Encoder:
    """Encodes texts, caching results so the automaton runs once per distinct fragment."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._splitter = vocabulary.splitter
        self._automaton = TokenAutomaton(
            vocabulary.splitter.symbols(), vocabulary.merges
        )
        self._cache = FragmentCache(self._encode_fragment, pa.list_(pa.int32()))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flat array of token ids they index into."""
        text_offsets, fragments = self._splitter.fragments(texts)
        fragment_offsets, ids = from_list_array(self._cache.results(fragments))
        return fragment_offsets[text_offsets], ids

    def _encode_fragment(self, fragment: bytes) -> list[int]:
        return [
            token
            for word in self._splitter.words(fragment)
            for token in self._automaton.encode(word)
        ]


class Decoder:
    """Decodes token ids by looking up each token's bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        bytes_by_id = {
            token_id: vocabulary.spelling(token)
            for token, token_id in vocabulary.ids.items()
        }
        self._labels = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
            pa.binary(),
        )
        self._separator = pa.scalar(b"" if vocabulary.decodes_bytes else b" ")

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Decode each slice of ``ids`` delimited by ``offsets`` into a string."""
        in_range = (ids >= 0) & (ids < len(self._labels))
        tokens = self._labels.take(
            pa.array(
                np.where(in_range, ids, 0).astype(np.int32, copy=False), mask=~in_range
            )
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        texts = pc.binary_join(to_list_array(offsets, tokens), self._separator)
        return pa.array(
            (text.as_py().decode(errors="replace") for text in texts),
            pa.string(),
            size=len(texts),
        )


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> Broadcast[Encoder]:
    """Broadcast the compiled encoder to the executors. Its size depends only on the vocabulary."""
    return spark.sparkContext.broadcast(_compile_encoder(tokenizer_path))


@lru_cache(maxsize=2)
def _compile_encoder(tokenizer_path: str) -> Encoder:
    return Encoder(Vocabulary.load(tokenizer_path))
