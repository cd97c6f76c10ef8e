"""Compute token counts and token ids with a public tokenizer.

Texts are split at safe boundaries: before whitespace that follows a non-whitespace character. No
token spans such a boundary, so the segments encode to the same ids as the full text. Segments are
encoded in batches of equal byte size, regardless of text length, and each worker keeps a
size-limited cache of encoded segments.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from docferry.llm.frames import require_positive
from docferry.llm.vocabularies import (
    TOKEN_ID_LIST_TYPE,
    TOKEN_ID_DTYPE,
    load_vocabulary,
)
from docferry.llm.words import fill_null_texts, ranges

BATCH_BYTES = 4 << 20

_CACHE_SCHEMA = pa.schema([("segment", pa.large_string()), ("ids", TOKEN_ID_LIST_TYPE)])
_MEMO_BYTES, _MEMO_CHUNKS = 64 << 20, 32
# Splitting this text changes its ids for tokenizers that add a prefix or merge across whitespace.
_PROBE_TEXT = "It's  a test.\n\nOf the 12 345 cuts,\r\n\tin (é) 東京。\nend \n "


class Encoder:
    """A ``tokenizers`` (.json) or SentencePiece (.model) encoder, loaded inside a task.

    It adds no special tokens and does not truncate or pad. Texts are encoded whole if splitting
    is unsafe for the tokenizer.
    """

    def __init__(self, suffix: str, content: bytes, batch_bytes: int = BATCH_BYTES):
        self._encode = load_vocabulary(suffix, content)
        self._batch_bytes = batch_bytes
        self._memo = _CACHE_SCHEMA.empty_table()
        self._may_cut = True
        segmented_ids, _ = self.ids(pa.array([_PROBE_TEXT]))
        self._may_cut = [segmented_ids.tolist()] == self._encode(
            pa.array([_PROBE_TEXT])
        ).to_pylist()
        self._memo = _CACHE_SCHEMA.empty_table()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        totals = np.zeros(len(texts), np.int64)
        for text_idx, codes, encoded in self._batches(texts):
            np.add.at(totals, text_idx, encoded.value_lengths().to_numpy()[codes])
        return totals

    def ids(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        totals = np.zeros(len(texts), np.int64)
        parts = [np.empty(0, TOKEN_ID_DTYPE)]
        for text_idx, codes, encoded in self._batches(texts):
            counts = encoded.value_lengths().to_numpy()[codes]
            np.add.at(totals, text_idx, counts)
            token_idx = ranges(encoded.offsets.to_numpy()[codes], counts)
            parts.append(encoded.values.to_numpy()[token_idx])
        return np.concatenate(parts), totals

    def _batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """Yield per batch each segment's text index and dictionary code, and token ids by code."""
        for text_idx, segments in segment_batches(
            fill_null_texts(texts), self._batch_bytes, self._may_cut
        ):
            dict_array = segments.dictionary_encode()
            cache_codes = pc.index_in(
                self._memo["segment"], value_set=dict_array.dictionary
            )
            cache_hits = self._memo.filter(cache_codes.is_valid())
            hit_codes = cache_codes.drop_null().to_numpy()
            miss_codes = np.delete(np.arange(len(dict_array.dictionary)), hit_codes)
            new_segments = dict_array.dictionary.take(miss_codes)
            new_entries = pa.table(
                [new_segments, self._encode(new_segments)], schema=_CACHE_SCHEMA
            )
            is_full = self._memo.nbytes > _MEMO_BYTES
            self._memo = pa.concat_tables(
                [cache_hits if is_full else self._memo, new_entries]
            )
            if self._memo["ids"].num_chunks > _MEMO_CHUNKS:
                self._memo = self._memo.combine_chunks()

            code_to_row = np.empty(len(dict_array.dictionary), np.int64)
            code_to_row[np.concatenate([hit_codes, miss_codes])] = np.arange(
                len(code_to_row)
            )
            encoded = pa.concat_tables([cache_hits, new_entries])[
                "ids"
            ].combine_chunks()
            yield text_idx, code_to_row[dict_array.indices.to_numpy()], encoded


def segment_batches(
    texts: pa.LargeStringArray, batch_bytes: int, allow_split: bool = True
) -> Iterator[tuple[np.ndarray, pa.LargeStringArray]]:
    """Yield (text index per segment, segments) in batches of about ``batch_bytes``.

    A long text spans several batches. A span without a safe boundary is never split.
    """
    _, offset_buffer, text_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    start, end = offsets[0], offsets[-1]
    for low in range(start + 1, end + 1, batch_bytes):
        is_boundary = np.zeros(batch_bytes, bool)
        is_boundary[
            offsets[slice(*np.searchsorted(offsets, [low, low + batch_bytes]))] - low
        ] = True
        if allow_split:
            data = np.frombuffer(text_buffer, np.uint8, end)
            is_boundary[_find_safe_boundaries(data, low, low + batch_bytes) - low] = (
                True
            )
        bounds = np.concatenate([[start], np.flatnonzero(is_boundary) + low])
        if len(bounds) > 1:
            text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
            buffers = [None, pa.py_buffer(bounds), text_buffer]
            yield text_idx, pa.Array.from_buffers(texts.type, len(text_idx), buffers)
            start = bounds[-1]


def _find_safe_boundaries(data: np.ndarray, low: int, high: int) -> np.ndarray:
    """Return offsets of spaces and line feeds in a UTF-8 range known not to follow whitespace."""
    chunk = data[low:high]
    whitespace_offsets = (
        np.flatnonzero((chunk == ord(" ")) | (chunk == ord("\n"))) + low
    )
    prev1, prev2, prev3 = (
        data.take(whitespace_offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace occurs in U+0080-00BF, in U+1000-2FFF and at U+3000.
    is_ideographic_space = (prev3 == 0xE3) & (prev2 == 0x80) & (prev1 == 0x80)
    maybe_unicode_space = (
        (prev2 == 0xC2) | (prev3 == 0xE1) | (prev3 == 0xE2) | is_ideographic_space
    )
    return whitespace_offsets[(prev1 > 0x20) & ~maybe_unicode_space]


def broadcast_encoder(
    spark: SparkSession, tokenizer: str, batch_bytes: int = BATCH_BYTES
) -> Callable[[], Encoder]:
    """Broadcast a vocabulary file and return a function that gives a task its worker's encoder.

    Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", "")) / tokenizer
    suffix = path.suffix
    if suffix not in (".json", ".model"):
        raise ValueError(f"{tokenizer} is neither a .json nor a .model tokenizer")
    broadcast = spark.sparkContext.broadcast({"content": path.read_bytes()})

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the loaded encoder is cached there.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(
                suffix, broadcast.value["content"], batch_bytes
            )
        return broadcast.value["encoder"]

    return get_encoder


def count_tokens(
    docs: DataFrame, tokenizer: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_tokens``, the exact token count of the full ``text``, without a shuffle.

    Null or empty text has zero tokens. Duplicate rows are counted independently. Other columns
    pass through, including nulls, and an existing ``n_tokens`` is replaced. Empty input gives
    empty output.
    """
    require_positive(batch_bytes=batch_bytes)
    load_encoder = broadcast_encoder(docs.sparkSession, tokenizer, batch_bytes)

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder()
        for texts in batches:
            yield pa.array(encoder.lengths(texts))

    return docs.withColumn("n_tokens", token_count("text"))
