"""Pack related documents into training sequences using BM25 retrieval.

A first pass computes document frequencies over the whole corpus. Documents are then partitioned by
topic into shards of equal byte size. A document's topic is its MinHash bucket, so two documents
share one with a probability given by their vocabulary overlap. Oversized topics span several
shards. Each shard builds an inverted index and fills each context window with a seed document's
top-ranked unused neighbours. The document that overflows a window seeds the next one, so only the
last sequence of a shard needs padding.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from docferry.functions.expressions import floor_div
from docferry.llm.frames import (
    ROW_BYTES,
    group_one_per_partition,
    require_positive,
    aggregate_counters,
)
from docferry.llm.tokens import broadcast_encoder
from docferry.llm.vocabularies import TOKEN_ID_DTYPE
from docferry.llm.words import (
    Words,
    fill_null_texts,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    text_udf,
)

# Standard BM25 parameters: term frequency saturation and document length normalisation.
_K1, _B = 1.2, 0.75
# The initial query uses this many of the seed's top-weighted terms; more follow if results run out.
_MAX_QUERY_TERMS = 32

# Corpus statistics layout: document frequency per term bucket, bytes per topic, total documents,
# total words.
_NUM_TERM_BUCKETS = 1 << 20
_DOCUMENTS = 2 * _NUM_TERM_BUCKETS
_WORDS = 2 * _NUM_TERM_BUCKETS + 1

_PIECES_SCHEMA = """
    doc_id long, copy_no long, start long, length long, doc_tokens long, sequence_id long,
    offset long, token_ids binary
"""


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``sequence_length`` tokens.

    Each document is encoded as the token ids of its full ``text`` followed by ``end_id``. Each
    output row is a piece: ``length`` tokens from position ``start`` of a document with
    ``doc_tokens`` tokens, placed at ``offset`` in sequence ``sequence_id``. ``token_ids`` holds
    little-endian 32-bit integers. Texts are shuffled once, and the result is independent of the
    input partitioning.

    A null or empty text encodes to just ``end_id``, and long texts span multiple sequences. Every
    row is packed, including those with a null id. Duplicate rows are distinguished by ``copy_no``
    and are never retrieved as each other's neighbours. Ties are broken by smallest id. Columns
    other than ``doc_id`` and ``text`` are ignored. Empty input returns an empty result.
    """
    require_positive(sequence_length=sequence_length, shard_bytes=shard_bytes)
    sc = docs.sparkSession.sparkContext
    load_encoder = broadcast_encoder(
        docs.sparkSession, tokenizer, batch_bytes=shard_bytes * 3 // 2
    )

    totals = aggregate_counters(docs, _accumulate_corpus_stats, _WORDS + 1)
    doc_freqs = np.minimum(totals[:_NUM_TERM_BUCKETS], totals[_DOCUMENTS])
    odds = (totals[_DOCUMENTS] - doc_freqs + 0.5) / (doc_freqs + 0.5)
    idf = sc.broadcast(np.log1p(odds).astype(np.float32))
    mean_words = max(totals[_WORDS], 1) / max(totals[_DOCUMENTS], 1)
    topic_bytes = totals[_NUM_TERM_BUCKETS:_DOCUMENTS]
    topic_offsets = sc.broadcast(lengths_to_offsets(topic_bytes))
    corpus_bytes = max(int(topic_bytes.sum()), 1)
    n_shards = math.ceil(corpus_bytes / shard_bytes)

    def get_topic_ranges(texts: pa.Array) -> pa.Array:
        topics = _hash_terms(Words(texts, fold_case=True))
        starts = topic_offsets.value[topics]
        stops = topic_offsets.value[topics + 1]
        return pa.StructArray.from_arrays([starts, stops - starts], ["start", "bytes"])

    def pack_shard(shard: pa.Table) -> pa.Table:
        doc_ids, texts, copies = _deduplicate_documents(shard)
        token_ids, lengths = load_encoder().ids(texts)
        token_ids, lengths = (
            np.insert(token_ids, np.cumsum(lengths), end_id),
            lengths + 1,
        )
        index = Bm25Index(Words(texts, fold_case=True), idf.value, mean_words)
        order, copy_no = np.array(
            list(_fill_windows(index, lengths, copies, sequence_length))
        ).T
        starts = lengths_to_offsets(lengths)
        tokens = np.concatenate(
            [token_ids[starts[doc] : starts[doc + 1]] for doc in order]
        )
        packed_docs = pa.table({"doc_id": doc_ids.take(order), "copy_no": copy_no})
        return _split_into_pieces(
            packed_docs,
            lengths[order],
            tokens,
            sequence_length,
            shard["shard"][0].as_py(),
        )

    # Topics occupy consecutive byte ranges; each document hashes to an offset in its topic's range.
    topic_range = text_udf(get_topic_ranges, "start long, bytes long")("text")
    byte_offset = topic_range["start"] + pmod(
        xxhash64("doc_id", "text"), topic_range["bytes"]
    )
    shard = floor_div(byte_offset, math.ceil(corpus_bytes / n_shards)).cast("int")
    rows = docs.select(col("doc_id").cast("long"), "text", shard.alias("shard"))
    return group_one_per_partition(rows, "shard", n_shards).applyInArrow(
        pack_shard, _PIECES_SCHEMA
    )


class Bm25Index:
    """Inverted index for one shard, with BM25 weights based on corpus-wide statistics."""

    def __init__(self, words: Words, idf: np.ndarray, mean_words: float):
        docs, terms, tf = words.frequencies()
        length_norm = _K1 * (1 - _B + _B * words.counts / mean_words)
        weights = (
            idf[terms % _NUM_TERM_BUCKETS] * tf * (_K1 + 1) / (tf + length_norm[docs])
        )

        by_term = np.argsort(terms)
        terms[by_term] = np.cumsum(run_start_mask(terms[by_term])) - 1
        self._list_lengths = np.bincount(terms)
        self._list_starts = lengths_to_offsets(self._list_lengths)
        self._listed_docs = docs[by_term]
        self._listed_weights = weights[by_term]

        is_shared = self._list_lengths[terms] > 1
        self._terms = terms[is_shared]
        self._weights = weights[is_shared]
        self._term_starts = np.searchsorted(
            docs[is_shared], np.arange(len(words.counts) + 1)
        )

    def neighbours(self, seed_doc: int, unused: np.ndarray) -> Iterator[int]:
        """Yield unused documents that share a term with ``seed_doc``, highest score first.

        The caller must mark each document as used before requesting the next.
        """
        seed_slice = slice(self._term_starts[seed_doc], self._term_starts[seed_doc + 1])
        terms = self._terms[seed_slice][
            np.argsort(-self._weights[seed_slice], kind="stable")
        ]
        start, stop = 0, _MAX_QUERY_TERMS
        while start < len(terms):
            query = terms[start:stop]
            postings = ranges(self._list_starts[query], self._list_lengths[query])
            docs = self._listed_docs[postings]
            weights = self._listed_weights[postings]
            scores = np.bincount(docs, weights, len(unused)) * unused
            while scores[top_doc := scores.argmax()] > 0:
                scores[top_doc] = 0
                yield top_doc
            start, stop = stop, 2 * stop


def _fill_windows(
    index: Bm25Index, lengths: np.ndarray, copies: np.ndarray, sequence_length: int
) -> Iterator[tuple[int, int]]:
    """Yield (document index, copy number) pairs in packing order, one full pass per copy number."""
    used_tokens = 0
    for copy_no in range(copies.max()):
        unused = copies > copy_no
        for seed_doc in np.flatnonzero(unused):
            doc = seed_doc if unused[seed_doc] else None
            neighbours = index.neighbours(seed_doc, unused)
            while doc is not None:
                unused[doc] = False
                yield doc, copy_no
                filled_windows, used_tokens = divmod(
                    used_tokens + lengths[doc], sequence_length
                )
                if filled_windows:
                    neighbours = index.neighbours(doc, unused)
                doc = next(neighbours, None)


def _split_into_pieces(
    packed_docs: pa.Table,
    lengths: np.ndarray,
    tokens: np.ndarray,
    sequence_length: int,
    shard_id: int,
) -> pa.Table:
    """Split a shard's tokens at every document and sequence boundary."""
    doc_starts = lengths_to_offsets(lengths)
    bounds = np.union1d(doc_starts, np.arange(0, len(tokens), sequence_length))
    starts = bounds[:-1]
    doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
    buffers = [
        None,
        pa.py_buffer(bounds * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(tokens),
    ]
    token_ids = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return pa.table(
        {
            "doc_id": packed_docs["doc_id"].take(doc_indices),
            "copy_no": packed_docs["copy_no"].take(doc_indices),
            "start": starts - doc_starts[doc_indices],
            "length": np.diff(bounds),
            "doc_tokens": lengths[doc_indices],
            "sequence_id": shard_id << 32 | starts // sequence_length,
            "offset": starts % sequence_length,
            "token_ids": token_ids.cast(pa.binary()),
        }
    )


def _deduplicate_documents(
    shard: pa.Table,
) -> tuple[pa.ChunkedArray, pa.Array, np.ndarray]:
    """Return the ids, texts and copy counts of a shard's distinct rows, in deterministic order."""
    texts = fill_null_texts(shard["text"]).dictionary_encode()
    text_rank = pc.rank(texts.dictionary).take(texts.indices).to_numpy()
    keys = pc.rank(shard["doc_id"], tiebreaker="dense").to_numpy() << 32 | text_rank
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    rows = order[run_starts]
    copies = np.diff(run_starts, append=len(keys))
    return shard["doc_id"].take(rows), texts.take(rows).dictionary_decode(), copies


def _accumulate_corpus_stats(totals: np.ndarray, texts: pa.Array) -> None:
    words = Words(texts, fold_case=True)
    np.add.at(totals, words.frequencies()[1] % _NUM_TERM_BUCKETS, 1)
    np.add.at(
        totals,
        _NUM_TERM_BUCKETS + _hash_terms(words),
        pc.binary_length(texts).to_numpy() + ROW_BYTES,
    )
    totals[_DOCUMENTS] += len(texts)
    totals[_WORDS] += words.counts.sum()


def _hash_terms(words: Words) -> np.ndarray:
    min_hashes = np.zeros(len(words.counts), np.int64)
    has_words = words.counts > 0
    min_hashes[has_words] = np.minimum.reduceat(
        words.terms(), words.offsets[:-1][has_words]
    )
    return min_hashes % _NUM_TERM_BUCKETS
