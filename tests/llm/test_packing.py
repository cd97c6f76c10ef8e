import itertools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from docferry.llm import pack_by_retrieval
from docferry.llm.packing import Bm25Index
from docferry.llm.words import Words
from tests.llm import corpus

TOKENIZER = "byte_bpe_50k.json"


def assert_exact_packing(chunks, rows, sequence_length):
    """Assert that every token is packed once, without gaps. Return each sequence's token count."""
    token_ids = corpus.reference_token_ids(TOKENIZER, [text for _, text in rows])
    expected = {doc_id: [*tokens, 1] for (doc_id, _), tokens in zip(rows, token_ids)}
    tokens_per_copy = Counter()
    tokens_per_sequence = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        tokens = expected[chunk.doc_id]
        assert chunk.start == tokens_per_copy[chunk.doc_id, chunk.copy_no]
        assert chunk.doc_tokens == len(tokens)
        token_bytes = np.array(
            tokens[chunk.start : chunk.start + chunk.length], "<u4"
        ).tobytes()
        assert getattr(chunk, "token_ids", token_bytes) == token_bytes
        assert getattr(chunk, "ids_crc32", zlib.crc32(token_bytes)) == zlib.crc32(
            token_bytes
        )
        tokens_per_copy[chunk.doc_id, chunk.copy_no] += chunk.length
    copies = Counter(doc_id for doc_id, _ in rows)
    assert tokens_per_copy == {
        (d, n): len(expected[d]) for d in copies for n in range(copies[d])
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset == tokens_per_sequence[chunk.sequence_id]
            and 0 < chunk.length <= sequence_length - chunk.offset
        )
        tokens_per_sequence[chunk.sequence_id] += chunk.length
    return list(tokens_per_sequence.values())


def test_preserves_tokens_of_edge_case_long_and_duplicate_rows(spark):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (20, corpus.generate_random_text(1, 9000)),
        (None, "no id"),
    ]
    rows += [(21, "said twice")] * 2 + [
        (100 + n, corpus.generate_random_text(2, 40)) for n in range(150)
    ]
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, rows))
    chunks = pack_by_retrieval(docs, TOKENIZER, 1, 256, shard_bytes=10_000).collect()
    sequence_lengths = assert_exact_packing(chunks, rows, 256)
    assert sum(length < 256 for length in sequence_lengths) <= len(
        {chunk.sequence_id >> 32 for chunk in chunks}
    )
    # The identical texts share a topic that is too large for a single shard.
    assert (
        len({chunk.sequence_id >> 32 for chunk in chunks if (chunk.doc_id or 0) >= 100})
        >= 4
    )


def test_packs_related_documents_together_regardless_of_partitioning(spark):
    rows = [
        (n, "the " + corpus.generate_random_text(n, 25, f"topic{n % 8}x", 40))
        for n in range(240)
    ]
    docs = corpus.make_documents(spark, rows * 2)
    chunks = pack_by_retrieval(docs, TOKENIZER, 1, sequence_length=512).collect()
    repartitioned_chunks = pack_by_retrieval(
        docs.repartition(5), TOKENIZER, 1, sequence_length=512
    ).collect()
    assert sorted(chunks) == sorted(repartitioned_chunks)
    doc_ids_by_sequence = defaultdict(list)
    for chunk in chunks:
        doc_ids_by_sequence[chunk.sequence_id].append(chunk.doc_id)
    pairs = [
        pair
        for doc_ids in doc_ids_by_sequence.values()
        for pair in itertools.combinations(doc_ids, 2)
    ]
    assert np.mean([a % 8 == b % 8 for a, b in pairs]) > 0.85
    assert sum(a == b for a, b in pairs) <= 1


def test_neighbours_are_ranked_by_bm25_score():
    texts = [corpus.generate_random_text(n, 10 + n, vocabulary=60) for n in range(30)]
    index = Bm25Index(Words(pa.array(texts)), np.ones(1 << 20), mean_words=25)

    def compute_bm25(doc):
        term_counts = Counter(texts[doc].split())
        length_norm = 1.2 * (0.25 + 0.75 * term_counts.total() / 25)
        return math.fsum(
            term_counts[w] * 2.2 / (term_counts[w] + length_norm)
            for w in set(texts[0].split())
        )

    unused_mask = np.arange(30) > 5
    expected = sorted(
        (doc for doc in range(6, 30) if compute_bm25(doc)),
        key=lambda doc: -compute_bm25(doc),
    )
    assert list(index.neighbours(0, unused_mask)) == expected


def test_handles_empty_input_and_empty_texts(spark):
    assert (
        pack_by_retrieval(corpus.make_documents(spark, []), TOKENIZER, 1).collect()
        == []
    )
    rows = [(1, None), (2, "")]
    chunks = pack_by_retrieval(
        corpus.make_documents(spark, rows), TOKENIZER, 1
    ).collect()
    assert assert_exact_packing(chunks, rows, 2048) == [2]
