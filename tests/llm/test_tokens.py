import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from docferry.llm import count_tokens
from docferry.llm.tokens import Encoder, segment_batches
from docferry.llm.vocabularies import load_vocabulary
from docferry.llm.words import fill_null_texts
from tests.llm import corpus

FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\u1680\u2003\u2028\u202f\u3000",
    *[
        "  ",
        "a",
        "Word",
        "ΟΔΟΣ",
        "İ",
        "e\u0301",
        "\u0301",
        "'s",
        "'",
        "12",
        "...",
        "東",
        "。",
        "😀",
    ],
    *["<|endoftext|>", "<|startoftext|>", "\x00"],
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_splitting_at_safe_boundaries_preserves_token_ids(name):
    path = corpus.tokenizer_path(name)
    encoder = Encoder(".json", Path(path).read_bytes(), batch_bytes=16)
    tokenizer = corpus.Tokenizer.from_file(path)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
        )
    )
    def assert_matches_reference(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        token_ids, lengths = encoder.ids(pa.array(texts))
        assert [
            part.tolist() for part in np.split(token_ids, np.cumsum(lengths)[:-1])
        ] == expected

    assert_matches_reference()


def test_encoding_matches_reference_for_ordinary_characters_and_tokens():
    path = corpus.tokenizer_path("byte_bpe_50k.json")
    tokenizer = corpus.Tokenizer.from_file(path)
    rng = random.Random(0)
    characters = [chr(code_point) for code_point in range(0x20, 0x540)]
    texts = [f" a{c}s 1{c}2 !{c}'s{c} {c}" for c in characters]
    texts += [
        tokenizer.decode([token_id, rng.randrange(50_000)])
        for token_id in range(50_256)
    ]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    encode = load_vocabulary(".json", Path(path).read_bytes())
    assert encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_batch_byte_sizes_are_balanced_regardless_of_text_length():
    texts = ["tiny"] * 300 + [corpus.generate_random_text(1, 5000)] + [""] * 5
    batches = [
        segments.to_pylist()
        for _, segments in segment_batches(fill_null_texts(pa.array(texts)), 1000)
    ]
    assert all(990 < len("".join(batch)) < 1010 for batch in batches[:-1])
    assert "".join(map("".join, batches)) == "".join(texts)


def test_counts_tokens_in_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.generate_random_text(2, 60_000),
        "x" * 20_000,
        "one",
    ]
    docs = corpus.make_documents(spark, [(None, text) for text in texts])
    result_rows = count_tokens(docs, "word_bpe_49k.json", batch_bytes=4096).collect()
    expected = dict(
        zip(texts, map(len, corpus.reference_token_ids("word_bpe_49k.json", texts)))
    )
    assert len(result_rows) == len(texts)
    assert {row.text: row.n_tokens for row in result_rows} == expected


def test_does_not_split_texts_when_tokenizer_adds_prefix(spark):
    tokenizer = SentencePieceProcessor(
        model_file=corpus.tokenizer_path("piece_bpe_32k.model")
    )
    docs = corpus.make_documents(
        spark, enumerate([*corpus.EDGE_CASE_TEXTS, corpus.generate_random_text(3, 500)])
    )
    for row in count_tokens(docs, "piece_bpe_32k.model", batch_bytes=64).collect():
        assert row.n_tokens == len(tokenizer.encode(row.text or ""))


def test_handles_extra_columns_empty_input_and_unsupported_tokenizer(spark):
    base_df = corpus.make_documents(spark, [(1, "a b", -1)], ", n_tokens long")
    docs = corpus.with_conflicting_columns(base_df)
    result_df = count_tokens(docs, "word_bpe_49k.json")
    corpus.assert_columns_preserved(docs, result_df)
    assert result_df.first().n_tokens == 2
    assert count_tokens(docs.limit(0), "word_bpe_49k.json").collect() == []
    with pytest.raises(ValueError, match="neither"):
        count_tokens(docs, "vocabulary.txt")
