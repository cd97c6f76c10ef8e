import math
import random

import pyarrow as pa
import pytest

from docferry.llm import remove_repeated_passages
from docferry.llm.substrings import build_block_sketch, estimated_repeats
from tests.llm import corpus


def expected_remaining_words(rows, window):
    """Yield (doc_id, remaining words, word count, removed count) per row, by brute force."""
    tokenized_rows = [
        (math.inf if doc_id is None else doc_id, corpus.words(text))
        for doc_id, text in rows
    ]
    first_doc_by_window = {}
    for doc_key, words in sorted(tokenized_rows, reverse=True):
        first_doc_by_window |= {
            tuple(words[i : i + window]): doc_key
            for i in range(len(words) - window + 1)
        }
    for (doc_id, _), (doc_key, words) in zip(rows, tokenized_rows):
        first_doc_keys = [
            first_doc_by_window.get(tuple(words[i : i + window]), doc_key)
            for i in range(len(words))
        ]
        duplicate_starts = [
            start
            for start, first_doc_key in enumerate(first_doc_keys)
            if first_doc_key < doc_key
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed_positions
        ], len(words), len(removed_positions)


@pytest.mark.parametrize(
    "window, block_bytes", [(50, 8 << 20), (50, 40_000), (3, 40_000)]
)
def test_passage_removal_matches_brute_force(spark, window, block_bytes):
    rng = random.Random(0)
    passages = [
        corpus.generate_random_text(seed, length)
        for seed, length in enumerate([49, 50, 51, 120])
    ]
    rows = [
        (
            doc_id,
            f"{corpus.generate_random_text(100 + doc_id, rng.randrange(80))}\n{rng.choice(passages)} end",
        )
        for doc_id in range(-20, 130)
    ]
    rows += enumerate(
        [*corpus.EDGE_CASE_TEXTS, "again " * 300, "again " * 60, passages[3].upper()],
        200,
    )
    rows += [
        (300, corpus.generate_random_text(7, 30_000)),
        (299, corpus.generate_random_text(7, 900)),
        rows[0],
        rows[30],
    ]
    rows += [
        (None, passages[3]),
        (None, corpus.generate_random_text(8, 70)),
        (None, corpus.generate_random_text(8, 70)),
    ]
    cleaned_rows = remove_repeated_passages(
        corpus.make_documents(spark, rows), window, block_bytes
    ).collect()
    actual = [
        (r.doc_id, corpus.words(r.text), r.n_words, r.n_removed) for r in cleaned_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        expected_remaining_words(rows, window), key=repr
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "b c d"), (2, " é\tb c\nd  e\n\nf b c d"), (3, None)]
    result_df = remove_repeated_passages(
        corpus.make_documents(spark, rows), window=3
    ).orderBy("doc_id")
    assert [(row.text, row.removed) for row in result_df.collect()] == [
        ("b c d", []),
        (" é\te\n\nf ", [(1, 4), (6, 9)]),
        (None, []),
    ]


def test_sketch_has_no_false_negatives_and_few_false_positives():
    def build_sketch(block_id, text):
        block = pa.table({"block": pa.array([block_id], pa.int32()), "text": [text]})
        return build_block_sketch(block, window=50, shards=1)

    shared_text = corpus.generate_random_text(0, 1049)
    repeated_addresses = {
        key % 2**32 for key in build_sketch(0, shared_text)["key"][0].as_py()
    }
    sketches = pa.concat_tables(
        build_sketch(n, f"{corpus.generate_random_text(n, 9000)} {shared_text}")
        for n in (1, 2)
    )
    first_candidates, second_candidates = map(
        set, estimated_repeats(sketches)["address"].to_pylist()
    )
    assert (
        len(repeated_addresses) == 1000
        and repeated_addresses <= first_candidates & second_candidates
    )
    assert (
        len((first_candidates | second_candidates) - repeated_addresses) < 0.05 * 18_000
    )


def test_preserves_columns_handles_empty_input_and_shuffles_text_once(spark):
    docs = corpus.with_conflicting_columns(
        corpus.make_documents(spark, [(1, "a b", 9)], ", n_words long")
    )
    result_df = remove_repeated_passages(docs, block_bytes=32)
    corpus.assert_columns_preserved(docs, result_df)
    assert result_df.first().n_words == 2
    assert corpus.executed_plan(result_df).count("ReusedExchange") == 2
    assert remove_repeated_passages(docs.limit(0)).collect() == []
