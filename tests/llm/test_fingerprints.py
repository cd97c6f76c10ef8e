import pytest
from pyspark.sql.functions import col

from docferry.llm import (
    add_sketches,
    containment,
    distinct_shingles,
    merge_sketches,
    resemblance,
)
from docferry.llm.fingerprints import sketch_to_hex, iter_overlapping_chunks, sketch
from docferry.runtime import create_local_dataframe
from tests.llm import corpus


def compute_sketch_estimates(spark, pairs):
    texts = create_local_dataframe(spark, pairs, "a string, b string")
    a, b = col("a"), col("b")
    sketches = texts.select(sketch(a).alias("a"), sketch(b).alias("b"))
    return sketches.select(
        resemblance(a, b), containment(a, b), distinct_shingles(a)
    ).collect()


@pytest.mark.parametrize("n_words, error", [(100, 1e-9), (4000, 0.15)])
def test_estimates_match_exact_values_within_tolerance(spark, n_words, error):
    text = corpus.generate_random_text(1, n_words)
    pairs = [
        (text, corpus.replace_random_words(text, n_words * percent // 100, 0))
        for percent in (0, 2, 8, 30)
    ]
    pairs += [
        (corpus.generate_random_text(1, n_words // 2), text.upper()),
        (text, corpus.generate_random_text(2, n_words)),
    ]
    for (a, b), estimates in zip(pairs, compute_sketch_estimates(spark, pairs)):
        a = corpus.shingles(a, 5)
        b = corpus.shingles(b, 5)
        assert estimates[:2] == pytest.approx(
            (len(a & b) / len(a | b), len(a & b) / len(a)), abs=error
        )
        assert estimates[2] == pytest.approx(len(a), rel=2 * error)


def test_null_empty_and_short_texts(spark):
    pairs = [(None, ""), (" ", "one"), ("one", None), ("a b", "A\nb"), ("a b", "a b c")]
    assert compute_sketch_estimates(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
        (0, 0, 1),
    ]


@pytest.mark.parametrize(
    "text",
    ["", "a  b", "a b c d e", "x" * 50 + " y", corpus.generate_random_text(1, 300)],
)
def test_chunking_preserves_shingles(text):
    chunks = iter_overlapping_chunks(text.encode(), 5, part_bytes=7)
    chunk_shingles = set().union(
        *(corpus.shingles(chunk.decode(), 5) for chunk in chunks)
    )
    assert chunk_shingles == corpus.shingles(text, 5)


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    text = corpus.generate_random_text(1, 500_000)
    rows = [
        (1, chunk.decode())
        for chunk in iter_overlapping_chunks(text.encode(), 5, 50_000)
    ]
    merged = merge_sketches(
        add_sketches(corpus.make_documents(spark, rows + [(None, None)])), "doc_id"
    )
    full_sketch = add_sketches(corpus.make_documents(spark, [(1, text)])).first().sketch
    assert dict(merged.collect()) == {1: full_sketch, None: []}


def test_add_sketches_handles_duplicates_conflicting_columns_and_empty_input(spark):
    df = corpus.make_documents(spark, [(None, "same text", 9)] * 2, ", sketch long")
    docs = corpus.with_conflicting_columns(df)
    corpus.assert_columns_preserved(docs, add_sketches(docs))
    (first,), (second,) = (
        add_sketches(docs).select(sketch_to_hex(col("sketch"))).collect()
    )
    assert first == second and len(first) == 16
    assert add_sketches(docs.limit(0)).collect() == []
