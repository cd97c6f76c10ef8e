import itertools
import random

import numpy as np
import pytest

from docferry.llm import drop_near_duplicates, jaccard, jaccard_components
from docferry.llm.components import find_component_roots
from docferry.llm.set_skipping import OverlapIndex, JaccardThreshold, probe_posting_list
from docferry.runtime import create_local_dataframe
from tests.llm import corpus


def make_mixed_corpus():
    """Build rows with a large near-duplicate cluster, a chain, borderline pairs and edge cases."""
    base_text = corpus.generate_random_text(1, 150)
    boilerplate = corpus.generate_random_text(2, 60)
    long_text = corpus.generate_random_text(3, 20_000)
    texts = [
        corpus.replace_random_words(base_text, seed % 5, seed) for seed in range(90)
    ]
    chain_words = corpus.generate_random_text(4, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        corpus.generate_random_text(10 + n, length)
        for n in range(25)
        for length in (103, 76 + n)
    ]
    texts += [
        f"{boilerplate} {corpus.generate_random_text(50 + n, n)}" for n in range(30)
    ]
    texts += [corpus.generate_random_text(seed, 12, vocabulary=2) for seed in range(40)]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
        "ONE",
        long_text,
        corpus.replace_random_words(long_text, 200, 0),
    ]
    doc_ids = random.Random(0).sample(range(-(10**6), 10**6), len(texts))
    return list(zip(doc_ids, texts))


@pytest.mark.parametrize(
    "width, percent, list_entries", [(4, 85, 1024), (5, 80, 16), (2, 50, 16)]
)
def test_components_match_brute_force(spark, monkeypatch, width, percent, list_entries):
    monkeypatch.setattr(jaccard, "_LIST_ENTRIES", list_entries)
    rows = make_mixed_corpus()
    components_df = jaccard_components(
        corpus.make_documents(spark, rows), width, percent / 100, chunk_sets=20
    )
    actual = {row.doc_id: tuple(row[1:]) for row in components_df.collect()}
    assert actual == corpus.brute_force_components(rows, width, percent)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = corpus.generate_random_text(1, 200)
    other_text = corpus.generate_random_text(2, 30)
    rows = [
        (3, text),
        (3, text),
        (4, corpus.replace_random_words(text, 1, 0)),
        (5, other_text),
        (5, "shorter"),
    ]
    rows += [(6, None), (7, ""), (None, text)]
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    corpus.assert_columns_preserved(docs, deduplicated_df)
    actual = sorted((tuple(row[:2]) for row in deduplicated_df.collect()), key=repr)
    assert actual == [(3, text), (5, other_text), (6, None), (7, ""), (None, text)]


def test_handles_empty_input_and_rejects_invalid_similarity(spark):
    docs = corpus.make_documents(spark, [])
    assert jaccard_components(docs).collect() == []
    with pytest.raises(ValueError, match="similarity"):
        jaccard_components(docs, similarity=1.5)


def test_block_skipping_matches_pairwise_comparison():
    threshold = JaccardThreshold(17, 20)
    rng = random.Random(0)
    entries = sorted(
        (rng.randrange(80, 130), rng.randrange(25), set_id) for set_id in range(300)
    )
    expected = {}
    for (size, position, a), (larger_size, other_position, b) in itertools.combinations(
        entries, 2
    ):
        remaining_overlap = threshold.overlap(size, larger_size) - threshold.witnesses(
            larger_size
        )
        if (
            min(size - position, larger_size - other_position) > remaining_overlap
            and 20 * size >= 17 * larger_size
        ):
            expected[min(a, b), max(a, b)] = threshold.witnesses(larger_size)
    assert probe_posting_list(entries, threshold) == expected


def test_overlap_index_reuses_counts_for_similar_sets():
    sets = [
        np.append(np.delete(np.arange(500), [n, n + 100]), 1000 + n) for n in range(40)
    ]
    sets.append(np.arange(2000, 2010))
    index = OverlapIndex(sets)
    assert index.overlaps(sets).tolist() == [
        [len(set(a) & set(b)) for b in sets] for a in sets
    ]
    assert index.lookups < sum(map(len, sets)) / 20


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(1000), 200)
    edges = [sorted(pair, reverse=True) for pair in itertools.pairwise(nodes)] + [
        (2001, 2000)
    ]
    roots = dict(
        find_component_roots(
            create_local_dataframe(spark, edges, "child long, parent long")
        ).collect()
    )
    assert roots == dict.fromkeys(sorted(nodes)[1:], min(nodes)) | {2001: 2000}
