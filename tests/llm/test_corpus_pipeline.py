from collections import Counter

import pytest

import corpus_pipeline
from docferry.llm.queries import read
from docferry.runtime import materialize
from tests.llm import corpus
from tests.llm.test_packing import assert_exact_packing
from tests.support import sample_data_dir, read_input_rows


def stage_outputs(spark, docs, data_dir):
    """Run the pipeline stages in sequence, yielding each stage's materialized output."""
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        yield docs


def test_each_stage_produces_expected_output(spark):
    data_dir = sample_data_dir("sf0.001")
    docs = read(spark, data_dir, "documents")
    stage_dfs = list(stage_outputs(spark, docs, data_dir))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    filtered, trimmed, deduplicated, mixed, packed = (df.collect() for df in stage_dfs)

    retained_ids = {row.doc_id for row in filtered}
    label_matches = [
        (row["doc_id"] in retained_ids) == row["quality"]
        for row in read_input_rows(data_dir, "labels")
    ]
    assert sum(label_matches) > 0.95 * len(label_matches) and set(filtered) < set(
        docs.collect()
    )

    line_counts = Counter(
        line for row in trimmed for line in set(row.text.split("\n")) if line[10:]
    )
    assert {row.doc_id for row in trimmed} == retained_ids and max(
        line_counts.values()
    ) == 1
    assert all(row.n_chars == len(row.text) for row in trimmed)

    components = corpus.brute_force_components([row[:2] for row in trimmed], 5, 80)
    assert sorted(deduplicated) == sorted(
        row for row in trimmed if components[row.doc_id][1] == row.doc_id
    )

    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(corpus.words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.1)

    assert_exact_packing(packed, [row[:2] for row in mixed], 2048)
    assert sorted(corpus_pipeline.run_pipeline(spark, data_dir).collect()) == sorted(
        packed
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, sample_dir, name, stage
):
    quality_ids = {
        row["doc_id"] for row in read_input_rows(sample_dir, "labels") if row["quality"]
    }
    quality_text = next(
        r["text"]
        for r in read_input_rows(sample_dir, "documents")
        if r["doc_id"] in quality_ids
    )
    rows = [
        (doc_id, text, None, None) for doc_id, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    rows += [(20, quality_text, "a", 0)] * 2 + [
        (None, quality_text, "a", 0),
        (21, corpus.generate_random_text(1, 50_000), "b", 0),
    ]
    docs = corpus.make_documents(spark, rows, ", source string, n_chars long")
    docs = corpus.with_conflicting_columns(docs)
    result = stage(spark, docs, sample_dir)
    if name == "packing":
        assert_exact_packing(result.collect(), [row[:2] for row in rows], 2048)
    else:
        assert result.dtypes == docs.dtypes
        corpus.assert_columns_preserved(docs, result)
    assert stage(spark, docs.limit(0), sample_dir).collect() == []


def test_dedup_stages_handle_null_ids_empty_texts_and_duplicate_rows(spark, sample_dir):
    text = corpus.generate_random_text(1, 40)
    blank_rows = [(3, None), (4, ""), (5, "")]
    docs = corpus.make_documents(
        spark, [(1, text), (1, text), (2, text), (None, text), *blank_rows]
    )
    trimmed = corpus_pipeline.drop_shared_lines(spark, docs, sample_dir).collect()
    assert Counter(trimmed) == Counter(
        [(1, text), (1, text), (2, ""), (None, ""), *blank_rows]
    )
    deduplicated = corpus_pipeline.keep_one_of_each_group(
        spark, docs, sample_dir
    ).collect()
    assert Counter(deduplicated) == Counter([(1, text), (None, text), *blank_rows])
