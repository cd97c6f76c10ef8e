import random

import numpy as np
import pyarrow as pa
import pytest

from docferry.llm import drop_low_quality, fit_quality_rules, score_quality
from docferry.llm.rule_fitting import fit_rules, fit_lasso_logistic
from docferry.llm.text_statistics import measure
from docferry.runtime import create_local_dataframe
from tests.llm import corpus


def generate_labelled_texts(count):
    """Yield synthetic sentences labelled 1 and three kinds of low-quality text labelled 0."""
    for doc_id in range(count):
        text = corpus.generate_random_text(
            doc_id, random.Random(doc_id).randrange(30, 200), "word"
        )
        low_quality_texts = [
            text.upper(),
            text.replace(" ", " ### "),
            "buy " * len(text.split()),
        ]
        yield (
            (doc_id, low_quality_texts[doc_id // 3 % 3], 0)
            if doc_id % 3 == 0
            else (doc_id, text + ".", 1)
        )


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def rules(spark):
    rows = list(generate_labelled_texts(300))
    docs = corpus.with_conflicting_columns(
        corpus.make_documents(spark, [row[:2] for row in rows * 2])
    )
    labels = [(doc_id, label) for doc_id, _, label in rows] + [
        (None, 1),
        (5, None),
        (999, 0),
    ]
    return fit_quality_rules(docs, create_labels_df(spark, labels), max_examples=200)


def test_small_rule_set_classifies_unseen_documents(spark, rules):
    holdout_rows = list(generate_labelled_texts(500))[300:]
    filtered_df = drop_low_quality(
        corpus.make_documents(spark, holdout_rows, ", score long"), rules
    )
    assert sorted(filtered_df.collect()) == [row for row in holdout_rows if row[2]]
    assert 0 < len(rules.weights) <= 20 and " if " in str(rules)


def test_compiled_score_matches_direct_rule_evaluation(spark, rules):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "one",
        corpus.generate_random_text(1, 100_000),
        "buy " * 99,
    ]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents(spark, [(None, text) for text in texts])
    )
    scored_df = score_quality(docs, rules)
    corpus.assert_columns_preserved(docs, scored_df)
    assert scored_df.count() == len(texts)
    for row in scored_df.collect():
        (statistics,) = measure(pa.array([row.text or ""])).to_pylist()
        matched_weights = [
            w
            for rule, w in rules.weights.items()
            if all(c.holds(statistics) for c in rule)
        ]
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-rules.intercept - sum(matched_weights)))
        )
    assert score_quality(docs.limit(0), rules).collect() == []


@pytest.mark.parametrize("given, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_empty_or_single_class_labels_yield_constant_score(spark, given, score):
    docs = corpus.make_documents(spark, [(1, "a"), (2, None)])
    scored_df = score_quality(
        docs, fit_quality_rules(docs, create_labels_df(spark, given))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score, score])


def test_rules_capture_feature_interaction_despite_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(3000) for name in "abc"}
    true_labels = (features["a"] > 0.4) & (features["b"] <= 0.7)
    noisy_labels = 1.0 * (true_labels ^ (rng.random(3000) < 0.05))
    intercept, weights = fit_rules(
        features, noisy_labels, n_trees=30, depth=3, penalty=2e-3, seed=0
    )
    contributions = [
        w * np.all([c.holds(features) for c in rule], axis=0)
        for rule, w in weights.items()
    ]
    assert np.mean((intercept + sum(contributions) > 0) == true_labels) > 0.99


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(0)
    design_matrix = np.column_stack([np.ones(2000, bool), rng.random((2000, 12)) < 0.4])
    labels = 1.0 * (rng.random(2000) < np.where(design_matrix[:, 1], 0.9, 0.2))
    weights = fit_lasso_logistic(design_matrix, labels, 0.02)
    gradient = (
        design_matrix.T @ (1 / (1 + np.exp(-(design_matrix @ weights))) - labels) / 2000
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([0, -0.02], abs=1e-4)
        and np.abs(gradient).max() < 0.0201
    )


def test_text_statistics_match_known_values():
    (actual,) = measure(pa.array(["Go go é!\n\n12 €\nGo go é!"])).to_pylist()
    expected = {
        "n_chars": 23,
        "n_words": 8,
        "n_lines": 3,
        "capital_share": 2 / 10,
        "symbol_share": 1 / 23,
        "top_word_share": 4 / 8,
        "stutter_share": 2 / 8,
        "repeated_trigram_share": 1 / 8,
        "repeated_line_share": 1 / 3,
        "sentence_line_share": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
