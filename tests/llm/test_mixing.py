import random
import re
from collections import Counter, defaultdict

import pytest

from docferry.llm import mix_sources, plan_mix
from docferry.runtime import session_settings
from tests.llm import corpus
from tests.support import write_parquet, plan_of


def create_docs_with_source(spark, rows):
    return corpus.make_documents(spark, rows, ", source string")


def compute_capped_targets(sizes: dict, budget: float = 1.5) -> dict:
    """Compute target sizes for weights 5, 2, 1, iteratively capping at twice each source's size."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            s: remaining_budget * w / sum(weights.values()) for s, w in weights.items()
        }
        sources_over_cap = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | shares
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_on_target(plan_rows):
    """Assert that each source's sampled size is within about one document of its target.

    ``plan_rows`` holds (source, size, source size, target, copies) for each document.
    """
    rows_by_source = defaultdict(list)
    for source, *rest in plan_rows:
        rows_by_source[source].append(rest)
    sizes = {
        source: sum(row[0] for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_capped_targets(sizes).items():
        lengths, totals, targets, copies = zip(*rows_by_source[source])
        assert set(totals) == {sizes[source]} and list(set(targets)) == [
            pytest.approx(target)
        ]
        assert 0 <= min(copies) and max(copies) <= min(2, min(copies) + 1)
        assert abs(sum(n * c for n, c in zip(lengths, copies)) - target) <= 1.1 * max(
            lengths
        )


def test_each_source_is_within_one_document_of_target(spark):
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["a", "B", "", "é", "\uffee", "😀", None]
    rows = [
        (n, "w " * int(rng.lognormvariate(4, 1)), rng.choice(sources))
        for n in range(4000)
    ]
    rows += [(None, text, "a") for text in corpus.EDGE_CASE_TEXTS] + rows[:50]
    rows += [(1, None, "wordless"), (2, "w " * 50_000, "hot")]
    docs = create_docs_with_source(spark, rows)
    plan_df = plan_mix(docs, (5, 2, 1), budget=1.5)
    plan_rows = plan_df.collect()
    rows_with_size = [(*row, len(corpus.words(row[1]))) for row in rows]
    assert Counter(row[:4] for row in plan_rows) == Counter(rows_with_size)
    assert_on_target(row[2:] for row in plan_rows)
    assert "Python" not in corpus.executed_plan(plan_df)

    mixed_rows = mix_sources(docs.repartition(7), (5, 2, 1), budget=1.5).collect()
    assert Counter(mixed_rows) == Counter(
        row[:3] for row in plan_rows for _ in range(row.copies)
    )


def test_applies_named_weights_and_varies_sample_by_seed(spark):
    docs = create_docs_with_source(
        spark, [(n, "one word each"[:3], "abc"[n % 3]) for n in range(300)]
    )
    mixes = [
        mix_sources(docs, {"a": 3, "b": 1}, 0.4, seed=seed).collect() for seed in (0, 1)
    ]
    assert [Counter(row.source for row in mix) for mix in mixes] == [
        {"a": 90, "b": 30}
    ] * 2
    assert set(mixes[0]) != set(mixes[1])


def test_preserves_columns_and_handles_empty_input(spark):
    base_df = corpus.make_documents(
        spark, [(1, "a b", "s", 9)], ", source string, size long"
    )
    docs = corpus.with_conflicting_columns(base_df)
    plan_df = plan_mix(docs, [1], budget=5)
    mixed_df = mix_sources(docs, [1], budget=5)
    corpus.assert_columns_preserved(docs, plan_df)
    corpus.assert_columns_preserved(docs, mixed_df)
    assert (plan_df.first().size, [row.size for row in mixed_df.collect()]) == (
        2,
        [9, 9],
    )
    assert mix_sources(docs.limit(0), [1]).collect() == []


def test_text_is_shuffled_once_and_only_when_selected(spark):
    docs = spark.read.parquet(
        write_parquet(create_docs_with_source(spark, [(1, "a b", "s"), (2, "c", None)]))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = map(
            plan_of, [mix_sources(docs, [1]), plan_mix(docs, [1]).select("copies")]
        )
        text_shuffles = [
            re.findall(r"\) Exchange\nInput .*(?:carried_|text#)", plan)
            for plan in plans
        ]
    assert list(map(len, text_shuffles)) == [1, 0]
