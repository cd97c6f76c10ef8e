"""An interpretable quality classifier built from weighted rules over text statistics."""

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, when, xxhash64

from docferry.llm.frames import (
    alias_passthrough_columns,
    require_positive,
    restore_passthrough_columns,
)
from docferry.llm.rule_fitting import Rule, fit_rules
from docferry.llm.text_statistics import STATISTICS, text_statistics


@dataclass(frozen=True)
class QualityRules:
    """A model whose log odds of high quality are ``intercept`` plus the matching rules' weights."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """Return the probability of high quality as an expression over ``text_statistics``."""
        terms = [lit(self.intercept)]
        for rule, weight in self.weights.items():
            matches = functools.reduce(
                operator.and_, (condition.holds(statistics) for condition in rule)
            )
            terms.append(when(matches, weight).otherwise(0.0))
        return 1 / (1 + exp(-_balanced_sum(terms)))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rules = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 40,
    depth: int = 3,
    penalty: float = 5e-4,
    seed: int = 0,
) -> QualityRules:
    """Fit rules that predict ``labels.quality`` (0 or 1) from ``text``, joined on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by a hash of their id, which bounds
    both the broadcast labels and the statistics collected to the driver. Candidate rules come from
    ``n_trees`` trees of ``depth`` levels, and a higher L1 ``penalty`` selects fewer of them.

    Null labels, labels without a matching document and all other columns are ignored. Duplicate
    ids count once, with their lowest label. If only one class is present, every text gets the same
    score; with no labels, that score is 0.5.
    """
    require_positive(
        max_examples=max_examples, n_trees=n_trees, depth=depth, penalty=penalty
    )
    sampled_labels = (
        labels.select("doc_id", col("quality").cast("double").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", text_statistics("text").alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.max("statistics").alias("statistics"))
        .select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    targets = examples["label"].to_numpy()
    return QualityRules(*fit_rules(features, targets, n_trees, depth, penalty, seed))


def score_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, without a shuffle.

    The score depends only on the text, and null is treated as empty. Duplicate rows and other
    columns pass through, and an existing ``score`` is replaced. Empty input gives empty output.
    """
    with_stats = docs.select(
        *alias_passthrough_columns(docs.columns),
        text_statistics("text").alias("statistics"),
    )
    return restore_passthrough_columns(
        with_stats, docs.columns, {"score": rules.score(col("statistics"))}
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``min_score``, unchanged."""
    scored = score_quality(
        docs.select("text", *alias_passthrough_columns(docs.columns)), rules
    )
    return restore_passthrough_columns(
        scored.filter(col("score") >= min_score), docs.columns, {}
    )


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum as a balanced tree, since hundreds of chained additions nest too deeply for Catalyst."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
