"""Mixing sources to target weights by systematic sampling, in built-in expressions only.

The documents of a source are lined up by size. Each covers a stretch as long as its expected
number of copies, the line is shifted by one random offset, and a document is emitted once for
every integer in its stretch. Neighbours are alike in size, so the words taken miss the target by
about one document at most, where independent draws would miss it by many.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    log2,
    pmod,
    regexp_count,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from docferry.functions.expressions import floor_div, literal_array
from docferry.llm.frames import (
    alias_passthrough_columns,
    require_positive,
    restore_passthrough_columns,
)
from docferry.llm.words import WHITE_SPACE
from docferry.operators.ordering import with_exclusive_prefix_sum
from docferry.runtime import create_local_dataframe, materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Expected copies are summed as whole multiples of 1 / _UNIT, which is exact in any order.
_UNIT = 1 << 24
# A source is lined up in cells of one size class and one salt. Only a cell is sorted in one task.
_CLASSES_PER_DOUBLING = 8


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Decide how often each document is taken, so that every ``source`` gets its share of words.

    The sources share ``budget`` times all words by weight. No target exceeds ``max_copies`` times
    its source's size; the excess is shared again among the others. ``weights`` either maps sources
    to weights, an unlisted source weighing 0, or is a pattern that repeats over the sources in
    code point order. Adds ``size`` (words), ``source_size``, ``target`` and ``copies``. The result
    depends on the rows and ``seed``, not on their partitioning.

    Every row comes back, and no rows give no rows. A null or empty text has size 0, and a source
    without words is not taken. Null is a source of its own, after all others. Repeated rows and
    rows without ``doc_id`` are documents like any other. Equal sizes are ordered by a hash. Even a
    very long text is taken whole or not at all. Other columns pass through, unless they are named
    like a result.
    """
    require_positive(budget=budget, max_copies=max_copies)
    size = regexp_count(coalesce("text", lit("")), lit(f"[^{WHITE_SPACE}]+")).cast(
        "long"
    )
    source = col("source").cast("string")
    rows = docs.select(
        *alias_passthrough_columns(docs.columns),
        struct(source.isNull().alias("last"), source.alias("name")).alias("source"),
        size.alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    size_class = floor(log2(col("size") + 1) * _CLASSES_PER_DOUBLING).alias(
        "size_class"
    )
    # Both the rows of a cell and the cells of a class then grow only with the root of the corpus.
    salt = pmod("draw", lit(math.isqrt(docs.count()) // 4 + 1)).alias("salt")
    rows = rows.withColumn("cell", struct("source", size_class, salt)).drop("source")

    per_cell = rows.groupBy("cell").agg(
        count("*").alias("n_docs"), F.sum("size").alias("size")
    )
    cells = materialize(per_cell, "mix-cells").select("*", "cell.*")
    sizes = materialize(
        cells.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    sources = _allocate_budget(_with_weights(sizes, weights), budget, max_copies)

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    offset = pmod(xxhash64(lit(seed), "source"), lit(_UNIT))
    covered = col("n_docs") * col("expected")
    class_starts = (
        cells.groupBy("source", "size_class")
        .agg(F.sum("n_docs").alias("n_docs"))
        .join(sources, "source")
        .withColumn("expected", F.round(rate * _UNIT).cast("long"))
        .withColumn(
            "start", offset + _exclusive_cumsum(covered, ["source"], "size_class")
        )
        .drop("n_docs")
    )
    within_class = _exclusive_cumsum(covered, ["source", "size_class"], "salt")
    within_cell = _exclusive_cumsum(col("expected"), ["cell"], "size", "draw")
    cell_starts = (
        cells.join(class_starts, ["source", "size_class"])
        .withColumn("start", col("start") + within_class)
        .select("cell", "source_size", "target", "expected", "start")
    )
    # The join leaves the rows partitioned by cell, so lining them up takes no second shuffle.
    key = coalesce(to_json("cell"), lit(""))
    placed = (
        rows.withColumn("cell", key)
        .join(cell_starts.withColumn("cell", key), "cell")
        .withColumn("start", col("start") + within_cell)
    )
    copies = floor_div(expr("start + expected"), _UNIT) - floor_div(col("start"), _UNIT)
    results = {name: col(name) for name in ("size", "source_size", "target")}
    return restore_passthrough_columns(
        placed, docs.columns, results | {"copies": copies}
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: every row, unchanged, as often as ``plan_mix`` takes it."""
    wrapped = docs.select(
        "doc_id", "text", "source", *alias_passthrough_columns(docs.columns)
    )
    plan = plan_mix(wrapped, weights, budget, max_copies, seed)
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return restore_passthrough_columns(plan.select("*", repeats), docs.columns, {})


def _exclusive_cumsum(amount: Column, group: list[str], *order: str) -> Column:
    so_far = (
        Window.partitionBy(group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(so_far) - amount


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        columns = "name string, weight double"
        named = create_local_dataframe(
            sources.sparkSession, zip(weights, values), columns
        )
        matched = sources.join(
            named, col("source.name").eqNullSafe(col("name")), "left"
        )
        return matched.drop("name").fillna({"weight": 0.0})
    ranked, _ = with_exclusive_prefix_sum(sources, col("source"), lit(1), "rank")
    turn = (col("rank") % len(values)).cast("int")
    return ranked.withColumn("weight", get(literal_array(values, "double"), turn)).drop(
        "rank"
    )


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Raise the words per unit of weight until the budget is spent or every source is full."""
    size = col("source_size")
    weight = col("weight")
    ceiling = (size * max_copies).cast("double")
    level = 0.0
    while True:
        is_full = weight * level >= ceiling
        left = (
            F.sum(size) * budget - F.sum(when(is_full, size).otherwise(0)) * max_copies
        )
        # Decimals add up alike in any order, so the level stops rising once nothing else changes.
        open_weight = F.sum(when(~is_full, weight.cast("decimal(38, 18)"))).cast(
            "double"
        )
        raised = sources.agg(try_divide(left, open_weight)).first()[0]
        if raised is None or raised <= level:
            return sources.withColumn("target", least(weight * level, ceiling))
        level = raised
