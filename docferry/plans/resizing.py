"""Plans for new boundaries when a table has oversized splits or too many small ones.

Both plans target splits of at most ``1 / n_parts`` of the documents. Call ``collect_boundaries`` on
a plan and pass the result to ``resplit_table`` or ``create_table``.
"""

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, get, lit, when

from docferry.functions.expressions import count_at_most, isin_lookup, literal_array
from docferry.functions.keys import KEY
from docferry.operators.layout import Layout
from docferry.operators.ordering import with_rank_in_group
from docferry.runtime import create_local_dataframe


def halve_oversized_splits(
    documents: DataFrame, layout: Layout, n_parts: int
) -> DataFrame:
    """Recursively halve oversized splits until every piece is within the size limit.

    Returns new_split_no, start_key, old_split_no, n_cuts and n_docs. When a count is odd, the lower
    half gets the extra key. Piece sizes depend only on a split's document count, so keys are ranked
    once, and only in the oversized splits, of which there are fewer than ``n_parts``.
    """
    spark = documents.sparkSession
    keys = layout.assign(documents.select(KEY))
    counts = _count_documents_per_split(keys, layout)
    limit = _size_limit(documents, n_parts)
    oversized = dict(sorted(counts.filter(col("n_docs") > limit).collect()))
    pieces = {
        split: list(_halve_recursively(1, n_docs, limit))
        for split, n_docs in oversized.items()
    }

    pieces_df = create_local_dataframe(
        spark,
        [
            (split, i, *piece)
            for split in pieces
            for i, piece in enumerate(pieces[split])
        ],
        "split_no int, piece_no int, pos bigint, n_docs bigint, n_cuts int",
    )
    is_oversized = isin_lookup(col("split_no"), oversized)
    ranked = with_rank_in_group(keys.filter(is_oversized), "split_no", col(KEY), "pos")
    unchanged = counts.filter(~is_oversized).withColumns(
        {"piece_no": lit(0), "n_cuts": lit(0)}
    )
    new_splits = ranked.join(pieces_df, ["split_no", "pos"]).unionByName(
        unchanged, True
    )

    offsets = list(
        itertools.accumulate((len(halves) - 1 for halves in pieces.values()), initial=0)
    )
    previous_split = col("split_no") - 1
    n_preceding = count_at_most(
        literal_array(oversized, "int"), len(oversized), previous_split
    )
    offset = get(literal_array(offsets, "int"), n_preceding)
    return new_splits.join(layout.ranges(spark), "split_no").select(
        (col("split_no") + offset + col("piece_no")).alias("new_split_no"),
        when(col("piece_no") == 0, col("start_key"))
        .otherwise(col(KEY))
        .alias("start_key"),
        col("split_no").alias("old_split_no"),
        "n_cuts",
        "n_docs",
    )


def _halve_recursively(
    start: int, n_docs: int, limit: int, n_cuts: int = 0
) -> Iterator[tuple[int, int, int]]:
    if n_docs <= limit:
        yield start, n_docs, n_cuts
        return
    n_lower = (n_docs + 1) // 2
    yield from _halve_recursively(start, n_lower, limit, n_cuts + 1)
    yield from _halve_recursively(start + n_lower, n_docs - n_lower, limit, n_cuts + 1)


def merge_small_splits(documents: DataFrame, layout: Layout, n_parts: int) -> DataFrame:
    """Greedily merge adjacent splits in key order while each group stays within the size limit.

    Returns group_no, first_split_no, last_split_no, start_key and n_docs. Each merge depends on the
    previous one, so Spark computes the counts and the driver iterates over them. Any two adjacent
    groups together exceed the limit, so there are at most ``2 * n_parts + 1`` groups.
    """
    spark = documents.sparkSession
    counts = _count_documents_per_split(layout.assign(documents.select(KEY)), layout)
    limit = _size_limit(documents, n_parts)

    groups, first_split, group_size = [], 0, 0
    for split, n_docs in counts.orderBy("split_no").toLocalIterator():
        if split > first_split and group_size + n_docs > limit:
            groups.append((len(groups), first_split, split - 1, group_size))
            first_split, group_size = split, 0
        group_size += n_docs
    groups.append((len(groups), first_split, layout.count - 1, group_size))

    schema = "group_no int, first_split_no int, last_split_no int, n_docs bigint"
    return (
        create_local_dataframe(spark, groups, schema)
        .join(layout.ranges(spark), col("first_split_no") == col("split_no"))
        .select("group_no", "first_split_no", "last_split_no", "start_key", "n_docs")
    )


def _count_documents_per_split(keys: DataFrame, layout: Layout) -> DataFrame:
    counts = keys.groupBy("split_no").agg(count("*").alias("n_docs"))
    return layout.with_empty_splits(counts, zeros=["n_docs"])


def _size_limit(documents: DataFrame, n_parts: int) -> int:
    if n_parts < 1:
        raise ValueError(f"parts must be at least 1, not {n_parts}")
    return -(-documents.count() // n_parts)
