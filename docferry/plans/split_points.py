"""Exact split points for a table with no recorded boundaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from docferry.functions.expressions import floor_div
from docferry.functions.keys import KEY
from docferry.operators.layout import key_statistics
from docferry.operators.ordering import slice_index, with_exclusive_prefix_sum


def equal_count_splits(documents: DataFrame, n_splits: int) -> DataFrame:
    """Compute splits whose document counts differ by at most one.

    Returns split_no, start_key, max_key and n_docs. The larger splits come first. ``start_key`` is
    null for split 0, which has no lower bound.
    """
    _validate_split_count(n_splits)
    ranked, n_docs = with_exclusive_prefix_sum(
        documents.select(KEY), col(KEY), lit(1), "before"
    )
    return (
        ranked.groupBy(slice_index(col("before"), n_docs, n_splits).alias("split_no"))
        .agg(*key_statistics())
        .withColumn("start_key", when(col("split_no") > 0, col("min_key")))
        .select("split_no", "start_key", "max_key", "n_docs")
    )


def equal_size_splits(documents: DataFrame, n_splits: int, size: Column) -> DataFrame:
    """Compute splits of approximately equal total ``size``.

    Returns split_no, min_key, max_key, n_docs and n_bytes. A document is assigned to the split that
    contains its first byte, so a very large document can leave later split numbers unused.
    """
    _validate_split_count(n_splits)
    doc_sizes = documents.select(KEY, size.cast("long").alias("size"))
    doc_offsets, total = with_exclusive_prefix_sum(
        doc_sizes, col(KEY), col("size"), "before"
    )
    split_no = floor_div(
        col("before").cast("decimal(19,0)") * n_splits, max(total, 1)
    ).cast("int")
    return (
        doc_offsets.groupBy(split_no.alias("split_no"))
        .agg(*key_statistics(), F.sum("size").alias("n_bytes"))
        .select("split_no", "min_key", "max_key", "n_docs", "n_bytes")
    )


def _validate_split_count(n_splits: int) -> None:
    if n_splits < 1:
        raise ValueError(f"splits must be at least 1, not {n_splits}")
