"""Denormalize relational parent and child rows into nested documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    first,
    flatten,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from docferry.functions.text_forms import LOSSLESS_JSON_OPTIONS
from docferry.operators.key_spread import estimate_key_distribution


def nest_children(
    parents: DataFrame, children: DataFrame, parent_key: str, child_key: str, into: str
) -> DataFrame:
    """Collect each parent's children into the array ``into``, sorted by their columns, nulls first.

    Duplicate children are preserved, and orphans are dropped before aggregation. The largest group
    is therefore a single output document, which has to fit in one row anyway.
    """
    child_struct = struct(*[name for name in children.columns if name != child_key])
    keyed_df = children.select(
        col(child_key).alias(parent_key), child_struct.alias("_child")
    )
    compacted_df = _compact_hot_key_children(keyed_df, parents, parent_key)
    # The join output is partitioned by parent key, so the aggregation needs no second shuffle.
    joined_df = parents.join(compacted_df.hint("merge"), parent_key, "left")
    entry = when(col("_copies") > 0, struct("_child", "_copies"))
    expanded_children = transform(
        sort_array(collect_list(entry)),
        lambda e: array_repeat(e["_child"], e["_copies"]),
    )
    return joined_df.groupBy(parent_key).agg(
        *[first(name).alias(name) for name in parents.columns if name != parent_key],
        flatten(expanded_children).alias(into),
    )


def _compact_hot_key_children(
    children: DataFrame, parents: DataFrame, join_key: str
) -> DataFrame:
    """Pre-aggregate the children of hot keys to reduce join skew.

    For these keys, orphans are dropped and duplicates become one row with a ``_copies`` count.
    """
    key_str = col(join_key).cast("string")
    hot_keys = estimate_key_distribution(
        children.select(key_str).dropna(), children.count()
    ).hot_keys
    non_hot_df = children.filter(~key_str.isin(hot_keys)).withColumn("_copies", lit(1))
    matched_hot_keys = [
        key
        for (key,) in parents.filter(key_str.isin(hot_keys)).select(key_str).collect()
    ]
    if not matched_hot_keys:
        return non_hot_df
    # Group by the JSON encoding, since grouping by value would treat -0.0 and 0.0 as equal.
    hot_counts_df = (
        children.filter(key_str.isin(matched_hot_keys))
        .groupBy(join_key, to_json("_child", LOSSLESS_JSON_OPTIONS))
        .agg(first("_child").alias("_child"), count("*").cast("int").alias("_copies"))
    )
    return non_hot_df.union(hot_counts_df.select(non_hot_df.columns))
