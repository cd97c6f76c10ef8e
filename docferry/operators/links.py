"""Graph traversal over a field that references another document's key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from docferry.functions.keys import KEY
from docferry.operators.key_spread import estimate_key_distribution
from docferry.runtime import materialize


def find_reachable_keys(
    documents: DataFrame, start_condition: Column, link_col: Column
) -> DataFrame:
    """Return keys reachable from documents matching ``start_condition``, with minimum ``hops``.

    Dangling references (keys with no document) are included. Each document has one outgoing link,
    which allows pointer doubling: every iteration doubles the distance an edge spans, so a chain
    of length n takes log2(n) iterations.
    """
    reached_df = documents.filter(start_condition).select(KEY, lit(0).alias("hops"))
    edges_df = documents.select(KEY, link_col.alias("target")).filter(
        col("target") != col(KEY)
    )
    n_docs, stride = documents.count(), 1
    while True:
        # Invariant: all keys under ``stride`` hops away are reached; each edge spans ``stride`` hops.
        frontier_df = reached_df.join(edges_df, KEY).select(
            "target", col("hops") + stride
        )
        min_hops_df = (
            reached_df.union(frontier_df).groupBy(KEY).agg(F.min("hops").alias("hops"))
        )
        reached_df = materialize(min_hops_df, "reached")
        stride *= 2
        if reached_df.filter(col("hops") == stride - 1).isEmpty():
            return reached_df
        edges_df = materialize(_double_jumps(edges_df, n_docs), "jumps")


def _double_jumps(edges_df: DataFrame, n_docs: int) -> DataFrame:
    """Self-join edges to double their span. Hot targets use a broadcast join to avoid a shuffle."""
    next_edges_df = edges_df.toDF("target", "beyond")
    is_hot = col("target").isin(
        estimate_key_distribution(edges_df.select("target"), n_docs).hot_keys
    )
    # Keys are unique, so the broadcast side has at most one row per hot key.
    hot_df = edges_df.join(broadcast(next_edges_df.filter(is_hot)), "target")
    non_hot_df = edges_df.filter(~is_hot).join(next_edges_df, "target")
    return hot_df.union(non_hot_df).select(KEY, col("beyond").alias("target"))
