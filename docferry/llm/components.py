"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from docferry.runtime import materialize


def find_component_roots(
    edges: DataFrame, checkpoint_dir: str | None = None
) -> DataFrame:
    """Map each child to its component root, given edges from ``child`` to a smaller ``parent``.

    The root is the smallest node in the component. A chain converges in a logarithmic number of
    iterations, and adjacency lists are never collected. Each iteration is materialized to
    ``checkpoint_dir``, which must be on shared storage.
    """
    edges = materialize(edges.distinct(), "edges", checkpoint_dir)
    while not _has_converged(edges):
        edges = materialize(
            _small_star(_large_star(edges)).distinct(), "edges", checkpoint_dir
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each child to its parent's smallest parent, if there is one."""
    min_parents = edges.groupBy(col("child").alias("node")).agg(
        F.min("parent").alias("lowest")
    )
    joined_edges = edges.join(min_parents, col("parent") == col("node"), "left")
    return joined_edges.select("child", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each child and all its other parents to its smallest parent."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("lowest"))
    child = when(col("parent") == col("lowest"), col("child")).otherwise(col("parent"))
    return edges.join(min_parents, "child").select(
        child.alias("child"), col("lowest").alias("parent")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    is_unresolved = (bool_or("is_child") & (count("*") > 1)).alias("is_tangled")
    return (
        endpoints.groupBy("node").agg(is_unresolved).filter("is_tangled").count() == 0
    )
