"""Cluster documents by shape, using k-means over their top-level member names.

Documents are first aggregated into distinct shapes with counts, so each k-means iteration scans a
small table. MLlib's KMeans is not used because it can leave clusters empty, and it measures
convergence by centroid movement rather than by the fraction of documents that would be reassigned.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    col,
    count,
    explode,
    get,
    json_object_keys,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from docferry.functions.expressions import count_at_most, let, literal_array
from docferry.functions.json_values import is_object
from docferry.functions.keys import KEY
from docferry.functions.oversized_json import READABLE, with_readable_json
from docferry.functions.schemas import BODY
from docferry.runtime import create_local_dataframe, materialize

# The fit has converged once at most this fraction of documents would change cluster.
CONVERGENCE_THRESHOLD = 0.005


@dataclass(frozen=True)
class ShapeClusters:
    """Cluster assignments and centroids.

    ``members``: _id, n_features, family_no. ``mean_shapes``: family_no, member_name, share.
    """

    members: DataFrame
    mean_shapes: DataFrame


def cluster_shapes(
    documents: DataFrame, families: int, min_percent: int = 1
) -> ShapeClusters:
    """Group schemaless documents into ``families`` non-empty clusters, at most one per shape.

    Features are the member names present in at least ``min_percent`` of documents. Their number is
    at most ``100 / min_percent`` times the average member count, regardless of table size.
    """
    if families < 1 or min_percent < 1:
        raise ValueError("families and min_percent must be at least 1")
    distinct_names = array_distinct(json_object_keys(READABLE))
    names = when(is_object(col(READABLE)), distinct_names).otherwise(array())
    readable_df = with_readable_json(documents, col(BODY))
    names_df = materialize(
        readable_df.select(KEY, names.alias("names")), "member-names"
    )
    name_counts_df = (
        names_df.select(explode("names").alias("name")).groupBy("name").count()
    )
    frequent_names_df = name_counts_df.filter(
        col("count") * 100 >= names_df.count() * min_percent
    )
    features = sorted(row.name for row in frequent_names_df.collect())

    encoded_df = names_df.select(
        KEY, _feature_indices(col("names"), features).alias("shape")
    )
    shapes_df = materialize(
        encoded_df.groupBy("shape").agg(count("*").alias("n_docs")), "shapes"
    )
    centroids, means = _refine_centroids(
        shapes_df, _init_centroids(shapes_df, len(features), families)
    )

    feature_frequencies = [
        (
            int(cluster_id),
            features[feature_index],
            float(means[cluster_id, feature_index]),
        )
        for cluster_id, feature_index in np.argwhere(means > 0)
    ]
    return ShapeClusters(
        members=encoded_df.select(
            KEY,
            size("shape").alias("n_features"),
            _nearest_centroid(centroids)["family"].alias("family_no"),
        ),
        mean_shapes=create_local_dataframe(
            documents.sparkSession,
            feature_frequencies,
            "family_no int, member_name string, share double",
        ),
    )


def _feature_indices(names: Column, features: list[str]) -> Column:
    vocabulary = literal_array(features, "string")

    def lookup_index(name: Column) -> Column:
        floor_index = count_at_most(vocabulary, len(features), name) - 1
        return let(
            floor_index, lambda index: when(get(vocabulary, index) == name, index)
        )

    return sort_array(array_compact(transform(names, lookup_index)))


def _init_centroids(shapes_df: DataFrame, n_features: int, families: int) -> np.ndarray:
    """Seed with the most frequent shape, then repeatedly add the farthest, weighted by count."""
    centroids, cost = [], col("n_docs")
    while len(centroids) < families:
        candidate = shapes_df.filter(cost > 0).orderBy(cost.desc(), "shape").first()
        if candidate is None:
            break
        centroids.append(_to_feature_vector(candidate.shape, n_features))
        cost = col("n_docs") * _nearest_centroid(np.array(centroids))["distance"]
    return np.array(centroids or [np.zeros(n_features)])


def _to_feature_vector(shape: list[int], n_features: int) -> np.ndarray:
    vector = np.zeros(n_features)
    vector[shape] = 1
    return vector


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return (distance, family) for the centroid nearest to ``shape``; the distance is squared."""

    def score_centroid(centroid: Column, cluster_id: Column) -> Column:
        distance = aggregate(
            "shape",
            centroid["norm"],
            lambda acc, index: acc + 1 - 2 * get(centroid["mean"], index),
        )
        return struct(distance.alias("distance"), cluster_id.alias("family"))

    centroid_structs = [
        {"norm": float(centroid @ centroid), "mean": centroid.tolist()}
        for centroid in centroids
    ]
    return array_min(
        transform(
            literal_array(centroid_structs, "struct<norm:double,mean:array<double>>"),
            score_centroid,
        )
    )


def _refine_centroids(
    shapes_df: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all shapes; return the centroids and the means of their clusters."""
    while True:
        sizes, sums = _compute_cluster_totals(shapes_df, centroids)
        if not sizes.any():
            return centroids, sums
        if not sizes.all():
            farthest = shapes_df.orderBy(
                _nearest_centroid(centroids)["distance"].desc(), "shape"
            ).first()
            centroids[np.argmin(sizes)] = _to_feature_vector(
                farthest.shape, centroids.shape[1]
            )
            continue
        means = sums / sizes[:, None]
        reassigned_df = shapes_df.filter(
            _nearest_centroid(centroids)["family"] != _nearest_centroid(means)["family"]
        )
        if (
            reassigned_df.agg(F.sum("n_docs")).first()[0] or 0
        ) <= CONVERGENCE_THRESHOLD * sizes.sum():
            return centroids, means
        centroids = means


def _compute_cluster_totals(
    shapes_df: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's document count, in total and per feature."""
    n_clusters, n_features = centroids.shape
    # Append a sentinel feature to every shape; its total is the cluster's document count.
    features = explode(array_append("shape", n_features)).alias("feature")
    assigned_df = shapes_df.withColumn("family", _nearest_centroid(centroids)["family"])
    grouped = assigned_df.select("family", "n_docs", features).groupBy(
        "family", "feature"
    )
    totals = np.zeros((n_clusters, n_features + 1))
    for cluster_id, feature_index, n_docs in grouped.sum("n_docs").collect():
        totals[cluster_id, feature_index] = n_docs
    return totals[:, -1], totals[:, :-1]
