"""Maximum inner product search using query-aware LSH with collision counting (Huang et al., 2015).

Each hash function is a random projection stored as a sorted array. A vector collides with a query
if it falls in a window centred on the query's projection. Vectors that reach the collision
threshold are scored exactly. The search radius then grows until it covers the k-th best vector,
which only requires widening the windows over the same arrays.

Vectors are hash-partitioned into shards and queries into blocks. Each task handles one shard-block
pair, so nothing is broadcast and the cost is proportional to vectors times queries.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from docferry.llm.frames import group_one_per_partition, require_positive

# Window half-width as a multiple of the radius, chosen to best separate near and far vectors.
_RADIUS_FACTOR = 1.6
_RADIUS_GROWTH = 1.1
# Sampling stride for estimating the initial radius, to skip radii that would find no candidates.
_PROBE_SIZE = 64
# Sorted arrays are addressed by page, so a vector's position fits in one byte.
_NUM_PAGES = 256
# A band covers norms down to this fraction of its maximum, but takes at least one vector per page.
_BAND_RATIO = 0.8
# Below this norm, a vector's squared components underflow.
_MIN_NORM = 1e-150

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    projections: int = 128,
    recall: float = 0.95,
    shard_rows: int = 8192,
    block_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score`` in double precision. A true
    neighbour is found with a probability of roughly ``recall`` or higher. More ``projections``
    reduce the number of candidates to verify.

    A query never matches its own id, and returns all vectors if there are at most ``k``. Ties are
    broken by smallest id. Rows are skipped if the id is null, or the vector is null, all zeros or
    contains a null or non-finite value. Only vectors of the same dimension are compared. Rows with
    the same id are deduplicated to the lexicographically greatest vector. The result is empty if
    either input is empty.
    """
    require_positive(
        k=k, projections=projections, shard_rows=shard_rows, block_rows=block_rows
    )
    if not 0.5 <= recall < 1:
        raise ValueError(f"recall must be at least 0.5 and below 1, not {recall}")
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / block_rows))

    def hash_partition(n_partitions: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_partitions))

    def replicate(n_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(n_partitions - 1)))

    def group_by_tile(df: DataFrame, shard: Column, block: Column):
        assigned = (
            _clean_embeddings(df).withColumn("shard", shard).withColumn("block", block)
        )
        tile = (col("shard") * n_blocks + col("block")).cast("int").alias("tile")
        return group_one_per_partition(
            assigned.select(tile, "vec_id", "embedding"), "tile", n_shards * n_blocks
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [_RESULT_SCHEMA.empty_table()]
        for dim in _distinct_dimensions(shard) & _distinct_dimensions(block):
            index = CollisionIndex(*_to_matrix(shard, dim), projections, recall, seed)
            for query_id, query in zip(*_to_matrix(block, dim)):
                ids, scores = index.search(query, k, query_id)
                results.append(
                    pa.table(
                        [np.full(len(ids), query_id), ids, scores],
                        schema=_RESULT_SCHEMA,
                    )
                )
        return pa.concat_tables(results).combine_chunks()

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        group_by_tile(vectors, hash_partition(n_shards), replicate(n_blocks))
        .cogroup(group_by_tile(queries, replicate(n_shards), hash_partition(n_blocks)))
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


class CollisionIndex:
    """Sorted projection index for one shard. ``verified`` counts the exact inner products computed.

    Vectors are partitioned into bands of similar norm, each indexed separately (Huang et al.,
    2018). Bands are searched in descending norm order until one cannot contain a better score.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projections: int,
        recall: float,
        seed: int,
    ):
        self._ids = ids
        self._vectors = vectors
        self.verified = 0
        self._scaled = _scale_to_unit_ball(vectors)
        self._directions = _directions(projections, vectors.shape[1] + 1, seed)
        self._threshold = _collision_threshold(*self._directions.shape, recall)
        self._bands = [
            _NormBand(rows, self._scaled[rows], self._directions)
            for rows in _partition_by_norm(self._scaled)
        ]

    def search(
        self, query: np.ndarray, k: int, exclude_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and inner products of the top ``k`` vectors found, highest score first."""
        unit_query = _scale_to_unit_ball(query[None])[0]
        centres = self._directions[:, :-1] @ unit_query
        is_eligible = self._ids != exclude_id
        top_rows = np.empty(0, np.int64)
        scores = np.empty(0)
        kth_score = -math.inf
        for band in self._bands:
            if kth_score > band.longest and not math.isclose(kth_score, band.longest):
                break
            unverified = is_eligible[band.rows]
            radius = min(band.first_radius(unit_query), band.distance(kth_score))
            while unverified.any():
                is_candidate = (
                    band.collisions(centres, _RADIUS_FACTOR * radius) >= self._threshold
                )
                candidates = band.rows[is_candidate & unverified]
                unverified &= ~is_candidate
                top_rows, scores = self._with_verified(
                    top_rows, scores, candidates, query, k
                )
                if len(top_rows) == k:
                    kth_score = self._scaled[top_rows[-1]] @ unit_query
                if band.distance(kth_score) <= radius:
                    break
                radius = min(radius * _RADIUS_GROWTH, band.distance(kth_score))
        return self._ids[top_rows], scores

    def _with_verified(
        self,
        top_rows: np.ndarray,
        scores: np.ndarray,
        candidates: np.ndarray,
        query: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score ``candidates`` exactly and return the updated top ``k`` rows and scores."""
        self.verified += len(candidates)
        # Sum row by row so that identical vectors get exactly equal scores.
        scores = np.append(scores, (self._vectors[candidates] * query).sum(axis=1))
        top_rows = np.append(top_rows, candidates)
        top_k = np.lexsort((self._ids[top_rows], -scores))[:k]
        return top_rows[top_k], scores[top_k]


class _NormBand:
    """Sorted projections for a subset of a shard's ``rows`` with similar norms.

    Vectors are divided by the maximum norm (``longest``) and mapped onto the unit sphere with an
    extra coordinate. This reduces maximum inner product search to nearest neighbour search.
    """

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, directions: np.ndarray):
        self.rows = rows
        self._soundings = vectors[::_PROBE_SIZE].copy()
        self.longest = max(np.linalg.norm(vectors, axis=1).max(), _MIN_NORM)
        vectors = vectors / self.longest
        extra_coord = np.sqrt(np.maximum(1 - (vectors**2).sum(axis=1), 0))
        projected = directions @ np.vstack([vectors.T, extra_coord])

        order = np.argsort(projected, axis=1)
        page_size = math.ceil(len(rows) / _NUM_PAGES)
        self._page_starts = np.take_along_axis(
            projected, order[:, page_size::page_size], axis=1
        )
        self._pages = np.empty(order.shape, np.uint8)
        np.put_along_axis(self._pages, order, np.arange(len(rows)) // page_size, axis=1)

    def distance(self, inner_product: float) -> float:
        """Convert an inner product to a unit-sphere distance; never 0, so the radius can grow."""
        return math.sqrt(max(2 - 2 * inner_product / self.longest, 1e-12))

    def first_radius(self, unit_query: np.ndarray) -> float:
        """Estimate an initial radius slightly below the expected final search radius."""
        return (
            self.distance(np.sort(self._soundings @ unit_query)[-3:][0])
            / _RADIUS_GROWTH
        )

    def collisions(self, centres: np.ndarray, half_width: float) -> np.ndarray:
        """Count, for each vector, the projections in which its page overlaps the query window."""
        first = (self._page_starts < (centres - half_width)[:, None]).sum(
            axis=1, dtype=np.uint8
        )
        last = (self._page_starts <= (centres + half_width)[:, None]).sum(
            axis=1, dtype=np.uint8
        )
        # Pages before the first wrap around in uint8, so one comparison checks both bounds.
        in_window = self._pages - first[:, None] <= (last - first)[:, None]
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(centres))
        )


def _partition_by_norm(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices of each band, starting with the band of largest norms."""
    norms = np.linalg.norm(vectors, axis=1)
    remaining = np.argsort(-norms, kind="stable")
    while len(remaining):
        n_similar = np.count_nonzero(
            norms[remaining] >= _BAND_RATIO * norms[remaining[0]]
        )
        band, remaining = np.split(remaining, [max(n_similar, _NUM_PAGES)])
        yield np.sort(band)


def _collision_threshold(projections: int, dim: int, recall: float) -> int:
    """Return the collision count a vector exactly at the radius reaches with probability ``recall``."""
    normal = NormalDist()
    p_collision = 2 * normal.cdf(_RADIUS_FACTOR) - 1
    # Squared projections onto a complete orthogonal basis have a fixed sum, which removes the
    # part of the collision count's variance that they explain.
    explained_var = (
        2
        * (_RADIUS_FACTOR * normal.pdf(_RADIUS_FACTOR)) ** 2
        * min(projections / dim, 1)
    )
    stddev = math.sqrt((p_collision * (1 - p_collision) - explained_var) / projections)
    return max(
        math.floor((p_collision - normal.inv_cdf(recall) * stddev) * projections), 0
    )


def _scale_to_unit_ball(vectors: np.ndarray) -> np.ndarray:
    # Dividing by the largest component first keeps the squares from overflowing.
    vectors = vectors / np.abs(vectors).max()
    return vectors / np.linalg.norm(vectors, axis=1).max()


def _directions(count: int, dim: int, seed: int) -> np.ndarray:
    """Generate batch-orthogonal random directions, scaled so unit vectors project with variance 1."""
    rng = np.random.default_rng(seed)
    batch_size = min(count, dim)
    batches = [
        np.linalg.qr(rng.normal(size=(dim, batch_size)))[0].T
        for _ in range(0, count, batch_size)
    ]
    return np.vstack(batches)[:count] * math.sqrt(dim)


def _clean_embeddings(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _distinct_dimensions(table: pa.Table) -> set[int]:
    return set(pc.list_value_length(table["embedding"]).unique().to_pylist())


def _to_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and embedding matrix for vectors of dimension ``dim``, sorted by id."""
    table = table.filter(
        pc.equal(pc.list_value_length(table["embedding"]), dim)
    ).sort_by("vec_id")
    values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(-1, dim)
