"""Range partitioning of a table into splits, which are contiguous key ranges.

``n`` boundaries define ``n + 1`` splits, numbered from 0. Each split covers [start_key, end_key),
so a key's split number is the number of boundaries less than or equal to it.
"""

import bisect
import itertools
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, struct, when

from docferry.functions.expressions import pushdown_barrier, isin_lookup, literal_array
from docferry.functions.keys import KEY, KeyRange
from docferry.operators.ordering import with_rank_in_group, with_exclusive_prefix_sum
from docferry.runtime import create_local_dataframe, materialize

# Boundaries within both limits are sent to each task as literals; larger sets use a join instead.
MAX_LISTED_BOUNDARIES = 200_000
MAX_LISTED_BYTES = 16 * 2**20


class Layout(ABC):
    """A partitioning of the key space into ``count`` splits."""

    count: int

    @abstractmethod
    def assign(
        self, df: DataFrame, key: str = KEY, into: str = "split_no"
    ) -> DataFrame:
        """Add the split number for each row's key. Null keys are assigned to split 0."""

    @abstractmethod
    def ranges(self, spark: SparkSession) -> DataFrame:
        """Return split_no, start_key and end_key (exclusive) per split, with null if unbounded."""

    def with_empty_splits(
        self, per_split: DataFrame, zeros: Iterable[str] = ()
    ) -> DataFrame:
        """Add a row for each missing split, filling nulls in the ``zeros`` columns with 0."""
        all_splits = per_split.sparkSession.range(self.count)
        return (
            all_splits.select(col("id").cast("int").alias("split_no"))
            .join(per_split, "split_no", "left")
            .fillna(0, list(zeros))
        )


class ListedLayout(Layout):
    """A boundary list, as stored in table metadata. If small enough, each task searches a copy."""

    def __init__(self, boundaries: Iterable[str] = ()):
        self.boundaries = sorted(set(boundaries))
        self.count = len(self.boundaries) + 1

    def assign(
        self, df: DataFrame, key: str = KEY, into: str = "split_no"
    ) -> DataFrame:
        if not can_be_listed(self.boundaries):
            start_keys = create_local_dataframe(
                df.sparkSession, zip(self.boundaries), "start_key string"
            )
            return JoinedLayout(start_keys).assign(df, key, into)
        if not self.boundaries:
            return df.withColumn(into, lit(0))
        # Binary search with one projection per step: projections support codegen, lambdas do not.
        split_no = lit(0)
        for bit in reversed(range(len(self.boundaries).bit_length())):
            pivots = literal_array(
                self.boundaries[(1 << bit) - 1 :: 2 << bit], "string"
            )
            next_bit = when(get(pivots, split_no) <= col(key), 1).otherwise(0)
            df = df.withColumn(into, split_no * 2 + next_bit)
            split_no = col(into)
        return df.withColumn(into, pushdown_barrier(split_no))

    def ranges(self, spark: SparkSession) -> DataFrame:
        rows = [(split_no, *bounds) for split_no, bounds in enumerate(self.bounds())]
        return create_local_dataframe(
            spark, rows, "split_no int, start_key string, end_key string"
        )

    def bounds(self) -> list[tuple[str | None, str | None]]:
        """Return each split's start and end keys, with None if unbounded."""
        return list(itertools.pairwise([None, *self.boundaries, None]))

    def splits_of(self, keys: KeyRange) -> range:
        """Return the numbers of the splits that overlap a key range."""
        first = 0 if keys.low is None else bisect.bisect(self.boundaries, keys.low)
        last = (
            self.count - 1
            if keys.high is None
            else bisect.bisect(self.boundaries, keys.high)
        )
        return range(first, last + 1)

    def restrict(self, documents: DataFrame, splits: Collection[int]) -> DataFrame:
        """Filter documents to the given splits, pushing their overall key range down to the scan."""
        if not splits:
            return documents.filter(lit(False))
        first, last = min(splits), max(splits)
        if first > 0:
            documents = documents.filter(col(KEY) >= self.boundaries[first - 1])
        if last < self.count - 1:
            documents = documents.filter(col(KEY) < self.boundaries[last])
        if len(splits) == last - first + 1:
            return documents
        assigned = self.assign(documents, into="_owner")
        return assigned.filter(isin_lookup(col("_owner"), splits)).drop("_owner")


class JoinedLayout(Layout):
    """A layout that merges any number of boundaries with the keys in one distributed sort."""

    def __init__(self, start_keys: DataFrame):
        boundaries = materialize(start_keys.distinct(), "boundaries")
        numbered, n_boundaries = with_exclusive_prefix_sum(
            boundaries, col("start_key"), lit(1), "before"
        )
        self._starts = numbered.select(
            (col("before") + 1).cast("int").alias("split_no"), "start_key"
        )
        self._boundaries = boundaries
        self.count = n_boundaries + 1

    def assign(
        self, df: DataFrame, key: str = KEY, into: str = "split_no"
    ) -> DataFrame:
        keys = materialize(df.select(key).dropna().distinct(), "keys")
        boundaries = self._boundaries.select(
            col("start_key").alias(key), lit(1).alias("opens")
        )
        merged = keys.withColumn("opens", lit(0)).union(boundaries)
        boundary_first_order = struct(key, (-col("opens")).alias("place"))
        with_counts, _ = with_exclusive_prefix_sum(
            merged, boundary_first_order, col("opens"), into
        )
        assignments = with_counts.filter(col("opens") == 0).select(
            key, col(into).cast("int")
        )
        return df.join(assignments, key, "left").fillna(0, [into])

    def ranges(self, spark: SparkSession) -> DataFrame:
        end_keys = self._starts.select(
            (col("split_no") - 1).alias("split_no"), col("start_key").alias("end_key")
        )
        return self._starts.join(end_keys, "split_no", "full")


def can_be_listed(boundaries: list[str]) -> bool:
    """Return whether the boundaries are within the count and size limits for a ``ListedLayout``."""
    n_bytes = sum(len(boundary.encode()) for boundary in boundaries)
    return len(boundaries) <= MAX_LISTED_BOUNDARIES and n_bytes <= MAX_LISTED_BYTES


def layout_from_plan(plan: DataFrame) -> Layout:
    """Build a layout using the plan's distinct non-null ``start_key`` values as boundaries."""
    start_keys = plan.select("start_key").dropna().distinct()
    boundaries = [
        row.start_key for row in start_keys.limit(MAX_LISTED_BOUNDARIES + 1).collect()
    ]
    return (
        ListedLayout(boundaries)
        if can_be_listed(boundaries)
        else JoinedLayout(start_keys)
    )


def collect_boundaries(plan: DataFrame) -> list[str]:
    """Collect the plan's sorted boundaries for table metadata, which has an entry for every split."""
    return sorted(
        row.start_key for row in plan.select("start_key").dropna().distinct().collect()
    )


def route_keys(documents: DataFrame, layout: Layout) -> DataFrame:
    """Return each key with its split number, split bounds and 1-based rank within the split."""
    keys = layout.assign(documents.select(KEY))
    return (
        with_rank_in_group(keys, "split_no", col(KEY), "pos_in_split")
        .join(layout.ranges(documents.sparkSession), "split_no")
        .select(KEY, "split_no", "start_key", "end_key", "pos_in_split")
    )


def key_statistics() -> list[Column]:
    """Return the aggregate expressions for n_docs, min_key and max_key."""
    return [
        F.count("*").alias("n_docs"),
        F.min(KEY).alias("min_key"),
        F.max(KEY).alias("max_key"),
    ]


def compute_split_stats(documents: DataFrame, layout: Layout) -> DataFrame:
    """Return the bounds, document count and minimum and maximum key of every split."""
    split_stats = (
        layout.assign(documents.select(KEY)).groupBy("split_no").agg(*key_statistics())
    )
    ranges = layout.ranges(documents.sparkSession)
    return ranges.join(split_stats, "split_no", "left").fillna(0, ["n_docs"])
