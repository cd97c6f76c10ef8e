"""A compact histogram of a table's keys, and estimates computed from the histogram alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, when

from docferry.functions.expressions import count_at_most, floor_div, let, literal_array
from docferry.functions.keys import KEY, next_key
from docferry.operators.layout import key_statistics
from docferry.operators.lines import filter_keyed_lines
from docferry.operators.ordering import BUCKET, with_bucket
from docferry.operators.requests import with_bounds
from docferry.runtime import create_local_dataframe, materialize

MAX_ENTRIES = 10_000


def summarize_keys(documents: DataFrame, max_buckets: int = MAX_ENTRIES) -> DataFrame:
    """Build a roughly equi-depth key histogram with at most ``max_buckets`` buckets.

    Returns n_docs, min_key and max_key. Counts are exact and the keys are not shuffled. Only a
    key's position within its bucket is unknown, so the error of an estimate is at most about one
    bucket's document count.
    """
    if not 1 <= max_buckets <= MAX_ENTRIES:
        raise ValueError(f"entries must be from 1 to {MAX_ENTRIES}, not {max_buckets}")
    bucketed = with_bucket(documents.select(KEY), col(KEY), max_buckets)
    return bucketed.groupBy(BUCKET).agg(*key_statistics()).drop(BUCKET)


def summarize_load_keys(lines: DataFrame, max_buckets: int = 4_096) -> DataFrame:
    """Run ``summarize_keys`` on the documents that importing the lines would produce."""
    distinct_keys = materialize(
        filter_keyed_lines(lines).select(KEY).distinct(), "load-keys"
    )
    return summarize_keys(distinct_keys, max_buckets)


def _collect_ranges(summary: DataFrame) -> tuple[list[dict], int]:
    """Collect a summary's ranges in key order and return them with the total document count.

    Each range's ``before`` value is the cumulative document count of the preceding ranges.
    """
    rows = summary.limit(MAX_ENTRIES + 1).collect()
    if len(rows) > MAX_ENTRIES:
        raise ValueError("this is not a key summary: it has too many rows")
    ranges, total = [], 0
    for row in sorted(rows, key=lambda row: row.min_key):
        ranges.append({**row.asDict(), "before": total})
        total += row.n_docs
    return ranges, total


def estimate_range_counts(summary: DataFrame, requests: DataFrame) -> DataFrame:
    """Add low_key, high_key and ``est_docs`` to rows with a ``start_key`` and an ``end_key``."""
    ranges, total = _collect_ranges(summary)
    min_key_successors = literal_array(
        [entry["min_key"] + "\0" for entry in ranges], "string"
    )
    range_stats = literal_array(
        ranges, "struct<max_key:string,n_docs:bigint,before:bigint>"
    )

    def estimate_docs_below(key: Column) -> Column:
        def estimate_rank(entry: Column) -> Column:
            full_count = when(entry["max_key"] < key, entry["n_docs"])
            return entry["before"] + coalesce(full_count, floor_div(entry["n_docs"], 2))

        n_starts_below = count_at_most(min_key_successors, len(ranges), key)
        return coalesce(
            let(get(range_stats, n_starts_below - 1), estimate_rank), lit(0)
        )

    high = col("high_key")
    high_rank = when(high.isNull(), total).otherwise(
        estimate_docs_below(next_key(high))
    )
    return with_bounds(requests).withColumn(
        "est_docs", high_rank - estimate_docs_below(col("low_key"))
    )


def estimate_split_points(summary: DataFrame, n_splits: int) -> DataFrame:
    """Estimate the start keys of evenly sized splits.

    Returns split_no (starting at 1) and start_key, with no rows if the summary is empty.
    """
    ranges, total = _collect_ranges(summary)
    points, i = [], 0
    for split_no in range(1, n_splits if ranges else 0):
        while (
            i + 1 < len(ranges)
            and ranges[i + 1]["before"] * n_splits <= split_no * total
        ):
            i += 1
        points.append((split_no, ranges[i]["min_key"]))
    return create_local_dataframe(
        summary.sparkSession, points, "split_no int, start_key string"
    )
