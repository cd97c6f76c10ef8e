"""Load statistics estimated with mergeable sketches, without shuffling lines or keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    octet_length,
    percentile_approx,
    when,
    xxhash64,
)

from docferry.functions.keys import KEY
from docferry.operators.lines import filter_keyed_lines
from docferry.runtime import create_local_dataframe, materialize

# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# Percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000


def estimate_distinct_keys(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the exact row count ``n_rows`` and approximate key count ``est_keys`` per ``scope``.

    The scopes are ``feed:<feed_id>`` for each feed's valid lines, ``load`` for all valid lines, and
    ``sink_after`` for their union with the stored documents.
    """
    keys = filter_keyed_lines(lines).select(KEY, "feed_id")
    # Hash the keys first, because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(KEY), SKETCH_BITS)
    per_source = (
        keys.unionByName(stored.select(KEY), allowMissingColumns=True)
        .groupBy("feed_id")
        .agg(count("*").alias("n"), sketch.alias("sketch"))
    )
    feed = concat(lit("feed:"), col("feed_id").cast("string"))
    scopes = array_compact(
        array(feed, when(feed.isNotNull(), "load"), lit("sink_after"))
    )
    default_scopes = create_local_dataframe(
        lines.sparkSession, [("load", 0), ("sink_after", 0)], "scope string, n bigint"
    )
    return (
        per_source.select(explode(scopes).alias("scope"), "n", "sketch")
        .unionByName(default_scopes, allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            F.sum("n").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("est_keys"),
        )
    )


def hot_keys(lines: DataFrame, min_share: float) -> DataFrame:
    """Find keys that occur in more than ``min_share`` of valid rows, with counts in ``est_rows``.

    A frequent-items sketch yields at most ``1 / min_share`` candidates with no false negatives.
    The candidates are then counted exactly.
    """
    if not 1e-4 <= min_share < 1:
        raise ValueError(f"min_share must be from 0.0001 to below 1, not {min_share}")
    keys = materialize(filter_keyed_lines(lines).select(KEY), "line-keys")
    (candidates,) = keys.stat.freqItems([KEY], min_share).first()
    candidate_rows = keys.filter(col(KEY).isin(candidates))
    key_counts = candidate_rows.groupBy(KEY).agg(count("*").alias("est_rows"))
    return key_counts.filter(
        col("est_rows") > keys.select(count("*")).scalar() * min_share
    )


def estimate_line_size_percentiles(
    lines: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate line size percentiles for each feed.

    Returns ``est_bytes`` per ``feed_id`` and ``pct``, with exact n_rows, total_bytes and max_bytes.
    """
    size = octet_length("raw_text").cast("long")
    per_feed = lines.groupBy("feed_id").agg(
        count("*").alias("n_rows"),
        F.sum(size).alias("total_bytes"),
        F.max(size).alias("max_bytes"),
        percentile_approx(
            size, [pct / 100 for pct in percentiles], RANK_ACCURACY
        ).alias("sizes"),
    )
    size_by_percentile = explode(map_from_arrays(lit(list(percentiles)), "sizes"))
    return per_feed.select("*", size_by_percentile.alias("pct", "est_bytes")).select(
        "feed_id", "pct", "n_rows", "total_bytes", "max_bytes", "est_bytes"
    )
