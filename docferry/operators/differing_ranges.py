"""Find the key prefixes where a replica is largely out of sync with its source.

The result matches a top-down traversal of the key prefix trie, but the number of shuffles is
independent of key length, and a prefix's keys never need to be collected in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    left,
    length,
    lit,
    row_number,
    sequence,
    split,
    struct,
    when,
    zip_with,
)

from docferry.functions.expressions import column_named
from docferry.functions.keys import KEY
from docferry.operators.ordering import BUCKET, with_bucket
from docferry.runtime import materialize


def find_differing_ranges(
    source: DataFrame, replica: DataFrame, version_field: str, min_share: float = 0.5
) -> DataFrame:
    """Return the widest prefix groups in which at least ``min_share`` of the keys differ.

    A key differs if it is missing from one side or its ``version_field`` does not match. A group at
    depth ``n`` holds the keys that share their first ``n`` code points; a shorter key forms its own
    group. The output columns are depth, key_prefix, min_key, max_key, n_keys and n_differing.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, not {min_share}")
    version = struct(column_named(version_field))
    joined = source.select(KEY, version.alias("ours")).join(
        replica.select(KEY, version.alias("theirs")), KEY, "full"
    )
    differs = (~col("ours").eqNullSafe(col("theirs"))).cast("int")
    keys = materialize(joined.select(KEY, differs.alias("differs")), "compared-keys")

    groups = _count_prefix_groups(with_bucket(keys, col(KEY)))
    return _filter_outermost_groups(
        groups.filter(col("n_differing") >= col("n_keys") * min_share)
    )


def _count_prefix_groups(keys: DataFrame) -> DataFrame:
    """Count total and differing keys per prefix group, down to single-key groups.

    A group is contiguous in key order, so its counts are the running totals at its last key minus
    those before its first. Only those two keys in each bucket contribute to the aggregation.
    """
    key_window = Window.partitionBy(BUCKET).orderBy(KEY)
    ranked = keys.select(
        "*",
        row_number().over(key_window).alias("keys_so_far"),
        F.sum("differs").over(key_window).alias("differing_so_far"),
        _common_prefix_length(col(KEY), lag(KEY).over(key_window)).alias(
            "with_previous"
        ),
    ).withColumn("with_next", lead("with_previous", default=-1).over(key_window))
    min_depth = least("with_previous", "with_next") + 1
    # A key at a bucket boundary cannot be compared with its neighbour, so emit it at every depth.
    max_shared_depth = when(min_depth == 0, length(KEY)).otherwise(
        greatest("with_previous", "with_next")
    )
    boundary_rows = ranked.withColumn(
        "depth", explode(sequence(min_depth, max_shared_depth + 1))
    )

    def compute_group_total(running_total: Column, row_value: Column) -> Column:
        is_group_start = (col("depth") > col("with_previous")).cast("int")
        is_group_end = (col("depth") > col("with_next")).cast("int")
        return F.sum(
            is_group_end * running_total - is_group_start * (running_total - row_value)
        )

    return boundary_rows.groupBy("depth", left(KEY, "depth").alias("key_prefix")).agg(
        F.min(KEY).alias("min_key"),
        F.max(KEY).alias("max_key"),
        compute_group_total(col("keys_so_far"), lit(1)).alias("n_keys"),
        compute_group_total(col("differing_so_far"), col("differs")).alias(
            "n_differing"
        ),
        F.min(BUCKET).alias("first_bucket"),
        F.max(BUCKET).alias("last_bucket"),
    )


def _common_prefix_length(key: Column, other_key: Column) -> Column:
    """Return how many leading code points two distinct keys share, or -1 if ``other_key`` is null."""
    char_matches = zip_with(
        split(key, ""), split(other_key, ""), lambda a, b: a.eqNullSafe(b)
    )
    return coalesce(array_position(char_matches, False).cast("int") - 1, lit(-1))


def _filter_outermost_groups(groups: DataFrame) -> DataFrame:
    """Drop nested groups, keeping those whose ``max_key`` exceeds that of every preceding group."""
    per_bucket = groups.withColumn(
        BUCKET, explode(sequence("first_bucket", "last_bucket"))
    )
    preceding_window = (
        Window.partitionBy(BUCKET)
        .orderBy("min_key", "depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        per_bucket.withColumn("reach", F.max("max_key").over(preceding_window))
        .filter(col("reach").isNull() | (col("reach") < col("max_key")))
        .filter(col(BUCKET) == col("first_bucket"))
        .select("depth", "key_prefix", "min_key", "max_key", "n_keys", "n_differing")
    )
