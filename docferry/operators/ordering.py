"""Exact ranks and running totals over a whole table, without a single-partition window.

Rows are assigned to range buckets, a window runs within each bucket, and the totals of preceding
buckets are added as an offset. Bucket boundaries come from a sample, which affects bucket balance
but never the result. The boundaries are literals in the query plan, so bucket assignment is
deterministic across task retries.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    from_json,
    get,
    lit,
    octet_length,
    row_number,
    size,
    sort_array,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from docferry.functions.expressions import (
    count_at_most,
    floor_div,
    let,
    literal_array,
    mark_non_nullable,
)
from docferry.functions.text_forms import LOSSLESS_JSON_OPTIONS

BUCKET = "_bucket"

ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 32_768
SAMPLES_PER_BUCKET = 128
MAX_SAMPLES = 1_000_000
MAX_SAMPLE_BYTES = 64 * 2**20


def with_bucket(
    df: DataFrame, sort_key: Column, n_buckets: int | None = None
) -> DataFrame:
    """Add ``_bucket``, which splits rows into balanced ranges in ascending ``sort_key`` order.

    Equal values share a bucket, so ``sort_key`` should end in a unique tiebreaker such as ``_id``.
    """
    values_df = df.select(sort_key.alias("value"))
    sort_key_type = values_df.schema["value"].dataType
    n_rows, n_bytes = values_df.agg(
        count("*"), F.sum(_estimate_size_bytes(col("value"), sort_key_type))
    ).first()
    if n_buckets is None:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        n_buckets = min(
            max(4 * parallelism, math.ceil(n_rows / ROWS_PER_BUCKET)), MAX_BUCKETS
        )

    fraction = min(
        1.0, min(n_buckets * SAMPLES_PER_BUCKET, MAX_SAMPLES) / max(n_rows, 1)
    )
    sample_df = values_df.sample(
        fraction=min(fraction, MAX_SAMPLE_BYTES / (n_bytes or 1)), seed=0
    )
    sorted_sample_df = sample_df.agg(sort_array(collect_list("value")).alias("sample"))
    quantiles = transform(
        literal_array(range(1, n_buckets), "bigint"),
        lambda i: get("sample", floor_div(i * size("sample"), n_buckets).cast("int")),
    )
    boundaries_json = sorted_sample_df.select(
        to_json(array_compact(quantiles), LOSSLESS_JSON_OPTIONS)
    ).first()[0]
    boundaries = from_json(
        lit(boundaries_json), ArrayType(sort_key_type), LOSSLESS_JSON_OPTIONS
    )
    bucket = let(
        sort_key,
        lambda value: count_at_most(sort_array(boundaries), n_buckets - 1, value),
    )
    return df.withColumn(BUCKET, mark_non_nullable(bucket))


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a sort key value in bytes."""
    match kind:
        case StructType():
            return sum(
                (_estimate_size_bytes(value[f.name], f.dataType) for f in kind), lit(8)
            )
        case StringType() | BinaryType():
            return mark_non_nullable(octet_length(value)) + 8
    return lit(8)


def with_exclusive_prefix_sum(
    df: DataFrame, sort_key: Column, weight: Column, into: str
) -> tuple[DataFrame, int]:
    """Add the sum of ``weight`` over preceding rows by ``sort_key``; also return the grand total."""
    bucketed_df = with_bucket(df, sort_key)
    totals = dict(bucketed_df.groupBy(BUCKET).agg(F.sum(weight)).collect())
    ordered_totals = [
        totals.get(bucket) or 0 for bucket in range(max(totals, default=0) + 1)
    ]
    offsets = list(itertools.accumulate(ordered_totals, initial=0))

    running_window = (
        Window.partitionBy(BUCKET)
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = get(literal_array(offsets, "bigint"), col(BUCKET))
    prefix_sum = offset + F.sum(weight).over(running_window) - weight
    return bucketed_df.withColumn(into, prefix_sum).drop(BUCKET), offsets[-1]


def with_rank_in_group(
    df: DataFrame, group_col: str, sort_key: Column, into: str
) -> DataFrame:
    """Add each row's 1-based rank within its group. Large groups are split across tasks."""
    bucketed_df = with_bucket(df, sort_key)
    running_window = Window.partitionBy(group_col).orderBy(BUCKET)
    offsets_df = (
        bucketed_df.groupBy(group_col, BUCKET)
        .count()
        .select(
            group_col,
            BUCKET,
            (F.sum("count").over(running_window) - col("count")).alias("_offset"),
        )
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(group_col, BUCKET).orderBy(sort_key)
    )
    return (
        bucketed_df.join(offsets_df, [group_col, BUCKET])
        .withColumn(into, col("_offset") + rank_in_bucket)
        .drop(BUCKET, "_offset")
    )


def slice_index(row_index: Column, n_rows: int, slices: int) -> Column:
    """Return a row's 0-based slice index when ``n_rows`` are split evenly, larger slices first."""
    slice_size, n_larger = divmod(n_rows, slices)
    n_rows_in_larger = n_larger * (slice_size + 1)
    return (
        when(row_index < n_rows_in_larger, floor_div(row_index, slice_size + 1))
        .otherwise(
            n_larger + floor_div(row_index - n_rows_in_larger, max(slice_size, 1))
        )
        .cast("int")
    )
