"""Tests for routing keys to splits and partitions, and for exact distributed ranking."""

import bisect
import itertools
import random

import pytest
from pyspark.sql.functions import col, length, lit, lpad, spark_partition_id, when

from docferry import copy_table
from docferry.operators import layout, ordering
from docferry.operators.hashing import repartition_by_key_hash
from docferry.operators.key_spread import estimate_key_distribution
from docferry.operators.layout import (
    JoinedLayout,
    ListedLayout,
    collect_boundaries,
    layout_from_plan,
    route_keys,
)
from docferry.operators.ordering import with_exclusive_prefix_sum
from docferry.operators.winners import deduplicate_hot_keys
from docferry.plans.split_points import equal_count_splits
from tests.support import (
    attached_table,
    collect_sorted_rows,
    create_df,
    write_parquet,
    read_keys_by_split,
)


@pytest.fixture(scope="module")
def keys():
    rng = random.Random(0)
    alphabet = "aA\0 9\N{HALFWIDTH WHITE CIRCLE}\N{GRINNING FACE}"
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3_000)}
    )


@pytest.mark.parametrize("n_boundaries", [0, 1, 2, 7, 8, 500])
def test_split_number_equals_count_of_boundaries_at_or_below_key(
    spark, keys, n_boundaries
):
    boundaries = sorted(random.Random(1).sample(keys, n_boundaries))
    routed_df = ListedLayout(boundaries).assign(
        create_df(spark, "_id string", *zip(keys))
    )
    assert collect_sorted_rows(routed_df) == [
        (key, bisect.bisect(boundaries, key)) for key in keys
    ]


def test_layout_falls_back_to_equivalent_join_above_boundary_limit(
    spark, keys, monkeypatch
):
    df = create_df(spark, "_id string", *zip(keys))
    start_keys_df = create_df(
        spark, "start_key string", *zip([None, "absent", *keys[::40] * 2])
    )
    expected = collect_sorted_rows(route_keys(df, layout_from_plan(start_keys_df)))
    monkeypatch.setattr(layout, "MAX_LISTED_BOUNDARIES", 5)
    joined_layout = layout_from_plan(start_keys_df)
    assert isinstance(joined_layout, JoinedLayout)
    assert collect_sorted_rows(route_keys(df, joined_layout)) == expected


def test_start_keys_are_deduplicated(spark):
    start_keys_df = spark.range(200_001).select(
        (col("id") % 3).cast("string").alias("start_key")
    )
    assert (
        collect_boundaries(start_keys_df)
        == layout_from_plan(start_keys_df).boundaries
        == ["0", "1", "2"]
    )


def test_table_supports_reads_and_writes_above_listed_boundary_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_LISTED_BOUNDARIES", 2)
    table = attached_table(create_df(spark, "_id string", *zip("1357")), list("246"))
    assert collect_sorted_rows(table.read(splits=[0, 2])) == [("1",), ("5",)]
    merged = copy_table(
        spark, write_parquet(create_df(spark, "_id string", *zip("06"))), table.path
    )
    assert read_keys_by_split(merged) == {0: ["0", "1"], 3: ["6", "7"]}


def test_long_sort_values_reduce_sample_size_without_affecting_ranks(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_SAMPLE_BYTES", 10_000)
    df = spark.range(500).withColumn("text", lpad(col("id").cast("string"), 2_000, "0"))
    assert (
        ordering.with_bucket(df, col("text"), 64).select("_bucket").distinct().count()
        < 16
    )
    ranked_df, _ = with_exclusive_prefix_sum(df, col("text"), lit(1), "rank")
    assert collect_sorted_rows(ranked_df.select("id", "rank")) == [
        (n, n) for n in range(500)
    ]


def test_prefix_sums_are_exact_across_buckets(spark, keys):
    df = create_df(spark, "_id string", *zip(keys)).repartition(5)
    prefix_sums_df, total = with_exclusive_prefix_sum(
        df, col("_id"), length("_id"), "before"
    )
    expected = list(itertools.accumulate(map(len, keys), initial=0))
    assert (
        [prefix_sum for _, prefix_sum in collect_sorted_rows(prefix_sums_df)],
        total,
    ) == (expected[:-1], expected[-1])


def test_fewer_keys_than_splits_yields_one_split_per_key(spark):
    splits_df = equal_count_splits(create_df(spark, "_id string", ("9",), ("10",)), 8)
    assert collect_sorted_rows(splits_df) == [(0, None, "10", 1), (1, "9", "9", 1)]


def test_hot_key_deduplication_prevents_partition_skew(spark):
    key = when(col("id") < 20_000, "hot").otherwise(col("id").cast("string"))
    df = spark.range(60_000).select(key.alias("_id"), lit(1).alias("version"))
    distribution = estimate_key_distribution(df.select("_id"), 60_000)
    shuffled_df = distribution.shuffle(
        deduplicate_hot_keys(df, distribution.hot_keys, ["version"])
    )
    sizes = [
        size
        for _, size in collect_sorted_rows(
            shuffled_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert distribution.hot_keys == ["hot"]
    assert (
        sum(sizes) == 40_001 and max(sizes) < 1.4 * 40_001 / distribution.ranges.count
    )


def test_hash_partitioning_matches_jvm_string_hash_code(spark):
    hashes = {
        "": 0,
        "a": 97,
        "polygenelubricants": -(2**31),
        "\N{GRINNING FACE}": 1_772_899,
    }
    df = create_df(spark, "_id string", *zip(hashes))
    partitioned_df = repartition_by_key_hash(df, 12).withColumn(
        "task", spark_partition_id()
    )
    assert collect_sorted_rows(partitioned_df) == [
        (key, code, code % 12, code % 12) for key, code in hashes.items()
    ]
    with pytest.raises(ValueError):
        repartition_by_key_hash(df, 0)
