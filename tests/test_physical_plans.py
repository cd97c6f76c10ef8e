"""Check that the core jobs minimize shuffles, prune their scans and avoid unnecessary Python UDFs."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from docferry import SCHEMALESS, copy_table, export_json, export_sorted, import_json
from docferry.operators.comparison import compare_digests, diff_documents
from docferry.operators.layout import ListedLayout, route_keys
from docferry.operators.nesting import nest_children
from docferry.operators.requests import get_latest_request_per_slot, assign_slots
from docferry.operators.winners import deduplicate_by_precedence
from docferry.plans.split_points import equal_count_splits
from tests.support import (
    attached_table,
    collect_sorted_rows,
    create_df,
    write_parquet,
    plan_of,
)


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.fixture(scope="module")
def source(spark):
    nested = struct(col("id").alias("x"), (-col("id")).alias("y"))
    columns = {"_id": col("id").cast("string"), "field1": F.hash("id"), "a": nested}
    return write_parquet(spark.range(10_000).withColumns(columns).drop("id"))


@pytest.fixture
def written_plans(monkeypatch):
    """Return a function that lists the plans of all non-quarantine writes so far, in order."""
    dfs_by_path = {}

    def make_spy(write):
        def record_and_write(writer, path, *options):
            dfs_by_path[path] = writer._df
            write(writer, path, *options)

        return record_and_write

    for method in ("parquet", "text"):
        monkeypatch.setattr(
            DataFrameWriter, method, make_spy(getattr(DataFrameWriter, method))
        )
    return lambda: [
        plan_of(df) for path, df in dfs_by_path.items() if ".quarantine" not in path
    ]


def test_copy_into_new_table_prunes_scan_without_shuffle(
    spark, source, sink, written_plans
):
    copy_table(spark, source, sink, "2", "3", "field1")
    (plan,) = written_plans()
    assert count_nodes(plan, "Exchange") == 0
    assert "GreaterThanOrEqual(_id,2), LessThanOrEqual(_id,3)" in plan
    assert "ReadSchema: struct<_id:string,field1:int>" in plan


def test_nested_fields_are_pruned_at_scan(spark, source, sink, written_plans):
    copy_table(spark, source, sink, fields="a.y")
    assert "ReadSchema: struct<_id:string,a:struct<y:bigint>>" in written_plans()[0]


def test_copy_into_existing_table_shuffles_and_sorts_once(spark, source, written_plans):
    sink = attached_table(spark.read.parquet(source), ["3", "6"])
    copy_table(spark, source, sink.path)
    plan = written_plans()[-1]
    assert (count_nodes(plan, "Exchange"), count_nodes(plan, "Sort")) == (1, 1)


def test_exports_and_imports_shuffle_at_most_once(
    spark, source, tmp_path, sink, written_plans
):
    export_json(spark, source, str(tmp_path / "plain"))
    export_sorted(spark, source, str(tmp_path / "sorted"), num_split=2)
    schema = spark.read.parquet(source).schema
    import_json(spark, str(tmp_path / "sorted"), sink, schema=schema, tagged=True)
    plans = written_plans()
    assert [count_nodes(plan, "Exchange") for plan in plans] == [0, 1, 1]
    assert not any("EvalPython" in plan for plan in plans)


def test_keys_are_partially_deduplicated_before_shuffle(spark, source):
    assert "Partial" in plan_of(
        deduplicate_by_precedence(spark.read.parquet(source), ["field1"])
    )


def test_reports_avoid_single_partition_and_cross_joins(spark, source):
    documents_df = spark.read.parquet(source)
    layout = ListedLayout(["3", "6"])
    reports = [
        route_keys(documents_df, layout),
        equal_count_splits(documents_df, 4),
        diff_documents(documents_df, documents_df),
        compare_digests(documents_df, documents_df, layout),
    ]
    for plan in map(plan_of, reports):
        assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


def test_nesting_shuffles_each_side_once_without_broadcast(spark, source):
    df = spark.read.parquet(source)
    plan = plan_of(
        nest_children(df.select("a.x"), df.select("a.*"), "x", "y", "children")
    )
    assert (count_nodes(plan, "Exchange"), count_nodes(plan, "BroadcastExchange")) == (
        2,
        0,
    )


def test_unmatched_hot_key_is_filtered_before_shuffle(spark):
    parent_key = (
        when(col("id") < 10_000, -1).when(col("id") < 20_000, 0).otherwise(col("id"))
    )
    children_df = spark.range(30_000).select(
        parent_key.alias("parent"), col("id").alias("n")
    )
    children_df = spark.read.parquet(write_parquet(children_df))
    nested_df = nest_children(spark.range(2), children_df, "id", "parent", "children")
    assert re.search(r"Condition : .*NOT .* IN \(-1,0\)", plan_of(nested_df))
    assert re.search(r"Condition : .*= 0\)", plan_of(nested_df))
    assert collect_sorted_rows(nested_df.select("id", size("children"))) == [
        (0, 10_000),
        (1, 0),
    ]


def test_duplicate_children_of_hot_key_are_aggregated_before_shuffle(spark):
    children_df = spark.range(30_000).select(
        lit(0).alias("parent"), (col("id") % 3).alias("n")
    )
    nested_df = nest_children(spark.range(1), children_df, "id", "parent", "children")
    assert "partial_count(1)" in plan_of(nested_df)
    assert collect_sorted_rows(nested_df) == [
        (0, [{"n": n} for n in range(3) for _ in range(10_000)])
    ]


def test_sorted_export_encodes_before_shuffle(spark, sink, written_plans):
    documents_df = create_df(
        spark, "_id string, body string", ("a", "{}"), ("b", "{}")
    ).to(SCHEMALESS)
    export_sorted(spark, documents_df, sink, num_split=1)
    nodes_bottom_up = re.findall(r"^\(\d+\) (\w+)", written_plans()[0], re.MULTILINE)
    assert nodes_bottom_up.index("ArrowEvalPython") < nodes_bottom_up.index("Exchange")


def test_requests_expand_only_into_non_empty_slots(spark):
    schema = "request_id long, sink_name string, start_key string, end_key string"
    schema += ", field_list string"
    requests_df = create_df(
        spark, schema, *[(n, f"sink{n}", f"{n:03}", None, None) for n in range(500)]
    )
    assigned_df, slots = assign_slots(requests_df)
    latest_df = get_latest_request_per_slot(
        assigned_df, slots, create_df(spark, "slot int", (0,), (2,))
    )
    assert collect_sorted_rows(latest_df) == [("sink0", 2, 0), ("sink1", 2, 1)]
