"""Queries that create, measure and plan table splits."""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length

from docferry.functions.keys import KEY
from docferry.functions.schemas import BODY, SCHEMALESS
from docferry.jobs import tables
from docferry.operators.hashing import with_hash_partition, with_partition_size
from docferry.operators.layout import (
    collect_boundaries,
    route_keys,
    compute_split_stats,
)
from docferry.plans import balance, resizing, split_points
from docferry.plans.key_summary import estimate_split_points, summarize_load_keys
from docferry.queries.workspace import Workspace
from docferry.runtime import run_concurrently


def create_presplit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-split a new and an existing sink from the ``user_docs`` layout and list their splits."""
    workspace = Workspace(spark, data_dir)
    source = workspace.table("user_docs", split=True)

    def presplit_sink(name: str, sink: str) -> DataFrame:
        table = tables.create_presplit_table(spark, source, sink)
        return compute_split_stats(table.read(), table.layout).select(
            lit(name).alias("sink_name"), "split_no", "start_key", "end_key", "n_docs"
        )

    new_sink_stats_df = presplit_sink("fresh", workspace.output("fresh"))
    return new_sink_stats_df.union(
        presplit_sink("existing", workspace.table("replica_docs", split=True))
    )


def hash_partition_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ``user_docs`` key to one of 12 hash partitions and add the partition size."""
    keys = Workspace(spark, data_dir).rows("user_docs").select(KEY)
    return with_partition_size(with_hash_partition(keys, 12))


def route_keys_to_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ``user_docs`` key's split and position among the archive's thousands of splits."""
    workspace = Workspace(spark, data_dir)
    return route_keys(workspace.rows("user_docs"), workspace.layout("archive_docs"))


def split_points_equal_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan 32 splits of equal document count for ``typed_docs``."""
    return split_points.equal_count_splits(
        Workspace(spark, data_dir).rows("typed_docs"), 32
    )


def split_points_equal_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan 32 splits of equal byte size for the schemaless documents."""
    documents = Workspace(spark, data_dir).rows("loose_docs")
    return split_points.equal_size_splits(documents, 32, _stored_bytes())


def split_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each configured split in three tables to find hot and empty splits."""
    workspace = Workspace(spark, data_dir)

    def build_report(name: str) -> DataFrame:
        balance_df = balance.compute_split_balance(
            workspace.rows(name), workspace.layout(name)
        )
        return balance_df.select(lit(name).alias("table_name"), "*")

    table_names = ("user_docs", "replica_docs", "loose_docs")
    reports = run_concurrently(
        spark, [functools.partial(build_report, name) for name in table_names]
    )
    return functools.reduce(DataFrame.union, reports)


def largest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest schemaless documents in each split."""
    workspace = Workspace(spark, data_dir)
    documents = workspace.rows("loose_docs")
    layout = workspace.layout("loose_docs")
    return balance.find_largest_documents(documents, layout, _stored_bytes(), top=10)


def _stored_bytes() -> Column:
    return octet_length(KEY).cast("long") + octet_length(BODY)


def split_oversized_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plan to halve every split that holds more than 1/128 of ``user_docs``."""
    workspace = Workspace(spark, data_dir)
    return resizing.halve_oversized_splits(
        workspace.rows("user_docs"), workspace.layout("user_docs"), 128
    )


def rebalance_oversized_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halve splits holding more than 1/32 of ``user_docs`` in place and list the new splits."""
    path = Workspace(spark, data_dir).table("user_docs", split=True)
    table = tables.open_existing_table(spark, path)
    plan = resizing.halve_oversized_splits(table.read(), table.layout, 32)
    table = tables.resplit_table(spark, path, collect_boundaries(plan))
    return compute_split_stats(table.read(), table.layout).select(
        "split_no", "start_key", "n_docs"
    )


def merge_small_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive's splits into groups holding at most 1/64 of ``user_docs``."""
    workspace = Workspace(spark, data_dir)
    return resizing.merge_small_splits(
        workspace.rows("user_docs"), workspace.layout("archive_docs"), 64
    )


def presplit_from_estimated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty table with 32 splits balanced for the estimated import key distribution."""
    workspace = Workspace(spark, data_dir)
    split_points_df = estimate_split_points(
        summarize_load_keys(workspace.texts("import_lines")), 32
    )
    tables.create_table(
        spark,
        workspace.output("presplit"),
        SCHEMALESS,
        collect_boundaries(split_points_df),
    )
    return split_points_df


def forecast_split_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the size of each ``user_docs`` split 30 days after the last load."""
    workspace = Workspace(spark, data_dir)
    return balance.forecast_growth(
        workspace.rows("user_docs"),
        workspace.texts("import_lines"),
        workspace.layout("user_docs"),
        days_ahead=30,
    )
