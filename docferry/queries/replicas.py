"""Queries that validate and repair the ``user_docs`` replica."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from docferry.jobs import repair
from docferry.operators.comparison import compare_digests, diff_documents
from docferry.operators.differing_ranges import find_differing_ranges
from docferry.queries.workspace import Workspace


def diff_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that are missing, extra or changed in the replica, with changed fields."""
    workspace = Workspace(spark, data_dir)
    return diff_documents(workspace.rows("user_docs"), workspace.rows("replica_docs"))


def compare_split_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and replica digests per split to find key ranges that need a resync."""
    workspace = Workspace(spark, data_dir)
    source_df = workspace.rows("user_docs")
    replica_df = workspace.rows("replica_docs")
    return compare_digests(source_df, replica_df, workspace.layout("user_docs"))


def locate_differing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key prefixes where at least half of the documents are missing or stale."""
    workspace = Workspace(spark, data_dir)
    return find_differing_ranges(
        workspace.rows("user_docs"), workspace.rows("replica_docs"), "updated_at"
    )


def repair_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the replica with ``user_docs`` and report changes and final row counts per split."""
    workspace = Workspace(spark, data_dir)
    replica_path = workspace.table("replica_docs", split=True)
    result = repair.repair_replica(spark, workspace.table("user_docs"), replica_path)
    final_counts_df = (
        result.table.layout.assign(result.table.read())
        .groupBy("split_no")
        .agg(count("*").alias("n_docs"), count("legacy_code").alias("n_legacy"))
    )
    return result.report.join(final_counts_df, "split_no", "left").fillna(0)
