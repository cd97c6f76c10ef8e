"""Backups, restores and migrations."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, inline, lit

from docferry.functions.json_trees import leaves
from docferry.functions.keys import KEY, KeyRange
from docferry.functions.schemas import BODY
from docferry.jobs import recovery
from docferry.jobs.exports import export_json
from docferry.jobs.imports import import_json
from docferry.jobs.split_backups import (
    backup_by_split,
    read_manifest,
    restore_split_backup,
)
from docferry.jobs.undo import undo_load
from docferry.operators.lines import LINE_ID, with_decoded_fields
from docferry.queries.display import format_for_display
from docferry.queries.imports import SAMPLE_FIELDS
from docferry.queries.workspace import Workspace
from docferry.runtime import run_concurrently
from docferry.sources.placement import with_storage_position
from docferry.sources.table import Table


def backup_restore_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up and losslessly restore the table that covers all data types."""
    workspace = Workspace(spark, data_dir)
    return format_for_display(
        _round_trip_through_files(workspace, "typed", workspace.texts("typed_docs"))
    )


def restore_from_folder_alone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the all-types table and restore it using only the export path."""
    workspace = Workspace(spark, data_dir)
    export_json(spark, workspace.table("typed_docs"), workspace.output("export"))
    restored = recovery.restore_export(
        spark, workspace.output("export"), workspace.output("restored")
    )
    return format_for_display(restored.read())


def backup_restore_schemaless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up and restore the schemaless documents, and return one row per JSON leaf."""
    workspace = Workspace(spark, data_dir)
    restored = _round_trip_through_files(
        workspace, "loose", workspace.texts("loose_docs")
    )
    return restored.select(KEY, inline(leaves(col(BODY))))


def backup_restore_long_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up and losslessly restore two flat tables containing long text and HTML."""
    workspace = Workspace(spark, data_dir)

    def backup_and_restore(
        name: str, key_col: str, origin_col: str, content_col: str
    ) -> DataFrame:
        documents = workspace.texts(name).select(
            col(key_col).cast("string").alias(KEY), "*"
        )
        restored = _round_trip_through_files(workspace, name, documents).select(
            lit(name), KEY, origin_col, content_col
        )
        return restored.toDF("source_table", KEY, "origin", "content")

    text_df, html_df = run_concurrently(
        spark,
        [
            lambda: backup_and_restore("documents", "doc_id", "source", "text"),
            lambda: backup_and_restore("pages", "page_id", "url", "html"),
        ],
    )
    return text_df.union(html_df)


def _round_trip_through_files(
    workspace: Workspace, name: str, documents: DataFrame
) -> DataFrame:
    """Export documents, import the files into a new table, and read that table."""
    folder = workspace.output(f"{name}_backup")
    export_json(workspace.spark, documents, folder)
    sink = workspace.output(f"{name}_restored")
    return recovery.restore_export(
        workspace.spark, folder, sink, documents.count()
    ).read()


def backup_by_split_with_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a per-split backup halfway, resume it, and return its verified manifest."""
    workspace = Workspace(spark, data_dir)
    source = workspace.table("user_docs", split=True)
    folder = workspace.output("backup")
    backup_by_split(
        spark, source, folder, max_splits=Table.open(spark, source).layout.count // 2
    )
    backup_by_split(spark, source, folder)
    return read_manifest(spark, folder)


def restore_range_from_split_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the user documents by split and restore a key range from only the matching splits."""
    workspace = Workspace(spark, data_dir)
    folder = workspace.output("backup")
    backup_by_split(spark, workspace.table("user_docs", split=True), folder)
    restored = restore_split_backup(
        spark, folder, workspace.output("restored"), "org-", "user3"
    )
    return format_for_display(restored.table.read())


def backup_differential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the changes to the user documents since the replica snapshot."""
    workspace = Workspace(spark, data_dir)
    folder = workspace.output("changes")
    recovery.backup_differential(
        spark, workspace.table("user_docs"), workspace.table("replica_docs"), folder
    )
    schema = (
        workspace.rows("user_docs")
        .select(KEY, "field1", "balance", "updated_at")
        .schema
    )
    lines = with_decoded_fields(
        recovery.read_differential_backup(spark, folder), schema
    )
    return lines.select(KEY, "action", "field1", "balance", "updated_at")


def restore_from_differential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the replica using only the files of a differential backup."""
    workspace = Workspace(spark, data_dir)
    snapshot = workspace.table("replica_docs", split=True)
    folder = workspace.output("changes")
    recovery.backup_differential(spark, workspace.table("user_docs"), snapshot, folder)
    return format_for_display(
        recovery.apply_differential(spark, folder, snapshot).read()
    )


def restore_key_range_from_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore one key range of the existing all-types table from type-tagged backup lines."""
    workspace = Workspace(spark, data_dir)
    restored = import_json(
        spark,
        workspace.texts("tagged_lines"),
        workspace.table("typed_docs"),
        tagged=True,
        keys=KeyRange("user2", "user6"),
        keep_line_id=True,
    )
    is_restored = col(LINE_ID).isNotNull().alias("restored")
    fields = ["v_long", "v_decimal", "v_date", "v_string"]
    return restored.table.read().select(KEY, is_restored, *fields)


def restore_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the user documents as of the start of 15 March 2025."""
    workspace = Workspace(spark, data_dir)
    restored = recovery.restore_point_in_time(
        spark,
        workspace.table("user_docs"),
        workspace.texts("import_lines"),
        workspace.output("restored"),
        moment=datetime.datetime(2025, 3, 15),
    )
    return restored.table.read().select(
        KEY, col(LINE_ID).alias("line_id"), *SAMPLE_FIELDS
    )


def undo_bad_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the first week, then the rest; roll back the first load and list outcomes by key."""
    workspace = Workspace(spark, data_dir)
    lines = workspace.texts("import_lines")
    sink = workspace.table("user_docs")
    in_first_week = expr("sent_at < TIMESTAMP_NTZ '2025-03-08'").eqNullSafe(True)
    bad_load = import_json(spark, lines.filter(in_first_week), sink, undoable=True)
    import_json(spark, lines.filter(~in_first_week), sink)
    undo_result = undo_load(spark, sink, bad_load.load_id)
    outcome = coalesce("outcome", lit("unaffected")).alias("outcome")
    docs_with_outcomes = undo_result.table.read().join(
        undo_result.outcomes, KEY, "full"
    )
    return docs_with_outcomes.select(KEY, outcome, *SAMPLE_FIELDS)


def migrate_through_randomized_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the user documents to a pre-split clone through sorted export files."""
    workspace = Workspace(spark, data_dir)
    source = workspace.table("user_docs", split=True)
    clone = recovery.migrate_table(
        spark, source, workspace.output("files"), workspace.output("clone"), 8
    )
    fields = ["tenant_id", "field1", "profile", "devices", "balance", "updated_at"]
    return with_storage_position(clone).select(KEY, "split_no", "pos_in_split", *fields)
