"""Differential backups, point-in-time restores and file-based table migration."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, struct, to_json, when

from docferry.errors import VerificationError
from docferry.functions.keys import KEY
from docferry.jobs.exports import DEFAULT_SORT_FIELD, export_sorted
from docferry.jobs.imports import ImportResult, import_json, load_parsed, prepare_sink
from docferry.jobs.quarantine import held_back, resolve_quarantine_path
from docferry.jobs.tables import (
    create_presplit_table,
    open_existing_table,
    new_table,
    open_source,
)
from docferry.operators.comparison import EXTRA, STATUS, compute_changeset
from docferry.operators.lines import (
    LINE_ID,
    LineFormat,
    get_accepted_documents,
    parsed_once,
    get_rejected_lines,
    encode_tagged_line,
)
from docferry.runtime import run_concurrently
from docferry.sources.json_text import exported_schema, read_export, write_lines
from docferry.sources.table import Table
from docferry.sources.upsert import upsert

PUT = "put"
REMOVE = "remove"


def backup_differential(
    spark: SparkSession, source: str, snapshot: str, folder: str
) -> None:
    """Export a table's changes since ``snapshot``, comparing only the fields common to both.

    ``action=put`` contains the new and changed documents as tagged JSON lines, and
    ``action=remove`` one ``{"_id": ...}`` line per deleted key. Both are published atomically.
    """
    source_table = open_source(spark, source, folder)
    changeset = compute_changeset(
        source_table.read(), open_source(spark, snapshot, folder).read()
    )
    is_deleted = col(STATUS) == EXTRA
    line = when(is_deleted, to_json(struct(KEY))).otherwise(
        encode_tagged_line(source_table.schema)
    )
    action = when(is_deleted, REMOVE).otherwise(PUT)
    lines = changeset.select(line.alias("line"), action.alias("action"))
    write_lines(lines, folder, subfolders=["action"], schema=source_table.schema)


def read_differential_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of a differential backup with an ``action`` column."""
    action = regexp_extract("file_name", r"/action=(\w+)/[^/]+\z", 1)
    return read_export(spark, folder).withColumn("action", action)


def apply_differential(spark: SparkSession, folder: str, sink: str) -> Table:
    """Apply a differential backup to a table that contains its base snapshot.

    Fields found only in the backup are added to the table, and only changed splits are rewritten.
    If any line fails to parse, the table is left unchanged.
    """
    schema = exported_schema(spark, folder)
    table, line_format = prepare_sink(
        spark, open_existing_table(spark, sink).path, schema, KEY, True
    )
    with parsed_once(read_differential_backup(spark, folder), line_format) as parsed_df:
        if not get_rejected_lines(parsed_df).isEmpty():
            raise VerificationError(
                f"{folder} has lines that do not fit the schema of {sink}"
            )
        documents = get_accepted_documents(
            parsed_df, (col("action") == REMOVE).alias("_is_gone")
        )
        staged_table = upsert(table, documents.drop(LINE_ID), delete_if=col("_is_gone"))
    return staged_table.publish()


def restore_point_in_time(
    spark: SparkSession,
    snapshot: str,
    lines: DataFrame,
    sink: str,
    moment: datetime.datetime,
) -> ImportResult:
    """Build a new table from a snapshot and the plain JSON lines sent before ``moment``.

    ``moment`` is cast to the type of ``sent_at``, so it has the same time zone semantics. Documents
    loaded from a line store its ID in ``_line_id``. The snapshot is not modified, and the new table
    shares no files with it.
    """
    snapshot_table = open_source(spark, snapshot, sink)
    snapshot_df = snapshot_table.read().drop(LINE_ID)
    sink_table = new_table(spark, sink, snapshot_df.schema, snapshot_table.boundaries)
    cutoff = lit(moment.isoformat()).cast(lines.schema["sent_at"].dataType)
    replay_lines = lines.filter(col("sent_at") < cutoff)
    quarantine = resolve_quarantine_path(spark, sink, None)
    line_format = LineFormat(sink_table.schema)
    with held_back(spark, quarantine) as staging_path, parsed_once(
        replay_lines, line_format
    ) as parsed_df:
        documents = get_accepted_documents(parsed_df).unionByName(
            snapshot_df, allowMissingColumns=True
        )
        staged_table = load_parsed(
            sink_table, documents, parsed_df, staging_path, keep_line_id=True
        )
        return ImportResult(staged_table.publish(), quarantine)


def migrate_table(
    spark: SparkSession,
    source: str,
    folder: str,
    sink: str,
    num_split: int,
    field: str = DEFAULT_SORT_FIELD,
) -> Table:
    """Migrate a table by writing a sorted export and importing it into an empty pre-split clone.

    The documents are published only if the source, export and sink row counts match.
    """
    documents = open_source(spark, source, sink).read()
    export_sorted(spark, source, folder, num_split, field)
    create_presplit_table(spark, source, sink)
    return restore_export(spark, folder, sink, documents.count())


def restore_export(
    spark: SparkSession, folder: str, sink: str, n_docs: int | None = None
) -> Table:
    """Import a completed export into a new or empty table, using the exported schema.

    The documents are published only if their count matches the line count, and ``n_docs`` if given.
    """
    lines = read_export(spark, folder)
    schema = exported_schema(spark, folder)

    def verify_row_counts(loaded_df: DataFrame) -> None:
        n_lines, n_loaded = run_concurrently(spark, [lines.count, loaded_df.count])
        if n_lines != n_loaded or n_docs not in (None, n_lines):
            raise VerificationError(
                f"{n_lines} lines, {n_loaded} restored, {n_docs} expected"
            )

    return import_json(
        spark, lines, sink, schema=schema, tagged=True, audit=verify_row_counts
    ).table
