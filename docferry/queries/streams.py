"""Queries that replay a full table through each streaming job in batches, with one restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from docferry.functions.keys import KEY
from docferry.jobs.tables import compact_table, read_table
from docferry.operators.layout import ListedLayout
from docferry.operators.lines import LINE_ID, with_decoded_fields
from docferry.queries.imports import SAMPLE_FIELDS
from docferry.queries.workspace import Workspace
from docferry.sources.json_text import read_lines
from docferry.sources.placement import with_storage_position
from docferry.streaming.monitors import stream_file_audit, stream_split_load
from docferry.streaming.transfers import stream_copy, stream_export, stream_import


def stream_import_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed lines into the user documents, keeping the last line for each key."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.evenly_split_table("user_docs")
    workspace.stream(
        "import_lines", lambda lines, checkpoint: stream_import(lines, sink, checkpoint)
    )
    return read_table(spark, sink).select(
        KEY, col(LINE_ID).alias("line_id"), *SAMPLE_FIELDS
    )


def stream_import_newest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed lines without overwriting documents that have a later ``updated_at``."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.evenly_split_table("user_docs")
    workspace.stream(
        "import_lines",
        lambda lines, checkpoint: stream_import(
            lines, sink, checkpoint, version_field="updated_at"
        ),
    )
    line_id = col(LINE_ID).alias("line_id")
    return read_table(spark, sink).select(KEY, line_id, "updated_at", "field1")


def stream_import_then_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lines into an attached table, compact it, and return document storage positions."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.table("user_docs", split=True)
    workspace.stream(
        "import_lines", lambda lines, checkpoint: stream_import(lines, sink, checkpoint)
    )
    compacted_df = with_storage_position(compact_table(spark, sink))
    return compacted_df.select(KEY, "split_no", "pos_in_split", "field1")


def stream_copy_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream two fields of each document with a key of ``user6`` or higher into the replica."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.evenly_split_table("replica_docs")
    workspace.stream(
        "user_docs",
        lambda documents, checkpoint: stream_copy(
            documents,
            sink,
            checkpoint,
            start_key="user6",
            fields="field1,profile.email",
        ),
    )
    return read_table(spark, sink).select(
        KEY, "field1", "profile.email", "profile.address.city", "balance", "legacy_code"
    )


def stream_export_tagged_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``typed_docs`` as a stream and decode the completed output files."""
    workspace = Workspace(spark, data_dir)
    export_dir = workspace.output("export")
    workspace.stream(
        "typed_docs", lambda df, checkpoint: stream_export(df, export_dir, checkpoint)
    )
    fields = ["v_long", "v_decimal", "v_local", "v_string"]
    projected_schema = workspace.rows("typed_docs").select(KEY, *fields).schema
    return with_decoded_fields(read_lines(spark, export_dir), projected_schema).select(
        KEY, substring_index("file_name", "/", -1).alias("file_name"), *fields
    )


def stream_split_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed lines by hour and ``user_docs`` split."""
    workspace = Workspace(spark, data_dir)
    layout = ListedLayout(workspace.boundaries("user_docs"))
    sink = workspace.output("load")
    n_lines = workspace.rows("import_lines").count()
    workspace.stream(
        "import_lines",
        lambda lines, checkpoint: stream_split_load(
            lines, layout, sink, checkpoint, expected_lines=n_lines
        ),
    )
    return read_table(spark, sink).drop(KEY)


def stream_import_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid lines in each streamed file, and the rejected lines by reason."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.output("account")
    n_lines = workspace.rows("import_lines").count()
    workspace.stream(
        "import_lines",
        lambda lines, checkpoint: stream_file_audit(
            lines, sink, checkpoint, expected_lines=n_lines
        ),
    )
    return read_table(spark, sink).drop(KEY)
