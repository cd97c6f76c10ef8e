"""Queries that import JSON text into tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    lit,
    map_keys,
    size,
    struct,
    to_json,
    when,
)

from docferry.errors import DuplicateKeysError, VerificationError
from docferry.functions.json_bodies import count_scalars
from docferry.functions.json_values import STRING_MAP
from docferry.functions.keys import KEY
from docferry.functions.schemas import BODY
from docferry.jobs import daily_loads
from docferry.jobs.imports import import_json, import_json_files
from docferry.jobs.tables import compact_table, create_table, read_table
from docferry.operators.lines import LINE_ID, with_parsed_json
from docferry.operators.nesting import nest_children
from docferry.queries.display import format_for_display
from docferry.queries.inputs import declared_schema
from docferry.queries.workspace import Workspace
from docferry.runtime import create_local_dataframe, run_concurrently
from docferry.sources.json_text import write_lines
from docferry.sources.placement import with_storage_position

# A top-level number, a top-level string and a nested string, used to spot-check imported data.
SAMPLE_FIELDS = ("tenant_id", "field1", "profile.address.city")


def import_json_new_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import JSON lines into a new table and return each document's storage position."""
    workspace = Workspace(spark, data_dir)
    result = import_json(
        spark,
        workspace.texts("import_lines"),
        workspace.output("users"),
        schema=declared_schema("user_docs"),
    )
    return with_storage_position(result.table).select(
        KEY, *SAMPLE_FIELDS, "updated_at", "stored_pos"
    )


def import_json_chosen_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import JSON lines using the nested ``profile.email`` field as the key."""
    workspace = Workspace(spark, data_dir)
    result = import_json(
        spark,
        workspace.texts("import_lines"),
        workspace.output("by_email"),
        key_field="profile.email",
        schema=declared_schema("user_docs"),
    )
    return result.table.read().select(KEY, *SAMPLE_FIELDS)


def import_json_presplit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import JSON lines into an empty pre-split table and return each document's position."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.output("users")
    create_table(
        spark, sink, declared_schema("user_docs"), workspace.boundaries("user_docs")
    )
    result = import_json(spark, workspace.texts("import_lines"), sink)
    return with_storage_position(result.table).select(
        KEY, "split_no", "pos_in_split", "field1"
    )


def import_json_existing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert JSON lines into ``user_docs`` and return the split that stores each document."""
    workspace = Workspace(spark, data_dir)
    sink = compact_table(spark, workspace.table("user_docs", split=True)).path
    table = import_json(spark, workspace.texts("import_lines"), sink).table
    return with_storage_position(table).select(KEY, "split_no", *SAMPLE_FIELDS)


def import_json_multiline_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the well-formed multi-document files and return each document's source file."""
    workspace = Workspace(spark, data_dir)
    result = import_json_files(
        spark,
        workspace.texts("json_files"),
        workspace.output("users"),
        schema=declared_schema("user_docs"),
        keep_line_id=True,
    )
    return result.table.read().select(KEY, f"{LINE_ID}.*", *SAMPLE_FIELDS)


def salvage_damaged_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every valid document, including those in corrupt files, and report the rest.

    Return one row per stored document (outcome ``stored``, with its body as ``text``) and one per
    quarantined fragment (outcome ``damaged``, ``no_key`` or ``bad_key``, with the fragment as
    ``text``).
    """
    workspace = Workspace(spark, data_dir)
    result = import_json_files(
        spark,
        workspace.texts("json_files"),
        workspace.output("salvaged"),
        salvage=True,
        keep_line_id=True,
    )
    stored_df = result.table.read().select(
        f"{LINE_ID}.*", lit("stored").alias("outcome"), KEY, col(BODY).alias("text")
    )
    quarantined_df = spark.read.parquet(result.quarantine).select(
        "line_id.*", col("reason").alias("outcome"), col("raw_text").alias("text")
    )
    outcomes_df = stored_df.unionByName(quarantined_df, allowMissingColumns=True)
    return outcomes_df.withColumnRenamed("doc_no", "piece_no")


def import_json_schemaless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import JSON lines without a schema and profile each stored document body."""
    workspace = Workspace(spark, data_dir)
    stored_df = import_json(
        spark, workspace.texts("import_lines"), workspace.output("loose")
    ).table.read()
    parsed_df, root = with_parsed_json(stored_df, col(BODY), STRING_MAP)
    tenant = root.member("tenant_id")
    return parsed_df.select(
        KEY,
        BODY,
        size(array_distinct(map_keys(root.parsed))).alias("n_members"),
        count_scalars(col(BODY)).alias("n_scalars"),
        when(root.has("tenant_id"), tenant.json_type())
        .otherwise("absent")
        .alias("tenant_type"),
        tenant.integer().alias("tenant_id"),
    )


def import_tagged_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a tagged JSON backup into a new table, preserving the original data types."""
    workspace = Workspace(spark, data_dir)
    result = import_json(
        spark,
        workspace.texts("tagged_lines"),
        workspace.output("restored"),
        schema=declared_schema("typed_docs"),
        tagged=True,
    )
    return format_for_display(result.table.read())


def import_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import JSON lines and return the quarantined lines with their rejection reasons."""
    workspace = Workspace(spark, data_dir)
    lines = workspace.texts("import_lines")
    result = import_json(spark, lines, workspace.output("loose"), count_lines=True)
    quarantined_df = spark.read.parquet(result.quarantine)
    line_ids_df = workspace.rows("import_lines").select("line_id").distinct()
    n_lines, n_rejected = run_concurrently(
        spark, [line_ids_df.count, quarantined_df.count]
    )
    if (n_lines, n_rejected) != (sum(result.counts), result.counts.rejected):
        raise VerificationError(
            f"{n_lines} lines, {n_rejected} kept aside, but {result.counts}"
        )
    return quarantined_df.select("line_id", "file_name", "reason", "raw_text")


def import_refuse_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict import and return the duplicate keys that caused it to fail, if any."""
    workspace = Workspace(spark, data_dir)
    try:
        import_json(
            spark,
            workspace.texts("import_lines"),
            workspace.output("strict"),
            refuse_repeats=True,
        )
    except DuplicateKeysError as exc:
        return spark.read.parquet(exc.report)
    stats_ddl = (
        "n_lines bigint, n_files bigint, first_line_id bigint, last_line_id bigint"
    )
    return create_local_dataframe(spark, [], f"{KEY} string, {stats_ddl}")


def import_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery by failing an import after it writes its files, then rerunning it."""
    workspace = Workspace(spark, data_dir)
    lines = workspace.texts("import_lines")
    sink = workspace.table("user_docs")

    def inject_failure(_: DataFrame) -> None:
        raise VerificationError("stopped on purpose, between writing and publishing")

    def read_snapshot(stage: str) -> DataFrame:
        documents = read_table(spark, sink)
        return documents.select(lit(stage).alias("stage"), KEY, "tenant_id", "field1")

    try:
        import_json(spark, lines, sink, audit=inject_failure)
    except VerificationError as exc:
        logging.getLogger(__name__).warning("the import into %s failed: %s", sink, exc)
    after_failure_df = read_snapshot("after_failure")
    import_json(spark, lines, sink)
    return after_failure_df.union(read_snapshot("after_restart"))


def import_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert JSON lines into ``user_docs`` in daily batches and return the load log."""
    workspace = Workspace(spark, data_dir)
    lines = workspace.texts("import_lines")
    sink = workspace.table("user_docs")
    return daily_loads.load_log(daily_loads.import_daily_loads(spark, lines, sink))


def import_nested_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order and its line items as one JSON document, then import by order key."""
    workspace = Workspace(spark, data_dir)
    orders = nest_children(
        workspace.rows("orders").select("o_orderkey", "o_custkey", "o_orderstatus"),
        workspace.rows("lineitem").select("l_orderkey", "l_linenumber", "l_partkey"),
        parent_key="o_orderkey",
        child_key="l_orderkey",
        into="order_lines",
    )
    json_dir = workspace.output("order_files")
    write_lines(orders.select(to_json(struct("*"))), json_dir)
    result = import_json(
        spark, json_dir, workspace.output("orders"), "o_orderkey", schema=orders.schema
    )
    return with_storage_position(result.table).select(
        KEY, "o_custkey", "o_orderstatus", "order_lines", "stored_pos"
    )
