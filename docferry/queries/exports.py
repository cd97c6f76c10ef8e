"""Queries that export tables to tagged JSON and read their results from the output files."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    get_json_object,
    inline,
    lit,
    map_keys,
    size,
    when,
)
from pyspark.sql.types import LongType, StructType

from docferry.functions import tagged_json
from docferry.functions.expressions import pushdown_barrier
from docferry.functions.json_trees import leaves
from docferry.functions.json_values import object_schema, read_key
from docferry.functions.keys import KEY
from docferry.jobs.copies import copy_table
from docferry.jobs.exports import DEFAULT_SORT_FIELD, export_json, export_sorted
from docferry.jobs.imports import import_json
from docferry.jobs.tables import read_table
from docferry.operators.lines import with_decoded_fields, with_parsed_json
from docferry.queries.inputs import declared_schema
from docferry.queries.workspace import Workspace
from docferry.runtime import run_concurrently
from docferry.sources.json_text import read_export
from docferry.sources.placement import with_line_position, with_value_span

# Type tag for each ``v_<name>`` field of ``typed_docs`` whose serialized text is returned.
SHOWN_TAGS = {
    "byte": "$byte",
    "long": "$long",
    "interval": "$interval",
    "decimal": "$decimal",
    "date": "$date",
    "timestamp": "$timestamp",
    "local": "$timestamp_ntz",
    "binary": "$binary",
}


def export_tagged_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``user_docs`` and return each JSON line with selected serialized values."""
    workspace = Workspace(spark, data_dir)
    export_json(spark, workspace.table("user_docs"), workspace.output("export"))
    schema_ddl = """
        _id string, tenant_id struct<`$long` string>, balance struct<`$decimal` string>,
        updated_at struct<`$timestamp_ntz` string>, notes string,
        devices array<struct<logins struct<`$int` string>>>
    """
    return _read_as_plain_json(workspace, schema_ddl).select(
        KEY,
        "json_line",
        col("tenant_id.$long").alias("tenant_text"),
        col("balance.$decimal").alias("balance_text"),
        col("updated_at.$timestamp_ntz").alias("updated_text"),
        get("devices", 0)["logins"]["$int"].alias("logins_text"),
        "notes",
    )


def export_tagged_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``typed_docs`` and return the serialized value for each type tag."""
    workspace = Workspace(spark, data_dir)
    export_json(spark, workspace.table("typed_docs"), workspace.output("export"))
    tagged_ddl = ", ".join(
        f"v_{name} struct<`{tag}` string>" for name, tag in SHOWN_TAGS.items()
    )
    schema_ddl = f"_id string, {tagged_ddl}, v_double string, v_map map<string, string>"
    return _read_as_plain_json(workspace, schema_ddl).select(
        KEY,
        "json_line",
        *[
            col(f"v_{name}.{tag}").alias(f"{name}_text")
            for name, tag in SHOWN_TAGS.items()
        ],
        get_json_object("v_double", "$['$double']").alias("double_text"),
        when(size("v_map") == 1, map_keys("v_map")[0]).alias("map_name"),
    )


def import_trim_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import raw lines, copy two fields for keys prefixed with ``org-`` and export the result."""
    workspace = Workspace(spark, data_dir)
    imported_path = workspace.output("imported")
    trimmed_path = workspace.output("trimmed")
    import_json(
        spark,
        workspace.texts("import_lines"),
        imported_path,
        schema=declared_schema("user_docs"),
    )
    copy_table(
        spark,
        imported_path,
        trimmed_path,
        "org-",
        "org.",
        "tenant_id,profile.address.city",
    )
    export_json(spark, trimmed_path, workspace.output("export"))
    schema_ddl = """
        _id string, tenant_id struct<`$long` string>, profile struct<address struct<city string>>
    """
    return _read_as_plain_json(workspace, schema_ddl).select(
        KEY,
        "json_line",
        col("tenant_id.$long").alias("tenant_text"),
        "profile.address.city",
    )


def import_and_export_keeping_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip tagged JSON through a schemaless table and return every exported leaf value."""
    workspace = Workspace(spark, data_dir)
    import_json(
        spark, workspace.texts("tagged_lines"), workspace.output("loose"), tagged=True
    )
    export_json(spark, workspace.output("loose"), workspace.output("export"))
    key = read_key(col("raw_text"), KEY)
    return (
        read_export(spark, workspace.output("export"))
        .withColumn(KEY, pushdown_barrier(key))
        .select(KEY, inline(leaves(col("raw_text"), tagged=True)))
        .select(
            KEY,
            "path",
            col("json_type").alias("value_type"),
            "text_value",
            "double_value",
        )
    )


def _read_as_plain_json(workspace: Workspace, schema_ddl: str) -> DataFrame:
    """Return each exported line as ``json_line``, with the given fields parsed as plain JSON."""
    lines = read_export(workspace.spark, workspace.output("export"))
    parsed_df = lines.withColumn(
        "parsed", pushdown_barrier(from_json("raw_text", schema_ddl))
    )
    return parsed_df.select(col("raw_text").alias("json_line"), "parsed.*")


def export_randomized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``user_docs`` sorted by the default sort field and return each line's position."""
    workspace = Workspace(spark, data_dir)
    return _run_sorted_export(
        workspace, workspace.table("user_docs"), 8, DEFAULT_SORT_FIELD
    ).select(
        KEY,
        col("sort_value").alias(DEFAULT_SORT_FIELD),
        "file_no",
        "line_no",
        "first_pos",
    )


def export_sorted_map_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``user_docs`` sorted by ``attrs.plan``, a map entry missing from many documents."""
    workspace = Workspace(spark, data_dir)
    return _run_sorted_export(
        workspace, workspace.table("user_docs"), 8, "attrs.plan"
    ).select(KEY, col("sort_value").alias("plan"), "file_no", "line_no", "first_pos")


def export_sorted_skewed_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``user_docs`` sorted by tenant; the largest tenant spans several balanced files."""
    workspace = Workspace(spark, data_dir)
    return _run_sorted_export(
        workspace, workspace.table("user_docs"), 32, "tenant_id"
    ).select(
        KEY,
        col("sort_value").alias("tenant_id"),
        "file_no",
        "line_no",
        "first_pos",
        "last_pos",
    )


def export_sorted_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``typed_docs`` once per sort field: a binary, a double and a nested decimal."""
    workspace = Workspace(spark, data_dir)
    source = workspace.table("typed_docs")

    def export_by(field: str) -> DataFrame:
        return _run_sorted_export(workspace, source, 8, field).select(
            lit(field).alias("sort_field"), KEY, "file_no", "line_no", "first_pos"
        )

    tasks = [
        functools.partial(export_by, field)
        for field in ("v_binary", "v_double", "v_struct.z")
    ]
    return functools.reduce(DataFrame.union, run_concurrently(spark, tasks))


def export_sorted_schemaless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the schemaless documents sorted by a field that is numeric in only some of them."""
    workspace = Workspace(spark, data_dir)
    export_sorted(
        spark, workspace.table("loose_docs"), workspace.output("export"), num_split=8
    )
    exported_df = read_export(spark, workspace.output("export"))
    lines, root = with_parsed_json(
        exported_df, col("raw_text"), object_schema([KEY, DEFAULT_SORT_FIELD])
    )
    key = root.member(KEY).string()
    value = root.member(DEFAULT_SORT_FIELD)
    sort_value = coalesce(
        value.number(), tagged_json.decode(value, LongType()).cast("double")
    )
    positions_df = _with_sort_positions(
        lines.select("line_id", key.alias(KEY), sort_value.alias("sort_value"))
    )
    return positions_df.select(KEY, "sort_value", "file_no", "line_no", "first_pos")


def _run_sorted_export(
    workspace: Workspace, source: str, num_split: int, sort_field: str
) -> DataFrame:
    output_dir = workspace.output(f"by_{sort_field}")
    documents = read_table(workspace.spark, source)
    export_sorted(workspace.spark, documents, output_dir, num_split, sort_field)
    read_schema = StructType(
        [documents.schema[KEY], documents.schema[sort_field.split(".")[0]]]
    )
    lines = with_decoded_fields(read_export(workspace.spark, output_dir), read_schema)
    return _with_sort_positions(
        lines.select("line_id", KEY, col(sort_field).alias("sort_value"))
    )


def _with_sort_positions(lines: DataFrame) -> DataFrame:
    return with_value_span(with_line_position(lines), "sort_value")
