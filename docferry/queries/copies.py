"""Table-to-table copies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, get, lit, nullif, nvl2, size, when
from pyspark.sql.types import StructType

from docferry.functions.expressions import count_at_most, literal_array
from docferry.functions.json_bodies import count_scalars
from docferry.functions.json_trees import leaves
from docferry.functions.json_values import STRING_MAP
from docferry.functions.keys import KEY
from docferry.functions.schemas import BODY, EXTRA
from docferry.jobs import copies
from docferry.jobs.copy_requests import REQUEST_ID, run_copy_requests
from docferry.jobs.exports import export_json
from docferry.jobs.tables import create_table
from docferry.operators.layout import key_statistics, compute_split_stats
from docferry.operators.lines import encode_tagged_line, with_parsed_json
from docferry.operators.projection import project
from docferry.queries.display import format_for_display
from docferry.queries.inputs import declared_schema
from docferry.queries.workspace import Workspace
from docferry.runtime import run_concurrently
from docferry.sources.json_text import read_export
from docferry.sources.placement import with_storage_position
from docferry.sources.table import Table


def copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all user documents into a new table with the same schema and splits."""
    workspace = Workspace(spark, data_dir)
    source = workspace.table("user_docs", split=True)
    return format_for_display(
        copies.copy_table(spark, source, workspace.output("copy")).read()
    )


def copy_key_range_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a key range with reversed bounds, selecting nested paths and one nonexistent path."""
    workspace = Workspace(spark, data_dir)
    return copies.copy_table(
        spark,
        workspace.table("user_docs"),
        workspace.output("copy"),
        start_key="user5",
        end_key="user2",
        fields="field1, profile.email,profile.address.geo.lat,profile.address.city,nope.x",
    ).read()


def copy_open_ended_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the user documents as two open-ended ranges that both include the boundary key."""
    workspace = Workspace(spark, data_dir)
    source = workspace.table("user_docs")

    def copy_range(sink_name: str, **bounds: str) -> DataFrame:
        table = copies.copy_table(spark, source, workspace.output(sink_name), **bounds)
        return table.read().select(
            lit(sink_name).alias("sink_name"), KEY, "tenant_id", "field1", "updated_at"
        )

    head, tail = run_concurrently(
        spark,
        [
            lambda: copy_range("head", end_key="user3"),
            lambda: copy_range("tail", start_key="user3"),
        ],
    )
    return head.union(tail)


def copy_into_existing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one key range into the replica, adding the source's extra field to its schema."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.table("replica_docs", split=True)
    merged = copies.copy_table(
        spark, workspace.table("user_docs"), sink, "org-", "user3"
    ).read()
    return merged.select(
        KEY,
        "field1",
        "profile.address.city",
        "balance",
        "updated_at",
        "sponsor_key",
        "legacy_code",
    )


def copy_fields_into_existing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert projected documents into the replica; their unselected fields become null."""
    workspace = Workspace(spark, data_dir)
    merged = copies.copy_table(
        spark,
        workspace.table("user_docs"),
        workspace.table("replica_docs"),
        fields="balance,profile.address.city",
    ).read()
    return merged.select(
        KEY,
        "field1",
        "balance",
        "legacy_code",
        col("profile").isNotNull().alias("has_profile"),
        "profile.email",
        "profile.address.city",
        "profile.address.zip",
    )


def copy_schemaless_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy four paths from a key range of schemaless documents and report the retained fields."""
    workspace = Workspace(spark, data_dir)
    paths = ["field1", "meta.origin.site", "spec.size", "tags"]
    source = workspace.table("loose_docs")
    copied = copies.copy_table(
        spark, source, workspace.output("copy"), "4", "user6", paths
    ).read()
    parsed, root = with_parsed_json(copied, col(BODY), STRING_MAP)
    present_paths = [when(root.has(*path.split(".")), path) for path in paths]
    return parsed.select(
        KEY,
        BODY,
        concat_ws(",", *present_paths).alias("kept_paths"),
        count_scalars(col(BODY)).alias("n_scalars"),
        root.member("meta", "origin", "site").string().alias("site"),
    )


def copy_typed_into_schemaless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the user documents into the schemaless table, export it, and show the tagged values."""
    workspace = Workspace(spark, data_dir)
    sink = copies.copy_table(
        spark, workspace.table("user_docs"), workspace.table("loose_docs")
    )
    export_json(spark, sink.path, workspace.output("export"))
    lines = read_export(spark, workspace.output("export"))
    return lines.withColumn("leaves", leaves(col("raw_text"), tagged=True)).select(
        _leaf("/_id", "string").alias(KEY),
        col("raw_text").alias("json_line"),
        _value_count().alias("n_values"),
        _leaf("/tenant_id", "$long").alias("tenant_text"),
        _leaf("/balance", "$decimal").alias("balance_text"),
        _leaf("/updated_at", "$timestamp_ntz").alias("updated_text"),
        _leaf("/devices/0/logins", "$int").alias("logins_text"),
        _leaf("/attrs/plan", "string").alias("plan"),
        _leaf("/title", "string").alias("title"),
    )


def copy_schemaless_into_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the schemaless documents into the replica and show both typed and extra fields."""
    workspace = Workspace(spark, data_dir)
    sink = copies.copy_table(
        spark, workspace.table("loose_docs"), workspace.table("replica_docs")
    )
    stored = sink.read().withColumn(
        "leaves", leaves(encode_tagged_line(sink.schema), tagged=True)
    )
    stored, extra = with_parsed_json(stored, col(EXTRA), STRING_MAP)
    extra_field1 = extra.member("field1")
    field1_type = nvl2(
        "field1", lit("string"), nullif(extra_field1.json_type(), lit("null"))
    )
    return stored.select(
        KEY,
        _value_count().alias("n_values"),
        field1_type.alias("field1_type"),
        extra_field1.number().alias("field1_number"),
        col("field1").alias("field1_text"),
        extra.member("meta", "origin", "site").string().alias("site"),
        "legacy_code",
        "balance",
    )


def _leaf(pointer: str, json_type: str) -> Column:
    """Return the text of the ``leaves`` entry matching ``pointer`` and ``json_type``, or null."""
    matches = F.filter(
        "leaves",
        lambda leaf: (leaf["path"] == pointer) & (leaf["json_type"] == json_type),
    )
    return get(matches, 0)["text_value"]


def _value_count() -> Column:
    """Count the non-null scalars in a row's ``leaves``, excluding the key."""
    scalars = F.filter(
        "leaves", lambda leaf: ~leaf["json_type"].isin("null", "object", "array")
    )
    return size(scalars).cast("long") - 1


def copy_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a copy after half of the splits, resume it, and show which run wrote each split."""
    workspace = Workspace(spark, data_dir)
    source = workspace.table("user_docs", split=True)
    sink = workspace.output("copy")
    first_run_splits = Table.open(spark, source).layout.count // 2
    copies.copy_resumably(spark, source, sink, max_splits=first_run_splits)
    table = copies.copy_resumably(spark, source, sink)
    run_starts = table.progress["run_starts"]
    run_no = count_at_most(
        literal_array(run_starts, "int"), len(run_starts), col("split_no")
    )
    return compute_split_stats(table.read(), table.layout).select(
        "split_no", run_no.alias("run_no"), "n_docs", "min_key", "max_key"
    )


def copy_into_other_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the replica using the user table's boundaries; count documents per old and new split."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.output("resplit")
    create_table(
        spark, sink, declared_schema("replica_docs"), workspace.boundaries("user_docs")
    )
    stored = with_storage_position(
        copies.copy_table(spark, workspace.table("replica_docs"), sink)
    )
    return (
        workspace.layout("replica_docs")
        .assign(stored, into="old_split_no")
        .groupBy("old_split_no", col("split_no").alias("new_split_no"))
        .agg(*key_statistics())
    )


def copy_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the queued copy requests on the user documents and return the contents of each sink."""
    workspace = Workspace(spark, data_dir)
    requests = workspace.rows("copy_requests")
    result = run_copy_requests(
        spark, workspace.table("user_docs"), requests, workspace.output("sinks")
    )
    folders = [folder for table in result.sinks.values() for folder in table.folders]
    schema = StructType(list(declared_schema("user_docs"))).add(REQUEST_ID, "long")
    stored = (
        spark.read.schema(schema)
        .parquet(*folders)
        .withColumnRenamed(REQUEST_ID, "request_id")
    )
    return stored.join(requests, "request_id").select(
        "sink_name",
        KEY,
        "request_id",
        "field1",
        "profile.email",
        "profile.address.city",
    )


def copy_range_with_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a key range and its transitive sponsors to preserve referential integrity."""
    workspace = Workspace(spark, data_dir)
    result = copies.copy_with_links(
        spark,
        workspace.table("user_docs"),
        workspace.output("copy"),
        "sponsor_key",
        "user2",
        "user3",
    )
    return (
        result.table.read()
        .join(result.hops, KEY)
        .select(KEY, "sponsor_key", "field1", "hops")
    )


def project_array_and_map_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project paths that traverse an array of structs and a map with arbitrary keys."""
    documents = Workspace(spark, data_dir).rows("user_docs")
    fields = "devices.kind,attrs.plan,attrs.locale,profile.address,profile.address.zip"
    return format_for_display(project(documents, fields))


def rekey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the user documents by email address."""
    workspace = Workspace(spark, data_dir)
    rekeyed = copies.rekey_table(
        spark,
        workspace.table("user_docs"),
        workspace.output("by_email"),
        "profile.email",
    )
    return rekeyed.table.read().select(
        KEY,
        col("_old_id").alias("old_id"),
        "tenant_id",
        "field1",
        col("_candidates").alias("n_candidates"),
    )
