"""Batch processing of copy requests with a single scan of the source documents."""

import functools
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, split, struct, transform, when
from pyspark.sql.types import StructType

from docferry.functions.keys import KEY
from docferry.jobs.quarantine import write_report
from docferry.jobs.tables import open_source
from docferry.operators.key_spread import estimate_key_distribution
from docferry.operators.projection import mask_fields
from docferry.operators.requests import get_latest_request_per_slot, assign_slots
from docferry.runtime import materialize, run_concurrently, unique_name
from docferry.sources.files import Location
from docferry.sources.table import Table
from docferry.sources.upsert import upsert

REQUEST_ID = "_request_id"


@dataclass(frozen=True)
class CopyRequestsResult:
    """The tables that received documents, keyed by sink name, and the rejected requests."""

    sinks: dict[str, Table]
    refused: DataFrame


def run_copy_requests(
    spark: SparkSession, source: str, requests: DataFrame, sinks_folder: str
) -> CopyRequestsResult:
    """Apply requests (request_id, sink_name, start_key, end_key, field_list) as if in ID order.

    A copy replaces entire documents, so only the latest request covering a key affects its sink,
    and each document is written at most once per sink. Sinks are tables in ``sinks_folder`` with
    the source's fields plus ``_request_id``. Requests without a sink are rejected and reported.
    """
    source_table = open_source(spark, source, sinks_folder)
    root = Location(spark, sinks_folder)
    batch_dir = root / "_batches" / unique_name("batch")

    has_sink = col("sink_name").isNotNull()
    documents = _select_requested_documents(
        source_table.read(), requests.filter(has_sink)
    )
    sink_names = (
        requests.filter(has_sink).select(_sink_folder_name(), "sink_name").distinct()
    )
    rejected_requests = requests.filter(~has_sink).withColumn("reason", lit("no_sink"))
    _, sink_rows, rejection_report = run_concurrently(
        spark,
        [
            lambda: documents.write.partitionBy("_sink").parquet(
                f"{batch_dir}/documents"
            ),
            sink_names.collect,
            lambda: write_report(rejected_requests, f"{batch_dir}/refused"),
        ],
    )

    written_partitions = set((batch_dir / "documents").names())
    publish_sink = functools.partial(
        _publish_or_merge, source_table, documents.drop("_sink").schema
    )
    publish_tasks = {
        name: functools.partial(
            publish_sink, f"{batch_dir}/documents/_sink={folder}", f"{root}/{folder}"
        )
        for folder, name in sorted(sink_rows)
        if f"_sink={folder}" in written_partitions
    }
    tables = run_concurrently(spark, publish_tasks.values())
    return CopyRequestsResult(
        dict(zip(publish_tasks, tables, strict=True)), rejection_report
    )


def _select_requested_documents(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per requested document and sink, projected to the latest request's fields."""
    keys = documents.select(KEY)
    # Also split at balanced key range boundaries so no slot is too large for one join task.
    slotted_requests, slots = assign_slots(
        requests, estimate_key_distribution(keys, keys.count()).ranges.boundaries
    )
    non_empty_slots = slots.assign(keys, into="slot").select("slot").distinct()
    path_segments = transform("paths", lambda path: split(path, r"\."))
    latest_requests = get_latest_request_per_slot(
        slotted_requests, slots, non_empty_slots
    ).join(
        slotted_requests.select("request_id", path_segments.alias("paths")),
        "request_id",
    )
    request_struct = struct(_sink_folder_name().alias("folder"), "request_id", "paths")
    slot_lookup = materialize(
        latest_requests.select("slot", request_struct).toDF("_slot", "_owner"),
        "slot-owners",
    )
    return (
        slots.assign(documents, into="_slot")
        .join(slot_lookup, "_slot")
        .select(
            KEY,
            *mask_fields(documents.drop(REQUEST_ID).schema, col("_owner.paths")),
            col("_owner.request_id").alias(REQUEST_ID),
            col("_owner.folder").alias("_sink"),
        )
    )


def _sink_folder_name() -> Column:
    """Return the sink name if it is safe on any file system, otherwise a hash-based name."""
    name = col("sink_name")
    is_path_safe = name.rlike(r"\A[a-z0-9][a-z0-9_-]{0,99}\z")
    return when(is_path_safe, name).otherwise(concat(lit("sink."), sha2(name, 256)))


def _publish_or_merge(
    origin: Table, schema: StructType, written: str, sink: str
) -> Table:
    """Publish the documents at ``written`` as a new sink, or upsert them into an existing one."""
    draft_table = Table.draft(origin.spark, sink, schema, origin.boundaries)
    staged_table = replace(draft_table, base=written)
    existing_table = Table.find(origin.spark, sink)
    if existing_table is None:
        return staged_table.publish()
    return upsert(existing_table.with_fields(schema), staged_table.read()).publish()
