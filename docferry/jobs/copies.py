"""Jobs that copy documents from one table to another."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import IntegralType, StringType

from docferry.errors import SinkExistsError
from docferry.functions.expressions import pushdown_barrier
from docferry.functions.field_paths import FieldList, resolve_field
from docferry.functions.json_values import read_key
from docferry.functions.keys import KEY, KeyRange
from docferry.functions.oversized_json import READABLE, with_readable_json
from docferry.functions.schemas import BODY, is_schemaless
from docferry.jobs.quarantine import held_back, resolve_quarantine_path
from docferry.jobs.resuming import (
    STEP_BYTES,
    ensure_partitioned_by_split,
    iter_split_batches,
)
from docferry.jobs.tables import new_table, open_source
from docferry.operators.conforming import conform_to_sink_schema
from docferry.operators.links import find_reachable_keys
from docferry.operators.projection import project
from docferry.operators.winners import deduplicate_with_totals
from docferry.runtime import persisted, run_concurrently, scratch_path
from docferry.sources.table import SPLIT, Table
from docferry.sources.upsert import upsert


def copy_table(
    spark: SparkSession,
    source: str,
    sink: str,
    start_key: str | None = None,
    end_key: str | None = None,
    fields: FieldList = None,
) -> Table:
    """Copy a table or a key range of it, optionally projecting to the given field paths.

    Bounds are inclusive, a missing bound is unbounded, and reversed bounds are swapped. A new sink
    inherits the source's split boundaries and is written without a shuffle if the source is in key
    order. An existing sink keeps its boundaries and gains any new fields; each copied document
    fully replaces the one with the same key. Either table may be typed or schemaless, and value
    types are preserved: see ``conform_to_sink_schema``.
    """
    source_table = open_source(spark, source, sink)
    documents = project(source_table.read(KeyRange.between(start_key, end_key)), fields)
    existing_table = Table.find(spark, sink)
    if existing_table:
        documents = conform_to_sink_schema(documents, existing_table.schema)
        return upsert(existing_table.with_fields(documents.schema), documents).publish()

    sink_table = Table.draft(spark, sink, documents.schema, source_table.boundaries)
    if not source_table.in_key_order:
        # Partitioning unsorted rows without a shuffle would write one file per task per split.
        return sink_table.with_base(documents).publish()
    return sink_table.with_splits(
        sink_table.layout.assign(documents, into=SPLIT), ()
    ).publish()


def copy_resumably(
    spark: SparkSession,
    source: str,
    sink: str,
    max_splits: int | None = None,
    step_bytes: int = STEP_BYTES,
) -> Table:
    """Copy a table into a new one in key order, checkpointing after each batch of splits.

    Rerunning after a failure or after reaching ``max_splits`` copies only the remaining splits,
    from the same source version. The sink becomes readable once all splits are copied. A failure
    loses at most one batch: 1/16 of the splits or about ``step_bytes``, whichever is smaller.
    ``progress["run_starts"]`` lists the first split of each run.
    """
    source_table = open_source(spark, source, sink)
    table = Table.find(spark, sink, unfinished=True)
    if table is None:
        table = Table.draft(spark, sink, source_table.schema, source_table.boundaries)
        progress = {
            "source": source_table.path,
            "source_version": source_table.version,
            "next_split": 0,
        }
        progress["staging"] = scratch_path(spark, "by-split")
    elif table.progress.get("source") != source_table.path:
        raise SinkExistsError(f"{sink} is not a resumable copy of {source}")
    elif table.complete:
        return table
    else:
        progress = dict(table.progress)
        source_table = Table.open(spark, source, progress["source_version"])

    source_table = ensure_partitioned_by_split(source_table, progress["staging"])
    progress["run_starts"] = [*progress.get("run_starts", []), progress["next_split"]]
    table = table.publish(complete=False, **progress)
    for splits in iter_split_batches(
        source_table, progress["next_split"], max_splits, step_bytes
    ):
        documents = source_table.read(splits=splits)
        table = table.with_splits(table.layout.assign(documents, into=SPLIT), splits)
        table = table.publish(
            complete=splits.stop == table.layout.count, next_split=splits.stop
        )
    return table


@dataclass(frozen=True)
class LinkedCopyResult:
    """The new table and, for each key, the minimum number of ``hops`` from the key range."""

    table: Table
    hops: DataFrame


def copy_with_links(
    spark: SparkSession,
    source: str,
    sink: str,
    link_field: str,
    start_key: str | None = None,
    end_key: str | None = None,
) -> LinkedCopyResult:
    """Copy a key range and all documents reachable from it via ``link_field`` into a new table."""
    source_table = open_source(spark, source, sink)
    sink_table = new_table(spark, sink, source_table.schema, source_table.boundaries)
    documents = source_table.read()
    in_range = KeyRange.between(start_key, end_key).condition()
    hops = find_reachable_keys(
        _with_key_text(documents, link_field, "_link"), in_range, col("_link")
    )
    return LinkedCopyResult(
        sink_table.with_base(documents.join(hops, KEY, "left_semi")).publish(), hops
    )


@dataclass(frozen=True)
class RekeyResult:
    """The new table and the Parquet quarantine path for documents missing the key field."""

    table: Table
    quarantine: str


def rekey_table(
    spark: SparkSession,
    source: str,
    sink: str,
    key_field: str,
    quarantine: str | None = None,
) -> RekeyResult:
    """Rebuild a table with ``key_field`` as its key, sorted by the new key.

    Documents are deduplicated on the new key, keeping the one with the greatest old key. The new
    table stores that old key in ``_old_id`` and the number of documents that shared the new key
    in ``_candidates``.
    """
    source_table = open_source(spark, source, sink)
    documents = _with_key_text(source_table.read(), key_field, "_new_key")
    new_key = col("_new_key")
    keyed_df = documents.filter(new_key.isNotNull()).withColumn("_old_id", col(KEY))
    deduplicated_df = deduplicate_with_totals(
        keyed_df.withColumn(KEY, new_key).drop("_new_key", "_candidates"),
        ["_old_id"],
        count("*").alias("_candidates"),
    )
    sink_table = new_table(spark, sink, source_table.schema).with_fields(
        deduplicated_df.schema
    )
    quarantine = resolve_quarantine_path(spark, sink, quarantine)
    with held_back(spark, quarantine) as staging_path, persisted(deduplicated_df):
        staged_table, _ = run_concurrently(
            spark,
            [
                lambda: upsert(sink_table, deduplicated_df),
                lambda: documents.filter(new_key.isNull())
                .drop("_new_key")
                .write.parquet(staging_path),
            ],
        )
        return RekeyResult(staged_table.publish(), quarantine)


def _with_key_text(documents: DataFrame, field_path: str, output_col: str) -> DataFrame:
    """Extract a string or integer field into ``output_col`` as a string key."""
    if is_schemaless(documents.schema):
        key = pushdown_barrier(read_key(col(READABLE), field_path))
        return (
            with_readable_json(documents, col(BODY))
            .withColumn(output_col, key)
            .drop(READABLE)
        )
    value, data_type = resolve_field(documents.schema, field_path)
    if not isinstance(data_type, StringType | IntegralType):
        raise ValueError(
            f"{field_path!r} is not a string or integer field of the source"
        )
    return documents.withColumn(output_col, value.cast("string"))
