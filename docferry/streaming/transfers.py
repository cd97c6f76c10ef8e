"""Streaming import, copy and export jobs.

Micro-batch merges are idempotent and order-independent, so these jobs need no state beyond the
target table. Each batch rewrites every split it modifies, so take the split size into account when
choosing ``trigger_interval``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from docferry.functions.field_paths import FieldList
from docferry.functions.keys import KEY, KeyRange
from docferry.jobs.imports import prepare_sink
from docferry.jobs.quarantine import quarantine_root, write_report
from docferry.jobs.tables import ensure_table, open_existing_table
from docferry.operators.lines import (
    LINE_ID,
    get_accepted_documents,
    parsed_once,
    get_rejected_lines,
    encode_tagged_line,
)
from docferry.operators.projection import project
from docferry.runtime import persisted
from docferry.sources.files import Location
from docferry.sources.upsert import drop_stale_documents, upsert
from docferry.streaming.writers import start_query, build_upsert_writer


def stream_import(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    key_field: str = KEY,
    *,
    schema: StructType | None = None,
    tagged: bool = False,
    version_field: str | None = None,
    quarantine: str | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of JSON lines into a table, with the same result as a single batch import.

    The table stores each document's ``_line_id``, so a late-arriving line never overwrites a newer
    one. If ``version_field`` (a top-level field) is set, the highest version takes precedence and
    ``_line_id`` breaks ties. Rejected lines go to one Parquet directory per batch under ``quarantine``.
    """
    spark = lines.sparkSession
    _, line_format = prepare_sink(spark, sink, schema, key_field, tagged)
    if version_field is not None and version_field not in line_format.schema.names:
        raise ValueError(f"the documents have no field {version_field!r}")
    precedence = [LINE_ID] if version_field is None else [version_field, LINE_ID]
    table_schema = StructType(list(line_format.schema)).add(
        LINE_ID, lines.schema["line_id"].dataType
    )
    ensure_table(spark, sink, table_schema)
    quarantine_dir = Location(spark, quarantine or quarantine_root(spark, sink))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        report_dir = quarantine_dir / f"stream={stream_id}/batch={batch_id}"
        table = open_existing_table(spark, sink)
        with parsed_once(batch_df, line_format) as parsed:
            with persisted(
                drop_stale_documents(table, get_accepted_documents(parsed), precedence)
            ) as updates:
                upsert(table, updates).publish()
            # If the job fails here, the replayed upsert is a no-op and the report is still written.
            if not report_dir.exists():
                write_report(get_rejected_lines(parsed), str(report_dir))

    return start_query(
        lines.writeStream.foreachBatch(upsert_batch), checkpoint, trigger_interval
    )


def stream_copy(
    documents: DataFrame,
    sink: str,
    checkpoint: str,
    start_key: str | None = None,
    end_key: str | None = None,
    fields: FieldList = None,
    *,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Copy a stream of documents like ``copy_table``. Keys must be unique within each batch."""
    projected = project(
        documents.filter(KeyRange.between(start_key, end_key).condition()), fields
    )
    return start_query(
        build_upsert_writer(projected, sink), checkpoint, trigger_interval
    )


def stream_export(
    documents: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a stream of documents to a directory as tagged JSON lines, with exactly-once semantics.

    Spark's file sink logs committed files in the directory, and ``read_lines`` reads only those.
    """
    lines = documents.select(encode_tagged_line(documents.schema).alias("line"))
    return start_query(
        lines.writeStream.format("text").option("path", str(sink)),
        checkpoint,
        trigger_interval,
    )
