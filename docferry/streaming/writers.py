"""Shared helpers for writing streams to tables and starting streaming queries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docferry.jobs.tables import ensure_table, open_existing_table
from docferry.runtime import persisted
from docferry.sources.upsert import upsert


def build_upsert_writer(documents: DataFrame, sink: str) -> DataStreamWriter:
    """Build a writer that upserts each batch into a table. Keys must be unique within a batch."""
    ensure_table(documents.sparkSession, sink, documents.schema)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with persisted(batch_df):
            upsert(
                open_existing_table(documents.sparkSession, sink), batch_df
            ).publish()

    return documents.writeStream.foreachBatch(upsert_batch)


def start_query(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with the given trigger interval, or with an ``availableNow`` trigger if None."""
    if not checkpoint:
        raise ValueError("a checkpoint folder is required")
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        writer.option("checkpointLocation", str(checkpoint)).trigger(**trigger).start()
    )
