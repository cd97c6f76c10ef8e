"""Streaming aggregations over JSON lines, with running totals upserted into a table.

Duplicates must be detected no matter how late they arrive, so there is no watermark and the state
holds every line id. State is stored off-heap in RocksDB. Its partition count is fixed when the query
first starts, based on ``expected_lines`` (the estimated number of lines over the stream's lifetime)
or, if that is omitted, the session's shuffle partition setting.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    lit,
    octet_length,
    struct,
    timestamp_add,
    to_date,
    to_json,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docferry.functions.keys import KEY
from docferry.functions.text_forms import LOSSLESS_JSON_OPTIONS
from docferry.operators.layout import ListedLayout
from docferry.operators.lines import (
    BAD_KEY,
    BLANK,
    MALFORMED,
    NO_KEY,
    classify_lines,
    filter_keyed_lines,
)
from docferry.runtime import partition_count, session_settings
from docferry.streaming.writers import start_query, build_upsert_writer

MIN_LINES_PER_STORE = 50_000
MAX_LINES_PER_STORE = 50_000_000

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_split_load(
    lines: DataFrame,
    layout: ListedLayout,
    sink: str,
    checkpoint: str,
    *,
    expected_lines: int | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate n_lines, n_bytes, min_key and max_key by ``hour_start`` and ``split_no``.

    Counts the distinct lines that an import would accept, to identify hot key ranges.
    ``hour_start`` is ``sent_at`` truncated to the hour.
    """
    sent_at = col("sent_at")
    # Avoid date_trunc, which is affected by daylight saving gaps in the session time zone.
    hour_start = timestamp_add(
        "HOUR", hour(sent_at), to_date(sent_at).cast("timestamp_ntz")
    )
    line_metrics = filter_keyed_lines(lines.filter(sent_at.isNotNull())).select(
        "line_id",
        KEY,
        hour_start.alias("hour_start"),
        octet_length("raw_text").alias("size"),
    )
    totals = (
        layout.assign(_deduplicate_by_line_id(line_metrics))
        .groupBy("hour_start", "split_no")
        .agg(
            count("*").alias("n_lines"),
            F.sum("size").alias("n_bytes"),
            F.min(KEY).alias("min_key"),
            F.max(KEY).alias("max_key"),
        )
    )
    with _configure_state_store(lines.sparkSession, expected_lines):
        return start_query(
            _build_totals_writer(totals, ["hour_start", "split_no"], sink),
            checkpoint,
            trigger_interval,
        )


def stream_file_audit(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    expected_lines: int | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate n_blank, n_malformed, n_keyless, n_usable and n_repeats by ``file_name``.

    Each distinct line contributes to one of the first four counts. Duplicates count as n_repeats.
    """
    classified = classify_lines(lines).select("line_id", "file_name", "reason")
    deduplicated = _deduplicate_by_line_id(classified).select(
        "file_name", "reason", lit(True).alias("first")
    )
    all_lines = lines.select("file_name", lit(False).alias("first"))
    reason, is_first = col("reason"), col("first")
    audit_counts = (
        deduplicated.unionByName(all_lines, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count_if(reason == BLANK).alias("n_blank"),
            count_if(reason == MALFORMED).alias("n_malformed"),
            count_if(reason.isin(NO_KEY, BAD_KEY)).alias("n_keyless"),
            count_if(is_first & reason.isNull()).alias("n_usable"),
            (count_if(~is_first) - count_if(is_first)).alias("n_repeats"),
        )
    )
    with _configure_state_store(lines.sparkSession, expected_lines):
        return start_query(
            _build_totals_writer(audit_counts, ["file_name"], sink),
            checkpoint,
            trigger_interval,
        )


def _deduplicate_by_line_id(df: DataFrame) -> DataFrame:
    """Keep one row per ``line_id`` over the lifetime of the stream."""

    # Streaming deduplication has no map-side aggregation, so a heavily duplicated line would
    # skew the shuffle towards one task. Deduplicate each Arrow batch first to limit the skew.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(["line_id"])


def _build_totals_writer(
    totals: DataFrame, group_columns: Sequence[str], sink: str
) -> DataStreamWriter:
    """Build a writer that upserts changed groups. Rows hold full totals, so replays are idempotent."""
    keyed = totals.select(
        to_json(struct(*group_columns), LOSSLESS_JSON_OPTIONS).alias(KEY), "*"
    )
    return build_upsert_writer(keyed, sink).outputMode("update")


def _configure_state_store(
    spark: SparkSession, expected_lines: int | None
) -> AbstractContextManager:
    settings = dict(_STATE_STORE_SETTINGS)
    if expected_lines is not None:
        n_partitions = partition_count(
            spark, expected_lines, MIN_LINES_PER_STORE, MAX_LINES_PER_STORE
        )
        settings["spark.sql.shuffle.partitions"] = str(n_partitions)
    return session_settings(spark, settings)
