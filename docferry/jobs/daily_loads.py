"""Idempotent daily loads into a table, with a log of per-day counts."""

import datetime

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    row_number,
    struct,
    to_date,
    when,
)

from docferry.functions.keys import KEY
from docferry.jobs.imports import load_parsed, prepare_sink
from docferry.jobs.quarantine import held_back, resolve_quarantine_path
from docferry.operators.lines import LINE_ID, get_accepted_documents, parsed_once
from docferry.runtime import create_local_dataframe, run_concurrently
from docferry.sources.table import Table

LATE_DAY = "late_day"


def import_daily_loads(
    spark: SparkSession, lines: DataFrame, sink: str, key_field: str = KEY
) -> Table:
    """Apply one load per calendar day of ``sent_at``, in date order; see ``load_log``.

    Lines with no ``sent_at`` or from an already logged day are skipped, so reruns are idempotent.
    A day that arrives after a later day has been applied is quarantined as ``late_day``.
    Because documents are fully replaced, all pending days are combined into one upsert in which the
    latest day takes precedence. The log is published atomically with the documents.
    """
    table, line_format = prepare_sink(spark, sink, None, key_field, tagged=False)
    log_entries = list(table.progress.get("load_log", []))
    loaded_dates = [datetime.date.fromisoformat(day) for day, *_ in log_entries]
    load_date = to_date("sent_at")
    pending_lines = lines.filter(
        load_date.isNotNull() & ~load_date.isin(loaded_dates)
    ).withColumns(
        {
            "line_id": struct(load_date.alias("day"), "line_id"),
            "reason": when(load_date < max(loaded_dates, default=None), LATE_DAY),
        }
    )

    quarantine = resolve_quarantine_path(spark, sink, None)
    with held_back(spark, quarantine) as staging_path, parsed_once(
        pending_lines, line_format
    ) as parsed_df:
        documents = get_accepted_documents(parsed_df)
        staged_table, daily_counts = run_concurrently(
            spark,
            [
                lambda: load_parsed(
                    table, documents, parsed_df, staging_path, keep_line_id=False
                ),
                _compute_daily_counts(documents, table.read()).collect,
            ],
        )
        new_entries = _build_log_entries(daily_counts)
        return (
            staged_table.publish(load_log=log_entries + new_entries)
            if new_entries
            else table
        )


def _build_log_entries(daily_counts: list[Row]) -> list[list]:
    entries = []
    n_docs = sum(row.n_keys for row in daily_counts if row.day is None)
    for day, n_lines, n_keys, n_new in sorted(
        row for row in daily_counts if row.day is not None
    ):
        n_docs += n_new
        entries.append([day.isoformat(), n_lines, n_new, n_keys - n_new, n_docs])
    return entries


def _compute_daily_counts(documents: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Count distinct lines, distinct keys and new keys per day. Existing keys have a null day."""
    per_key_and_day = (
        documents.groupBy(KEY, col(LINE_ID)["day"].alias("day"))
        .agg(count_distinct(col(LINE_ID)["line_id"]).alias("n_lines"))
        .unionByName(existing_df.select(KEY), allowMissingColumns=True)
    )
    is_first = row_number().over(Window.partitionBy(KEY).orderBy("day")) == 1
    return (
        per_key_and_day.withColumn("is_first", is_first)
        .groupBy("day")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count("*").alias("n_keys"),
            count_if("is_first").alias("n_new"),
        )
    )


def load_log(table: Table) -> DataFrame:
    """Return one row per loaded day: load_date, n_lines, n_inserted, n_replaced, n_docs_after."""
    rows = [
        (datetime.date.fromisoformat(day), *counts)
        for day, *counts in table.progress.get("load_log", [])
    ]
    counts_ddl = (
        "n_lines bigint, n_inserted bigint, n_replaced bigint, n_docs_after bigint"
    )
    return create_local_dataframe(table.spark, rows, f"load_date date, {counts_ddl}")
