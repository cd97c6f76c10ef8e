"""Jobs that import JSON text into a table."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.types import StructType

from docferry.errors import DuplicateKeysError
from docferry.functions.keys import ALL_KEYS, KEY, KeyRange
from docferry.functions.schemas import SCHEMALESS, to_storage_schema
from docferry.jobs.quarantine import held_back, resolve_quarantine_path, write_report
from docferry.jobs.undo import write_undo_log
from docferry.operators.file_documents import (
    extract_salvaged_file_lines,
    extract_valid_file_lines,
)
from docferry.operators.large_files import PIECE_SEPARATOR, extract_large_file_lines
from docferry.operators.lines import (
    BLANK,
    LINE_ID,
    LOAD_ID,
    LineFormat,
    get_accepted_documents,
    parsed_once,
    get_rejected_lines,
)
from docferry.runtime import persisted, run_concurrently, unique_name
from docferry.sources.json_text import read_files, read_lines, read_pieces
from docferry.sources.table import ARRIVAL, Table
from docferry.sources.upsert import upsert


class LineCounts(NamedTuple):
    """Counts of a load's distinct lines by outcome; each line is counted exactly once."""

    skipped: int
    rejected: int
    accepted: int


@dataclass(frozen=True)
class ImportResult:
    """The published table and the Parquet quarantine path for rejected lines.

    ``counts`` and ``load_id`` are set only if requested. ``files`` is the per-file summary from
    ``import_json_files``.
    """

    table: Table
    quarantine: str
    counts: LineCounts | None = None
    load_id: str | None = None
    files: DataFrame | None = None


def import_json(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    key_field: str = KEY,
    *,
    schema: StructType | None = None,
    tagged: bool = False,
    keys: KeyRange = ALL_KEYS,
    refuse_repeats: bool = False,
    keep_line_id: bool = False,
    count_lines: bool = False,
    undoable: bool = False,
    quarantine: str | None = None,
    audit: Callable[[DataFrame], None] | None = None,
) -> ImportResult:
    """Import JSON lines into a new or existing table, stored in key order.

    The last line for each key is kept and fully replaces any existing document. A line that is not
    exactly one strict JSON object with a valid key is quarantined; blank lines are skipped.

    Args:
        source: A text file, a folder of them, or a DataFrame of lines (see ``operators.lines``).
        key_field: The dotted path of the string or 64-bit integer that becomes ``_id``.
        schema: The fields to read. Defaults to the sink's schema, or schemaless for a new sink.
        tagged: Whether the lines are tagged JSON. A type mismatch rejects the line in tagged JSON,
            but reads as null in plain JSON.
        keys: Only documents in this range are loaded.
        refuse_repeats: Raise ``DuplicateKeysError`` and leave the sink unchanged if a key appears
            on multiple lines.
        keep_line_id: Store each document's source line ID in ``_line_id``.
        count_lines: Populate the result's ``counts``, at the cost of shuffling the line IDs.
        undoable: Write an undo log so that ``undo_load`` can roll back the load by ``load_id``.
        quarantine: A new folder for rejected lines; defaults to one next to the sink. It becomes
            visible only after the table is published.
        audit: Called with the written documents before they are published. If it raises, the
            sink is left unchanged.
    """
    lines = source if isinstance(source, DataFrame) else read_lines(spark, source)
    table, line_format = prepare_sink(spark, sink, schema, key_field, tagged)
    quarantine = resolve_quarantine_path(spark, sink, quarantine)
    load_id = unique_name("load") if undoable else None
    with held_back(spark, quarantine) as staging_path, parsed_once(
        lines, line_format
    ) as parsed_df:
        if refuse_repeats:
            _check_duplicate_keys(parsed_df, keys, quarantine)
        documents = get_accepted_documents(parsed_df).filter(keys.condition())
        if undoable:
            table, documents = write_undo_log(table, documents, load_id)
        staged_table = load_parsed(
            table, documents, parsed_df, staging_path, keep_line_id
        )
        counts = _count_lines(parsed_df) if count_lines else None
        if audit:
            audit(staged_table.read())
        return ImportResult(staged_table.publish(), quarantine, counts, load_id)


def import_json_files(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    key_field: str = KEY,
    *,
    salvage: bool = False,
    **options: object,
) -> ImportResult:
    """Run ``import_json`` on files of multiline, concatenated or array-wrapped JSON documents.

    A file with any other content is quarantined in full as ``refused_file``. A file or folder
    source is read in blocks, so files and documents can be any size, and the result's ``files``
    lists ``file_name``, ``sound`` and ``n_docs`` for each non-empty file.

    A DataFrame source (see ``operators.file_documents``) has one row per file. ``salvage`` also
    reads one row per file, but quarantines only the ``damaged`` text and loads the rest.
    """
    if not (salvage or isinstance(source, DataFrame)):
        lines, files = extract_large_file_lines(
            read_pieces(spark, source, PIECE_SEPARATOR)
        )
        return replace(
            import_json(spark, lines, sink, key_field, **options), files=files
        )
    files = source if isinstance(source, DataFrame) else read_files(spark, source)
    lines = (
        extract_salvaged_file_lines(files, key_field)
        if salvage
        else extract_valid_file_lines(files)
    )
    return import_json(spark, lines, sink, key_field, **options)


def prepare_sink(
    spark: SparkSession,
    sink: str,
    schema: StructType | None,
    key_field: str,
    tagged: bool,
) -> tuple[Table, LineFormat]:
    """Return the existing or draft sink table and the format used to parse its input lines."""
    if not key_field:
        raise ValueError("key_field must name a field")
    table = Table.find(spark, sink) or Table.draft(spark, sink, schema or SCHEMALESS)
    storage_schema = to_storage_schema(schema or table.schema)
    input_schema = StructType(
        [field for field in storage_schema if field.name not in (LINE_ID, LOAD_ID)]
    )
    line_format = LineFormat(input_schema, key_field, tagged)
    return table.with_fields(line_format.stored_schema), line_format


def load_parsed(
    table: Table,
    documents: DataFrame,
    parsed_df: DataFrame,
    quarantine: str,
    keep_line_id: bool,
) -> Table:
    """Upsert documents and concurrently write rejected lines to the quarantine staging path."""
    if keep_line_id:
        order_col, table = LINE_ID, table.with_fields(
            StructType([documents.schema[LINE_ID]])
        )
    else:
        # The table may already have this column from an earlier load with a different ID type.
        order_col, documents = "_load_order", documents.withColumnRenamed(
            LINE_ID, "_load_order"
        )
    staged_table, _ = run_concurrently(
        table.spark,
        [
            lambda: upsert(table, documents, precedence=[ARRIVAL, order_col]),
            lambda: get_rejected_lines(parsed_df).write.parquet(quarantine),
        ],
    )
    return staged_table


def _count_lines(parsed_df: DataFrame) -> LineCounts:
    counts_by_reason = dict(
        parsed_df.groupBy("reason").agg(count_distinct("line_id")).collect()
    )
    skipped = counts_by_reason.pop(BLANK, 0)
    accepted = counts_by_reason.pop(None, 0)
    return LineCounts(skipped, sum(counts_by_reason.values()), accepted)


def _check_duplicate_keys(
    parsed_df: DataFrame, keys: KeyRange, report_path: str
) -> None:
    per_file_stats = (
        parsed_df.filter(col("reason").isNull() & keys.condition())
        .select(KEY, "file_name", "line_id")
        .distinct()
        .groupBy(KEY, "file_name")
        .agg(
            count("*").alias("n"),
            F.min("line_id").alias("low"),
            F.max("line_id").alias("high"),
        )
    )
    per_key_stats = per_file_stats.groupBy(KEY).agg(
        F.sum("n").alias("n_lines"),
        count("*").alias("n_files"),
        F.min("low").alias("first_line_id"),
        F.max("high").alias("last_line_id"),
    )
    duplicates = per_key_stats.filter(col("n_lines") > 1)
    with persisted(duplicates):
        if not duplicates.isEmpty():
            write_report(duplicates, report_path)
            raise DuplicateKeysError(report_path)
