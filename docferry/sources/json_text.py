"""Read JSON text as lines or whole files, and write export directories."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    translate,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from docferry.errors import SourceNotFoundError, IncompleteOutputError
from docferry.sources.files import Location

_log = logging.getLogger(__name__)

_SCHEMA_FILE = "_schema.json"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read lines from files, or recursively from directories, as line_id, file_name and raw_text.

    ``line_id`` orders lines by file name and then by position in the file. It is a struct so that
    large files can be read in blocks without first counting the lines in each block.
    """
    return read_pieces(spark, paths, "\n").drop("file_bytes")


def read_pieces(
    spark: SparkSession, paths: str | Sequence[str], separator: str
) -> DataFrame:
    """Read like ``read_lines`` with any separator, adding ``file_bytes`` (null if compressed)."""
    is_compressed = col("_metadata.file_name").rlike(
        r"\.(gz|bz2|deflate|zstd?|lz4|snappy)\z"
    )
    line_id = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
    )
    return _read_text(spark, paths, lineSep=separator).select(
        line_id.alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        _sanitize_utf8().alias("raw_text"),
        when(~is_compressed, col("_metadata.file_size")).alias("file_bytes"),
    )


def read_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each file as one row with file_id (its path), file_name and content."""
    path = col("_metadata.file_path")
    return _read_text(spark, paths, wholetext=True).select(
        path.alias("file_id"),
        path.alias("file_name"),
        _sanitize_utf8().alias("content"),
    )


def _sanitize_utf8() -> Column:
    """Replace invalid UTF-8 bytes with a control character that is illegal in JSON."""
    sanitized = translate(make_valid_utf8("value"), "\N{REPLACEMENT CHARACTER}", "\x01")
    return coalesce(try_validate_utf8("value"), sanitized)


def _read_text(
    spark: SparkSession, paths: str | Sequence[str], **options: object
) -> DataFrame:
    if not isinstance(paths, list | tuple):
        if not Location(spark, paths).exists():
            raise SourceNotFoundError(f"{paths} does not exist")
        paths = [str(paths)]
    return spark.read.text(list(paths), recursiveFileLookup=True, **options)


def write_lines(
    lines: DataFrame,
    export_dir: str,
    subfolders: Sequence[str] = (),
    compression: str | None = None,
    schema: StructType | None = None,
) -> None:
    """Write a text column to a new directory that becomes visible once all files are complete.

    Each partition becomes one file, and file names sort in partition order.
    If given, the document ``schema`` is saved for ``exported_schema`` to read.
    """
    with Location(lines.sparkSession, export_dir).created_at_once() as staging_dir:
        lines.write.partitionBy(*subfolders).text(str(staging_dir), compression)
        if schema is not None:
            (staging_dir / _SCHEMA_FILE).write_json(schema.jsonValue())
    _log.info("wrote %s", export_dir)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export with ``read_lines`` after checking for its ``_SUCCESS`` marker."""
    location = Location(spark, export_dir)
    if location.exists() and not (location / "_SUCCESS").exists():
        raise IncompleteOutputError(f"{export_dir} is not a finished export")
    return read_lines(spark, export_dir)


def exported_schema(spark: SparkSession, export_dir: str) -> StructType | None:
    """Return the schema saved with an export, or None if absent (e.g. another tool wrote it)."""
    schema_file = Location(spark, export_dir) / _SCHEMA_FILE
    return (
        StructType.fromJson(schema_file.read_json()) if schema_file.exists() else None
    )
