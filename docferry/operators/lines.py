"""Convert between JSON lines and keyed documents.

Input rows have ``raw_text`` and ``line_id`` columns. The id can be any orderable type: higher ids
were written later, and rows with the same id are duplicates. Other columns pass through.
"""

import functools
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.types import DataType, IntegralType, LongType, StringType, StructType

from docferry.functions import plain_json, tagged_json
from docferry.functions.expressions import pushdown_barrier, let
from docferry.functions.field_paths import resolve_field
from docferry.functions.json_bodies import drop_json_member
from docferry.functions.json_values import (
    JsonValue,
    object_schema,
    parse_object,
    read_key,
    read_path,
)
from docferry.functions.keys import KEY
from docferry.functions.oversized_json import (
    READABLE,
    may_be_oversized,
    parse_oversized_json,
    with_readable_json,
)
from docferry.functions.schemaless_tags import tag_document, untag_document
from docferry.functions.schemas import (
    BODY,
    EXTRA,
    TYPES,
    TYPES_FIELD,
    declared_schema,
    is_schemaless,
)
from docferry.runtime import persisted

# Column holding the id of a document's source line.
LINE_ID = "_line_id"
# Column holding the id of the load that wrote a document, if that load supports rollback.
LOAD_ID = "_load_id"

# Reason codes for lines that produce no document. Blank lines are skipped; the rest are rejected.
BLANK = "blank"
MALFORMED = "malformed"
NO_KEY = "no_key"
BAD_KEY = "bad_key"
BAD_VALUE = "bad_value"

_PARSED = "_parsed"


@dataclass(frozen=True)
class LineFormat:
    """Parsing options: the target schema, the key field, and whether lines are tagged JSON."""

    schema: StructType
    key_field: str = KEY
    tagged: bool = False

    @property
    def stored_schema(self) -> StructType:
        """The schema that parsing populates. Only tagged lines store undeclared members' types."""
        declared = declared_schema(self.schema)
        if not self.tagged:
            return declared
        return (
            StructType([*declared, TYPES_FIELD])
            if is_schemaless(declared)
            else self.schema
        )


def with_parsed_json(
    df: DataFrame, text: Column, schema: DataType
) -> tuple[DataFrame, JsonValue]:
    """Apply ``parse_object`` once per row and return the DataFrame and its parsed JSON value."""
    parsed_df = df.withColumn(_PARSED, pushdown_barrier(parse_object(text, schema)))
    return parsed_df, JsonValue(col(_PARSED), schema)


def classify_lines(lines: DataFrame, key_field: str = KEY) -> DataFrame:
    """Add each plain JSON line's ``_id``, or the ``reason`` it has none. Extracts only the key."""
    reason = _key_rejection_reason(key_field, READABLE)
    return _with_key(lines, key_field).withColumn("reason", reason).drop(READABLE)


def filter_keyed_lines(lines: DataFrame, key_field: str = KEY) -> DataFrame:
    """Return the plain JSON lines that an import would accept, with their ``_id``."""
    return _with_key(lines, key_field).filter(col(KEY).isNotNull()).drop(READABLE)


def _with_key(lines: DataFrame, key_field: str) -> DataFrame:
    key = pushdown_barrier(read_key(col(READABLE), key_field))
    return with_readable_json(lines, col("raw_text")).withColumn(KEY, key)


def parse_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Add ``_id`` and the decoded ``document``, or the ``reason`` a line produces no document.

    An existing ``reason`` takes precedence. ``raw_text`` is retained only for rejected lines.
    """
    if TYPES in line_format.stored_schema.names:
        parser = _build_undeclared_members_parser(line_format)
    elif is_schemaless(line_format.schema):
        parser = _build_schemaless_parser(line_format)
    else:
        parser = _build_typed_parser(line_format)
    existing_reason_cols = ["reason"] if "reason" in lines.columns else []
    return (
        lines.withColumn(_PARSED, pushdown_barrier(parser.parsed))
        .withColumns({KEY: parser.key, "document": parser.document})
        .withColumn("reason", coalesce(*existing_reason_cols, parser.reason))
        .withColumn("raw_text", when(col("reason") != BLANK, col("raw_text")))
        .drop(_PARSED)
    )


@contextmanager
def parsed_once(lines: DataFrame, line_format: LineFormat) -> Iterator[DataFrame]:
    """Yield the result of ``parse_lines``, cached for reuse across the steps of a load.

    The few lines that Spark's parser may have rejected only because of their size are reparsed.
    """
    parsed_df = parse_lines(lines, line_format).persist()
    try:
        needs_reparse = col("reason").eqNullSafe(MALFORMED) & may_be_oversized(
            col("raw_text")
        )
        if parsed_df.filter(needs_reparse).count() == 0:
            yield parsed_df
        else:
            with persisted(
                _parse_oversized(parsed_df.filter(needs_reparse), line_format)
            ) as reparsed_df:
                yield parsed_df.filter(~needs_reparse).unionByName(reparsed_df)
    finally:
        parsed_df.unpersist()


def _parse_oversized(rejected_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse the key and typed fields from a reduced line, undeclared members from the full line."""
    full_text = col("_whole")
    lines = rejected_df.drop(KEY, "document", "reason").withColumnRenamed(
        "raw_text", "_whole"
    )
    lines = lines.withColumn(
        "raw_text", coalesce(parse_oversized_json(full_text)["readable"], full_text)
    )
    parsed_df = parse_lines(lines, line_format)
    schema = line_format.stored_schema
    document = col("document")
    reason = col("reason")
    if TYPES in schema.names:
        undeclared_field, declared = _split_schema(schema)
        untagged = untag_document(full_text, declared)
        document = document.withField(undeclared_field, untagged["body"]).withField(
            TYPES, untagged["types"]
        )
        reason = coalesce(reason, when(untagged["body"].isNull(), BAD_VALUE))
    elif is_schemaless(schema):
        document = document.withField(BODY, parse_oversized_json(full_text)["body"])
    raw_text = when(reason.isNotNull(), full_text)
    updated_cols = {"document": document, "reason": reason, "raw_text": raw_text}
    return parsed_df.withColumns(updated_cols).drop("_whole")


class _LineParser(NamedTuple):
    """Column expressions for ``parse_lines``; each may depend on columns added by earlier ones."""

    parsed: Column
    key: Column
    document: Column
    reason: Column


@functools.lru_cache(maxsize=32)
def _build_typed_parser(line_format: LineFormat) -> _LineParser:
    """Build the parser for a typed schema. Cached because wide schemas need thousands of JVM calls."""
    schema = line_format.stored_schema
    key_field = line_format.key_field
    text = col("raw_text")
    codec = tagged_json if line_format.tagged else plain_json
    root = JsonValue(col(_PARSED), codec.shape_of(schema))

    _, key_type = resolve_field(schema, key_field)
    if not isinstance(key_type, StringType | IntegralType):
        key = _extract_undeclared_key(line_format)
    elif line_format.tagged:
        declared_key = tagged_json.decode(
            root.member(*key_field.split(".")), key_type
        ).cast("string")
        key = when(root.parsed.isNotNull(), declared_key).otherwise(
            _extract_undeclared_key(line_format)
        )
    else:
        key = root.member(*key_field.split(".")).key()

    reason = _key_rejection_reason(key_field)
    if line_format.tagged:
        is_lossless = tagged_json.is_decoded_losslessly(col("document"), root, schema)
        reason = coalesce(reason, when(~is_lossless, BAD_VALUE))
    document = struct(*codec.decode_fields(root, schema))
    return _LineParser(codec.parse(text, schema), key, document, reason)


def _build_schemaless_parser(line_format: LineFormat) -> _LineParser:
    key = col(_PARSED)
    body = when(key.isNotNull(), drop_json_member(col("raw_text"), KEY))
    reason = _key_rejection_reason(line_format.key_field)
    return _LineParser(
        _extract_undeclared_key(line_format), key, struct(body.alias(BODY)), reason
    )


def _build_undeclared_members_parser(line_format: LineFormat) -> _LineParser:
    """Build a tagged JSON parser that preserves every member and its type, declared or not."""
    (undeclared_field, declared), untagged = _split_schema(
        line_format.stored_schema
    ), col(_PARSED)
    undeclared_cols = [
        untagged["body"].alias(undeclared_field),
        untagged["types"].alias(TYPES),
    ]

    def build_document(parsed: Column) -> Column:
        root = JsonValue(parsed, tagged_json.shape_of(declared))
        return struct(*tagged_json.decode_fields(root, declared), *undeclared_cols)

    document = struct(*undeclared_cols)
    if declared:
        document = let(
            tagged_json.parse(untagged["declared"], declared), build_document
        )
    bad_value_reason = when(untagged["body"].isNull(), BAD_VALUE)
    reason = coalesce(_key_rejection_reason(line_format.key_field), bad_value_reason)
    parsed = untag_document(col("raw_text"), declared)
    return _LineParser(parsed, _extract_undeclared_key(line_format), document, reason)


def _split_schema(schema: StructType) -> tuple[str, StructType | None]:
    """Return the name of the field for undeclared members, and the declared schema if any."""
    return (BODY, None) if is_schemaless(schema) else (EXTRA, declared_schema(schema))


def _extract_undeclared_key(line_format: LineFormat) -> Column:
    """Extract a key not declared in the schema: a string, an integer or, if tagged, a ``$long``.

    The ``_id`` field of a tagged line is always a string.
    """
    text = col("raw_text")
    path = line_format.key_field
    if not line_format.tagged:
        return read_key(text, path)
    if path == KEY:
        return read_path(text, KEY, JsonValue.string)
    long_key = read_key(text, f"{path}.{tagged_json.TAGS[LongType]}").try_cast("long")
    return coalesce(read_key(text, path), long_key.cast("string"))


@functools.lru_cache(maxsize=32)
def _key_rejection_reason(key_field: str, column: str = "raw_text") -> Column:
    """Return why a line has no key, or null if it has one. Only keyless lines are reparsed."""
    text, path = col(column), key_field.split(".")
    key_schema = object_schema(path[:1])

    def classify_failure(parsed: Column) -> Column:
        is_key_missing = JsonValue(parsed, key_schema).member(*path).parsed.isNull()
        return (
            when(parsed.isNull(), MALFORMED)
            .when(is_key_missing, NO_KEY)
            .otherwise(BAD_KEY)
        )

    return (
        when(col(KEY).isNotNull(), None)
        .when(~text.rlike(r"[^ \t\r\n]"), BLANK)
        .otherwise(let(parse_object(text, key_schema), classify_failure))
    )


def get_accepted_documents(parsed_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the documents accepted by ``parse_lines``, with ``_line_id`` and ``extra_cols``."""
    names = [
        name for name in parsed_df.schema["document"].dataType.names if name != KEY
    ]
    fields = [col("document")[name].alias(name) for name in names if name != LINE_ID]
    return parsed_df.filter(col("reason").isNull()).select(
        KEY, *fields, col("line_id").alias(LINE_ID), *extra_cols
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the non-blank lines rejected by ``parse_lines``, deduplicated, with their reason."""
    return (
        parsed_df.filter(col("reason") != BLANK)
        .drop(KEY, "document")
        .dropDuplicates(["line_id"])
    )


def encode_tagged_line(schema: StructType) -> Column:
    """Serialize a typed or schemaless document as one line of tagged JSON."""
    types = col(TYPES) if TYPES in schema.names else None
    if is_schemaless(schema):
        return tag_document(col(KEY), col(BODY), types)
    fields = [field for field in declared_schema(schema) if field.name != LOAD_ID]
    declared_json = tagged_json.encode_row(StructType(fields))
    if EXTRA in schema.names:
        return tag_document(col(KEY), col(EXTRA), types, declared_json)
    return declared_json


def with_decoded_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Replace the ``raw_text`` of exported lines with the decoded fields of ``schema``."""
    parsed_df, root = with_parsed_json(
        lines, col("raw_text"), tagged_json.shape_of(schema)
    )
    return parsed_df.select(
        *lines.drop("raw_text").columns, *tagged_json.decode_fields(root, schema)
    )
