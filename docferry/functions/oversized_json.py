"""Fallback parsing for valid JSON that exceeds Spark's limits on depth, number or name length."""

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length, regexp_count, when

from docferry.functions.expressions import pushdown_barrier
from docferry.functions.json_udfs import (
    Number,
    json_text,
    parse_object_or_none,
    make_json_udf,
)
from docferry.functions.json_values import object_schema, parse_object
from docferry.functions.keys import KEY

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The column added by ``with_readable_json``.
READABLE = "_readable"

# The parser allows 1,000 nesting levels, 1,000 digits and 50,000 characters per name. These
# thresholds stay within those limits even after ``json_values`` adds its markers and envelope.
_LEVELS, _DIGITS, _NAME_BYTES = 900, 300, 20_000


def may_be_oversized(text: Column) -> Column:
    """Return true for every object that exceeds the parser's limits, with few false positives."""
    size_bytes = octet_length(text)
    exceeds_threshold = (
        (size_bytes > _NAME_BYTES)
        | (regexp_count(text, lit(r"[{\[]")) > _LEVELS)
        | text.rlike(rf"(?<!\d)\d{{{_DIGITS}}}")
    )
    return (size_bytes > _LEVELS) & text.rlike(r"\}\s*\z") & exceeds_threshold


def oversized_text_or_null(text: Column) -> Column:
    """Return the text if it fails to parse and may be oversized, otherwise null.

    Only these values need to be sent to the Python UDF.
    """
    return when(
        may_be_oversized(text) & parse_object(text, object_schema([""])).isNull(), text
    )


def with_readable_json(df: DataFrame, text: Column) -> DataFrame:
    """Add ``_readable``: the text, trimmed to the parser's limits if it is an oversized object."""
    trimmed = parse_oversized_json(oversized_text_or_null(text))["readable"]
    return df.withColumn(READABLE, pushdown_barrier(coalesce(trimmed, text)))


def parse_oversized_json(text: Column) -> Column:
    """Parse one strict JSON object of any size into a struct. Return null for any other input.

    ``body`` is the exact object without its ``_id``. ``readable`` keeps everything a typed field
    could hold: overly deep levels and overlong names are dropped, and huge numbers become doubles.
    """

    def parse_document(decoder, line):
        document = parse_object_or_none(decoder, line)
        if document is None:
            return None
        body = {name: value for name, value in document.items() if name != KEY}
        return json_text(body), json_text(_trim_to_parser_limits(document, _LEVELS))

    return make_json_udf(parse_document, "body string, readable string", sparse=True)(
        text
    )


def _trim_to_parser_limits(value: object, max_depth: int) -> object:
    if type(value) is Number and len(value) > _DIGITS:
        return Number(repr(float(value)).replace("inf", "1e999"))
    if type(value) is list:
        return [
            _trim_to_parser_limits(item, max_depth - 1) for item in value if max_depth
        ]
    if type(value) is dict:
        names = [name for name in value if max_depth and len(name) <= _NAME_BYTES // 2]
        return {
            name: _trim_to_parser_limits(value[name], max_depth - 1) for name in names
        }
    return value
