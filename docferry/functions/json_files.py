"""Extract documents from JSON files that are not newline-delimited.

Spark's multi-line JSON reader returns only the first of several documents in a file, so document
boundaries are detected with Python's JSON decoder, one file per row.
"""

import json
import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column

from docferry.functions.json_udfs import make_json_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE_CHARS = " \t\r\n"
_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
_OBJECT_START = re.compile(r'\{[ \t\r\n]*["}]')


def split_json_documents(content: Column) -> Column:
    """Split file content into an array of JSON documents, or return null if it is malformed.

    A well-formed file contains either any number of JSON objects with only whitespace around them,
    or a single JSON array of objects.
    """
    return make_json_udf(_split_file, "array<string>")(content)


def _split_file(decoder: json.JSONDecoder, content: str) -> list[str] | None:
    text = content.strip(_WHITESPACE_CHARS)
    in_array = text.startswith("[") and text.endswith("]")
    if in_array:
        text = text[1:-1].strip(_WHITESPACE_CHARS)
    documents, start = [], 0
    while start < len(text):
        if in_array and documents:
            if text[start] != ",":
                return None
            start = _WHITESPACE_PATTERN.match(text, start + 1).end()
        value, end = _decode_at(decoder, text, start)
        if type(value) is not dict:
            return None
        documents.append(text[start:end])
        start = _WHITESPACE_PATTERN.match(text, end).end()
    return documents


def _decode_at(decoder: json.JSONDecoder, text: str, start: int) -> tuple[object, int]:
    """Decode from ``start`` and return (value, end offset), or (None, error offset) on failure."""
    try:
        return decoder.raw_decode(text, start)
    except json.JSONDecodeError as error:
        return None, error.pos
    except ValueError:
        return None, start


def salvage_json_fragments(content: Column, key_field: str) -> Column:
    """Split arbitrary file content into intact documents and the corrupt fragments between them.

    Returns an array of (start, intact, text) in file order; ``start`` is a 0-based character offset.
    Within a corrupt region, an object is recovered only if it contains ``key_field`` and starts at
    a plausible document boundary, so that nested objects are not mistaken for top-level documents.
    """

    def salvage_file(decoder, text):
        in_array = text.lstrip(_WHITESPACE_CHARS).startswith("[")
        separators = _WHITESPACE_CHARS + ("[,]" if in_array else "")
        fragments, prev_end = [], 0
        for start, end in [
            *_find_intact_spans(decoder, text, key_field, in_array),
            (len(text),) * 2,
        ]:
            if text[prev_end:start].strip(separators):
                fragments.append((prev_end, False, text[prev_end:start]))
            if end > start:
                fragments.append((start, True, text[start:end]))
            prev_end = end
        return fragments

    return make_json_udf(
        salvage_file, "array<struct<start:bigint,intact:boolean,text:string>>"
    )(content)


def _find_intact_spans(
    decoder: json.JSONDecoder, text: str, key_field: str, in_array: bool
):
    # Inside a corrupt document, error_state holds its indentation and the parse error offset.
    error_state, position = None, 0
    while match := _OBJECT_START.search(text, position):
        start = match.start()
        position = start + 1
        if error_state and not _is_recovery_point(text, start, *error_state, in_array):
            continue
        value, end = _decode_at(decoder, text, start)
        if value is None:
            error_state = (_preceding_context(text, start)[1], end)
        elif not error_state or key_field in value:
            yield start, end
            error_state, position = None, end


def _is_recovery_point(
    text: str, start: int, corrupt_indent: int | None, error_offset: int, in_array: bool
) -> bool:
    prev_char, indent = _preceding_context(text, start)
    if indent is not None and corrupt_indent is not None:
        return indent <= corrupt_indent
    if prev_char == ",":
        return in_array and start >= error_offset - len('{"')
    return prev_char not in (":", "[")


def _preceding_context(text: str, start: int) -> tuple[str, int | None]:
    """Return the previous non-whitespace character and, if ``start`` begins a line, its indent."""
    gap_start = start
    while gap_start and text[gap_start - 1] in _WHITESPACE_CHARS:
        gap_start -= 1
    gap = text[gap_start:start]
    begins_line = "\n" in gap or gap_start == 0
    return text[max(gap_start - 1, 0) : gap_start], (
        len(gap.rpartition("\n")[2]) if begins_line else None
    )
