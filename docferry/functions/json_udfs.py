"""Running Python's JSON decoder on each row, for the few steps that no expression can take.

Modules that do so are pickled along with their UDFs, so that executors need no copy of the library.
"""

import copy
import json
import sys
from collections.abc import Callable
from json.encoder import encode_basestring
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LITERALS = {None: "null", True: "true", False: "false"}


class Number(str):
    """A JSON number, kept as the text it was written with."""

    def is_long(self) -> bool:
        """Whether it has neither fraction nor exponent and fits 64 bits."""
        return (
            len(self) <= 20
            and self.lstrip("-").isdigit()
            and -(2**63) <= int(self) < 2**63
        )


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def make_json_udf(
    function: Callable, result_type: str, sparse: bool = False
) -> Callable[..., Column]:
    """An Arrow-batched UDF that calls ``function(decoder, *values)`` for each row.

    The decoder takes only RFC 8259 text, of any depth, and yields numbers as ``Number``s. A
    ``sparse`` function maps null to null and gets little else, so batches of nulls skip it.
    """
    kind = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(kind)

    def over_batch(*columns: pa.Array) -> pa.Array:
        if sparse and columns[0].null_count == len(columns[0]):
            return pa.nulls(len(columns[0]), arrow_type)
        decoder = json.JSONDecoder(
            parse_int=Number, parse_float=Number, parse_constant=_refuse
        )
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array(
            [_call_with_depth_fallback(function, decoder, row) for row in rows],
            arrow_type,
        )

    over_batch.__name__ = function.__name__
    return arrow_udf(over_batch, kind)


def _call_with_depth_fallback(
    function: Callable, decoder: json.JSONDecoder, row: tuple
) -> object:
    """The fast decoder recurses on the C stack. One written in Python is bounded only by memory."""
    try:
        return function(decoder, *row)
    except RecursionError:
        patient = copy.copy(decoder)
        limit = sys.getrecursionlimit()
    patient.scan_once = py_make_scanner(patient)
    sys.setrecursionlimit(2**31 - 1)
    try:
        return function(patient, *row)
    finally:
        sys.setrecursionlimit(limit)


def parse_object_or_none(decoder: json.JSONDecoder, text: str | None) -> dict | None:
    """The object that the text is; None for any other text."""
    if not text or not text.lstrip().startswith("{"):
        return None
    try:
        return decoder.decode(text)
    except ValueError:
        return None


def parse_object_or_empty(decoder: json.JSONDecoder, text: str | None) -> dict:
    """The object that the text is. Any other text counts as an empty object."""
    return parse_object_or_none(decoder, text) or {}


def json_text(document: dict) -> bytes:
    """A decoded document as one line of JSON, with its numbers digit for digit."""
    parts = []
    _write_json(document, parts.append)
    # Half a surrogate pair has no UTF-8 form; this writes it as the JSON escape it came from.
    return "".join(parts).encode("utf-8", "backslashreplace")


def _write_json(value: object, emit: Callable[[str], None]) -> None:
    kind = type(value)
    if kind is str:
        emit(encode_basestring(value))
    elif kind is dict:
        opening = "{"
        for name, member in value.items():
            emit(f"{opening}{encode_basestring(name)}:")
            _write_json(member, emit)
            opening = ","
        emit("}" if value else "{}")
    elif kind is list:
        for index, item in enumerate(value):
            emit("," if index else "[")
            _write_json(item, emit)
        emit("]" if value else "[]")
    else:
        emit(value if kind is Number else _LITERALS[value])
