"""Brute-force Python reference implementations of rules SQL cannot express, independent of docferry."""

import base64
import datetime
import json
import math
import re
import struct
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def load(text: str) -> object:
    """Parse strict JSON, reading floating-point literals as exact Decimals."""
    return json.loads(text, parse_constant=_reject_json_constant, parse_float=Decimal)


def parse_strict_object(text: str) -> dict | None:
    """Parse the text as a JSON object, returning None if it is malformed or not an object."""
    try:
        value = load(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_long(value: object) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def key_of(document: dict | None) -> str | None:
    key = (document or {}).get("_id")
    return str(key) if isinstance(key, str) or is_long(key) else None


ABSENT = object()


def value_at(value: object, path: str) -> object:
    for name in path.split("."):
        value = value.get(name, ABSENT) if isinstance(value, dict) else ABSENT
    return value


def string_at(document: dict, path: str) -> str | None:
    value = value_at(document, path)
    return value if isinstance(value, str) else None


def long_at(document: dict, path: str) -> int | None:
    value = value_at(document, path)
    return value if is_long(value) else None


def json_type(value: object) -> str:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return "absent" if value is ABSENT else type_names.get(type(value), "number")


def iter_leaves(value: object, pointer: str = "") -> Iterator[tuple[str, object]]:
    """Yield (JSON Pointer, leaf) for each nested scalar and empty container."""
    if isinstance(value, dict | list) and value:
        for name, item in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from iter_leaves(
                item, f"{pointer}/{str(name).replace('~', '~0').replace('/', '~1')}"
            )
    elif pointer:
        yield pointer, value


def typed_leaves(value: object) -> set[tuple[str, str]]:
    """Return the leaves in a type-sensitive form that distinguishes 3, 3.0 and true."""
    return {(pointer, repr(leaf)) for pointer, leaf in iter_leaves(value)}


def count_scalars(value: object) -> int:
    return sum(not isinstance(leaf, dict | list) for _, leaf in iter_leaves(value))


def count_non_null_scalars(value: object) -> int:
    return sum(
        leaf is not None and not isinstance(leaf, dict | list)
        for _, leaf in iter_leaves(value)
    )


def iter_leading_objects(text: str) -> Iterator[dict]:
    """Yield the valid JSON objects at the start of a file, up to the first malformed content."""
    start = len(text) - len(text.lstrip(" \t\r\n["))
    for brace in re.finditer("}", text):
        document = parse_strict_object(text[start : brace.end()].lstrip(" \t\r\n,"))
        if document is not None:
            yield document
            start = brace.end()


def latest_documents_per_key(lines: list[dict]) -> dict[str, dict]:
    """Return the latest valid document for each key, as determined by ``line_id``."""
    documents = [
        parse_strict_object(r["raw_text"])
        for r in sorted(lines, key=lambda r: r["line_id"])
    ]
    return {
        key_of(document): document
        for document in documents
        if key_of(document) is not None
    }


def documents_in_file(content: str) -> list[dict] | None:
    """Parse a file's documents as an array or by trying each closing brace. Return None if invalid."""
    wrapped = parse_strict_object(f'{{"all":{content}}}')
    if wrapped and len(wrapped) == 1 and isinstance(wrapped["all"], list):
        return (
            wrapped["all"]
            if all(isinstance(item, dict) for item in wrapped["all"])
            else None
        )
    documents, start = [], 0
    for brace in re.finditer("}", content):
        document = parse_strict_object(content[start : brace.end()])
        if document is not None:
            documents.append(document)
            start = brace.end()
    return None if content[start:].strip(" \t\r\n") else documents


def decode_tagged_line(text: str, schema: pa.Schema) -> dict | None:
    """Decode a tagged JSON line into a row as Arrow would return it, or None if the line is invalid."""
    document = parse_strict_object(text)
    if document is None or not isinstance(document.get("_id"), str):
        return None
    try:
        return {
            f.name: _decode_tagged_value(document.get(f.name), f.type, f.name)
            for f in schema
        }
    except (ValueError, OverflowError):
        return None


_TAG_TYPES = {
    "$byte": pa.int8(),
    "$short": pa.int16(),
    "$int": pa.int32(),
    "$long": pa.int64(),
    "$interval": pa.int64(),
    "$float": pa.float32(),
    "$double": pa.float64(),
    "$date": pa.date32(),
    "$timestamp": pa.timestamp("us", "UTC"),
    "$timestamp_ntz": pa.timestamp("us"),
    "$binary": pa.binary(),
}


def tagged_leaves(document: dict) -> list[tuple] | None:
    """Return (pointer, type, text, double) per leaf of a tagged document, or None if a tag is invalid."""
    try:
        return list(_iter_tagged_leaves(document, ""))
    except (KeyError, ValueError, OverflowError):
        return None


def _iter_tagged_leaves(value: object, pointer: str) -> Iterator[tuple]:
    if (
        isinstance(value, dict)
        and len(value) == 1
        and re.match(r"\$(?!\$)", tag := min(value))
    ):
        scale = len(str(value[tag]).partition(".")[2])
        dtype = pa.decimal128(38, scale) if tag == "$decimal" else _TAG_TYPES[tag]
        decoded = _decode_tagged_value(value, dtype, f"v_{tag[1:]}")
        yield pointer, tag, *(
            (None, decoded) if tag == "$float" else (value[tag], None)
        )
    elif isinstance(value, dict | list) and value:
        for name, item in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            segment = str(name).replace("~", "~0").replace("/", "~1")
            yield from _iter_tagged_leaves(item, f"{pointer}/{segment}")
    else:
        dtype = json_type(value)
        text = (
            value
            if dtype == "string"
            else json.dumps(value) if dtype == "boolean" else None
        )
        yield pointer, dtype, text, float(value) if dtype == "number" else None


def _require(condition: object) -> None:
    if not condition:
        raise ValueError


def _decode_tagged_value(
    value: object, dtype: pa.DataType, field_name: str = ""
) -> object:
    def unwrap_tag(tag: str, pattern: str) -> str:
        _require(
            isinstance(value, dict)
            and list(value) == [tag]
            and isinstance(value[tag], str)
        )
        _require(re.fullmatch(pattern, value[tag]))
        return value[tag]

    if value is None:
        return None
    if dtype in (pa.string(), pa.bool_()):
        _require(type(value) is (str if dtype == pa.string() else bool))
        return value
    if pa.types.is_integer(dtype):
        tag = {8: "$byte", 16: "$short", 32: "$int", 64: "$long"}[dtype.bit_width]
        number = int(
            unwrap_tag("$interval" if field_name == "v_interval" else tag, r"-?\d+")
        )
        _require(-(2 ** (dtype.bit_width - 1)) <= number < 2 ** (dtype.bit_width - 1))
        return number
    if dtype == pa.float32():
        number = float(unwrap_tag("$float", r"NaN|-?Infinity|[-+.\deE]+"))
        return struct.unpack("<f", struct.pack("<f", number))[0]
    if dtype == pa.float64():
        if isinstance(value, dict):
            return float(unwrap_tag("$double", "NaN|-?Infinity"))
        _require(type(value) in (int, Decimal) and math.isfinite(float(value)))
        return float(value)
    if pa.types.is_decimal(dtype):
        integer_digits = dtype.precision - dtype.scale
        return Decimal(
            unwrap_tag("$decimal", rf"-?\d{{1,{integer_digits}}}\.\d{{{dtype.scale}}}")
        )
    if dtype == pa.date32():
        return datetime.date.fromisoformat(unwrap_tag("$date", ".{10}"))
    if pa.types.is_timestamp(dtype):
        iso_text = (
            unwrap_tag("$timestamp", ".{26}Z")
            if dtype.tz
            else unwrap_tag("$timestamp_ntz", ".{26}")
        )
        return datetime.datetime.fromisoformat(iso_text)
    if dtype == pa.binary():
        return base64.b64decode(unwrap_tag("$binary", ".*"), validate=True)
    if pa.types.is_list(dtype):
        _require(isinstance(value, list))
        return [_decode_tagged_value(item, dtype.value_type) for item in value]

    _require(isinstance(value, dict))
    if len(value) == 1 and (only_key := next(iter(value))).startswith("$"):
        _require(only_key.startswith("$$"))
        value = {only_key[1:]: value[only_key]}
    if pa.types.is_map(dtype):
        return [
            (key, _decode_tagged_value(item, dtype.item_type))
            for key, item in value.items()
        ]
    return {
        field.name: _decode_tagged_value(value.get(field.name), field.type)
        for field in dtype
    }
