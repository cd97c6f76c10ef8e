"""Extract paths and leaf values from schemaless documents.

Built-in expressions can only recurse to the depth of a known schema, so each document is traversed
in an Arrow-batched UDF. Grouping, joining and sorting the results is left to Spark.
"""

import json
import re
import struct
import sys
from collections.abc import Callable, Iterator
from decimal import Decimal

from pyspark import cloudpickle
from pyspark.sql import Column

from docferry.functions.field_paths import PathTree
from docferry.functions.json_udfs import (
    Number,
    json_text,
    parse_object_or_empty,
    parse_object_or_none,
    make_json_udf,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ESCAPE = re.compile(
    r"\\(?:u(?i:d[89ab]..\\ud[c-f]..|(?P<half>d[89a-f][0-9a-f]{2}))|.)"
)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    Number: "number",
    bool: "boolean",
    type(None): "null",
}


def to_pointer_segment(name: str) -> str:
    """Escape a member name for use as a JSON Pointer segment."""
    return name.replace("~", "~0").replace("/", "~1")


def get_tag_name(value: object) -> str | None:
    """Return the key of a single-member object if it starts with exactly one ``$``, else None."""
    name = next(iter(value)) if type(value) is dict and len(value) == 1 else ""
    return name if name.startswith("$") and not name.startswith("$$") else None


def _walk(
    decoder: json.JSONDecoder,
    body: str | None,
    position: Callable[[int], str] | None,
    tagged: bool = False,
) -> Iterator[tuple[str, object]]:
    """Yield (JSON Pointer, value) pairs. Arrays are traversed only if ``position`` is given."""
    # String columns cannot store unpaired surrogates. Replace them with "?", as Spark's parser does.
    body = _ESCAPE.sub(lambda escape: "?" if escape["half"] else escape[0], body or "")
    stack = [("", parse_object_or_empty(decoder, body))]
    while stack:
        path, parent = stack.pop()
        if type(parent) is dict:
            children = [(to_pointer_segment(name), v) for name, v in parent.items()]
        else:
            children = (
                [(position(index), v) for index, v in enumerate(parent)]
                if position
                else []
            )
        for segment, value in children:
            child = (f"{path}/{segment}", value)
            yield child
            if type(value) in (dict, list) and not (tagged and get_tag_name(value)):
                stack.append(child)


def _storage_class(value: object) -> str:
    """Return the JSON type, classifying numbers by the column types that store them losslessly."""
    if type(value) is not Number:
        return _JSON_TYPES[type(value)]
    if value.is_long():
        return "integer" if abs(int(value)) <= 2**53 else "long"
    if _to_decimal(value) == Decimal(repr(float(value))):
        return "double"
    return "decimal" if len(value) <= 38 and "e" not in value.lower() else "huge"


def _to_decimal(number: Number) -> Decimal:
    try:
        return Decimal(number)
    except ArithmeticError:
        return Decimal("NaN")


def path_types(
    body: Column, position: str = "*", storage_classes: bool = False
) -> Column:
    """Count a body's values by path and type, returning an array of (path, json_type, n_values).

    Paths are JSON Pointers with ``position`` replacing every array index. With ``storage_classes``,
    ``number`` is refined to ``integer`` (exact as a bigint or a double), ``long`` (exact as a
    bigint), ``double``, ``decimal`` (up to 38 digits) or ``huge`` (no lossless column type).
    """

    def count_path_types(decoder, text):
        counts = {}
        for path, value in _walk(decoder, text, lambda _: position):
            key = (
                path,
                _storage_class(value) if storage_classes else _JSON_TYPES[type(value)],
            )
            counts[key] = counts.get(key, 0) + 1
        return [(*key, count) for key, count in counts.items()]

    element_type = "struct<path:string,json_type:string,n_values:bigint>"
    return make_json_udf(count_path_types, f"array<{element_type}>")(body)


def member_paths(body: Column) -> Column:
    """Return the JSON Pointers of all members of a body, without descending into arrays."""

    def list_member_paths(decoder, text):
        return [path for path, _ in _walk(decoder, text, None)]

    return make_json_udf(list_member_paths, "array<string>")(body)


def mask_json_paths(body: Column, paths: Column) -> Column:
    """Like ``project_json_paths``, but with per-row paths, each given as an array of names."""

    def project_row_paths(decoder, text, row_paths):
        return json_text(
            _project_members(parse_object_or_empty(decoder, text), row_paths)
        )

    return make_json_udf(project_row_paths, "string")(body, paths)


def project_decoded_paths(body: Column, tree: PathTree) -> Column:
    """Like ``project_json_paths``, but for any depth and size. Return null for non-object text."""
    paths = _flatten_path_tree(tree)

    def project_object(decoder, text):
        members = parse_object_or_none(decoder, text)
        return None if members is None else json_text(_project_members(members, paths))

    return make_json_udf(project_object, "string", sparse=True)(body)


def _flatten_path_tree(tree: PathTree) -> list[list[str]]:
    return [
        [name, *subpath] for name in tree for subpath in _flatten_path_tree(tree[name])
    ] or [[]]


def _project_members(members: dict, paths: list[list[str]]) -> dict:
    projected = {}
    for name, value in members.items():
        subpaths = [path[1:] for path in paths if path[0] == name]
        if [] in subpaths:
            projected[name] = value
        elif (
            subpaths
            and type(value) is dict
            and (nested := _project_members(value, subpaths))
        ):
            projected[name] = nested
    return projected


def leaves(body: Column, tagged: bool = False) -> Column:
    """Return the JSON Pointer, type and value of each scalar, null and empty container in a body.

    With ``tagged``, each tag is a single leaf with its name as the type and its text as the value.
    """

    def to_typed_values(value):
        if get_tag_name(value) == "$float":
            return (
                None,
                struct.unpack("f", struct.pack("f", float(value["$float"])))[0],
                None,
            )
        if get_tag_name(value):
            return *value.values(), None, None
        if type(value) is Number:
            exact = _to_decimal(value)
            fits_long = exact == exact.to_integral_value() and -(2**63) <= exact < 2**63
            return None, float(value), int(exact) if fits_long else None
        if type(value) is bool:
            return json.dumps(value), None, None
        return value if type(value) is str else None, None, None

    def list_leaves(decoder, text):
        return [
            (
                path,
                get_tag_name(value) or _JSON_TYPES[type(value)],
                *to_typed_values(value),
            )
            for path, value in _walk(decoder, text, str, tagged)
            if type(value) not in (dict, list)
            or not value
            or (tagged and get_tag_name(value))
        ]

    value_fields = "text_value:string,double_value:double,long_value:bigint"
    return make_json_udf(
        list_leaves, f"array<struct<path:string,json_type:string,{value_fields}>>"
    )(body)
