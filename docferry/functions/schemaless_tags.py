"""Tagged JSON conversion for undeclared members, whose nesting depth is not known in advance.

These members are stored as plain JSON, where a 64-bit integer represents a ``$long`` and any other
number a double. The tags of all other values are stored in a separate map keyed by JSON Pointer.
"""

import datetime
import json
import math
import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    MapType,
    StringType,
    StructType,
)

from docferry.functions.json_trees import to_pointer_segment, get_tag_name
from docferry.functions.json_udfs import (
    Number,
    json_text,
    parse_object_or_empty,
    parse_object_or_none,
    make_json_udf,
)
from docferry.functions.json_values import NUMBER_TOKEN
from docferry.functions.keys import KEY
from docferry.functions.schemas import is_duration
from docferry.functions.tagged_json import TAGS
from docferry.functions.text_forms import (
    BASE64_PATTERN,
    DATE_PATTERN,
    FINITE_PATTERN,
    NON_FINITE_PATTERN,
    TIMESTAMP_PATTERN,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUMBER = re.compile(NUMBER_TOKEN, re.ASCII)
# The smallest magnitude that rounds to infinity as a 32-bit float.
_FLOAT_LIMIT = 2.0**128 - 2.0**103


def _make_int_range_check(bits: int):
    return lambda text: -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)


# Maps each tag to its format regex and a range check, which may also raise ValueError.
_TAG_RULES = {
    "$byte": (r"-?\d+", _make_int_range_check(8)),
    "$short": (r"-?\d+", _make_int_range_check(16)),
    "$int": (r"-?\d+", _make_int_range_check(32)),
    "$long": (r"-?\d+", _make_int_range_check(64)),
    "$interval": (r"-?\d+", _make_int_range_check(64)),
    "$float": (
        f"{FINITE_PATTERN}|{NON_FINITE_PATTERN}",
        lambda t: t[-1].isalpha() or abs(float(t)) < _FLOAT_LIMIT,
    ),
    "$double": (NON_FINITE_PATTERN, bool),
    "$decimal": (
        r"-?\d+(?:\.\d+)?",
        lambda text: len(text.lstrip("-0").replace(".", "")) <= 38,
    ),
    "$date": (DATE_PATTERN, datetime.date.fromisoformat),
    "$timestamp": (TIMESTAMP_PATTERN + "Z", datetime.datetime.fromisoformat),
    "$timestamp_ntz": (TIMESTAMP_PATTERN, datetime.datetime.fromisoformat),
    "$binary": (BASE64_PATTERN, lambda _: True),
    "$json": ("(?s).+", lambda text: [json.loads(text)]),
}
_TAG_PATTERNS = {
    tag: re.compile(pattern, re.ASCII) for tag, (pattern, _) in _TAG_RULES.items()
}


def tag_document(
    key: Column,
    body: Column,
    types: Column | None = None,
    declared: Column | None = None,
) -> Column:
    """Encode a stored body and its type tags as one line of tagged JSON.

    ``declared`` is the tagged JSON of the document's typed fields, if any. A body should not
    contain an ``_id`` member. If it does, the name is escaped with ``$`` to preserve the value.
    """

    def tag_members(decoder, key, text, types, declared):
        if text is None and declared:
            return declared
        document = parse_object_or_empty(decoder, declared) | {KEY: key}
        types = dict(types or ())
        for name, value in parse_object_or_empty(decoder, text).items():
            escaped_name = "$" + name if name.lstrip("$") == KEY else name
            document[escaped_name] = _tag_value(
                value, f"/{to_pointer_segment(name)}" if types else None, types
            )
        return json_text(document)

    null_string = lit(None).cast("string")
    optional_columns = [
        null_string if column is None else column for column in (types, declared)
    ]
    return make_json_udf(tag_members, "string")(key, body, *optional_columns).alias(
        "line"
    )


def untag_document(line: Column, schema: StructType | None = None) -> Column:
    """Decode a line of tagged JSON into ``body`` and ``types``. Return null if it is invalid.

    Members that exactly match their type in ``schema`` go to ``declared`` as tagged JSON instead.
    """
    duration_type = DayTimeIntervalType()
    field_types = {
        f.name: duration_type if is_duration(f) else f.dataType for f in schema or ()
    }

    def untag_members(decoder, text):
        members = parse_object_or_none(decoder, text)
        if members is None:
            return None
        members.pop(KEY, None)
        body, types, declared = {}, {}, {}
        for escaped_name, value in members.items():
            name = escaped_name[1:] if escaped_name.lstrip("$") == KEY else escaped_name
            member_types = {}
            try:
                untagged = _untag_value(
                    value, f"/{to_pointer_segment(name)}", member_types
                )
            except ValueError:
                return None
            if escaped_name in field_types and _matches_type_exactly(
                value, field_types[escaped_name]
            ):
                declared[name] = value
            else:
                body[name] = untagged
                types |= member_types
        return json_text(body), types or None, json_text(declared)

    return make_json_udf(
        untag_members, "body string, types map<string, string>, declared string"
    )(line)


def _tag_value(value: object, pointer: str | None, types: dict[str, str]) -> object:
    """Convert a plain value to tagged form. The pointer is not tracked when ``types`` is empty."""
    if type(value) is dict:
        escape = "$" if _has_single_dollar_key(value) else ""
        return {
            escape
            + name: _tag_value(
                member, pointer and f"{pointer}/{to_pointer_segment(name)}", types
            )
            for name, member in value.items()
        }
    if type(value) is list:
        return [
            _tag_value(v, pointer and f"{pointer}/{i}", types)
            for i, v in enumerate(value)
        ]
    if pointer and (tag := types.get(_sanitize_pointer(pointer))):
        return {tag: str(value)}
    return {"$long": str(value)} if type(value) is Number and value.is_long() else value


def _untag_value(value: object, pointer: str, types: dict[str, str]) -> object:
    """Convert a tagged value to plain form, adding tags that cannot be inferred to ``types``."""
    if tag := get_tag_name(value):
        text = value[tag]
        is_well_formed = (
            tag in _TAG_RULES
            and type(text) is str
            and _TAG_PATTERNS[tag].fullmatch(text)
        )
        if not (is_well_formed and _TAG_RULES[tag][1](text)):
            raise ValueError(f"unreadable {tag}")
        is_number = tag not in ("$binary", "$json") and _NUMBER.fullmatch(text)
        if tag != "$long" or not is_number:
            types[_sanitize_pointer(pointer)] = tag
        return Number(text) if is_number else text
    if type(value) is dict:
        return {
            name: _untag_value(member, f"{pointer}/{to_pointer_segment(name)}", types)
            for name, member in _unescape_members(value).items()
        }
    if type(value) is list:
        return [
            _untag_value(item, f"{pointer}/{i}", types) for i, item in enumerate(value)
        ]
    return Number(value + ".0") if type(value) is Number and value.is_long() else value


def _matches_type_exactly(value: object, dtype: DataType) -> bool:
    """Check whether a column of this type can store a valid tagged value unchanged."""
    if value is None:
        return True
    if tag := get_tag_name(value):
        if tag == "$decimal" and isinstance(dtype, DecimalType):
            integer_part, _, fraction = value[tag].lstrip("-0").partition(".")
            return (
                len(fraction) == dtype.scale
                and len(integer_part) <= dtype.precision - dtype.scale
            )
        return tag == TAGS.get(type(dtype))
    match dtype, value:
        case StructType(), dict():
            members = _unescape_members(value).items()
            return all(
                n in dtype.names and _matches_type_exactly(v, dtype[n].dataType)
                for n, v in members
            )
        case MapType(keyType=StringType()), dict():
            return all(
                _matches_type_exactly(member, dtype.valueType)
                for member in value.values()
            )
        case ArrayType(), list():
            return all(_matches_type_exactly(item, dtype.elementType) for item in value)
        case _, Number():
            return dtype == DoubleType() and _is_double(value)
    return (type(dtype), type(value)) in ((StringType, str), (BooleanType, bool))


def _is_double(number: Number) -> bool:
    digits = re.split("[eE]", number)[0].replace(".", "").strip("-0")
    double_value = float(number)
    return (
        len(digits) <= 17
        and math.isfinite(double_value)
        and bool(digits) == bool(double_value)
    )


def _has_single_dollar_key(members: dict) -> bool:
    return len(members) == 1 and next(iter(members)).startswith("$")


def _unescape_members(members: dict) -> dict:
    if _has_single_dollar_key(members):
        return {name[1:]: value for name, value in members.items()}
    return members


def _sanitize_pointer(pointer: str) -> str:
    """Escape unpaired surrogates, which cannot be stored in a string column."""
    return pointer.encode("utf-8", "backslashreplace").decode()
