"""Strict JSON parsing and type-safe access to the parsed values, entirely within the JVM.

Spark's JSON reader is lenient: it ignores text after the first value, and a string column accepts
both ``17`` and ``"17"``. To preserve types, a space (the *string marker*) is inserted after every
quote before parsing. After a closing quote it is just whitespace. Every name and string, but no
other value, then starts with the marker, so the type of a scalar read as text is still known.

A *parse schema* (``JsonValue.shape``) controls how deeply one pass parses the text. It consists of
structs, arrays and maps with ``TEXT`` leaves. Values nested below a leaf are still accessible, at
the cost of parsing that leaf again.
"""

import functools
import secrets
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    map_keys,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from docferry.functions.expressions import let

TEXT = StringType()
STRING_MAP = MapType(TEXT, TEXT)

# Regular expressions for a JSON string and a JSON number.
STRING_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
NUMBER_TOKEN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

_STRING_MARKER = " "

# Field names of the envelope that wraps the input. Random suffixes prevent collisions with it.
_VALUES, _DAMAGE, _END = (
    name + secrets.token_hex(8) for name in ("values", "damage", "end")
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _DAMAGE,
}

# Matches parser output for objects, arrays, booleans and numbers that may not be 64-bit integers.
_AMBIGUOUS_KEY_PATTERN = r'\A(?:["\[{]|(?:true|false|-?\d{19,}|-?\d+\.[\dE-]+)\z)'


def object_schema(members: Mapping[str, DataType] | Iterable[str]) -> StructType:
    """Build the parse schema for an object. Members are ``TEXT`` if only names are given."""
    member_types = (
        members if isinstance(members, Mapping) else dict.fromkeys(members, TEXT)
    )
    return StructType(
        [StructField(_mark_name(name), dtype) for name, dtype in member_types.items()]
    )


@dataclass(frozen=True)
class JsonValue:
    """A parsed value and its parse schema. ``parsed`` is null for a missing value or JSON null."""

    parsed: Column
    shape: DataType = TEXT

    def member(self, *names: str) -> "JsonValue":
        """Return the nested value at the given path (one name per level), through objects only."""
        if not names:
            return self
        parent = self.opened(object_schema(names[:1]))
        name = _mark_name(names[0])
        is_map = isinstance(parent.shape, MapType)
        schema = parent.shape.valueType if is_map else parent.shape[name].dataType
        return JsonValue(parent.parsed[name], schema).member(*names[1:])

    def has(self, *names: str) -> Column:
        """Check whether a member exists, even as JSON null. Its parent must be text or a map."""
        members = self.member(*names[:-1]).opened(STRING_MAP).parsed
        return coalesce(map_contains_key(members, _mark_name(names[-1])), lit(False))

    def members(self, reader: Callable[["JsonValue"], Column]) -> Column:
        """Return an object held as text or a map as an array of (key, value), otherwise null.

        Duplicate keys are deduplicated, keeping the first value.
        """
        parent = self.opened(STRING_MAP)

        def read_entry(entry: Column) -> Column:
            value = reader(JsonValue(entry["value"], parent.shape.valueType))
            return struct(
                _unmark_string(entry["key"]).alias("key"), value.alias("value")
            )

        return transform(let(parent.parsed, _distinct_entries), read_entry)

    def elements(self, reader: Callable[["JsonValue"], Column]) -> Column:
        """Apply ``reader`` to each array element. Return null if the value is not an array."""
        array = self.opened(ArrayType(TEXT))
        element_type = array.shape.elementType
        return transform(
            array.parsed, lambda item: reader(JsonValue(item, element_type))
        )

    def opened(self, schema: DataType) -> "JsonValue":
        """Parse this value's text with ``schema``, or return it unchanged if already parsed."""
        if self.shape != TEXT:
            return self
        bracket = "[" if isinstance(schema, ArrayType) else "{"
        container = when(self.parsed.startswith(bracket), self.parsed)
        return JsonValue(from_json(container, schema), schema)

    def json_type(self) -> Column:
        """Return the type: object, array, string, number, boolean or null (also if missing)."""
        first_char = substring(self.parsed, 1, 1)
        return (
            when(first_char == _STRING_MARKER, "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .when(first_char.isNotNull(), "number")
            .otherwise("null")
        )

    def string(self) -> Column:
        """Return the value if it is a JSON string, otherwise null."""
        return when(self.parsed.startswith(_STRING_MARKER), _unmark_string(self.parsed))

    def boolean(self) -> Column:
        """Return the value if it is a JSON boolean, otherwise null."""
        return when(self.parsed.isin("true", "false"), self.parsed == "true")

    def integer(self, dtype: DataType | str = "bigint") -> Column:
        """Return a number with no fraction or exponent if it fits ``dtype``, otherwise null."""
        return when(
            ~self.parsed.startswith(_STRING_MARKER), self.parsed.try_cast(dtype)
        )

    def number(self, dtype: DataType | str = "double") -> Column:
        """Cast a JSON number to the nearest ``dtype`` value. Return null for non-numbers."""
        # The parser returns numbers that overflow a double as "Infinity", including the quotes.
        unquoted = replace(self.parsed, lit('"'))
        return when(~self.parsed.startswith(_STRING_MARKER), unquoted.try_cast(dtype))

    def key(self) -> Column:
        """Return a string as is or a 64-bit integer as a decimal string, otherwise null."""
        return coalesce(self.string(), self.integer().cast("string"))

    def json_text(self) -> Column:
        """Serialize a leaf value that was parsed with ``exact_numbers`` back to JSON."""
        unquoted = regexp_replace(self.parsed, f'"({NUMBER_TOKEN})"', "$1")
        return when(
            self.parsed.startswith(_STRING_MARKER), quote_json_string(self.string())
        ).otherwise(coalesce(_strip_inner_markers(unquoted), lit("null")))


def parse_object(
    text: Column,
    schema: DataType,
    *,
    exact_numbers: bool = False,
    drop_misfits: bool = False,
) -> Column:
    """Parse text for use with ``JsonValue``. Return null unless it is exactly one RFC 8259 object.

    Members outside the schema are validated but not materialized. Numbers with a fraction or an
    exponent are converted via double unless ``exact_numbers`` is set, which costs a second pass.
    A value that is not the object or array the schema expects makes the whole result null. With
    ``drop_misfits``, only the mismatched value becomes null.
    """
    marked = (
        _quote_numbers(_add_string_markers(text))
        if exact_numbers
        else _add_string_markers(text)
    )
    parsed = _parse_strictly(marked, schema)
    if drop_misfits:
        top_level = _parse_strictly(marked, _shallow_schema(schema))
        parsed = coalesce(
            parsed, _parse_nested_levels(top_level, _with_sentinel_field(schema))
        )
    return when(_ends_like_object(text), parsed)


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one RFC 8259 object."""
    return _parse_strictly(text, object_schema([""])).isNotNull()


def read_path(text: Column, path: str, reader: Callable[[JsonValue], Column]) -> Column:
    """Apply ``reader`` to the JSON value at a dotted path, materializing only what is needed."""
    names = path.split(".")
    schema = object_schema(names[:1])
    return let(
        parse_object(text, schema),
        lambda root: reader(JsonValue(root, schema).member(*names)),
    )


def read_key(text: Column, path: str) -> Column:
    """Read a key like ``read_path`` with ``JsonValue.key``, at about half the cost.

    Strings and integers are equivalent as keys, so markers are needed only when the value might
    be neither.
    """
    names = path.split(".")
    schema = functools.reduce(
        lambda acc, name: StructType().add(name, acc), names[::-1], TEXT
    )
    parsed = when(_ends_like_object(text), _parse_strictly(text, schema))
    raw_key = functools.reduce(lambda parent, name: parent[name], names, parsed)
    exact_key = read_path(text, path, JsonValue.key)
    return let(
        raw_key,
        lambda key: when(key.rlike(_AMBIGUOUS_KEY_PATTERN), exact_key).otherwise(key),
    )


def quote_json_string(string: Column) -> Column:
    """Encode a string as a JSON string literal."""
    return regexp_extract(to_json(F.array(string)), r'(?s)".*"', 0)


def _parse_strictly(text: Column, schema: DataType) -> Column:
    """Parse the text as the first element of an array, followed by a sentinel.

    The sentinel comes second only if the text is one complete value with no trailing content.
    """
    envelope_schema = (
        StructType()
        .add(_VALUES, ArrayType(_with_sentinel_field(schema)))
        .add(_DAMAGE, TEXT)
    )
    wrapped = concat(lit(f'{{"{_VALUES}":['), text, lit(f',{{"{_END}":""}}]}}'))

    def unwrap(parsed: Column) -> Column:
        value = get(parsed[_VALUES], 0)
        sentinel = get(parsed[_VALUES], 1)
        return when(parsed[_DAMAGE].isNull() & sentinel[_END].isNotNull(), value)

    return let(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap)


def _ends_like_object(text: Column) -> Column:
    """Check for a closing brace, which avoids a slow parser exception on most malformed input."""
    return text.endswith("}") | text.rlike(r"\}\s+\z")


def _with_sentinel_field(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return StructType([*schema, StructField(_END, TEXT)])
    return schema


def _shallow_schema(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return StructType([StructField(name, TEXT) for name in schema.names])
    return ArrayType(TEXT) if isinstance(schema, ArrayType) else STRING_MAP


def _parse_nested_levels(top_level: Column, schema: DataType) -> Column:
    """Finish parsing a container that was parsed one level deep. Mismatched values become null."""

    def parse_child(text: Column, child_schema: DataType) -> Column:
        if child_schema == TEXT:
            return text
        return _parse_nested_levels(
            JsonValue(text).opened(_shallow_schema(child_schema)).parsed, child_schema
        )

    def parse_fields(members: Column) -> Column:
        fields = [
            parse_child(members[f.name], f.dataType).alias(f.name) for f in schema
        ]
        return when(members.isNotNull(), struct(*fields))

    match schema:
        case ArrayType():
            return transform(
                top_level, lambda item: parse_child(item, schema.elementType)
            )
        case MapType():
            return transform_values(
                top_level, lambda _, item: parse_child(item, schema.valueType)
            )
    return let(top_level, parse_fields)


def _distinct_entries(members: Column) -> Column:
    names = map_keys(members)
    entries = map_entries(members)
    deduplicated = F.filter(
        entries, lambda entry, i: array_position(names, entry["key"]) == i + 1
    )
    return when(size(array_distinct(names)) == size(names), entries).otherwise(
        deduplicated
    )


def _mark_name(name: str) -> str:
    return _STRING_MARKER + name.replace('"', '"' + _STRING_MARKER)


def _add_string_markers(text: Column) -> Column:
    # Normalize Unicode-escaped quotes so that they get a marker like any other quote.
    replaced = regexp_replace(text, r"(?<!\\)((?:\\\\)*+)\\u0022", r'$1\\"')
    normalized = when(text.rlike(r"\\u0022"), replaced).otherwise(text)
    return replace(normalized, lit('"'), lit('"' + _STRING_MARKER))


def _unmark_string(string: Column) -> Column:
    return _strip_inner_markers(substr(string, lit(2)))


def _strip_inner_markers(text: Column) -> Column:
    return replace(text, lit('"' + _STRING_MARKER), lit('"'))


def _quote_numbers(marked: Column) -> Column:
    """Quote all numbers except plain integers, without a marker, to preserve their exact digits."""
    number_pattern = rf"(?<=[\s:,\[])(?=-0|-?\d++[.eE]){NUMBER_TOKEN}(?=\s*+[,\]}}])"
    skip_pattern = rf'(?:{STRING_TOKEN}|[^"\d-]++|(?!{number_pattern})[\d-]++)*+'
    return regexp_replace(marked, rf"\G({skip_pattern})({number_pattern})", '$1"$2"')
