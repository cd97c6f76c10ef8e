"""Tagged JSON: a JSON Lines encoding that preserves every stored type.

Strings, booleans, nulls and finite doubles are written as in plain JSON. Any other scalar becomes
a single-member object mapping its type tag to the value as text: ``{"$long":"9007199254740993"}``.
If an ordinary object's only key starts with ``$``, it is escaped with another ``$`` so that it
cannot be mistaken for a tag.
"""

import functools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    map_values,
    size,
    struct,
    substr,
    to_json,
    to_variant_object,
    transform,
    transform_keys,
    transform_values,
    try_parse_json,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from docferry.functions.expressions import column_named, let
from docferry.functions.json_values import (
    STRING_MAP,
    TEXT,
    JsonValue,
    object_schema,
    parse_object,
)
from docferry.functions.schemas import is_duration
from docferry.functions.text_forms import (
    LOSSLESS_JSON_OPTIONS,
    interval_micros,
    is_finite,
    parse_typed_value,
)

# Tags for the data types that plain JSON cannot preserve.
TAGS = {
    ByteType: "$byte",
    ShortType: "$short",
    IntegerType: "$int",
    LongType: "$long",
    FloatType: "$float",
    DoubleType: "$double",
    DecimalType: "$decimal",
    DateType: "$date",
    TimestampType: "$timestamp",
    TimestampNTZType: "$timestamp_ntz",
    DayTimeIntervalType: "$interval",
    BinaryType: "$binary",
    VariantType: "$json",
}


@functools.lru_cache(maxsize=32)
def encode_row(schema: StructType) -> Column:
    """Encode the columns in ``schema`` as one line of tagged JSON."""
    return to_json(_tag_fields(column_named, schema), LOSSLESS_JSON_OPTIONS)


def _tag_fields(get_field: Callable[[str], Column], kind: StructType) -> Column:
    return struct(
        *[
            _tag(get_field(f.name), f.dataType, is_duration(f)).alias(
                _serialized_field_name(f, kind)
            )
            for f in kind
        ]
    )


def _tag(value: Column, kind: DataType, as_duration: bool = False) -> Column:
    """Restructure a value so that ``to_json`` writes its tagged form."""
    match kind:
        case StringType() | BooleanType() | NullType():
            return value
        case StructType():
            return when(value.isNotNull(), _tag_fields(value.getField, kind))
        case ArrayType():
            return transform(value, lambda item: _tag(item, kind.elementType))
        case MapType():
            tagged = transform_values(value, lambda _, item: _tag(item, kind.valueType))
            return transform_keys(
                tagged, lambda key, _: _escape_key(key.try_cast("string"), value)
            )
        case DoubleType():
            # Only a VARIANT can be a number in one row and an object in the next.
            non_finite = to_variant_object(
                struct(value.cast("string").alias(_tag_for_type(kind)))
            )
            return when(~is_finite(value), non_finite).otherwise(value.cast("variant"))
        case NumericType():
            # Unlike cast, try_cast avoids scientific notation for decimals regardless of ANSI mode.
            payload = value.try_cast("string")
        case DayTimeIntervalType():
            payload = interval_micros(value).cast("string")
        case VariantType():
            payload = to_json(value)
        case _:
            payload = value
    return when(
        value.isNotNull(), struct(payload.alias(_tag_for_type(kind, as_duration)))
    )


def _escape_key(name: Column, entries: Column) -> Column:
    return when(_looks_like_tag(name, entries), concat(lit("$"), name)).otherwise(name)


def _looks_like_tag(name: Column, entries: Column) -> Column:
    return (size(entries) == 1) & name.startswith("$")


def _serialized_field_name(field: StructField, parent: StructType) -> str:
    return (
        "$" + field.name
        if len(parent) == 1 and field.name.startswith("$")
        else field.name
    )


def _tag_for_type(kind: DataType, as_duration: bool = False) -> str:
    if type(kind) not in TAGS:
        raise ValueError(f"{kind.simpleString()} has no tagged JSON form")
    return TAGS[DayTimeIntervalType if as_duration else type(kind)]


def parse(text: Column, schema: StructType) -> Column:
    """Parse a line. Return null unless it is one strict JSON object with the schema's structure."""
    return parse_object(text, shape_of(schema))


def shape_of(kind: DataType, nested: bool = False) -> DataType:
    """Return the parse schema that ``decode`` expects for this data type."""
    match kind:
        case StringType() | BooleanType() | DoubleType():
            return TEXT
        case StructType():
            # A tag in place of a nested object must not be mistaken for an undeclared member.
            tags = dict.fromkeys(TAGS.values() if nested else (), TEXT)
            fields = {
                _serialized_field_name(f, kind): shape_of(f.dataType, nested=True)
                for f in kind
            }
            return object_schema(tags | fields)
        case ArrayType():
            return ArrayType(shape_of(kind.elementType, nested=True))
        case MapType():
            return MapType(TEXT, shape_of(kind.valueType, nested=True))
    return STRING_MAP


def decode(value: JsonValue, kind: DataType, as_duration: bool = False) -> Column:
    """Convert a parsed tagged JSON value to the data type ``kind``, ignoring undeclared members.

    Values that have the wrong tag, are malformed or are out of range become null. Use
    ``is_decoded_losslessly`` to detect this.
    """
    match kind:
        case StringType():
            return value.string()
        case BooleanType():
            return value.boolean()
        case StructType():
            return when(value.parsed.isNotNull(), struct(*decode_fields(value, kind)))
        case ArrayType():
            return value.elements(lambda item: decode(item, kind.elementType))
        case MapType():
            entries = value.members(lambda item: decode(item, kind.valueType))
            return let(entries, lambda decoded: _with_typed_keys(decoded, kind.keyType))

    tagged = value.opened(STRING_MAP)
    text = when(
        size(tagged.parsed) == 1,
        tagged.member(_tag_for_type(kind, as_duration)).string(),
    )
    match kind:
        case VariantType():
            return try_parse_json(text)
        case DoubleType():
            finite = let(value.number(), lambda number: when(is_finite(number), number))
            return coalesce(parse_typed_value(text, kind), finite)
    return parse_typed_value(text, kind)


def decode_fields(parent: JsonValue, kind: StructType) -> list[Column]:
    """Decode each field of an object into its own column."""
    return [
        decode(
            parent.member(_serialized_field_name(f, kind)), f.dataType, is_duration(f)
        ).alias(f.name)
        for f in kind
    ]


def _with_typed_keys(entries: Column, key_type: DataType) -> Column:
    def decode_key(name: Column) -> Column:
        unescaped = when(~_looks_like_tag(name, entries), name).when(
            name.startswith("$$"), substr(name, lit(2))
        )
        if isinstance(key_type, StringType):
            return unescaped
        # Accept only the canonical form, so that "7" and "07" cannot become duplicate map keys.
        key = unescaped.try_cast(key_type)
        return when(key.try_cast("string") == unescaped, key)

    def build_map(keys: Column) -> Column:
        return when(forall(keys, isnotnull), map_from_arrays(keys, entries["value"]))

    return let(transform(entries["key"], decode_key), build_map)


def is_decoded_losslessly(
    decoded: Column, parent: JsonValue, kind: StructType
) -> Column:
    """Check that the object was parsed and every decoded null was missing or null in the input.

    Pass ``decoded`` as a column from an earlier select to avoid recomputing it.
    """
    checks = [
        _is_value_lossless(
            decoded[f.name], parent.member(_serialized_field_name(f, kind)), f.dataType
        )
        for f in kind
    ]
    return least(parent.parsed.isNotNull(), *checks)


def _is_value_lossless(decoded: Column, value: JsonValue, kind: DataType) -> Column:
    match kind:
        case StructType():
            has_content = greatest(
                lit(False), *[decoded[f.name].isNotNull() for f in kind]
            )
            tags = [
                value.member(tag).parsed
                for tag in TAGS.values()
                if tag not in kind.names
            ]
            is_lossless = (
                has_content | coalesce(*tags).isNull()
            ) & is_decoded_losslessly(decoded, value, kind)
        case ArrayType():
            is_lossless = _all_elements_lossless(
                decoded, value.parsed, kind.elementType
            )
        case MapType():
            parsed_values = map_values(value.parsed)
            is_lossless = _all_elements_lossless(
                map_values(decoded), parsed_values, kind.valueType
            )
        case _:
            return decoded.isNotNull() | value.parsed.isNull()
    return when(decoded.isNotNull(), is_lossless).otherwise(value.parsed.isNull())


def _all_elements_lossless(
    decoded: Column, parsed_values: Column, kind: DataType
) -> Column:
    def check_element(item: Column, parsed: Column) -> Column:
        return _is_value_lossless(
            item, JsonValue(parsed, shape_of(kind, nested=True)), kind
        )

    return ~array_contains(zip_with(decoded, parsed_values, check_element), False)
