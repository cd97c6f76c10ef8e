"""Parse and decode plain JSON using a declared schema."""

from pyspark.sql import Column
from pyspark.sql.functions import map_from_entries, struct, try_parse_json, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from docferry.functions.json_values import TEXT, JsonValue, object_schema, parse_object
from docferry.functions.text_forms import parse_typed_value

# Decimals with up to this many digits round-trip through a double without losing precision.
_DOUBLE_DIGITS = 15


def parse(text: Column, schema: StructType) -> Column:
    """Parse a line for decoding with ``schema``. Return null unless it is one strict JSON object."""
    exact_numbers = _needs_exact_numbers(schema)
    return parse_object(
        text, shape_of(schema), exact_numbers=exact_numbers, drop_misfits=True
    )


def shape_of(kind: DataType) -> DataType:
    """Return the parse schema that ``decode`` expects for this data type."""
    match kind:
        case StructType():
            return object_schema(
                {field.name: shape_of(field.dataType) for field in kind}
            )
        case ArrayType():
            return ArrayType(shape_of(kind.elementType))
        case MapType():
            return MapType(TEXT, shape_of(kind.valueType))
    return TEXT


def _needs_exact_numbers(kind: DataType) -> bool:
    match kind:
        case StructType():
            return any(_needs_exact_numbers(field.dataType) for field in kind)
        case ArrayType(elementType=child_type) | MapType(valueType=child_type):
            return _needs_exact_numbers(child_type)
        case DecimalType():
            return kind.precision > _DOUBLE_DIGITS
    return isinstance(kind, VariantType)


def decode_fields(parent: JsonValue, kind: StructType) -> list[Column]:
    """Decode each field of an object into its own column."""
    return [decode(parent.member(f.name), f.dataType).alias(f.name) for f in kind]


def decode(value: JsonValue, kind: DataType) -> Column:
    """Convert a parsed JSON value to the data type ``kind``.

    Missing values and type mismatches become null at any depth, without affecting sibling values.
    Members that the type does not declare are ignored.
    """
    match kind:
        case StructType():
            return when(value.parsed.isNotNull(), struct(*decode_fields(value, kind)))
        case ArrayType():
            return value.elements(lambda item: decode(item, kind.elementType))
        case MapType(keyType=StringType()):
            return map_from_entries(
                value.members(lambda item: decode(item, kind.valueType))
            )
        case StringType():
            return value.string()
        case BooleanType():
            return value.boolean()
        case IntegralType():
            return value.integer(kind)
        case NumericType():
            return value.number(kind)
        case VariantType():
            return when(value.parsed.isNotNull(), try_parse_json(value.json_text()))
    return parse_typed_value(value.string(), kind)
