"""Convert stored documents to types that any client can fetch and compare."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructType,
    VariantType,
)

from docferry.functions.expressions import column_named


def format_for_display(documents: DataFrame) -> DataFrame:
    """Convert maps to key-sorted entries, VARIANTs to JSON text and binary ``x`` to ``x_hex``."""
    return documents.select(
        *[
            _format_value(column_named(field.name), field.dataType).alias(
                field.name + "_hex" if field.dataType == BinaryType() else field.name
            )
            for field in documents.schema
        ]
    )


def _format_value(value: Column, dtype: DataType) -> Column:
    if not any(
        type_name in dtype.simpleString() for type_name in ("map<", "variant", "binary")
    ):
        return value
    match dtype:
        case StructType():
            fields = [
                _format_value(value[f.name], f.dataType).alias(f.name) for f in dtype
            ]
            return when(value.isNotNull(), struct(*fields))
        case ArrayType():
            return transform(value, lambda item: _format_value(item, dtype.elementType))
        case MapType():
            values = transform_values(
                value, lambda _, item: _format_value(item, dtype.valueType)
            )
            return sort_array(map_entries(values))
        case VariantType():
            return to_json(value)
    return F.hex(value)
