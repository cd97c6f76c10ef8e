"""Hash fingerprints for comparing two tables without shuffling full documents.

Null equals null, NaN equals NaN and map entry order is ignored. Null, empty and all-null values
hash differently, as do arrays with the same elements in a different order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    map_entries,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from docferry.functions.expressions import column_named


def field_fingerprint(field: StructField) -> Column:
    """Return a 64-bit hash of one top-level column."""
    return xxhash64(*_hash_inputs(column_named(field.name), field.dataType))


def row_hash(schema: StructType) -> Column:
    """Return a 64-bit hash of all columns in ``schema``."""
    inputs = [
        expr for f in schema for expr in _hash_inputs(column_named(f.name), f.dataType)
    ]
    return xxhash64(*inputs)


def _hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    """Build the hash inputs for a value, since Spark's hash functions skip nulls and reject maps."""
    match data_type:
        case StructType():
            inputs = [
                expr
                for f in data_type
                for expr in _hash_inputs(value[f.name], f.dataType)
            ]
        case ArrayType():
            items = transform(
                value, lambda item: struct(*_hash_inputs(item, data_type.elementType))
            )
            inputs = [size(value), items]
        case MapType():
            entry_hashes = transform(
                map_entries(value),
                lambda e: xxhash64(
                    e["key"], *_hash_inputs(e["value"], data_type.valueType)
                ),
            )
            inputs = [size(value), sort_array(entry_hashes)]
        case VariantType():
            inputs = [to_json(value)]
        case _:
            inputs = [value]
    return [value.isNull(), *inputs]
