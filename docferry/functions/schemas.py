"""Table schema helpers: the schemaless layout, duration fields, merging and intersection."""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from docferry.errors import SchemaConflictError
from docferry.functions.keys import KEY

BODY = "body"
_ROLE_METADATA_KEY = "docferry.role"

# Layout of a schemaless table: the key, plus all other members serialized as one JSON object.
SCHEMALESS = StructType(
    [
        StructField(KEY, StringType()),
        StructField(BODY, StringType(), metadata={_ROLE_METADATA_KEY: "members"}),
    ]
)

# Tags for values whose type cannot be inferred from the stored plain JSON, keyed by JSON Pointer.
TYPES = "_types"
TYPES_FIELD = StructField(TYPES, MapType(StringType(), StringType()))

# In a typed table, holds undeclared or mismatched members in the format of a schemaless body.
EXTRA = "_extra"
EXTRA_FIELDS = [StructField(EXTRA, StringType()), TYPES_FIELD]


def declared_schema(schema: StructType) -> StructType:
    """Return a typed schema without the fields that hold undeclared members."""
    return StructType([field for field in schema if field.name not in (EXTRA, TYPES)])


def is_schemaless(schema: StructType) -> bool:
    """Check whether ``body`` holds the document's members rather than being an ordinary field."""
    return any(field.metadata.get(_ROLE_METADATA_KEY) == "members" for field in schema)


def with_durations(schema: StructType, names: Collection[str]) -> StructType:
    """Mark top-level bigint fields as microsecond durations, exported as ``$interval``."""
    for name in names:
        if name not in schema.names or schema[name].dataType != LongType():
            raise ValueError(f"{name!r} is not a bigint field")
    return StructType(
        [
            (
                StructField(
                    field.name,
                    field.dataType,
                    metadata={_ROLE_METADATA_KEY: "duration"},
                )
                if field.name in names
                else field
            )
            for field in schema
        ]
    )


def is_duration(field: StructField) -> bool:
    """Check whether ``with_durations`` marked this field."""
    return field.metadata.get(_ROLE_METADATA_KEY) == "duration"


def to_storage_schema(schema: StructType) -> StructType:
    """Normalize a schema for storage: put a string key first and make every field nullable."""
    value_fields = [field for field in _make_nullable(schema) if field.name != KEY]
    return StructType([StructField(KEY, StringType()), *value_fields])


def _make_nullable(dtype: DataType) -> DataType:
    match dtype:
        case StructType():
            return StructType(
                [
                    StructField(f.name, _make_nullable(f.dataType), True, f.metadata)
                    for f in dtype
                ]
            )
        case ArrayType():
            return ArrayType(_make_nullable(dtype.elementType))
        case MapType():
            return MapType(dtype.keyType, _make_nullable(dtype.valueType))
    return dtype


def merge_schemas(left: StructType, right: StructType) -> StructType:
    """Return the recursive union of two schemas, with the fields of ``left`` first."""
    return _combine_types(left, right, (), keep_unshared=True)


def intersect_schemas(left: StructType, right: StructType) -> StructType:
    """Return the recursive intersection of two schemas."""
    return _combine_types(left, right, (), keep_unshared=False)


def _combine_types(
    left: DataType, right: DataType, path: tuple[str, ...], keep_unshared: bool
) -> DataType:
    match left, right:
        case StructType(), StructType():
            if _mixes_typed_and_schemaless(left, right) or _mixes_typed_and_schemaless(
                right, left
            ):
                raise SchemaConflictError(
                    "schemaless documents cannot be mixed with typed ones"
                )
            fields = []
            for field in left:
                if field.name in right.names:
                    right_type = right[field.name].dataType
                    dtype = _combine_types(
                        field.dataType, right_type, (*path, field.name), keep_unshared
                    )
                    fields.append(StructField(field.name, dtype, True, field.metadata))
                elif keep_unshared:
                    fields.append(field)
            if keep_unshared:
                fields += [field for field in right if field.name not in left.names]
            return _make_nullable(StructType(fields))
        case ArrayType(), ArrayType():
            return ArrayType(
                _combine_types(left.elementType, right.elementType, path, keep_unshared)
            )
        case MapType(), MapType() if left.keyType == right.keyType:
            value_type = _combine_types(
                left.valueType, right.valueType, path, keep_unshared
            )
            return MapType(left.keyType, value_type)
    if left != right:
        raise SchemaConflictError(
            f"{'.'.join(path)} is {left.simpleString()} on one side"
            f" and {right.simpleString()} on the other"
        )
    return left


def _mixes_typed_and_schemaless(left: StructType, right: StructType) -> bool:
    """Check whether ``left`` is schemaless and ``right`` has typed data fields.

    Underscore-prefixed fields are internal metadata and are compatible with either layout.
    """
    has_data_fields = any(not name.startswith("_") for name in right.names)
    return is_schemaless(left) and not is_schemaless(right) and has_data_fields
