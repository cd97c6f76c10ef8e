"""Losslessly convert schemaless documents to a single nested, typed schema.

A path with a consistent type across documents becomes a column of that type, and a path with mixed
types becomes a VARIANT. An object with mostly rare member names becomes a map. Anything else
without a column (rare members, explicit nulls, names that are not valid identifiers or differ only
in case) goes into its object's ``_rest`` overflow map.
"""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    create_map,
    expr,
    flatten,
    inline,
    is_variant_null,
    lit,
    map_concat,
    map_filter,
    regexp_replace,
    to_json,
    to_variant_object,
    transform,
    transform_values,
    try_parse_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from docferry.functions.expressions import column_named, pushdown_barrier, let
from docferry.functions.json_trees import path_types
from docferry.functions.json_values import is_object
from docferry.functions.keys import KEY
from docferry.functions.schemas import BODY, SCHEMALESS, TYPES
from docferry.runtime import create_local_dataframe, materialize

MIN_SHARE = 0.01

REST = "_rest"
# The original body, set only if it is not a JSON object, has duplicate member names, or contains
# a number that may not round-trip.
VERBATIM = "_verbatim"

# Placeholder for an array index in a JSON Pointer. Cannot collide with an escaped member name.
_ARRAY_ELEMENT_TOKEN = "~*"
_OVERFLOW_MAP_TYPE = MapType(StringType(), VariantType())

# A path gets the first column type that covers all of its observed storage classes.
_SCALAR_TYPES = [
    ({"string"}, StringType()),
    ({"boolean"}, BooleanType()),
    ({"integer", "long"}, LongType()),
    ({"integer", "double"}, DoubleType()),
]

# Numbers that a VARIANT might alter: over 38 digits, a long mantissa, a 3-digit exponent, or -0.0.
_LOSSY_NUMBER_PATTERN = (
    r"[\s:,\[](?:-?(?:[\d.]{39}|[\d.]{17,}+[eE]|[\d.]++[eE][+-]?\d{3})|-0\.0++(?!\d))"
)


def infer_typed_schema(
    documents: DataFrame, min_share: float = MIN_SHARE
) -> StructType:
    """Infer the schema for ``to_typed`` from all documents.

    A member at any depth gets a column if it appears in at least ``min_share`` of its parent
    objects; others go into ``_rest``. Only frequent paths are collected, one level at a time.
    """
    path_stats_df = materialize(_compute_path_statistics(documents), "paths")
    children = defaultdict(list)
    min_counts = {"": min_share * documents.count()}
    while min_counts:
        parents_df = create_local_dataframe(
            documents.sparkSession, min_counts.items(), "parent string, least double"
        )
        level_rows = (
            path_stats_df.join(parents_df, "parent")
            .filter("n_values >= least AND path != ''")
            .collect()
        )
        for row in sorted(level_rows, key=lambda row: (-row.n_values, row.path)):
            children[row.parent].append(row)
        min_counts = {
            row.path: min_share * row.n_values for row in level_rows if _is_struct(row)
        }
        min_counts |= {row.path: 0.0 for row in level_rows if row.classes == ["array"]}

    def infer_type(row: Row) -> DataType:
        if _is_struct(row):
            return infer_struct(row.path)
        if row.classes == ["array"]:
            return ArrayType(next(map(infer_type, children[row.path]), VariantType()))
        if row.classes == ["object"]:
            return MapType(StringType(), _infer_scalar_type(set(row.child_classes)))
        return _infer_scalar_type(set(row.classes))

    def infer_struct(path: str) -> StructType:
        struct = StructType()
        used_names = {KEY, REST, VERBATIM, TYPES}
        for child in children[path]:
            name = child.path.rpartition("/")[2]
            if name.isidentifier() and name.lower() not in used_names:
                used_names.add(name.lower())
                struct.add(name, infer_type(child))
        return struct.add(REST, _OVERFLOW_MAP_TYPE)

    return infer_struct("")


def _is_struct(row: Row) -> bool:
    """Return whether a path contains only objects, most of whose members have frequent names."""
    return row.classes == ["object"] and 2 * row.n_common > row.n_children


def _compute_path_statistics(documents: DataFrame) -> DataFrame:
    """Compute value counts and storage classes for each path and for its children.

    ``n_common`` counts the children whose names appear in at least 25% of the path's objects.
    """
    path_counts_df = materialize(
        documents.select(
            inline(path_types(col(BODY), _ARRAY_ELEMENT_TOKEN, storage_classes=True))
        )
        .filter(col("json_type") != "null")
        .groupBy("path")
        .agg(
            F.sum("n_values").alias("n_values"),
            collect_set("json_type").alias("classes"),
        )
        .withColumn("parent", regexp_replace("path", r"/[^/]*\z", "")),
        "path-counts",
    )
    children_df = path_counts_df.selectExpr(
        "parent AS path", "n_values AS n", "classes AS kinds"
    )
    child_classes = array_distinct(flatten(collect_set("kinds")))
    return (
        path_counts_df.join(children_df, "path", "left")
        .groupBy(path_counts_df.columns)
        .agg(
            zeroifnull(F.sum("n")).alias("n_children"),
            F.sum(expr("if(n * 4 >= n_values, n, 0)")).alias("n_common"),
            child_classes.alias("child_classes"),
        )
    )


def _infer_scalar_type(classes: set[str]) -> DataType:
    compatible_types = (
        data_type
        for supported, data_type in _SCALAR_TYPES
        if classes and classes <= supported
    )
    return next(compatible_types, VariantType())


def to_typed(documents: DataFrame, schema: StructType) -> DataFrame:
    """Convert schemaless documents to the schema that ``infer_typed_schema`` inferred for them."""
    root = when(is_object(col(BODY)), try_parse_json(BODY))
    converted_df = documents.withColumn(
        "typed", pushdown_barrier(_cast_from_variant(root, schema))
    )
    may_be_lossy = col("typed").isNull() | col(BODY).rlike(_LOSSY_NUMBER_PATTERN)
    verbatim = when(may_be_lossy, col(BODY)).alias(VERBATIM)
    return converted_df.select(
        KEY, "typed.*", verbatim, *{TYPES}.intersection(documents.columns)
    )


def _cast_from_variant(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            fields = [field for field in data_type if field.name != REST]
            names = [field.name for field in fields]

            def build_struct(members: Column) -> Column:
                columns = [
                    _cast_from_variant(members[f.name], f.dataType).alias(f.name)
                    for f in fields
                ]
                overflow = map_filter(
                    members, lambda k, v: ~k.isin(names) | is_variant_null(v)
                )
                return when(
                    members.isNotNull(), F.struct(*columns, overflow.alias(REST))
                )

            return let(value.try_cast(_OVERFLOW_MAP_TYPE), build_struct)
        case ArrayType(elementType=element_type):
            return transform(
                value.try_cast("array<variant>"),
                lambda item: _cast_from_variant(item, element_type),
            )
        case MapType(valueType=element_type):
            return transform_values(
                value.try_cast(_OVERFLOW_MAP_TYPE),
                lambda _, v: _cast_from_variant(v, element_type),
            )
        case VariantType():
            return when(~is_variant_null(value), value)
    return value.cast(data_type)


def to_schemaless(typed_df: DataFrame) -> DataFrame:
    """Convert the output of ``to_typed`` back to schemaless documents."""
    body_schema = StructType(
        [f for f in typed_df.schema if f.name not in (KEY, VERBATIM, TYPES)]
    )
    body = coalesce(VERBATIM, to_json(_struct_to_variant(column_named, body_schema)))
    body = body.alias(BODY, metadata=SCHEMALESS[BODY].metadata)
    return typed_df.select(KEY, body, *{TYPES}.intersection(typed_df.columns))


def _struct_to_variant(
    get_field: Callable[[str], Column], schema: StructType
) -> Column:
    fields = [field for field in schema if field.name != REST]
    entries = [
        part
        for f in fields
        for part in (lit(f.name), _cast_to_variant(get_field(f.name), f.dataType))
    ]
    non_null_fields = map_filter(
        create_map(*entries).cast(_OVERFLOW_MAP_TYPE), lambda _, v: v.isNotNull()
    )
    return to_variant_object(map_concat(non_null_fields, get_field(REST)))


def _cast_to_variant(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            return _struct_to_variant(value.getField, data_type)
        case ArrayType():
            return to_variant_object(
                transform(value, lambda v: _cast_to_variant(v, data_type.elementType))
            )
        case MapType():
            return to_variant_object(value)
    return value.cast("variant")
