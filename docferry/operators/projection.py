"""Project documents onto a list of fields. The key is always retained."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, size, when
from pyspark.sql.types import StructField, StructType

from docferry.functions.expressions import column_named
from docferry.functions.field_paths import (
    FieldList,
    project_paths,
    mask_member,
    build_path_tree,
)
from docferry.functions.json_bodies import project_json_paths
from docferry.functions.json_trees import project_decoded_paths, mask_json_paths
from docferry.functions.keys import KEY
from docferry.functions.oversized_json import oversized_text_or_null
from docferry.functions.schemas import BODY, EXTRA, TYPES, is_schemaless


def project(documents: DataFrame, fields: FieldList) -> DataFrame:
    """Select the listed paths, preserving the source nesting and field order.

    Paths are case-sensitive, missing paths are ignored, and an empty list selects all fields.
    Supports typed and schemaless documents, in both batch and streaming queries.
    """
    path_tree = build_path_tree(fields)
    if not path_tree:
        return documents
    schema = documents.schema
    json_field = BODY if is_schemaless(schema) else EXTRA
    projected_fields = {
        field.name: project_paths(
            column_named(field.name), field.dataType, path_tree[field.name]
        )
        for field in schema
        if field.name in path_tree and field.name not in (KEY, json_field, TYPES)
    }
    columns = [
        value.alias(name)
        for name, value in projected_fields.items()
        if value is not None
    ]
    if json_field in schema.names:
        projected_oversized = project_decoded_paths(
            oversized_text_or_null(col(json_field)), path_tree
        )
        projected_json = coalesce(
            projected_oversized, project_json_paths(col(json_field), path_tree)
        )
        columns.append(
            projected_json.alias(json_field, metadata=schema[json_field].metadata)
        )
    return documents.select(KEY, *columns, *{TYPES}.intersection(schema.names))


def mask_fields(schema: StructType, paths: Column) -> list[Column]:
    """Return all non-key columns, masking values not selected by each row's ``paths`` array.

    Each path is an array of field names. An empty ``paths`` array selects all fields.
    """

    def mask_field(field: StructField) -> Column:
        value = column_named(field.name)
        if field.name == TYPES:
            return value
        if field.name == (BODY if is_schemaless(schema) else EXTRA):
            masked_value = mask_json_paths(value, paths)
        else:
            masked_value = mask_member(value, field.dataType, paths, lit(field.name))
        return when(size(paths) == 0, value).otherwise(masked_value)

    return [
        mask_field(f).alias(f.name, metadata=f.metadata)
        for f in schema
        if f.name != KEY
    ]
