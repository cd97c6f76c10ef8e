"""Conform documents to a sink table's schema without changing any values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import StructType

from docferry.errors import SchemaConflictError
from docferry.functions.keys import KEY
from docferry.functions.schemas import (
    EXTRA_FIELDS,
    SCHEMALESS,
    declared_schema,
    is_schemaless,
    to_storage_schema,
    merge_schemas,
)
from docferry.operators.lines import LineFormat, parse_lines, encode_tagged_line


def conform_to_sink_schema(documents: DataFrame, sink_schema: StructType) -> DataFrame:
    """Return the documents with a schema that can be merged with ``sink_schema``.

    Compatible documents are returned unchanged. For a schemaless sink, documents become bodies
    with ``_types``. For a typed sink, a field is written to its column if the type matches exactly,
    and otherwise to ``_extra``, which is stored and exported like a schemaless body.
    """
    try:
        merge_schemas(sink_schema, documents.schema)
    except SchemaConflictError:
        return _convert_via_tagged_json(
            documents, _build_target_schema(documents.schema, sink_schema)
        )
    return documents


def _build_target_schema(
    source_schema: StructType, sink_schema: StructType
) -> StructType:
    if is_schemaless(sink_schema):
        return SCHEMALESS
    sink_names = {name.lower() for name in sink_schema.names}
    source_fields = (
        [] if is_schemaless(source_schema) else declared_schema(source_schema)
    )
    new_fields = [
        field for field in source_fields if field.name.lower() not in sink_names
    ]
    return to_storage_schema(
        StructType([*declared_schema(sink_schema), *new_fields, *EXTRA_FIELDS])
    )


def _convert_via_tagged_json(documents: DataFrame, schema: StructType) -> DataFrame:
    line_format = LineFormat(schema, tagged=True)
    lines = documents.select(encode_tagged_line(documents.schema).alias("raw_text"))
    conversion_error = raise_error(
        concat(lit("a value has no tagged form: "), "raw_text")
    )
    key = when(col("reason").isNull(), col(KEY)).otherwise(conversion_error)
    value_columns = [
        col("document")[name].alias(name)
        for name in line_format.stored_schema.names[1:]
    ]
    parsed = parse_lines(lines, line_format)
    return parsed.select(key.alias(KEY), *value_columns).to(line_format.stored_schema)
