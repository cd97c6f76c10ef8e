"""Jobs that convert between schemaless and typed tables."""

from pyspark.sql import SparkSession

from docferry.functions.schemas import is_schemaless
from docferry.jobs.tables import new_table, open_source
from docferry.operators.typed_conversion import (
    MIN_SHARE,
    VERBATIM,
    infer_typed_schema,
    to_schemaless,
    to_typed,
)
from docferry.runtime import ensure_min_parallelism
from docferry.sources.table import Table


def convert_to_typed(
    spark: SparkSession, source: str, sink: str, min_share: float = MIN_SHARE
) -> Table:
    """Infer a schema from all documents and write them as a typed table to enable column pruning.

    A member gets a column if it appears in at least ``min_share`` of its parent objects. The source
    is read twice, without a shuffle. The conversion is lossless: see ``operators.typed_conversion``
    for how rare and mixed-type members are stored.
    """
    source_table = open_source(spark, source, sink)
    if not is_schemaless(source_table.schema):
        raise ValueError(f"{source} is already typed")
    source_df = ensure_min_parallelism(source_table.read())
    typed_df = to_typed(source_df, infer_typed_schema(source_df, min_share))
    return (
        new_table(spark, sink, typed_df.schema, source_table.boundaries)
        .with_base(typed_df)
        .publish()
    )


def convert_to_schemaless(spark: SparkSession, source: str, sink: str) -> Table:
    """Reverse ``convert_to_typed``. Values are preserved, but their JSON formatting may differ."""
    source_table = open_source(spark, source, sink)
    if VERBATIM not in source_table.schema.names:
        raise ValueError(f"{source} was not written by convert_to_typed")
    schemaless_df = to_schemaless(source_table.read())
    return (
        new_table(spark, sink, schemaless_df.schema, source_table.boundaries)
        .with_base(schemaless_df)
        .publish()
    )
