"""Jobs that export a table to a folder of tagged JSON lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.types import AtomicType, VariantType

from docferry.functions.field_paths import resolve_field
from docferry.functions.json_values import read_path
from docferry.functions.keys import KEY
from docferry.functions.oversized_json import READABLE, with_readable_json
from docferry.functions.schemas import BODY, is_schemaless
from docferry.jobs.tables import open_source
from docferry.operators.lines import encode_tagged_line
from docferry.operators.ordering import BUCKET, with_bucket
from docferry.sources.json_text import write_lines

DEFAULT_SORT_FIELD = "field1"
FILES_PER_SPLIT = 2


def export_json(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    *,
    compression: str | None = None,
) -> None:
    """Write each document as one line of tagged JSON, unordered and without a shuffle.

    ``sink`` must not exist. It becomes visible only when the export is complete, and includes the
    schema for ``restore_export``. ``compression`` is one of Spark's text codecs, such as ``gzip``.
    """
    documents = _read_source(spark, source, sink)
    lines = documents.select(encode_tagged_line(documents.schema))
    write_lines(lines, sink, compression=compression, schema=documents.schema)


def export_sorted(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    num_split: int,
    field: str = DEFAULT_SORT_FIELD,
    *,
    compression: str | None = None,
) -> None:
    """Export like ``export_json``, sorted by ``field``, into at most ``2 * num_split`` files.

    Values ascend across the files in file name order. Sorting by a field unrelated to the key
    scatters the keys, so loading any one file spreads writes across all splits of a table.
    Nulls sort first. Ties are broken by a hash of the key, which lets a skewed value span several
    files and keeps the keys in those files scattered too. In a schemaless table, numbers sort
    after all other values and strings are ordered among themselves.
    """
    if not isinstance(num_split, int) or num_split < 1:
        raise ValueError(f"num_split must be a positive integer, not {num_split!r}")
    documents = _read_source(spark, source, sink)
    sortable_df, sort_value = _with_sort_value(documents, field)
    sort_cols = {"_sort_value": sort_value, "_tie": xxhash64(KEY)}
    n_files = FILES_PER_SPLIT * num_split
    # Unlike repartitionByRange, this reads only the sort field and key to compute the boundaries.
    bucketed_df = with_bucket(sortable_df, struct(*sort_cols.values()), n_files)
    # Encode before the shuffle to use all scan tasks; afterwards there is only one task per file.
    lines = bucketed_df.withColumns(
        sort_cols | {"_line": encode_tagged_line(documents.schema)}
    )
    partitioned_lines = lines.select(BUCKET, *sort_cols, "_line").repartitionById(
        n_files, BUCKET
    )
    sorted_lines = partitioned_lines.sortWithinPartitions(*sort_cols).select("_line")
    write_lines(sorted_lines, sink, compression=compression, schema=documents.schema)


def _read_source(spark: SparkSession, source: str | DataFrame, sink: str) -> DataFrame:
    return (
        source
        if isinstance(source, DataFrame)
        else open_source(spark, source, sink).read()
    )


def _with_sort_value(documents: DataFrame, field_path: str) -> tuple[DataFrame, Column]:
    if is_schemaless(documents.schema) and field_path != KEY:
        value = read_path(
            col(READABLE), field_path, lambda v: struct(v.number(), v.string())
        )
        return with_readable_json(documents, col(BODY)), value
    value, data_type = resolve_field(documents.schema, field_path)
    if not isinstance(data_type, AtomicType) or isinstance(data_type, VariantType):
        raise ValueError(f"the source has no scalar field {field_path!r} to sort by")
    return documents, value
