"""Dry runs that preview the effect of an import or a batch of copy requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    replace,
    size,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from docferry.functions.expressions import column_named
from docferry.functions.json_trees import member_paths, path_types
from docferry.functions.keys import KEY
from docferry.functions.schemas import BODY, is_schemaless
from docferry.operators.layout import Layout
from docferry.operators.lines import filter_keyed_lines
from docferry.operators.requests import covering_blocks, enclosing_blocks, assign_slots


def import_preview(lines: DataFrame, stored: DataFrame, layout: Layout) -> DataFrame:
    """Count the documents an import would insert, replace or leave unchanged in each split.

    Returns n_lines, n_inserted, n_replaced, n_untouched and max_lines_per_key per split.
    """
    line_keys = filter_keyed_lines(lines).select(KEY, "line_id").distinct()
    per_key = (
        line_keys.unionByName(stored.select(KEY), allowMissingColumns=True)
        .groupBy(KEY)
        .agg(
            count("line_id").alias("n"),
            bool_or(col("line_id").isNull()).alias("is_stored"),
        )
    )
    is_incoming = col("n") > 0
    is_stored = col("is_stored")
    per_split = (
        layout.assign(per_key)
        .groupBy("split_no")
        .agg(
            F.sum("n").alias("n_lines"),
            count_if(~is_stored).alias("n_inserted"),
            count_if(is_incoming & is_stored).alias("n_replaced"),
            count_if(~is_incoming).alias("n_untouched"),
            F.max("n").alias("max_lines_per_key"),
        )
    )
    return layout.with_empty_splits(per_split, zeros=per_split.columns)


def request_preview(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the documents in each copy request's range, and how many have each requested path.

    Returns request_id, path, low_key, high_key, n_in_range and n_with_path. A request for all
    fields has the single path ``''``. Each document is read once, however many requests cover it.
    A typed document has a path if the value at that path is non-null.
    """
    slotted_requests, slots = assign_slots(requests)
    paths = when(size("paths") > 0, col("paths")).otherwise(array(lit("")))
    escaped = replace(replace("path", lit("~"), lit("~0")), lit("/"), lit("~1"))
    pointer = concat(lit("/"), translate(escaped, ".", "/"))
    # The empty pointer refers to the document root, so it counts every document in range.
    root_and_path = array(lit(""), when(col("path") == "", "").otherwise(pointer))
    request_pointers = slotted_requests.withColumn("path", explode(paths)).select(
        "*", posexplode(root_and_path).alias("is_path", "pointer")
    )

    doc_pointer = explode(array_append(_selectable_pointers(documents), "")).alias(
        "pointer"
    )
    per_block = (
        slots.assign(documents, into="_slot")
        .select(col("_slot").alias("slot"), doc_pointer)
        .groupBy("pointer", "slot")
        .count()
        .join(request_pointers, "pointer", "left_semi")
        .select("pointer", "count", inline(enclosing_blocks(col("slot"), slots)))
        .groupBy("pointer", "width", "block")
        .agg(F.sum("count").alias("n"))
    )
    return (
        request_pointers.select("*", inline(covering_blocks(slots)))
        .join(per_block, ["pointer", "width", "block"], "left")
        .fillna(0, ["n"])
        .groupBy("request_id", "path", "low_key", "high_key")
        .agg(
            F.sum(col("n") * (1 - col("is_path"))).alias("n_in_range"),
            F.sum(col("n") * col("is_path")).alias("n_with_path"),
        )
    )


def _selectable_pointers(documents: DataFrame) -> Column:
    """Return the JSON Pointers of the paths that a field list can select in each document."""
    if is_schemaless(documents.schema):
        return member_paths(col(BODY))
    # Paths in typed documents traverse arrays, so array positions are stripped.
    body = to_json(
        struct(*map(column_named, documents.columns)), {"ignoreNullFields": "true"}
    )
    paths = path_types(body, position="~*")["path"]
    return array_distinct(transform(paths, lambda path: replace(path, lit("/~*"))))
