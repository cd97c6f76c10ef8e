"""Reports that compare candidate key fields for imports and sort fields for exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from docferry.functions.field_paths import resolve_field
from docferry.functions.json_values import object_schema
from docferry.functions.keys import KEY
from docferry.functions.oversized_json import READABLE, with_readable_json
from docferry.operators.layout import Layout
from docferry.operators.lines import with_parsed_json
from docferry.operators.ordering import slice_index, with_exclusive_prefix_sum
from docferry.runtime import create_local_dataframe


def key_field_report(lines: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Report what an import would reject or overwrite with each candidate ``key_field``.

    Returns n_usable, n_rejected, n_keys, n_repeated_keys and max_lines_per_key. Each line is parsed
    once for all candidates.
    """
    paths = [candidate.split(".") for candidate in candidates]
    readable = with_readable_json(lines, col("raw_text"))
    parsed, root = with_parsed_json(
        readable, col(READABLE), object_schema(path[0] for path in paths)
    )
    per_key = (
        parsed.filter(root.parsed.isNotNull())
        .select(
            "line_id",
            array(*[root.member(*path).key() for path in paths]).alias("keys"),
        )
        .distinct()
        .select(posexplode_outer("keys").alias("candidate", "key"))
        .groupBy("candidate", "key")
        .count()
    )
    usable_count = when(col("key").isNotNull(), col("count"))
    totals = per_key.groupBy("candidate").agg(
        F.sum(usable_count).alias("n_usable"),
        F.sum(when(usable_count.isNull(), col("count"))).alias("n_rejected"),
        count("key").alias("n_keys"),
        count_if(usable_count > 1).alias("n_repeated_keys"),
        F.max(usable_count).alias("max_lines_per_key"),
    )
    schema = "candidate int, key_field string"
    candidate_names = create_local_dataframe(
        lines.sparkSession, enumerate(candidates), schema
    )
    return candidate_names.join(totals, "candidate", "left").drop("candidate").fillna(0)


def sort_field_report(
    documents: DataFrame, layout: Layout, candidates: Sequence[str], slices: int
) -> DataFrame:
    """Report how ``slices`` export files would span the splits for each candidate ``sort_field``.

    Returns slice_no, n_docs, n_splits, top_split_no and top_split_docs. All candidates are ranked
    in a single sort, in which each occupies a contiguous range of rows.
    """
    fields = [resolve_field(documents.schema, candidate) for candidate in candidates]
    if slices < 1 or not fields or any(data_type is None for _, data_type in fields):
        raise ValueError(
            "slices must be positive and every candidate a field of the documents"
        )
    routed = layout.assign(
        documents.select(
            KEY, *[value.alias(f"v{i}") for i, (value, _) in enumerate(fields)]
        )
    )
    indices = range(len(fields))
    exploded = routed.withColumn("candidate", explode(lit(list(indices)))).withColumns(
        {f"v{i}": when(col("candidate") == i, col(f"v{i}")) for i in indices}
    )
    sort_key = struct("candidate", *[f"v{i}" for i in indices], KEY).alias("order")
    ranked, n_rows = with_exclusive_prefix_sum(
        exploded.select(sort_key, "split_no"), col("order"), lit(1), "before"
    )

    n_docs = n_rows // len(fields)
    per_split = ranked.groupBy(
        get(lit(list(candidates)), col("order.candidate")).alias("sort_field"),
        slice_index(col("before") % max(n_docs, 1), n_docs, slices).alias("slice_no"),
        "split_no",
    ).count()
    return per_split.groupBy("sort_field", "slice_no").agg(
        F.sum("count").alias("n_docs"),
        count("*").cast("int").alias("n_splits"),
        max_by("split_no", struct("count", -col("split_no"))).alias("top_split_no"),
        F.max("count").alias("top_split_docs"),
    )
