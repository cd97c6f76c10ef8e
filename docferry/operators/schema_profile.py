"""Schema profiling and drift detection for JSON documents."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, inline_outer

from docferry.functions.json_trees import path_types
from docferry.functions.json_values import STRING_MAP, JsonValue, parse_object
from docferry.functions.oversized_json import READABLE, with_readable_json
from docferry.functions.schemas import BODY


def profile_paths(documents: DataFrame) -> DataFrame:
    """Compute n_values, n_docs and has_conflict per path and JSON type in schemaless documents.

    Paths are JSON Pointers with ``*`` for array indices. A path has a conflict if it has two or
    more non-null types.
    """
    counts_df = (
        documents.select(inline(path_types(col(BODY))))
        .groupBy("path", "json_type")
        .agg(F.sum("n_values").alias("n_values"), count("*").alias("n_docs"))
    )
    n_types = count_if(col("json_type") != "null").over(Window.partitionBy("path"))
    return counts_df.withColumn("has_conflict", n_types > 1)


def detect_schema_drift(
    lines: DataFrame, declared_fields: Collection[str]
) -> DataFrame:
    """Report line count and first/last send time per ``feed_id``, top-level member and JSON type.

    ``is_declared`` indicates whether a load using ``declared_fields`` would retain the member.
    """
    root = JsonValue(parse_object(col(READABLE), STRING_MAP), STRING_MAP)
    members = root.members(JsonValue.json_type).alias("members")
    # Deduplicate after parsing so that names and types are shuffled instead of the raw text.
    return (
        with_readable_json(lines, col("raw_text"))
        .select("line_id", "feed_id", "sent_at", members)
        .distinct()
        .select(
            "feed_id",
            "sent_at",
            inline_outer("members").alias("member_name", "json_type"),
        )
        .filter(col("member_name").isNotNull())
        .groupBy("feed_id", "member_name", "json_type")
        .agg(
            count("*").alias("n_lines"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
        .withColumn("is_declared", col("member_name").isin(*declared_fields))
    )
