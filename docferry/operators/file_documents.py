"""Split whole files into one row per document, so later import steps can treat them as lines.

Each input row has ``file_id`` (the file's position in load order), ``file_name`` and ``content``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, posexplode, struct, when

from docferry.functions.json_files import split_json_documents, salvage_json_fragments
from docferry.functions.keys import KEY

REFUSED_FILE = "refused_file"
DAMAGED = "damaged"


def extract_valid_file_lines(files: DataFrame) -> DataFrame:
    """Return one line per document. A malformed file becomes a single rejected line."""
    parsed = files.withColumn("documents", split_json_documents(col("content")))
    exploded_texts = posexplode(coalesce("documents", array("content"))).alias(
        "index", "raw_text"
    )
    reason = when(col("documents").isNull(), REFUSED_FILE)
    return (
        parsed.withColumn("reason", reason)
        .select("file_id", "file_name", "reason", exploded_texts)
        .select(_line_id(), "file_name", "reason", "raw_text")
    )


def extract_salvaged_file_lines(files: DataFrame, key_field: str = KEY) -> DataFrame:
    """Return one line per intact document in any file, and one rejected line per corrupt fragment."""
    fragments = salvage_json_fragments(col("content"), key_field.split(".")[0])
    return files.select(
        "file_id", "file_name", posexplode(fragments).alias("index", "piece")
    ).select(
        _line_id(),
        "file_name",
        col("piece.start").alias("start"),
        when(~col("piece.intact"), DAMAGED).alias("reason"),
        col("piece.text").alias("raw_text"),
    )


def _line_id() -> Column:
    return struct("file_id", (col("index") + 1).alias("doc_no")).alias("line_id")
