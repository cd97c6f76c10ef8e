"""Line deduplication across documents, in built-in expressions only."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    sha2,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from docferry.functions.expressions import let
from docferry.llm.frames import (
    alias_passthrough_columns,
    require_positive,
    restore_passthrough_columns,
)
from docferry.llm.words import WHITE_SPACE
from docferry.runtime import materialize

# The occurrences of one line are shared among this many groups.
_NUM_SALTS = 1024


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Drop from ``text`` the lines that at least ``min_documents`` documents hold.

    Lines end at line feeds. They are compared by the SHA-256 of their key: the line without ASCII
    white space at its ends and with A-Z in lower case. Keys of fewer than ``min_length`` code
    points always stay. With ``keep_first``, so do all lines of a key in the smallest ``doc_id``
    that holds it. Adds ``n_lines``, counted before dropping, and ``n_dropped``.

    Every row comes back, and no rows give no rows. A null or empty text is one empty line and stays
    as it is; a text that loses every line becomes empty. Long texts and lines are taken whole. Rows
    with the same id count as one document, and so do all rows without an id, which come after the
    others. Other columns pass through, unless they are named like a result.
    """
    require_positive(min_documents=min_documents)
    text = col("text")
    # The hash tells apart different texts under one id.
    version = struct(col("doc_id"), xxhash64("text").alias("text_hash")).alias(
        "version"
    )
    rows = docs.select(*alias_passthrough_columns(docs.columns), version, text)

    key = btrim(col("line"), lit(WHITE_SPACE))
    folded = translate(key, string.ascii_uppercase, string.ascii_lowercase)
    hashed = (
        rows.select(
            "version", posexplode_outer(_split_lines(text)).alias("position", "line")
        )
        .filter(length(key) >= min_length)
        .select("version", "position", unhex(sha2(folded, 256)).alias("line_hash"))
    )
    dropped = (
        _find_duplicate_lines(
            materialize(hashed, "line-hashes"), min_documents, keep_first
        )
        .groupBy("version")
        .agg(collect_set("position").alias("dropped"))
    )

    untouched = col("dropped").isNull() | text.isNull()
    results = {
        "text": when(untouched, text).otherwise(
            let(_split_lines(text), _reassemble_text)
        ),
        "n_lines": array_size(_split_lines(text)).cast("long"),
        "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("long"),
    }
    return restore_passthrough_columns(
        rows.join(dropped, "version", "left"), docs.columns, results
    )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _reassemble_text(lines: Column) -> Column:
    kept = array_except(sequence(lit(0), array_size(lines) - 1), col("dropped"))
    return array_join(transform(kept, lambda position: lines[position]), "\n")


def _find_duplicate_lines(
    hashed: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """The occurrences to drop. A line's counts meet in one task, but its occurrences never do."""
    doc_id = col("version.doc_id")
    holder = struct(doc_id.isNull().alias("last"), doc_id)
    salted = hashed.withColumn("salt", pmod(xxhash64(doc_id), lit(_NUM_SALTS)))
    line = Window.partitionBy("line_hash")
    frequent = (
        salted.repartition("line_hash", "salt")
        .groupBy("line_hash", "salt")
        .agg(count_distinct(holder).alias("holders"), F.min(doc_id).alias("first_id"))
        .withColumns(
            {
                "holders": F.sum("holders").over(line),
                "first_id": F.min("first_id").over(line),
            }
        )
        .filter(col("holders") >= min_documents)
    )
    repeated = salted.join(frequent, ["line_hash", "salt"])
    return (
        repeated.filter(~doc_id.eqNullSafe(col("first_id"))) if keep_first else repeated
    )
