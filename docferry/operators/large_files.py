"""Extract JSON documents from files of any formatting and size.

Each file is read in blocks and split into fragments at every ``{``. Three running totals determine
whether a fragment starts inside a string, its nesting depth, and which document it belongs to.
Each total is a window sum within the block plus the sums of the file's preceding blocks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    length,
    lit,
    max_by,
    min_by,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    rtrim,
    sort_array,
    struct,
    substr,
    translate,
    when,
)

from docferry.functions.json_values import STRING_TOKEN, is_object
from docferry.functions.oversized_json import (
    oversized_text_or_null,
    parse_oversized_json,
)
from docferry.operators.file_documents import REFUSED_FILE
from docferry.runtime import materialize

PIECE_SEPARATOR = "{"

_BLOCK_COLUMNS = ["file", "block"]
_WHITE_SPACE = " \t\r\n"


def extract_large_file_lines(fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one line per document, and the validation result for each file.

    ``fragments`` is the output of ``read_pieces`` with ``PIECE_SEPARATOR``. A file is valid
    (``sound``) if it contains only strict JSON objects and whitespace, or a single array of such
    objects. All text in an invalid file is rejected, and its ``n_docs`` is 0.
    """
    numbered = materialize(_with_document_no(fragments), "numbered-pieces")
    documents = materialize(
        _assemble_documents(numbered, _find_unbalanced_files(numbered)), "documents"
    )
    files = materialize(_validate_files(documents), "files")
    lines = documents.join(files, "file_name").select(
        "line_id",
        "file_name",
        when(~col("sound"), REFUSED_FILE).alias("reason"),
        concat_ws("", "text", when(~col("sound"), col("after"))).alias("raw_text"),
    )
    return lines, files


def _with_document_no(fragments: DataFrame) -> DataFrame:
    without_escapes = regexp_replace("raw_text", r"\\.", "")
    with_counts = fragments.select(
        "line_id.*",
        "raw_text",
        "file_bytes",
        _count_occurrences(without_escapes, '"').alias("quotes"),
        _count_closing_braces(col("raw_text")).alias("closes"),
        _count_closing_braces(concat(lit('"'), "raw_text")).alias(
            "closes_if_in_string"
        ),
    )
    # Materialize because blocks are only stable within one scan, and later steps need the same ones.
    df = _with_running_total(
        materialize(with_counts, "pieces"), "quotes", col("quotes")
    )

    follows_brace = (col("block") > 0) | (row_number().over(_block_window()) > 1)
    df = df.withColumn("follows_brace", follows_brace)
    in_string = col("quotes_before") % 2 == 1
    opening_braces = (col("follows_brace") & ~in_string).cast("int")
    closing_braces = when(in_string, col("closes_if_in_string")).otherwise(
        col("closes")
    )
    df = _with_running_total(df, "depth", opening_braces - closing_braces)

    df = _with_running_total(
        df, "starts", opening_braces * (col("depth_before") == 0).cast("int")
    )
    return df.withColumn("document_no", col("starts_before") + col("starts"))


def _find_unbalanced_files(fragments: DataFrame) -> DataFrame:
    """Return files with unbalanced quotes or braces, or whose fragments do not sum to the file size.

    The line reader silently drops a byte order mark, and a separator at the very end of a file.
    """
    n_bytes = F.sum(octet_length("raw_text") + col("follows_brace").cast("int"))
    is_unbalanced = (
        (F.sum("quotes") % 2 == 1)
        | (F.sum("depth") != 0)
        | (F.min(col("depth_before") + col("depth")) < 0)
        | (n_bytes != F.max("file_bytes"))
    )
    per_file = fragments.groupBy("file").agg(is_unbalanced.alias("is_unbalanced"))
    return materialize(per_file.filter("is_unbalanced"), "unbalanced-files")


def _assemble_documents(fragments: DataFrame, unbalanced_files: DataFrame) -> DataFrame:
    """Build each document's ``text`` and trailing text (``after``). Document 0 is the preamble."""
    fragment_text = concat_ws(
        "", when(col("follows_brace"), PIECE_SEPARATOR), "raw_text"
    )
    sorted_fragments = sort_array(
        collect_list(struct("block", "serial", fragment_text.alias("text")))
    )
    text = col("text")
    is_document = (
        is_object(text)
        | parse_oversized_json(oversized_text_or_null(text))["body"].isNotNull()
    )
    is_valid = when(col("document_no") == 0, text == "").otherwise(is_document)
    part = when(col("is_unbalanced"), col("block")).alias("part")
    return (
        # The rest of an unbalanced file can look like one document, so also group it by block.
        fragments.join(unbalanced_files, "file", "left")
        .groupBy("file", "document_no", part)
        .agg(array_join(sorted_fragments["text"], "").alias("whole"))
        .withColumn("text", rtrim("whole", lit(_WHITE_SPACE + "[,]")))
        .select(
            struct("file", "document_no", "part").alias("line_id"),
            col("file").alias("file_name"),
            "text",
            substr("whole", length(text) + 1).alias("after"),
            (col("part").isNull() & is_valid).alias("is_sound"),
        )
    )


def _validate_files(documents: DataFrame) -> DataFrame:
    doc_no = col("line_id.document_no")
    delimiter = translate("after", _WHITE_SPACE, "")
    n_docs = F.max(doc_no)
    prefix = min_by(delimiter, doc_no)
    suffix = max_by(delimiter, doc_no)
    is_sequence = bool_and(delimiter == "")
    is_array = (
        (prefix == "[") & (suffix == "]") & (count_if(delimiter == ",") == n_docs - 1)
    )
    is_empty_array = (prefix == "[]") & (n_docs == 0)
    is_valid = bool_and("is_sound") & (is_sequence | is_array | is_empty_array)
    return documents.groupBy("file_name").agg(
        is_valid.alias("sound"), when(is_valid, n_docs).otherwise(0).alias("n_docs")
    )


def _with_running_total(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name``, and its exclusive prefix sum per file as ``{name}_before``."""
    df = df.withColumn(name, value)
    block_running_total = F.sum(F.sum(name)).over(
        Window.partitionBy("file").orderBy("block")
    )
    offsets = df.groupBy(_BLOCK_COLUMNS).agg(
        (block_running_total - F.sum(name)).alias("_offset")
    )
    local_prefix_sum = F.sum(name).over(_block_window()) - col(name)
    return (
        df.withColumn("_in_block", local_prefix_sum)
        .join(materialize(offsets, "block-offsets"), _BLOCK_COLUMNS)
        .withColumn(f"{name}_before", col("_offset") + col("_in_block"))
        .drop("_offset", "_in_block")
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy(_BLOCK_COLUMNS).orderBy("serial")


def _count_closing_braces(text: Column) -> Column:
    """Count unquoted closing braces. ``text`` must start outside a string but may end inside one."""
    return _count_occurrences(
        regexp_replace(concat(text, lit('"')), STRING_TOKEN, ""), "}"
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))
