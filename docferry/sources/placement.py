"""Derive the physical positions of documents from their files, for auditing a layout.

No rows are sorted: a row's position is its index in its file or block plus the row count of the
preceding ones. One count per block is collected, which is no more than Spark holds to plan the scan.
"""

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring_index

from docferry.runtime import create_local_dataframe, materialize
from docferry.sources.table import Table


def with_storage_position(table: Table) -> DataFrame:
    """Return the documents with ``split_no`` and the 1-based ``pos_in_split`` and ``stored_pos``.

    These give the split directory that contains each document and its position in the split and
    in the table, with splits read in order and their files sorted by name.
    """
    if not table.in_key_order:
        raise ValueError(f"{table.path} is not laid out by split")
    if not table.folders:
        position = lit(0).cast("long")
        position_cols = {
            "split_no": lit(0),
            "pos_in_split": position,
            "stored_pos": position,
        }
        return table.read().withColumns(position_cols)

    documents = table.read().select(
        "*",
        substring_index("_metadata.file_path", "/", -4).alias("_file"),
        (col("_metadata.row_index") + 1).alias("_row"),
    )
    split_by_dir = {folder: split for split, folder in table.split_folders.items()}
    row_counts = documents.groupBy("_file").count().collect()

    file_offsets = []
    rows_per_split = Counter()
    total_rows = 0
    for split, file, n_rows in sorted(
        (split_by_dir[f.rpartition("/")[0]], f, n) for f, n in row_counts
    ):
        file_offsets.append((file, split, rows_per_split[split], total_rows))
        rows_per_split[split] += n_rows
        total_rows += n_rows
    schema_ddl = "_file string, split_no int, pos_in_split bigint, stored_pos bigint"
    return (
        documents.join(
            create_local_dataframe(table.spark, file_offsets, schema_ddl), "_file"
        )
        .withColumns(
            {name: col(name) + col("_row") for name in ("pos_in_split", "stored_pos")}
        )
        .drop("_file", "_row")
    )


def with_line_position(lines: DataFrame) -> DataFrame:
    """Replace the ``line_id`` from ``read_lines`` with file_no, block_no, line_no and pos.

    Files and their input blocks are numbered in order from 0. ``line_no`` is the 1-based position
    within a file, and ``pos`` is the position across all files. The rows are materialized once,
    so pass only the required columns.
    """
    # Serial numbers are not stable across scans, so both steps below must read the same rows.
    materialized_df = materialize(
        lines.select("line_id.*", *lines.drop("line_id").columns), "lines"
    )
    block_stats = (
        materialized_df.groupBy("file", "block")
        .agg(F.min("serial"), count("*"))
        .collect()
    )

    block_offsets = []
    lines_per_file = Counter()
    total_lines = 0
    for file, block, first_serial, n_lines in sorted(block_stats):
        offsets = (
            lines_per_file[file] + 1 - first_serial,
            total_lines + 1 - first_serial,
        )
        lines_per_file[file] += n_lines
        total_lines += n_lines
        block_offsets.append(
            (file, block, len(lines_per_file) - 1, len(block_offsets), *offsets)
        )
    schema_ddl = "file string, block bigint, file_no int, block_no int, line_no bigint, pos bigint"
    return (
        materialized_df.join(
            create_local_dataframe(
                materialized_df.sparkSession, block_offsets, schema_ddl
            ),
            ["file", "block"],
        )
        .withColumns({name: col(name) + col("serial") for name in ("line_no", "pos")})
        .drop("file", "block", "serial")
    )


def with_value_span(positioned_df: DataFrame, value_col: str) -> DataFrame:
    """Add ``first_pos`` and ``last_pos``, the position range of lines with the same ``value_col``.

    The join key includes the block as well as the value, so frequent values do not cause skew.
    """
    value_window = Window.partitionBy(value_col)
    spans_df = (
        positioned_df.groupBy("block_no", value_col)
        .agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
        .select(
            col("block_no").alias("_block_no"),
            col(value_col).alias("_value"),
            F.min("first").over(value_window).alias("first_pos"),
            F.max("last").over(value_window).alias("last_pos"),
        )
    )
    join_condition = (col("block_no") == col("_block_no")) & col(value_col).eqNullSafe(
        col("_value")
    )
    return positioned_df.join(spans_df, join_condition).drop("_block_no", "_value")
