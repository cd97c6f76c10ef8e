"""The bulk upsert that every load uses to merge documents by key into a table's splits."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from docferry.functions.expressions import column_named
from docferry.functions.keys import KEY
from docferry.operators.key_spread import RANGE, estimate_key_distribution
from docferry.operators.winners import deduplicate_by_precedence, deduplicate_hot_keys
from docferry.sources.table import ARRIVAL, SPLIT, Table

_log = logging.getLogger(__name__)


def upsert(
    table: Table,
    documents: DataFrame,
    precedence: Sequence[str] = (ARRIVAL,),
    delete_if: Column | None = None,
) -> Table:
    """Insert or replace whole documents, and return the table's new, uncommitted snapshot.

    For each key, the existing or incoming document with the highest ``precedence`` is kept; if it
    matches ``delete_if``, the key is deleted. Both arguments may reference columns that the table
    does not store. ``documents`` is read several times, so cache it if it is expensive to compute.

    Incoming documents and existing documents in the affected splits go through one range shuffle,
    which co-locates equal keys and leaves the files in key order. Partitions follow the key
    distribution rather than the split boundaries, so a hot split is written by many tasks. Other
    splits are not rewritten. A table with no boundaries yet gets evenly sized splits.
    """
    extra_fields = [
        field for field in documents.schema if field.name not in table.schema.names
    ]
    aligned_df = documents.to(StructType([*table.schema, *extra_fields]))
    incoming_df = aligned_df.withColumn(ARRIVAL, lit(table.version + 1))

    keys_df = incoming_df.select(KEY)
    incoming_counts = count_incoming_rows_per_split(table, keys_df)
    if not incoming_counts:
        return table
    splits = set(incoming_counts)
    existing_df = table.read(splits=splits)
    n_rows = sum(incoming_counts.values()) + (
        existing_df.count() if table.folders else 0
    )
    distribution = estimate_key_distribution(
        keys_df.union(existing_df.select(KEY)), n_rows
    )
    _log.info(
        "merging %d rows into %s in %d tasks",
        n_rows,
        table.path,
        distribution.ranges.count,
    )
    if table.unsplit:
        table = replace(
            table, layout=distribution.splits, unsplit=distribution.splits.count == 1
        )
        splits = range(table.layout.count)

    candidates_df = deduplicate_hot_keys(incoming_df, distribution.hot_keys, precedence)
    candidates_df = table.layout.assign(
        candidates_df.unionByName(existing_df, allowMissingColumns=True), into=SPLIT
    )
    merged_df = deduplicate_by_precedence(
        distribution.shuffle(candidates_df), precedence, (SPLIT, KEY, RANGE)
    )
    if delete_if is not None:
        merged_df = merged_df.filter(~delete_if.eqNullSafe(True))
    return table.with_splits(
        merged_df.select(*map(column_named, table.schema.names), SPLIT), splits
    )


def count_incoming_rows_per_split(table: Table, documents: DataFrame) -> dict[int, int]:
    """Return the incoming row count for each split that receives at least one document."""
    return dict(
        table.layout.assign(documents.select(KEY)).groupBy("split_no").count().collect()
    )


def drop_stale_documents(
    table: Table, documents: DataFrame, precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate incoming documents by key, dropping any that do not outrank the existing one.

    The ``precedence`` columns must be stored in the table. An ``upsert`` of the result skips every
    split that received only stale documents.
    """
    rank = struct(*map(column_named, precedence))
    existing_df = table.read(splits=count_incoming_rows_per_split(table, documents))
    existing_ranks_df = existing_df.select(
        col(KEY).alias("_rival_key"), rank.alias("_rival_rank")
    )
    is_stale = (col(KEY) == col("_rival_key")) & (rank <= col("_rival_rank"))
    return deduplicate_by_precedence(documents, precedence).join(
        existing_ranks_df, is_stale, "left_anti"
    )
