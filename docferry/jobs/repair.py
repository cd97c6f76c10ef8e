"""Reconciliation of a replica with its source table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from docferry.functions.keys import KEY
from docferry.functions.schemas import intersect_schemas
from docferry.jobs.tables import open_existing_table, open_source
from docferry.operators.comparison import (
    CHANGED,
    EXTRA,
    MISSING,
    STATUS,
    compute_changeset,
    compare_digests,
)
from docferry.runtime import materialize
from docferry.sources.table import Table
from docferry.sources.upsert import upsert


@dataclass(frozen=True)
class RepairResult:
    """The repaired replica and a per-split report of n_inserted, n_replaced and n_deleted."""

    table: Table
    report: DataFrame


def repair_replica(spark: SparkSession, source: str, replica: str) -> RepairResult:
    """Insert, replace and delete documents so that the replica matches the source.

    Documents are compared on the fields common to both tables, and the replica keeps its schema.
    Digests identify out-of-sync splits without shuffling documents; only those splits are joined
    and rewritten. Unchanged documents keep their replica-only fields.
    """
    source_table = open_source(spark, source, replica)
    replica_table = open_existing_table(spark, replica)
    layout = replica_table.layout
    source_df = source_table.read().to(
        intersect_schemas(replica_table.schema, source_table.schema)
    )

    digests = compare_digests(source_df, replica_table.read(), layout)
    stale_splits = [
        row.split_no
        for row in digests.filter(~col("in_sync")).select("split_no").collect()
    ]
    diff_df = compute_changeset(
        layout.restrict(source_df, stale_splits),
        replica_table.read(splits=stale_splits),
    )
    changeset = materialize(diff_df, "repair")
    if stale_splits:
        replica_table = upsert(
            replica_table, changeset, delete_if=col(STATUS) == EXTRA
        ).publish()

    metrics = {"n_inserted": MISSING, "n_replaced": CHANGED, "n_deleted": EXTRA}
    split_counts = (
        layout.assign(changeset.select(KEY, STATUS))
        .groupBy("split_no")
        .agg(
            *[
                count_if(col(STATUS) == status).alias(name)
                for name, status in metrics.items()
            ]
        )
    )
    return RepairResult(
        replica_table, layout.with_empty_splits(split_counts, zeros=metrics)
    )
