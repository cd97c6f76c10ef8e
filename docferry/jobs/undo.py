"""Roll back a single load while preserving later writes.

An undoable load tags its documents with its load ID and writes an undo log next to the table. The
log has one row per written key, holding the previous document or a marker that none existed. Later
writes replace the whole document, including the tag, so the tag identifies what remains of a load.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import BooleanType, StructField, StructType

from docferry.errors import SourceNotFoundError
from docferry.functions.keys import KEY
from docferry.jobs.tables import open_existing_table
from docferry.operators.lines import LOAD_ID
from docferry.runtime import materialize
from docferry.sources.table import Table
from docferry.sources.upsert import count_incoming_rows_per_split, upsert

RESTORED = "restored"
DELETED = "deleted"
OVERWRITTEN = "overwritten"

_EXISTED = "_existed"


@dataclass(frozen=True)
class UndoResult:
    """The table after the rollback, and the ``outcome`` for each key the load wrote."""

    table: Table
    outcomes: DataFrame


def write_undo_log(
    table: Table, documents: DataFrame, load_id: str
) -> tuple[Table, DataFrame]:
    """Write a load's undo log. Return the unpublished table listing it and the tagged documents."""
    existing_df = table.read(splits=count_incoming_rows_per_split(table, documents))
    keys_df = documents.select(KEY).distinct()
    undo_df = keys_df.join(existing_df.withColumn(_EXISTED, lit(True)), KEY, "left")
    undo_df.write.parquet(_undo_log_path(table, load_id))

    tagged_df = documents.withColumn(LOAD_ID, lit(load_id))
    progress = {**table.progress, "loads": [*table.progress.get("loads", []), load_id]}
    return (
        replace(table, progress=progress).with_fields(tagged_df.select(LOAD_ID).schema),
        tagged_df,
    )


def undo_load(spark: SparkSession, sink: str, load_id: str) -> UndoResult:
    """Roll back an import that ran with ``undoable=True``.

    A document last written by this load is ``restored`` to its previous version, or ``deleted`` if
    the load inserted it. A document that has since been ``overwritten`` is left unchanged. Loads
    can be undone in any order, and the operation is idempotent.
    """
    table = open_existing_table(spark, sink)
    loads = table.progress.get("loads", [])
    undone = table.progress.get("undone_loads", [])
    if load_id not in loads:
        raise SourceNotFoundError(f"{sink} has no undoable load {load_id}")

    undo_df = _read_undo_log(table, load_id)
    existing_df = table.read(splits=count_incoming_rows_per_split(table, undo_df))
    live_df = existing_df.filter(col(LOAD_ID) == load_id).select(
        KEY, lit(True).alias("_is_left")
    )
    # The previous version may come from a load that has since been rolled back.
    for earlier_id in reversed(
        [load for load in loads[: loads.index(load_id)] if load in undone]
    ):
        is_undone = col(LOAD_ID).eqNullSafe(earlier_id)
        prior_df = _read_undo_log(table, earlier_id).join(
            undo_df.filter(is_undone), KEY, "left_semi"
        )
        undo_df = materialize(
            undo_df.filter(~is_undone).unionByName(prior_df), "undo-record"
        )

    outcome = (
        when(col("_is_left").isNull(), OVERWRITTEN)
        .when(col(_EXISTED), RESTORED)
        .otherwise(DELETED)
    )
    plan_df = materialize(
        undo_df.join(live_df, KEY, "left").withColumn("_outcome", outcome), "undo"
    )
    if load_id not in undone:
        changes_df = plan_df.filter(col("_outcome") != OVERWRITTEN)
        table = upsert(table, changes_df, delete_if=col("_outcome") == DELETED)
        table = table.publish(undone_loads=[*undone, load_id])
    return UndoResult(table, plan_df.select(KEY, col("_outcome").alias("outcome")))


def _read_undo_log(table: Table, load_id: str) -> DataFrame:
    schema = StructType([*table.schema, StructField(_EXISTED, BooleanType())])
    return table.spark.read.schema(schema).parquet(_undo_log_path(table, load_id))


def _undo_log_path(table: Table, load_id: str) -> str:
    return f"{table.path}.undo/{load_id}"
