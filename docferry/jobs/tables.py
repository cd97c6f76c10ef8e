"""Create tables and manage their splits."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docferry.errors import SinkExistsError, SourceNotFoundError
from docferry.operators.layout import ListedLayout, collect_boundaries
from docferry.plans.split_points import equal_count_splits
from docferry.sources.files import Location
from docferry.sources.table import Boundaries, Table, parquet_schema
from docferry.sources.upsert import upsert


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published version of a table."""
    return Table.open(spark, path).read()


def open_source(spark: SparkSession, source: str, sink: str) -> Table:
    """Open a job's source table, raising if the sink is the source path or is nested under it."""
    if Location(spark, source).holds(Location(spark, sink)):
        raise ValueError(f"the sink {sink} must lie outside the source {source}")
    return Table.open(spark, source)


def new_table(
    spark: SparkSession, path: str, schema: StructType, boundaries: Boundaries = None
) -> Table:
    """Return an empty, unpublished table, raising if one already exists at ``path``."""
    if Table.find(spark, path, unfinished=True):
        raise SinkExistsError(f"there is already a table at {path}")
    return Table.draft(spark, path, schema, boundaries)


def create_table(
    spark: SparkSession, path: str, schema: StructType, boundaries: Boundaries = None
) -> Table:
    """Create an empty table. If ``boundaries`` is omitted, the first load determines them."""
    return new_table(spark, path, schema, boundaries).publish()


def attach_table(
    spark: SparkSession,
    parquet: str,
    path: str,
    boundaries: Boundaries = None,
    schema: StructType | None = None,
) -> Table:
    """Create a table backed by existing Parquet data, without copying it.

    The data must have a unique, non-null string ``_id``. It is never modified and must stay in
    place until every split has been rewritten. Pass ``schema`` to declare it schemaless or to mark
    duration fields.
    """
    parquet_location = Location(spark, parquet)
    if not parquet_location.exists():
        raise SourceNotFoundError(f"{parquet} does not exist")
    table = new_table(spark, path, schema or parquet_schema(spark, parquet), boundaries)
    return replace(table, base=str(parquet_location)).publish()


def create_presplit_table(
    spark: SparkSession, source: str, sink: str, splits: int | None = None
) -> Table:
    """Create an empty table with the source's schema and boundaries, unless the sink exists.

    Loading a pre-split table distributes documents over the same key ranges as the source. If
    ``splits`` is given, the boundaries instead divide the source into that many equal-count splits.
    """
    source_table = open_source(spark, source, sink)
    existing_table = Table.find(spark, sink, unfinished=True)
    if existing_table:
        return existing_table
    if splits is None:
        return create_table(spark, sink, source_table.schema, source_table.boundaries)
    split_plan = equal_count_splits(source_table.read(), splits)
    return create_table(
        spark, sink, source_table.schema, collect_boundaries(split_plan)
    )


def resplit_table(spark: SparkSession, path: str, boundaries: Iterable[str]) -> Table:
    """Repartition a table on new boundaries. Splits with unchanged key ranges are not rewritten."""
    table = open_existing_table(spark, path)
    old_splits = {bounds: split for split, bounds in enumerate(table.layout.bounds())}
    layout = ListedLayout(boundaries)
    reused = {
        new: old_splits[b] for new, b in enumerate(layout.bounds()) if b in old_splits
    }

    # New splits start empty. A reused split keeps its folder, or has no entry if it is in the base.
    folders = {new: None for new in range(layout.count) if new not in reused}
    old_folders = table.split_folders
    folders |= {
        new: old_folders[old] for new, old in reused.items() if old in old_folders
    }
    moved_df = table.read(splits=set(range(table.layout.count)) - set(reused.values()))
    target_table = replace(table, layout=layout, unsplit=False, split_folders=folders)
    return upsert(target_table, moved_df).publish()


def compact_table(spark: SparkSession, path: str) -> Table:
    """Rewrite documents still in the unsorted base Parquet data into their split folders.

    Loads rewrite only the splits they touch. The rest stay in the attached or copied base data,
    where reading a single split requires a full scan. Sorted splits are not rewritten.
    """
    table = open_existing_table(spark, path)
    return table if table.in_key_order else repartition_by_split(table).publish()


def repartition_by_split(table: Table) -> Table:
    """Return an unpublished table with all documents partitioned by split and sorted by key."""
    return upsert(replace(table, base=None), table.read(splits=table.splits_in_base))


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """List the unreferenced folders left by older table versions or unpublished jobs.

    The library never deletes them. They are safe to delete once all earlier jobs have finished.
    """
    table = Table.open(spark, path)
    return sorted(set(table.written_folders()) - set(table.folders))


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> Table:
    """Return the table at ``path``, creating it or adding missing ``schema`` fields as needed."""
    table = Table.find(spark, path) or create_table(spark, path, schema)
    evolved_table = table.with_fields(schema)
    return table if evolved_table.schema == table.schema else evolved_table.publish()


def open_existing_table(spark: SparkSession, path: str) -> Table:
    """Open a table for modification, raising if it does not exist."""
    table = Table.find(spark, path)
    if table is None:
        raise SourceNotFoundError(f"there is no table at {path}")
    return table
