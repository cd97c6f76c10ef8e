"""Tests for table creation, upserts and read isolation."""

import random
import shutil

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from docferry import (
    SCHEMALESS,
    KeyRange,
    Table,
    attach_table,
    compact_table,
    copy_table,
    create_presplit_table,
    create_table,
    resplit_table,
    unused_folders,
)
from docferry.errors import (
    ConcurrentWriteError,
    SchemaConflictError,
    SinkExistsError,
    SourceNotFoundError,
)
from docferry.sources.upsert import upsert
from tests.support import (
    attached_table,
    collect_sorted_rows,
    create_df,
    local_path,
    write_parquet,
    split_table,
    read_keys_by_split,
)

SCHEMA = "_id string, n int"
BOUNDARIES = ["2", "4", "7"]
ROWS = [("0", 0), ("10", 10), ("2", 2), ("4", 4), ("9", 9)]


@pytest.fixture(params=[attached_table, split_table])
def table(request, spark):
    return request.param(create_df(spark, SCHEMA, *ROWS), BOUNDARIES)


def test_split_lower_boundary_is_inclusive(spark):
    table = split_table(create_df(spark, SCHEMA, *ROWS[::-1]), BOUNDARIES)
    assert read_keys_by_split(table) == {0: ["0", "10"], 1: ["2"], 2: ["4"], 3: ["9"]}


def test_key_range_read_prunes_splits(spark):
    table = split_table(create_df(spark, SCHEMA, *ROWS), BOUNDARIES)
    documents = table.read(KeyRange("3", "4"))
    assert collect_sorted_rows(documents) == [("4", 4)]
    assert {file.split("/")[-2] for file in documents.inputFiles()} == {
        "_split=1",
        "_split=2",
    }


def test_upsert_rewrites_only_affected_splits(spark, table):
    merged = upsert(table, create_df(spark, SCHEMA, ("4", None), ("5", 5))).publish()
    assert collect_sorted_rows(merged) == [*ROWS[:3], ("4", None), ("5", 5), ("9", 9)]
    assert {
        split for split, _ in merged.split_folders.items() - table.split_folders.items()
    } == {2}


def test_upsert_can_delete_all_rows_in_split(spark, table):
    deletes_df = create_df(
        spark, "_id string, gone boolean", ("4", True), ("nobody", True)
    )
    merged = upsert(table, deletes_df, delete_if=col("gone")).publish()
    assert collect_sorted_rows(merged) == [row for row in ROWS if row[0] != "4"]


def test_staged_write_is_not_visible_until_published(spark, table):
    staged = upsert(table, create_df(spark, SCHEMA, ("5", 5)))
    assert collect_sorted_rows(Table.open(spark, table.path)) == ROWS
    staged.publish()
    assert ("5", 5) in collect_sorted_rows(Table.open(spark, table.path))
    assert collect_sorted_rows(Table.open(spark, table.path, table.version)) == ROWS


def test_second_concurrent_write_is_rejected(spark, table):
    first, second = (upsert(table, create_df(spark, SCHEMA, ("5", n))) for n in (1, 2))
    first.publish()
    with pytest.raises(ConcurrentWriteError):
        second.publish()
    assert ("5", 1) in collect_sorted_rows(Table.open(spark, table.path))


def test_random_upserts_match_dict_updates(spark, table):
    rng, expected = random.Random(3), dict(ROWS)
    for step in range(5):
        updates = {str(rng.randrange(12)): step for _ in range(4)}
        upsert(table, create_df(spark, SCHEMA, *updates.items())).publish()
        expected |= updates
        table = Table.open(spark, table.path)
        assert collect_sorted_rows(table) == sorted(expected.items())
    in_range = [row for row in sorted(expected.items()) if "2" <= row[0] <= "7"]
    assert collect_sorted_rows(table.read(KeyRange("2", "7"))) == in_range


def test_only_compaction_moves_untouched_splits_out_of_attached_data(spark):
    table = attached_table(create_df(spark, SCHEMA, *ROWS), BOUNDARIES)
    loaded = upsert(table, create_df(spark, SCHEMA, *ROWS[2:])).publish()
    assert loaded.splits_in_base == {0}
    compacted = compact_table(spark, table.path)
    assert read_keys_by_split(compacted) == {
        0: ["0", "10"],
        1: ["2"],
        2: ["4"],
        3: ["9"],
    }
    assert compacted.split_folders.items() >= loaded.split_folders.items()
    assert compact_table(spark, table.path).version == compacted.version


def test_resplit_preserves_documents_and_unchanged_splits(spark, table):
    resplit = resplit_table(spark, table.path, ["1", "2", "4", "7"])
    assert collect_sorted_rows(resplit) == ROWS
    assert read_keys_by_split(resplit).items() >= {0: ["0"], 1: ["10"]}.items()
    assert resplit.split_folders.get(4) == table.split_folders.get(3)


def test_deleting_unused_folders_preserves_table_data(spark, table):
    upsert(table, create_df(spark, SCHEMA, ("never published", 0)))
    for n in (1, 2):
        table = upsert(table, create_df(spark, SCHEMA, ("2", n))).publish()
    unused = unused_folders(spark, table.path)
    assert len(unused) >= 2
    for folder in unused:
        shutil.rmtree(local_path(folder))
    assert collect_sorted_rows(Table.open(spark, table.path)) == ROWS


def test_presplit_creates_empty_table_and_skips_existing_table(spark, table, sink):
    clone = create_presplit_table(spark, table.path, sink)
    assert (clone.schema, clone.boundaries, collect_sorted_rows(clone)) == (
        table.schema,
        BOUNDARIES,
        [],
    )
    assert create_presplit_table(spark, sink, table.path).version == table.version


def test_empty_schemaless_table_stays_schemaless_when_copied(spark, tmp_path, sink):
    empty = create_table(spark, str(tmp_path / "empty"), SCHEMALESS)
    assert copy_table(spark, empty.path, sink).schema == SCHEMALESS


def test_attached_partitioned_parquet_supports_schema_evolution(spark, tmp_path, sink):
    data_path = str(tmp_path / "by n")
    create_df(spark, SCHEMA, *ROWS).write.partitionBy("n").parquet(data_path)
    attach_table(spark, data_path, sink, BOUNDARIES)
    merged = copy_table(
        spark, write_parquet(create_df(spark, "_id string, more int", ("4", 1))), sink
    )
    assert collect_sorted_rows(merged) == [
        (k, None, 1) if k == "4" else (k, n, None) for k, n in ROWS
    ]


def test_presplit_computes_boundaries_from_data(spark, table, sink):
    assert create_presplit_table(spark, table.path, sink, splits=3).boundaries == [
        "2",
        "9",
    ]


def test_schema_merge_adds_nested_fields_and_rejects_type_changes(spark, sink):
    table = create_table(spark, sink, StructType.fromDDL("_id string, a struct<x int>"))
    evolved = table.with_fields(StructType.fromDDL("b int, a struct<y int>"))
    assert evolved.schema == StructType.fromDDL(
        "_id string, a struct<x int, y int>, b int"
    )
    for conflicting in (StructType.fromDDL("a struct<x string>"), SCHEMALESS):
        with pytest.raises(SchemaConflictError):
            table.with_fields(conflicting)


def test_rejects_missing_table_missing_key_column_and_existing_sink(spark, sink):
    documents = create_df(spark, SCHEMA, *ROWS)
    with pytest.raises(SourceNotFoundError):
        Table.open(spark, sink)
    with pytest.raises(ValueError, match="no string column _id"):
        attach_table(spark, write_parquet(documents.select("n")), sink)
    create_table(spark, sink, documents.schema)
    for existing_path in (sink, write_parquet(documents)):
        with pytest.raises(SinkExistsError):
            create_table(spark, existing_path, documents.schema)
