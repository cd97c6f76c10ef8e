"""Tests for resumable and differential backups, restore verification and replica repair."""

import pytest

from docferry import (
    apply_differential,
    backup_by_split,
    backup_differential,
    export_json,
    read_manifest,
    read_table,
    repair_replica,
    restore_export,
    restore_split_backup,
    with_durations,
)
from docferry.errors import (
    SinkExistsError,
    SourceNotFoundError,
    IncompleteOutputError,
    VerificationError,
)
from tests.support import (
    attached_table,
    collect_sorted_rows,
    create_df,
    write_parquet,
    split_table,
    read_export_files,
)

SCHEMA = "_id string, n int"
BOUNDARIES = ["2", "4", "7"]
ROWS = [("1", 1), ("2", 2), ("3", 3), ("9", 9)]


@pytest.fixture(scope="module")
def source(spark):
    return attached_table(create_df(spark, SCHEMA, *ROWS), BOUNDARIES)


def test_interrupted_backup_resumes_without_rewriting_completed_splits(
    spark, source, tmp_path, sink
):
    backup_dir = tmp_path / "backup"
    assert not backup_by_split(spark, source.path, str(backup_dir), max_splits=2)
    with pytest.raises(IncompleteOutputError):
        restore_split_backup(spark, str(backup_dir), sink)
    with pytest.raises(SinkExistsError):
        backup_by_split(spark, write_parquet(source.read()), str(backup_dir))

    mtimes_before = {
        file: file.stat().st_mtime_ns for file in backup_dir.rglob("part-*")
    }
    assert backup_by_split(spark, source.path, str(backup_dir))
    assert mtimes_before == {file: file.stat().st_mtime_ns for file in mtimes_before}
    for entry in read_manifest(spark, str(backup_dir)).collect():
        files = (backup_dir / entry.folder).glob("part-*")
        assert entry.n_bytes == sum(file.stat().st_size for file in files)
    assert (
        collect_sorted_rows(restore_split_backup(spark, str(backup_dir), sink).table)
        == ROWS
    )


def test_modified_split_fails_only_restores_that_read_it(spark, source, tmp_path, sink):
    backup_dir = tmp_path / "backup"
    backup_by_split(spark, source.path, str(backup_dir))
    (last_split,) = backup_dir.glob("*/split_no=3")
    (last_split / "part-stray.txt").write_text('{"_id":"8"}\n')
    with pytest.raises(VerificationError):
        restore_split_backup(spark, str(backup_dir), sink)
    assert (
        collect_sorted_rows(
            restore_split_backup(spark, str(backup_dir), sink, "2", "1").table
        )
        == ROWS[:2]
    )


def test_restore_rejects_export_with_too_few_documents(spark, source, tmp_path, sink):
    export_dir = str(tmp_path / "files")
    export_json(spark, source.path, export_dir)
    with pytest.raises(VerificationError):
        restore_export(spark, export_dir, sink, n_docs=len(ROWS) + 1)
    with pytest.raises(SourceNotFoundError):
        read_table(spark, sink)


@pytest.mark.parametrize("old_rows", [ROWS, [], [("1", 1), ("2", None), ("5", 5)]])
def test_differential_backup_syncs_snapshot_with_source(spark, source, sink, old_rows):
    snapshot = attached_table(create_df(spark, SCHEMA, *old_rows), BOUNDARIES)
    backup_differential(spark, source.path, snapshot.path, sink)
    assert collect_sorted_rows(apply_differential(spark, sink, snapshot.path)) == ROWS


def test_repair_rewrites_only_mismatched_splits(spark, source):
    rows = [("1", 1, "kept"), ("2", -2, "lost"), ("3", 3, "kept"), ("5", 5, "lost")]
    replica = split_table(
        create_df(spark, f"{SCHEMA}, label string", *rows), BOUNDARIES
    )
    repaired = repair_replica(spark, source.path, replica.path)
    assert collect_sorted_rows(repaired.table) == [
        rows[0],
        ("2", 2, None),
        rows[2],
        ("9", 9, None),
    ]
    assert collect_sorted_rows(repaired.report) == [
        (0, 0, 0, 0),
        (1, 0, 1, 0),
        (2, 0, 0, 1),
        (3, 1, 0, 0),
    ]
    assert repaired.table.split_folders[0] == replica.split_folders[0]
    assert (
        repair_replica(spark, source.path, replica.path).table.version
        == repaired.table.version
    )


def test_repair_of_mostly_stale_replica_leaves_matching_split_in_base(spark, source):
    replica = attached_table(
        create_df(spark, SCHEMA, ("1", 1), ("2", -2), ("5", 5)), BOUNDARIES
    )
    repaired = repair_replica(spark, source.path, replica.path).table
    assert (collect_sorted_rows(repaired), repaired.splits_in_base) == (ROWS, {0})


def test_differential_backup_adds_new_fields_to_snapshot(spark, source, sink):
    snapshot = attached_table(
        create_df(spark, "_id string, label string", ("1", "old"), ("5", "gone"))
    )
    backup_differential(spark, source.path, snapshot.path, sink)
    expected = [("1", "old", None), *[(key, None, n) for key, n in ROWS[1:]]]
    assert (
        collect_sorted_rows(apply_differential(spark, sink, snapshot.path)) == expected
    )


@pytest.mark.parametrize("rows", [[], [("a", None, 5, None)]])
def test_restore_recovers_schema_and_rows_from_export_alone(
    spark, tmp_path, sink, rows
):
    df = create_df(
        spark, "_id string, z array<struct<d date>>, wait bigint, a binary", *rows
    )
    df = df.to(with_durations(df.schema, ["wait"]))
    export_json(spark, df, str(tmp_path / "first"))
    restored = restore_export(spark, str(tmp_path / "first"), sink)
    assert (restored.schema, collect_sorted_rows(restored)) == (df.schema, rows)
    export_json(spark, sink, str(tmp_path / "second"))
    assert sum(read_export_files(tmp_path / "second"), []) == sum(
        read_export_files(tmp_path / "first"), []
    )
