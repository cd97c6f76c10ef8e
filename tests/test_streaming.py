"""Streaming jobs match their batch equivalents regardless of micro-batch order or replays."""

import json

from pyspark.sql.types import StructType

from docferry import (
    Table,
    read_table,
    stream_copy,
    stream_export,
    stream_file_audit,
    stream_import,
)
from docferry.sources.json_text import read_lines
from tests.support import (
    attached_table,
    collect_sorted_rows,
    create_df,
    local_path,
    plan_of,
    split_table,
    read_keys_by_split,
)

LINE_SCHEMA = "line_id bigint, file_name string, raw_text string"
DOCUMENT_SCHEMA = "_id string, n int"


class FileStreamSource:
    """A Parquet input directory that feeds a streaming job with its own checkpoint."""

    def __init__(self, spark, folder, schema, start):
        self._spark = spark
        self._columns = schema
        self._start = start
        self._inbox = folder / "inbox"
        self._checkpoint = folder / "checkpoint"

    def deliver(self, *rows):
        """Append ``rows`` as one micro-batch and run the job until all available input is processed."""
        batch_df = create_df(self._spark, self._columns, *rows).coalesce(1)
        batch_df.write.mode("append").parquet(str(self._inbox))
        self._run()

    def replay_last_batch(self):
        """Rerun the job, simulating a crash between writing the last batch and its checkpoint commit."""
        last_commit = max((self._checkpoint / "commits").glob("[0-9]*"))
        for file in last_commit.parent.glob(f"*{last_commit.name}*"):
            file.unlink()
        assert self._run().lastProgress["batchId"] == int(last_commit.name)

    def _run(self):
        stream_df = self._spark.readStream.schema(self._columns).parquet(
            str(self._inbox)
        )
        query = self._start(stream_df, str(self._checkpoint))
        query.awaitTermination()
        return query


def make_line_row(line_id, key, n):
    return line_id, "load.json", json.dumps({"_id": key, "n": n})


def test_earlier_line_never_overwrites_later_line(spark, tmp_path):
    sink = attached_table(
        create_df(spark, DOCUMENT_SCHEMA, ("a", 0), ("b", 0), ("c", 0)), ["b"]
    ).path
    options = {"quarantine": str(tmp_path / "rejected")}
    source = FileStreamSource(
        spark,
        tmp_path,
        LINE_SCHEMA,
        lambda df, ckpt: stream_import(df, sink, ckpt, **options),
    )
    source.deliver(
        make_line_row(5, "a", 5), make_line_row(4, "a", 4), make_line_row(1, "b", 1)
    )
    assert collect_sorted_rows(read_table(spark, sink).drop("_line_id")) == [
        ("a", 5),
        ("b", 1),
        ("c", 0),
    ]

    source.deliver(
        make_line_row(2, "a", 2), make_line_row(3, "b", 3), make_line_row(6, None, 6)
    )
    source.replay_last_batch()
    assert collect_sorted_rows(read_table(spark, sink).drop("_line_id")) == [
        ("a", 5),
        ("b", 3),
        ("c", 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(options["quarantine"]).select("line_id")
    ) == [(6,)]


def test_upsert_rewrites_only_splits_with_newer_records(spark, tmp_path):
    seeded = split_table(
        create_df(spark, DOCUMENT_SCHEMA, ("a", 0), ("b", 0), ("c", 0)), ["b", "c"]
    )
    source = FileStreamSource(
        spark,
        tmp_path,
        LINE_SCHEMA,
        lambda df, ckpt: stream_import(df, seeded.path, ckpt),
    )
    source.deliver(
        make_line_row(5, "a", 5), make_line_row(4, "a", 4), make_line_row(1, "b", 1)
    )
    after_first = Table.open(spark, seeded.path)
    source.deliver(make_line_row(2, "a", 2), make_line_row(3, "b", 3))
    after_second = Table.open(spark, seeded.path)

    assert (
        read_keys_by_split(after_first)
        == read_keys_by_split(after_second)
        == {0: ["a"], 1: ["b"], 2: ["c"]}
    )
    assert (
        after_second.split_folders[0]
        == after_first.split_folders[0]
        != seeded.split_folders[0]
    )
    assert after_second.split_folders[2] == seeded.split_folders[2]
    assert "Exchange" not in plan_of(after_second.read())


def test_stale_version_never_overwrites_newer_version(spark, tmp_path, sink):
    options = {"schema": StructType.fromDDL(DOCUMENT_SCHEMA), "version_field": "n"}
    source = FileStreamSource(
        spark,
        tmp_path,
        LINE_SCHEMA,
        lambda df, ckpt: stream_import(df, sink, ckpt, **options),
    )
    source.deliver(
        make_line_row(1, "a", 7), make_line_row(2, "b", None), make_line_row(3, "c", 1)
    )
    source.deliver(
        make_line_row(4, "a", 6), make_line_row(0, "b", 0), make_line_row(5, "c", 1)
    )
    assert collect_sorted_rows(read_table(spark, sink)) == [
        ("a", 7, 1),
        ("b", 0, 0),
        ("c", 1, 5),
    ]


def test_stream_copy_upserts_later_batches(spark, tmp_path, sink):
    source = FileStreamSource(
        spark,
        tmp_path,
        DOCUMENT_SCHEMA,
        lambda df, ckpt: stream_copy(df, sink, ckpt, "c", "b"),
    )
    source.deliver(("a", 1), ("b", 1), ("c", 1))
    source.deliver(("b", None), ("d", 2))
    source.replay_last_batch()
    assert collect_sorted_rows(read_table(spark, sink)) == [("b", None), ("c", 1)]


def test_stream_export_ignores_replays_and_uncommitted_files(spark, tmp_path, sink):
    source = FileStreamSource(
        spark, tmp_path, "_id string", lambda df, ckpt: stream_export(df, sink, ckpt)
    )
    source.deliver(("a",))
    (local_path(sink) / "part-unfinished.txt").write_text('{"_id":"b"}\n')
    source.deliver(("b",))
    source.replay_last_batch()
    lines = collect_sorted_rows(read_lines(spark, sink).select("raw_text"))
    assert lines == [('{"_id":"a"}',), ('{"_id":"b"}',)]


def test_file_audit_counts_replayed_batch_once(spark, tmp_path, sink):
    source = FileStreamSource(
        spark, tmp_path, LINE_SCHEMA, lambda df, ckpt: stream_file_audit(df, sink, ckpt)
    )
    source.deliver(
        make_line_row(1, "a", 1), make_line_row(1, "a", 1), (2, "load.json", " ")
    )
    source.deliver(
        make_line_row(1, "a", 1), make_line_row(3, None, 3), (4, "load.json", "{")
    )
    source.replay_last_batch()
    assert collect_sorted_rows(read_table(spark, sink).drop("_id")) == [
        ("load.json", 1, 1, 1, 1, 2)
    ]


def test_file_audit_classifies_deeply_nested_json_like_import(spark, tmp_path, sink):
    deep_array = "[" * 1_100 + "]" * 1_100
    lines = [
        f'{{"_id":"a","n":{deep_array}}}',
        f'{{"n":{deep_array}}}',
        f'{{"_id":"b","n":[{deep_array}}}',
    ]
    source = FileStreamSource(
        spark, tmp_path, LINE_SCHEMA, lambda df, ckpt: stream_file_audit(df, sink, ckpt)
    )
    source.deliver(
        *[(line_id, "load.json", text) for line_id, text in enumerate(lines)]
    )
    assert collect_sorted_rows(read_table(spark, sink).drop("_id")) == [
        ("load.json", 0, 1, 1, 1, 0)
    ]
