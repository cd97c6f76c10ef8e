"""Task retries do not affect results, and temporary data is written to shared storage."""

import json
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, struct, to_json

from docferry import backup_by_split, copy_resumably, export_sorted, import_json
from docferry.operators.layout import ListedLayout, route_keys
from docferry.runtime import shared_folder
from tests.support import (
    collect_sorted_rows,
    create_df,
    local_path,
    split_table,
    read_export_files,
)

N_ROWS = 9_000


@pytest.fixture
def flaky_rows(spark):
    """Return a DataFrame of sequential IDs whose tasks each fail midway on their first attempt."""

    def fail_once(batches):
        for batch in batches:
            yield batch.slice(0, 100)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch.slice(100)

    return spark.range(N_ROWS, numPartitions=3).mapInArrow(fail_once, "id bigint")


def test_import_recovers_from_task_failures(spark, flaky_rows, sink):
    json_col = to_json(struct((col("id") % 5_000).alias("_id"), "id"))
    lines_df = flaky_rows.select(col("id").alias("line_id"), json_col.alias("raw_text"))
    expected = {str(n % 5_000): f'{{"id":{n}}}' for n in range(N_ROWS)}
    assert collect_sorted_rows(import_json(spark, lines_df, sink).table) == sorted(
        expected.items()
    )


def test_sorting_and_ranking_recover_from_task_failures(spark, flaky_rows, sink):
    documents_df = flaky_rows.select(col("id").cast("string").alias("_id"))
    keys = sorted(map(str, range(N_ROWS)))
    export_sorted(spark, documents_df, sink, num_split=2, field="_id")
    assert [
        json.loads(line)["_id"] for line in sum(read_export_files(sink), [])
    ] == keys
    ranks = collect_sorted_rows(
        route_keys(documents_df, ListedLayout()).select("pos_in_split", "_id")
    )
    assert ranks == list(enumerate(keys, 1))


@pytest.mark.parametrize("job", [copy_resumably, backup_by_split])
def test_failed_job_resumes_without_rewriting_completed_splits(spark, sink, job):
    keys = [f"{i:02}" for i in range(48)]
    source = split_table(create_df(spark, "_id string", *zip(keys)), keys[1:])
    (file,) = local_path(source.full_path(source.split_folders[30])).glob("part-*")
    original_bytes = file.read_bytes()
    file.write_bytes(b"unreadable for now")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        job(spark, source.path, sink)
    mtimes_before = {
        part: part.stat().st_mtime_ns for part in local_path(sink).rglob("part-*")
    }
    assert len(mtimes_before) == 30

    file.write_bytes(original_bytes)
    job(spark, source.path, sink)
    mtimes_after = {
        part: part.stat().st_mtime_ns for part in local_path(sink).rglob("part-*")
    }
    assert len(mtimes_after) == 48 and mtimes_after.items() >= mtimes_before.items()


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_never_falls_back_to_local_temp_dir():
    assert (
        shared_folder(make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///a/"}))
        == "hdfs:///a"
    )
    assert shared_folder(make_fake_session("local[2]", {}))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))
