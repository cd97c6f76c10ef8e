"""Tests that exports are atomic and that sorted exports produce ordered, balanced files."""

import json

import pytest
from pyspark.sql.functions import col, raise_error, when

from docferry import SCHEMALESS, export_json, export_sorted
from docferry.errors import SinkExistsError, SourceNotFoundError, IncompleteOutputError
from docferry.runtime import session_settings
from docferry.sources.json_text import read_export
from docferry.sources.placement import with_line_position
from tests.support import collect_sorted_rows, create_df, local_path, read_export_files


def test_sorted_export_spreads_skewed_value_across_balanced_files_with_mixed_keys(
    spark, sink
):
    value = when(col("id") < 6_000, 5).when(col("id") < 7_900, col("id") % 10)
    df = spark.range(8_000).select(
        col("id").cast("string").alias("_id"), value.alias("v")
    )
    export_sorted(spark, df, sink, num_split=4, field="v")

    files = [[json.loads(line) for line in lines] for lines in read_export_files(sink)]
    values = [
        int(line["v"]["$long"]) if line["v"] else -1
        for lines in files
        for line in lines
    ]
    assert len(values) == 8_000 and values == sorted(values)
    assert len(files) == 8 and max(map(len, files)) < 1_500
    assert len({line["_id"][0] for line in files[4]}) == 9


def test_schemaless_sort_orders_other_types_then_strings_then_numbers(spark, sink):
    sorted_values = ["[]", '"10"', '"9"', "-1e999", "9", "10.5"]
    rows = [
        (str(i), f'{{"a":{{"b":{value}}}}}') for i, value in enumerate(sorted_values)
    ]
    df = create_df(spark, "_id string, body string", *rows[::-1]).to(SCHEMALESS)
    export_sorted(spark, df, sink, num_split=2, field="a.b")
    assert [
        json.loads(line)["_id"] for line in sum(read_export_files(sink), [])
    ] == list("012345")


@pytest.mark.parametrize(
    ("num_split", "field"),
    [(0, "n"), (-1, "n"), (None, "n"), (1, "field1"), (1, "tags")],
)
def test_sorted_export_rejects_invalid_arguments(spark, sink, num_split, field):
    df = create_df(spark, "_id string, n int, tags map<string, int>")
    with pytest.raises(ValueError):
        export_sorted(spark, df, sink, num_split, field)
    assert not local_path(sink).exists()


def test_export_rejects_missing_source_and_existing_sink(spark, tmp_path, sink):
    with pytest.raises(SourceNotFoundError):
        export_json(spark, str(tmp_path / "missing"), sink)
    export_json(spark, create_df(spark, "_id string", ("first",)), sink)
    with pytest.raises(SinkExistsError):
        export_json(spark, create_df(spark, "_id string", ("second",)), sink)
    assert sum(read_export_files(sink), []) == ['{"_id":"first"}']


def test_failed_export_leaves_no_output_directory(spark, sink):
    key = when(col("id") < 99, col("id").cast("string")).otherwise(raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        export_json(spark, spark.range(100).select(key.alias("_id")), sink)
    assert not local_path(sink).exists()


def test_read_export_requires_success_marker(spark, tmp_path):
    (tmp_path / "part-00000.txt").write_text('{"_id":"a"}\n')
    with pytest.raises(IncompleteOutputError):
        read_export(spark, str(tmp_path))


def test_line_positions_are_correct_when_files_span_partitions(spark, sink):
    df = spark.range(900, numPartitions=3).select(col("id").cast("string").alias("_id"))
    export_json(spark, df, sink)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        positions_df = with_line_position(read_export(spark, sink))
    exported_lines = [
        (file_no, line_no, line)
        for file_no, lines in enumerate(read_export_files(sink))
        for line_no, line in enumerate(lines, 1)
    ]
    actual = collect_sorted_rows(
        positions_df.select("pos", "file_no", "line_no", "raw_text")
    )
    assert actual == [(pos, *entry) for pos, entry in enumerate(exported_lines, 1)]
