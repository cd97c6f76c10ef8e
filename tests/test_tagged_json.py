"""Tests that tagged JSON preserves all types through an export/import round trip."""

import json

import pytest
from pyspark.sql.functions import to_json
from pyspark.sql.types import StructType

from docferry import SCHEMALESS, export_json, import_json, with_durations
from docferry.operators.lines import LineFormat, parse_lines, encode_tagged_line
from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    create_df,
    create_lines_df,
    write_parquet,
    collect_records,
)


def round_trip(documents, tmp_path):
    spark = documents.sparkSession
    export_dir = str(tmp_path / "files")
    sink = str(tmp_path / "back")
    export_json(spark, documents, export_dir)
    return import_json(
        spark, export_dir, sink, schema=documents.schema, tagged=True
    ).table.read()


def test_round_trip_preserves_nested_and_uncommon_types(spark, tmp_path):
    documents = spark.sql("""
        SELECT 'full' AS _id,
               map(7, array(named_struct('day', DATE '0001-01-01', 'x', -0.0D), NULL)) AS by_int,
               array(map('$only', map('$$deep', 1Y)), map()) AS tag_like_keys,
               named_struct('$long', '5') AS tag_like_field,
               named_struct('a.b', 1S, 'say "hi"', X'00FF') AS odd_names,
               INTERVAL '-3 04:05:06.000007' DAY TO SECOND AS wait,
               CAST('0.00000000000000000001' AS decimal(38, 20)) AS tiny,
               array(double('NaN'), double('-inf'), 4.9E-324D, NULL) AS doubles
        """).unionByName(
        create_df(spark, "_id string", ("bare",)), allowMissingColumns=True
    )
    expected = collect_records(spark.read.parquet(write_parquet(documents)))
    assert_same_rows(collect_records(round_trip(documents, tmp_path)), expected)


def test_round_trip_preserves_variant_fields(spark, tmp_path):
    documents = spark.sql(
        """SELECT 'a' AS _id, parse_json('{"$long":["1",2.5,null]}') AS any"""
    )
    restored = round_trip(documents, tmp_path).select(to_json("any"))
    assert collect_sorted_rows(restored) == [('{"$long":["1",2.5,null]}',)]


def test_durations_are_encoded_with_interval_tag(spark):
    documents = create_df(spark, "_id string, wait bigint, count bigint", ("a", 5, 5))
    (line,) = documents.select(
        encode_tagged_line(with_durations(documents.schema, ["wait"]))
    ).first()
    assert json.loads(line) == {
        "_id": "a",
        "wait": {"$interval": "5"},
        "count": {"$long": "5"},
    }
    with pytest.raises(ValueError, match="not a bigint"):
        with_durations(documents.schema, ["_id"])


@pytest.mark.parametrize(
    ("line", "key", "reason"),
    [
        ({"n": {"$long": "-12"}}, "-12", None),
        ({"n": {"$long": "12"}, "on": "yes"}, "12", "bad_value"),
        ({"n": {"$long": "12"}, "list": 3}, "12", "bad_value"),
        ({"n": {"$long": "12"}, "list": [None, {"$int": "x"}]}, "12", "bad_value"),
        ({"n": {"$int": "12"}}, None, "bad_key"),
        ({"on": True}, None, "no_key"),
    ],
)
def test_parse_lines_extracts_tagged_key_and_rejection_reason(spark, line, key, reason):
    schema = StructType.fromDDL("_id string, n bigint, on boolean, list array<int>")
    parsed = parse_lines(
        create_lines_df(spark, line), LineFormat(schema, "n", tagged=True)
    )
    assert collect_sorted_rows(parsed.select("_id", "reason")) == [(key, reason)]


def test_typed_export_can_be_imported_as_schemaless(spark, sink):
    tagged_doc = {
        "_id": "a",
        "n": {"$int": "1"},
        "day": {"$date": "2020-01-02"},
        "x": {"$$y": 2.50},
    }
    lines = create_lines_df(spark, tagged_doc, {"_id": "b", "n": {"$huge": "1"}})
    imported = import_json(spark, lines, sink, schema=SCHEMALESS, tagged=True)
    ((key, body, types),) = collect_sorted_rows(imported.table)
    assert dict(types) == {"/n": "$int", "/day": "$date"}
    assert (key, slow.load(body)) == (
        "a",
        {"n": 1, "day": "2020-01-02", "x": {"$y": 2.5}},
    )
    assert collect_sorted_rows(
        spark.read.parquet(imported.quarantine).select("reason")
    ) == [("bad_value",)]
