"""Tests that copies between tables with different schemas preserve value types on export."""

import pytest

from docferry import SCHEMALESS, copy_table, create_table, export_json, restore_export
from docferry.operators.lines import encode_tagged_line
from docferry.queries.workspace import Workspace
from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    attached_table,
    collect_sorted_rows,
    create_df,
    collect_records,
)


def export_documents_by_id(table):
    encoded_df = table.read().select(encode_tagged_line(table.schema))
    documents = [slow.load(line) for (line,) in encoded_df.collect()]
    return {document.pop("_id"): document for document in documents}


@pytest.mark.parametrize("name", ["typed_docs", "user_docs"])
def test_typed_documents_round_trip_through_schemaless_table(
    spark, data_dir, tmp_path, sink, name
):
    source = copy_table(
        spark, Workspace(spark, data_dir).table(name), str(tmp_path / "typed")
    )
    schemaless = copy_table(
        spark, source.path, create_table(spark, f"{sink}-loose", SCHEMALESS).path
    )
    assert export_documents_by_id(schemaless) == export_documents_by_id(source)

    round_trip_df = copy_table(
        spark, schemaless.path, create_table(spark, sink, source.schema).path
    ).read()
    assert round_trip_df.filter("_extra != '{}'").isEmpty()
    assert_same_rows(
        collect_records(round_trip_df.select(source.schema.names)),
        collect_records(source.read()),
    )


def test_fields_conflicting_with_sink_schema_are_preserved_in_extra_column(
    spark, tmp_path, sink
):
    schema = "_id string, n int, N2 int, on boolean"
    source = attached_table(create_df(spark, schema, ("a", 1, 2, True)))
    target = attached_table(
        create_df(spark, "_id string, n string, n2 int", ("b", "text", 3))
    )
    merged = copy_table(spark, source.path, target.path)
    assert collect_sorted_rows(merged.read().drop("_types")) == [
        ("a", None, None, True, '{"n":1,"N2":2}'),
        ("b", "text", 3, None, None),
    ]
    conflicting_fields = {"n": {"$int": "1"}, "N2": {"$int": "2"}}
    assert export_documents_by_id(merged)["a"] == conflicting_fields | {
        "n2": None,
        "on": True,
    }

    projected = copy_table(spark, merged.path, str(tmp_path / "trimmed"), fields="n")
    assert export_documents_by_id(projected) == {
        "a": {"n": {"$int": "1"}},
        "b": {"n": "text"},
    }
    export_json(spark, merged.path, str(tmp_path / "files"))
    assert export_documents_by_id(
        restore_export(spark, str(tmp_path / "files"), sink)
    ) == export_documents_by_id(merged)


def test_value_without_tagged_encoding_fails_copy_and_leaves_sink_unchanged(
    spark, sink
):
    source = attached_table(spark.sql("SELECT 'a' AS _id, DATE '+10000-01-01' AS day"))
    schemaless = create_table(spark, sink, SCHEMALESS)
    with pytest.raises(Exception, match="no tagged form"):
        copy_table(spark, source.path, sink)
    assert collect_sorted_rows(schemaless.open(spark, sink)) == []
