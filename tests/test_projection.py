"""Field projection preserves nested structure and nulls."""

import pytest
from pyspark.sql.functions import lit

from docferry.functions.field_paths import build_path_tree
from docferry.operators.projection import mask_fields, project
from tests.support import assert_same_rows, create_df, collect_records

SCHEMA = """
    _id string, a struct<b int, c struct<d int, e string>>, m map<string, struct<p int, q int>>,
    xs array<struct<p int, q string>>, z string
"""
A = {"b": 1, "c": {"d": 2, "e": "e"}}
FULL_ROW = (
    "full",
    A,
    [("k", {"p": 1, "q": 2}), ("K", None)],
    [{"p": 3, "q": "q"}, None],
    "z",
)

CASES = {
    "a.b": {"a": {"b": 1}},
    "a.c.d,a.b": {"a": {"b": 1, "c": {"d": 2}}},
    "a.b,a": {"a": A},
    " z ,, a.b": {"a": {"b": 1}, "z": "z"},
    "xs.p": {"xs": [{"p": 3}, None]},
    "m.K,m.other": {"m": [("K", None)]},
    "m.k.q": {"m": [("k", {"p": None, "q": 2})]},
    "Z,nope,z.deeper,a.nope": {},
}


@pytest.fixture
def documents(spark):
    return create_df(
        spark,
        SCHEMA,
        FULL_ROW,
        ("null", None, None, None, None),
        ("thin", {}, [], [], ""),
    )


@pytest.mark.parametrize("fields", CASES)
def test_projection_preserves_nesting(documents, fields):
    rows_by_id = {
        row.pop("_id"): row for row in collect_records(project(documents, fields))
    }
    assert rows_by_id["full"] == CASES[fields]
    assert list(rows_by_id["full"]) == [
        name for name in documents.columns if name in CASES[fields]
    ]
    assert all(value is None for value in rows_by_id["null"].values())
    assert all(value is not None for value in rows_by_id["thin"].values())


@pytest.mark.parametrize("fields", CASES)
def test_masking_by_paths_column_matches_projection(documents, fields):
    paths = [field.strip().split(".") for field in fields.split(",") if field]
    masked_df = documents.select("_id", *mask_fields(documents.schema, lit(paths)))
    assert_same_rows(
        collect_records(masked_df),
        collect_records(project(documents, fields).to(documents.schema)),
    )


@pytest.mark.parametrize("fields", [None, "", " , ", []])
def test_empty_field_list_selects_all_fields(documents, fields):
    assert project(documents, fields) is documents


def test_parent_path_subsumes_child_paths_in_any_order():
    assert (
        build_path_tree("a.b.c,a.b,x")
        == build_path_tree(["x", "a.b", "a.b.c"])
        == {"a": {"b": {}}, "x": {}}
    )
