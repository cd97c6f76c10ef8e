"""Tests for schema inference and lossless conversion between schemaless and typed tables."""

import json

from pyspark.sql.types import LongType, StructType

from docferry import SCHEMALESS, attach_table, convert_to_schemaless, convert_to_typed
from docferry.functions.field_paths import resolve_field
from docferry.operators.typed_conversion import infer_typed_schema
from tests import brute_force as slow
from tests.support import collect_sorted_rows, create_df, read_input_rows


def test_infers_types_from_values_at_each_path(spark):
    def make_body(n):
        return {
            "count": n,
            "price": n if n % 2 else n + 0.5,
            "mixed": n if n % 2 else "text",
            "items": [{"on": True}],
            "counters": {f"name{n}": 1},
        } | ({"rare": 1} if n == 0 else {})

    rows = [(str(n), json.dumps(make_body(n))) for n in range(200)]
    schema = infer_typed_schema(create_df(spark, "_id string, body string", *rows))
    expected = StructType.fromDDL("""count bigint, counters map<string, bigint>,
           items array<struct<on boolean, _rest map<string, variant>>>,
           mixed variant, price double, _rest map<string, variant>""")
    assert schema == expected


def test_typed_round_trip_preserves_all_values(spark, data_dir, tmp_path, sink):
    def extract_leaf_values(text):
        document = slow.parse_strict_object(text)
        if document is None:
            return text
        return {
            pointer: (slow.json_type(leaf), leaf)
            for pointer, leaf in slow.iter_leaves(document)
        }

    source = str(tmp_path / "loose")
    attach_table(spark, f"{data_dir}/loose_docs.parquet", source, schema=SCHEMALESS)
    typed = convert_to_typed(spark, source, str(tmp_path / "typed"))
    restored = collect_sorted_rows(convert_to_schemaless(spark, typed.path, sink))
    expected = {
        row["_id"]: extract_leaf_values(row["body"])
        for row in read_input_rows(data_dir, "loose_docs")
    }
    assert {key: extract_leaf_values(body) for key, body in restored} == expected


def test_infers_all_common_fields_in_wide_and_deeply_nested_documents(spark):
    nested_doc = json.loads('{"d":' * 10 + "1" + "}" * 10)
    body = json.dumps({f"f{n}": n for n in range(400)} | nested_doc)
    schema = infer_typed_schema(
        create_df(spark, "_id string, body string", ("a", body))
    )
    assert set(schema.names) == {"d", "_rest", *(f"f{n}" for n in range(400))}
    assert resolve_field(schema, ".".join("d" * 10))[1] == LongType()
