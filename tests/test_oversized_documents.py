"""Every job handles valid JSON that exceeds Spark's parser limits like any other document."""

import re

import pytest

from docferry import (
    SCHEMALESS,
    attach_table,
    copy_table,
    export_sorted,
    import_json,
    rekey_table,
)
from docferry.errors import DuplicateKeysError
from docferry.operators.lines import classify_lines, filter_keyed_lines
from docferry.operators.schema_profile import detect_schema_drift
from docferry.operators.shapes import cluster_shapes
from docferry.plans.field_choice import key_field_report
from tests.support import (
    collect_sorted_rows,
    create_df,
    create_lines_df,
    write_parquet,
    read_export_files,
)

# Synthetic fields: a deeply nested value, a very long number and a very long field name.
OVERSIZED_FIELDS = [
    '"a":' + "[" * 1_100 + "]" * 1_100,
    '"a":' + "9" * 1_100,
    f'"{"a" * 60_000}":true',
]
LINES = [
    f'{{"_id":"k{i}",{field},"n":{i}}}' for i, field in enumerate(OVERSIZED_FIELDS)
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Create a table of three oversized documents and a normal one, with ``o.n`` descending in key order."""
    fields = enumerate([*OVERSIZED_FIELDS, '"a":1'])
    rows = [(f"k{i}", f'{{{field},"o":{{"n":{9 - i},"x":0}}}}') for i, field in fields]
    data_path = write_parquet(create_df(spark, "_id string, body string", *rows))
    return attach_table(
        spark, data_path, str(tmp_path_factory.mktemp("source")), schema=SCHEMALESS
    )


def test_previews_accept_same_lines_as_import(spark):
    malformed_line = LINES[0].replace("[]", "[,]")
    keyless_line = f"{{{OVERSIZED_FIELDS[0]}}}"
    lines_df = create_lines_df(
        spark, *LINES, malformed_line, keyless_line, f'{{"_id":{"9" * 1_100}}}'
    )
    reasons = collect_sorted_rows(classify_lines(lines_df).select("line_id", "reason"))
    assert [reason for _, reason in reasons] == [
        None,
        None,
        None,
        "malformed",
        "no_key",
        "bad_key",
    ]
    accepted = collect_sorted_rows(
        filter_keyed_lines(lines_df).select("_id", "raw_text")
    )
    assert accepted == [(f"k{i}", text) for i, text in enumerate(LINES)]


def test_field_reports_count_oversized_documents(spark):
    lines_df = create_lines_df(spark, *LINES).selectExpr(
        "*", "1 AS feed_id", "line_id AS sent_at"
    )
    assert collect_sorted_rows(key_field_report(lines_df, ["n"])) == [
        ("n", 3, 0, 3, 0, 1)
    ]
    drift_df = detect_schema_drift(lines_df, ["n"]).filter("is_declared")
    assert collect_sorted_rows(
        drift_df.select("member_name", "json_type", "n_lines")
    ) == [("n", "number", 3)]


def test_strict_import_detects_duplicate_key_in_oversized_document(spark, sink):
    with pytest.raises(DuplicateKeysError):
        import_json(
            spark,
            create_lines_df(spark, LINES[0], {"_id": "k0"}),
            sink,
            refuse_repeats=True,
        )


def test_projection_preserves_oversized_fields_exactly(spark, source, sink):
    copied = copy_table(spark, source.path, sink, fields="a, o.n")
    assert [body for _, body in collect_sorted_rows(copied)] == [
        f'{{{OVERSIZED_FIELDS[0]},"o":{{"n":9}}}}',
        f'{{{OVERSIZED_FIELDS[1]},"o":{{"n":8}}}}',
        '{"o":{"n":7}}',
        '{"a":1,"o":{"n":6}}',
    ]


def test_export_sorts_oversized_documents_by_nested_field(spark, source, sink):
    export_sorted(spark, source.path, sink, num_split=1, field="o.n")
    exported_text = "".join(line for file in read_export_files(sink) for line in file)
    assert re.findall(r'"_id":"(k\d)"', exported_text) == ["k3", "k2", "k1", "k0"]


def test_rekey_by_nested_field_preserves_oversized_documents(spark, source, sink):
    rekeyed = rekey_table(spark, source.path, sink, "o.n")
    expected = [
        (str(9 - i), body) for i, (_, body) in enumerate(collect_sorted_rows(source))
    ]
    assert (
        collect_sorted_rows(rekeyed.table.read().select("_id", "body"))
        == expected[::-1]
    )
    quarantine_df = spark.read.parquet(rekeyed.quarantine)
    assert (quarantine_df.columns, quarantine_df.count()) == (["_id", "body"], 0)


def test_shape_clustering_includes_oversized_documents(source):
    members_df = cluster_shapes(source.read(), families=1, min_percent=50).members
    assert [
        n for _, n in collect_sorted_rows(members_df.select("_id", "n_features"))
    ] == [2, 2, 1, 2]
