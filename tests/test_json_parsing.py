"""Tests that strict parsing and JSON string transformations match Python's JSON decoder.

All inputs are synthetic, and many are deliberately corrupted.
"""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, struct, to_json
from pyspark.sql.types import StructType

from docferry.functions.field_paths import build_path_tree
from docferry.functions.json_bodies import (
    count_scalars,
    project_json_paths,
    drop_json_member,
)
from docferry.functions.json_trees import leaves
from docferry.functions.json_values import JsonValue, is_object, read_key, read_path
from docferry.functions.schemaless_tags import tag_document, untag_document
from docferry.functions.schemas import SCHEMALESS
from docferry.operators.lines import (
    LineFormat,
    get_accepted_documents,
    classify_lines,
    parse_lines,
)
from tests import brute_force as slow
from tests.awkward_tables import INVALID_JSON_OBJECTS, EDGE_CASE_BODIES, EDGE_CASE_LINES
from tests.support import (
    collect_sorted_rows,
    evaluate_on_texts,
    create_lines_df,
    collect_records,
)

UNICODE_ESCAPED_QUOTE = "\\u%04x" % ord('"')
FIELD_NAMES = [
    '"_id"',
    '"a"',
    '"b"',
    '"A"',
    '""',
    '" a"',
    '"\\" "',
    '"\\u%04xid"' % ord("_"),
]
FIELD_NAMES += ['"$long"', '"$$a"']
SCALARS = [
    *["null", "true", "false", "7", "-7", "7.0", "0.10", "-0.0", "1e3"],
    *["1E-400", "9" * 19, "9" * 50, '"é"'],
    *[
        '"7"',
        '"7.0"',
        '"true"',
        '"{}"',
        '"[1]"',
        '""',
        '" "',
        '"\\""',
        '"\\" \\""',
        '"\\\\"',
    ],
    *[
        f'"{UNICODE_ESCAPED_QUOTE} "',
        f'"\\{UNICODE_ESCAPED_QUOTE}"',
        '"a,1,b"',
        '"\\"1\\""',
        '"x\\":1}"',
    ],
]


def random_json(rng: random.Random, depth: int = 0) -> str:
    whitespace = rng.choice(["", "", " ", "\r\n\t"])
    kind = (
        "object"
        if depth == 0
        else rng.choice(["object", "array", *["scalar"] * depth * 2])
    )
    if kind == "scalar":
        return rng.choice(SCALARS)
    if kind == "array":
        items = [random_json(rng, depth + 1) for _ in range(rng.randrange(3))]
        return "[" + f",{whitespace}".join(items) + "]"
    names = {
        json.loads(name): name for name in rng.sample(FIELD_NAMES, rng.randrange(6))
    }
    members = [
        f"{name}{whitespace}:{whitespace}{random_json(rng, depth + 1)}"
        for name in names.values()
    ]
    return f"{whitespace}{{{f'{whitespace},'.join(members)}}}{whitespace}"


def corrupt_text(rng: random.Random, text: str) -> str:
    pos = rng.randrange(len(text))
    return (
        text[:pos]
        + rng.choice(["", *"\"',:{}[]\\x0 "])
        + text[pos + rng.randrange(2) :]
    )


def has_distinct_names(text: str) -> bool:
    objects = []
    try:
        json.loads(text, object_pairs_hook=objects.append)
    except ValueError:
        return True
    return all(len(pairs) == len(dict(pairs)) for pairs in objects)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    valid = [random_json(rng) for _ in range(1500)]
    corrupted = [corrupt_text(rng, text) for text in valid]
    return list(
        filter(
            has_distinct_names, valid + corrupted + EDGE_CASE_LINES + EDGE_CASE_BODIES
        )
    )


@pytest.fixture(scope="module")
def objects(texts):
    return [text for text in texts if slow.parse_strict_object(text) is not None]


def test_is_object_accepts_only_strict_json_objects(spark, texts):
    assert evaluate_on_texts(spark, is_object, texts) == [
        slow.parse_strict_object(t) is not None for t in texts
    ]
    assert not any(evaluate_on_texts(spark, is_object, INVALID_JSON_OBJECTS))


@pytest.mark.parametrize("path", ["_id", "a.b", '" '])
def test_values_are_read_without_type_coercion(spark, texts, path):
    def extract_values(text):
        return struct(
            read_path(text, path, JsonValue.string).alias("string"),
            read_path(text, path, JsonValue.integer).alias("integer"),
            read_path(text, path, JsonValue.json_type).alias("type"),
            read_key(text, path).alias("key"),
        )

    for text, actual in zip(
        texts, evaluate_on_texts(spark, extract_values, texts), strict=True
    ):
        document = slow.parse_strict_object(text) or {}
        value = slow.value_at(document, path)
        assert actual == {
            "string": slow.string_at(document, path),
            "integer": slow.long_at(document, path),
            "type": slow.json_type(value).replace("absent", "null"),
            "key": slow.key_of({"_id": value}),
        }, text


def test_dropping_key_preserves_other_members(spark, objects):
    bodies = evaluate_on_texts(
        spark, lambda text: drop_json_member(text, "_id"), objects
    )
    for text, body in zip(objects, bodies, strict=True):
        expected = {
            name: value for name, value in slow.load(text).items() if name != "_id"
        }
        assert slow.typed_leaves(slow.load(body)) == slow.typed_leaves(expected), text


def test_path_projection_preserves_exact_values(spark, texts):
    projected = evaluate_on_texts(
        spark,
        lambda text: project_json_paths(text, build_path_tree('a.b,a.",b')),
        texts,
    )
    for text, body in zip(texts, projected, strict=True):
        expected = {
            (pointer, leaf)
            for pointer, leaf in slow.typed_leaves(slow.parse_strict_object(text) or {})
            if f"{pointer}/".startswith(("/a/b/", '/a/"/', "/b/"))
        }
        assert slow.typed_leaves(slow.load(body)) == expected, text


def test_schemaless_tagging_round_trip_is_lossless(spark, objects):
    for text, body in zip(
        objects, evaluate_on_texts(spark, there_and_back, objects), strict=True
    ):
        assert slow.typed_leaves(slow.load(body)) == slow.typed_leaves(
            slow.load(text)
        ), text


def there_and_back(body):
    return untag_document(tag_document(lit("key"), body))["body"]


def test_tagging_round_trip_preserves_deeply_nested_body(spark):
    body = '{"a":[' * 10_000 + "1" + "]}" * 10_000
    assert evaluate_on_texts(spark, there_and_back, [body]) == [body]


def test_typed_schemaless_and_key_only_readers_accept_the_same_lines(spark, texts):
    lines_df = create_lines_df(spark, *texts)
    schemas = StructType.fromDDL("_id string, a struct<b bigint>"), SCHEMALESS
    parsed_dfs = [
        classify_lines(lines_df),
        *(parse_lines(lines_df, LineFormat(s)) for s in schemas),
    ]
    key_only, typed, schemaless = (
        collect_sorted_rows(df.select("line_id", "_id", "reason")) for df in parsed_dfs
    )
    assert key_only == typed == schemaless
    for line_id, _, reason in key_only:
        assert (reason in ("malformed", "blank")) == (
            slow.parse_strict_object(texts[line_id]) is None
        )


def test_scalars_are_counted_at_any_depth(spark, objects):
    expected = [slow.count_scalars(slow.load(text)) for text in objects]
    assert evaluate_on_texts(spark, count_scalars, objects) == expected


def test_type_mismatch_does_not_affect_sibling_values(spark, texts):
    def string_or_none(value):
        return value if isinstance(value, str) else None

    def apply_schema(document):
        a, b = document.get("a"), document.get("b")
        nested = slow.value_at(document, "a.b")
        strings = (
            [string_or_none(item) for item in nested]
            if isinstance(nested, list)
            else None
        )
        entries = (
            [(name, string_or_none(v)) for name, v in b.items()]
            if isinstance(b, dict)
            else None
        )
        return {
            "a": (
                {"a": slow.long_at(a, "a"), "b": strings}
                if isinstance(a, dict)
                else None
            ),
            "b": entries,
        }

    schema = StructType.fromDDL(
        "a struct<a bigint, b array<string>>, b map<string, string>"
    )
    for row in collect_records(
        parse_lines(create_lines_df(spark, *texts), LineFormat(schema))
    ):
        document = slow.parse_strict_object(texts[row["line_id"]])
        assert row["_id"] == slow.key_of(document)
        assert row["document"] == apply_schema(document or {}), texts[row["line_id"]]


def test_large_decimals_and_variants_preserve_precision(spark):
    schema = StructType.fromDDL(
        "_id string, wide decimal(30,2), any variant, small tinyint"
    )
    large_decimal = Decimal("1234567890123456789012.34")
    variant_json = '["\\" ",0.12345678901234567891]'
    line = f'{{"_id":1,"wide":{large_decimal},"any":{variant_json},"small":200}}'
    accepted_df = get_accepted_documents(
        parse_lines(create_lines_df(spark, line), LineFormat(schema))
    )
    assert collect_sorted_rows(accepted_df.select("wide", to_json("any"), "small")) == [
        (large_decimal, variant_json, None)
    ]


def test_duplicate_member_names_do_not_fail_parsing(spark):
    schema = StructType.fromDDL("_id string, tags map<string, int>")
    lines_df = create_lines_df(
        spark, '{"_id":"a","_id":"a","tags":{"x":1,"y":2,"x":1}}'
    )
    accepted_df = get_accepted_documents(parse_lines(lines_df, LineFormat(schema)))
    assert collect_sorted_rows(accepted_df.select("_id", "tags")) == [
        ("a", [("x", 1), ("y", 2)])
    ]


def test_leaf_traversal_handles_unpaired_surrogates(spark):
    body = json.dumps({chr(0xD800): chr(0xDC00), "whole": "\N{GRINNING FACE}"})
    (actual_leaves,) = evaluate_on_texts(spark, leaves, [body])
    text_by_path = {leaf["path"]: leaf["text_value"] for leaf in actual_leaves}
    assert text_by_path == {"/?": "?", "/whole": "\N{GRINNING FACE}"}


def test_classify_lines_assigns_first_matching_reason(spark):
    nested = [{"a": {"b": value}} for value in (None, 1.5, 1)]
    lines_df = create_lines_df(spark, " ", "{", {"a": 1}, *nested)
    classified_df = classify_lines(lines_df, "a.b").orderBy("line_id")
    reasons = [row.reason for row in classified_df.collect()]
    assert reasons == ["blank", "malformed", "no_key", "no_key", "bad_key", None]
