"""Tests for imports from files and DataFrames of lines. The malformed JSON is synthetic."""

import datetime
import functools
import gzip
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, struct, to_json, when
from pyspark.sql.types import IntegerType, StringType, StructType

from docferry import (
    import_daily_loads,
    import_json,
    import_json_files,
    load_log,
    read_table,
)
from docferry.errors import (
    DuplicateKeysError,
    SinkExistsError,
    SourceNotFoundError,
    VerificationError,
)
from docferry.jobs.imports import LineCounts
from docferry.operators.key_spread import DOCS_PER_TASK_CONF
from docferry.runtime import session_settings
from tests.support import (
    attached_table,
    collect_sorted_rows,
    create_df,
    create_lines_df,
    local_path,
    read_keys_by_split,
)

SCHEMA = StructType().add("_id", StringType()).add("n", IntegerType())


def read_quarantined_rows(spark, import_result):
    return collect_sorted_rows(
        spark.read.parquet(import_result.quarantine).select("raw_text", "reason")
    )


def test_import_orders_by_file_name_then_line_position(spark, tmp_path, sink):
    input_dir = tmp_path / "in put"
    (input_dir / "b").mkdir(parents=True)
    content = "".join(f'{{"_id":{n % 3},\r"n":{n}}}\r\n' for n in range(3_000))
    (input_dir / "a.json").write_bytes(content.encode())
    (input_dir / "b" / "late.json.gz").write_bytes(
        gzip.compress(b'{"_id":"0","n":-1}\n\nbroken')
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        result = import_json(
            spark, str(input_dir), sink, schema=SCHEMA, count_lines=True
        )
    assert collect_sorted_rows(result.table) == [("0", -1), ("1", 2_998), ("2", 2_999)]
    assert result.counts == LineCounts(skipped=1, rejected=1, accepted=3_001)
    assert read_quarantined_rows(spark, result) == [("broken", "malformed")]


@pytest.mark.parametrize(
    "load", [import_json, functools.partial(import_json_files, salvage=True)]
)
def test_invalid_utf8_is_quarantined(spark, tmp_path, sink, load):
    (tmp_path / "load.json").write_bytes(b'{"_id":"caf\xe9"}\n{"_id":"caf\xc3\xa9"}\n')
    result = load(spark, str(tmp_path / "load.json"), sink)
    assert collect_sorted_rows(result.table) == [("caf\xe9", "{}")]
    assert len(read_quarantined_rows(spark, result)) == 1


def test_import_handles_deeply_nested_schemas_and_long_lines(spark, sink):
    type_ddl = "string"
    value = 'long "text" ' * 50_000
    for level in range(16):
        type_ddl = f"array<{type_ddl}>" if level % 2 else f"struct<a {type_ddl}>"
        value = [value] if level % 2 else {"a": value}
    lines_df = create_lines_df(
        spark, {"deep": value, "_id": "a", "n": 1.5}, {"_id": "b", "deep": [1]}
    )
    schema = StructType.fromDDL(f"_id string, deep {type_ddl}")
    typed_table = import_json(spark, lines_df, sink, schema=schema).table
    assert collect_sorted_rows(typed_table) == [("a", value), ("b", [None])]
    (_, body), _ = collect_sorted_rows(
        import_json(spark, lines_df, f"{sink}-loose").table
    )
    assert json.loads(body) == {"deep": value, "n": 1.5}


def test_new_table_has_balanced_splits_despite_key_skew(spark, sink):
    key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    text = to_json(struct(key.alias("_id"), col("id").alias("n")))
    lines_df = spark.range(30_000).select(
        col("id").alias("line_id"), text.alias("raw_text")
    )
    with session_settings(spark, {DOCS_PER_TASK_CONF: "2000"}):
        table = import_json(spark, lines_df, sink, schema=SCHEMA).table

    keys_per_split = list(read_keys_by_split(table).values())
    assert sum(keys_per_split, []) == sorted(
        {str(n) if n % 3 else "hot" for n in range(30_000)}
    )
    assert [keys[0] for keys in keys_per_split[1:]] == table.boundaries
    assert len(keys_per_split) == 15 and max(map(len, keys_per_split)) < 2_000
    assert collect_sorted_rows(table)[-1] == ("hot", 29_997)


def test_key_field_outside_schema_overrides_document_id(spark, sink):
    lines_df = create_lines_df(
        spark, {"_id": [], "N": "x", "n": 1}, {"_id": "y", "n": 2}
    )
    result = import_json(spark, lines_df, sink, "N", schema=SCHEMA)
    assert collect_sorted_rows(result.table) == [("x", 1)]
    assert [reason for _, reason in read_quarantined_rows(spark, result)] == ["no_key"]


def test_files_import_into_table_with_different_line_id_type(spark, tmp_path, sink):
    lines_df = create_lines_df(spark, {"_id": "a"}, {"_id": "b"})
    import_json(spark, lines_df, sink, schema=SCHEMA, keep_line_id=True)
    (tmp_path / "load.json").write_text('{"_id":"a","n":1}')
    table = import_json(spark, str(tmp_path / "load.json"), sink).table
    assert collect_sorted_rows(table) == [("a", 1, None), ("b", None, 1)]


def test_import_with_invalid_arguments_writes_nothing(spark, tmp_path, sink):
    with pytest.raises(SourceNotFoundError):
        import_json(spark, str(tmp_path / "missing"), sink)
    with pytest.raises(ValueError):
        import_json(spark, create_lines_df(spark), sink, key_field="")
    with pytest.raises(SinkExistsError):
        import_json(spark, create_lines_df(spark), sink, quarantine=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_strict_import_allows_exact_duplicates_but_rejects_key_conflicts(spark, sink):
    conflicting_df = create_lines_df(spark, {"_id": 7}, {"_id": "a"}, {"_id": "7"})
    with pytest.raises(DuplicateKeysError) as exc_info:
        import_json(spark, conflicting_df, sink, refuse_repeats=True)
    assert collect_sorted_rows(spark.read.parquet(exc_info.value.report)) == [
        ("7", 2, 1, 0, 2)
    ]
    assert not local_path(sink).exists()

    unique_df = conflicting_df.filter("line_id < 2")
    table = import_json(
        spark, unique_df.union(unique_df), sink, refuse_repeats=True
    ).table
    assert collect_sorted_rows(table) == [("7", "{}"), ("a", "{}")]


def test_failed_import_leaves_sink_unchanged(spark):
    def fail_audit(_):
        raise VerificationError("too few documents")

    sink = attached_table(create_df(spark, "_id string, n int", ("a", 1))).path
    lines_df = create_lines_df(spark, {"_id": "a", "n": 2}, {"_id": "b"}).repartition(2)
    failing_col = when(col("line_id") == 0, col("raw_text")).otherwise(
        raise_error("lost")
    )
    with pytest.raises(PySparkException, match="lost"):
        import_json(spark, lines_df.withColumn("raw_text", failing_col), sink)
    with pytest.raises(VerificationError):
        import_json(spark, lines_df, sink, audit=fail_audit)
    assert collect_sorted_rows(read_table(spark, sink)) == [("a", 1)]
    assert not list(local_path(f"{sink}.quarantine").glob("*"))
    assert collect_sorted_rows(import_json(spark, lines_df, sink).table) == [
        ("a", 2),
        ("b", None),
    ]
    assert len(list(local_path(f"{sink}.quarantine").glob("*"))) == 1


@pytest.mark.parametrize("tagged", [False, True])
def test_import_accepts_valid_lines_exceeding_fast_parser_limits(spark, sink, tagged):
    n = '{"$int":"7"}' if tagged else "7"
    oversized_members = [
        '"a":' + "[" * 1_100 + "]" * 1_100,
        '"a":' + "9" * 1_100,
        f'"{"a" * 60_000}":true',
    ]
    texts = [
        f'{{"_id":"{i}",{member},"n":{n}}}'
        for i, member in enumerate(oversized_members)
    ]
    malformed = texts[0].replace("[]", "[,]")
    keyless = f"{{{oversized_members[0]}}}"
    lines_df = create_lines_df(spark, *texts, malformed, keyless)

    typed_result = import_json(spark, lines_df, sink, schema=SCHEMA, tagged=tagged)
    assert collect_sorted_rows(typed_result.table) == [("0", 7), ("1", 7), ("2", 7)]
    schemaless_result = import_json(spark, lines_df, f"{sink}-loose", tagged=tagged)
    assert [row[1] for row in collect_sorted_rows(schemaless_result.table)] == [
        f'{{{m},"n":7}}' for m in oversized_members
    ]
    for result in (typed_result, schemaless_result):
        assert read_quarantined_rows(spark, result) == [
            (malformed, "malformed"),
            (keyless, "no_key"),
        ]


def test_corrupt_file_is_fully_rejected_unless_salvage_is_enabled(
    spark, tmp_path, sink
):
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    truncated_json = '{\n "_id": "cut",\n "inner": {\n  "_id": "nested"\n },\n "n": "\n'
    corrupt_content = (
        '{"_id":"before"}'
        + truncated_json
        + json.dumps({"_id": "after", "n": 3}, indent=1)
    )
    (input_dir / "damaged.json").write_text(corrupt_content)
    (input_dir / "sound.json").write_text('[{"_id":"}{","n":1},\n {"n":2}]')

    strict_result = import_json_files(spark, str(input_dir), sink, schema=SCHEMA)
    assert collect_sorted_rows(strict_result.table) == [("}{", 1)]
    quarantine_df = spark.read.parquet(strict_result.quarantine).orderBy("line_id")
    *chunks, keyless = quarantine_df.select("raw_text", "reason").collect()
    assert {reason for _, reason in chunks} == {"refused_file"}
    assert ("".join(text for text, _ in chunks), keyless) == (
        corrupt_content,
        ('{"n":2}', "no_key"),
    )

    salvage_result = import_json_files(spark, str(input_dir), sink, salvage=True)
    assert collect_sorted_rows(salvage_result.table) == [
        ("after", 3),
        ("before", None),
        ("}{", 1),
    ]
    assert read_quarantined_rows(spark, salvage_result) == [
        (truncated_json, "damaged"),
        ('{"n":2}', "no_key"),
    ]


def test_daily_loads_apply_each_day_once(spark):
    def make_row(line_id, day, key, n):
        return (
            line_id,
            datetime.datetime(2025, 3, day, 23),
            json.dumps({"_id": key, "n": n}),
        )

    sink = attached_table(create_df(spark, "_id string, n int", ("a", 0))).path
    schema = "line_id bigint, sent_at timestamp_ntz, raw_text string"
    first_batch = [
        make_row(9, 1, "a", 1),
        make_row(1, 2, "a", 2),
        make_row(2, 2, "b", 2),
    ]
    version = import_daily_loads(
        spark, create_df(spark, schema, *first_batch), sink
    ).version
    assert (
        import_daily_loads(spark, create_df(spark, schema, *first_batch), sink).version
        == version
    )

    table = import_daily_loads(
        spark, create_df(spark, schema, *first_batch, make_row(3, 4, "b", 4)), sink
    )
    assert collect_sorted_rows(table) == [("a", 2), ("b", 4)]
    log = [(day.day, *counts) for day, *counts in collect_sorted_rows(load_log(table))]
    assert log == [(1, 1, 0, 1, 1), (2, 2, 1, 1, 2), (4, 1, 0, 1, 2)]

    after_late_day = import_daily_loads(
        spark, create_df(spark, schema, make_row(4, 3, "b", 3)), sink
    )
    assert after_late_day.version == table.version
    assert collect_sorted_rows(
        spark.read.parquet(f"{sink}.quarantine/*").select("reason")
    ) == [("late_day",)]
