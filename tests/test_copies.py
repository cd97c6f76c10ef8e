"""Tests for copy jobs: key bounds, existing sinks, resuming, links, rekeying and request queues."""

import itertools

import pytest

from docferry import (
    SCHEMALESS,
    Table,
    attach_table,
    copy_resumably,
    copy_table,
    copy_with_links,
    read_table,
    rekey_table,
    run_copy_requests,
)
from docferry.errors import SinkExistsError, SourceNotFoundError, IncompleteOutputError
from docferry.functions.schemas import is_schemaless
from docferry.operators import layout
from tests import brute_force as slow
from tests.awkward_tables import EDGE_CASE_BODIES
from tests.support import (
    attached_table,
    collect_sorted_rows,
    create_df,
    local_path,
    write_parquet,
    split_table,
)

SCHEMA = "_id string, n int"
KEYS = ["", "1", "10", "2", "9", "\N{HALFWIDTH WHITE CIRCLE}", "\N{GRINNING FACE}"]
ROWS = [(key, n) for n, key in enumerate(KEYS)]
REQUEST_SCHEMA = "request_id long, sink_name string, start_key string, end_key string, field_list string"


@pytest.fixture(scope="module", params=[attached_table, split_table])
def source(request, spark):
    return request.param(create_df(spark, SCHEMA, *ROWS), ["2", "4", "7"])


@pytest.mark.parametrize(
    ("start_key", "end_key", "rows"),
    [
        (None, None, ROWS),
        ("10", "9", ROWS[2:5]),
        ("9", "10", ROWS[2:5]),
        ("", "", ROWS[:1]),
        (KEYS[5], None, ROWS[5:]),
        (None, "2", ROWS[:4]),
        ("3", "4", []),
    ],
)
def test_key_bounds_are_inclusive_lexicographic_and_swapped_if_reversed(
    spark, source, sink, start_key, end_key, rows
):
    copied = copy_table(spark, source.path, sink, start_key, end_key)
    assert (collect_sorted_rows(copied), copied.boundaries) == (rows, source.boundaries)


def test_upsert_into_existing_sink_preserves_splits_and_merges_schema(spark, source):
    sink = attached_table(
        create_df(spark, "_id string, old string", ("1", "x"), ("11", "y")), ["5"]
    )
    for _ in range(2):
        merged = copy_table(spark, source.path, sink.path, "1", "11")
        assert collect_sorted_rows(merged) == [
            ("1", None, 1),
            ("10", None, 2),
            ("11", "y", None),
        ]
        assert merged.boundaries == ["5"]


def test_copy_with_invalid_paths_writes_nothing(spark, source, sink):
    with pytest.raises(SourceNotFoundError):
        copy_table(spark, f"{sink}-missing", sink)
    for invalid_sink in (
        source.path,
        f"{source.path}/inside",
        str(local_path(source.path)),
        "",
        None,
    ):
        with pytest.raises(ValueError):
            copy_table(spark, source.path, invalid_sink)
    assert not local_path(sink).exists()


def test_resumed_copy_reuses_completed_splits_and_original_source_version(spark, sink):
    source = attached_table(create_df(spark, SCHEMA, *ROWS), ["2", "4", "7"])
    partial_copy = copy_resumably(spark, source.path, sink, max_splits=2)
    with pytest.raises(IncompleteOutputError):
        read_table(spark, sink)
    with pytest.raises(SinkExistsError):
        copy_resumably(spark, write_parquet(source.read()), sink)

    copy_table(spark, write_parquet(create_df(spark, SCHEMA, ("9", -1))), source.path)
    completed_copy = copy_resumably(spark, source.path, sink)
    assert collect_sorted_rows(read_table(spark, sink)) == ROWS
    assert completed_copy.split_folders.items() >= partial_copy.split_folders.items()
    assert copy_resumably(spark, source.path, sink).version == completed_copy.version


def test_link_traversal_handles_long_chains_cycles_and_high_fan_in(spark, sink):
    chain = ["a", *[f"c{i}" for i in range(35)], "hub", "last"]
    links = dict(itertools.pairwise([*chain, "c3"]))
    links |= {f"fan{i}": "hub" for i in range(3_000)}
    links |= {"a-dangling": "nobody", "a-self": "a-self", "a-none": None}
    source = write_parquet(create_df(spark, "_id string, next string", *links.items()))

    result = copy_with_links(spark, source, sink, "next", "a", "b")
    expected = {key: hops for hops, key in enumerate(chain)}
    expected |= {"a-dangling": 0, "a-self": 0, "a-none": 0}
    assert (
        dict(
            collect_sorted_rows(
                result.table.read().join(result.hops, "_id").drop("next")
            )
        )
        == expected
    )


def test_rekey_counts_duplicates_and_quarantines_null_keys(spark, sink):
    source = write_parquet(
        create_df(spark, SCHEMA, ("9", 1), ("10", 1), ("a", -2), ("b", None))
    )
    rekeyed = rekey_table(spark, source, sink, "n")
    assert collect_sorted_rows(rekeyed.table) == [("-2", -2, "a", 1), ("1", 1, "9", 2)]
    assert collect_sorted_rows(spark.read.parquet(rekeyed.quarantine)) == [("b", None)]
    with pytest.raises(ValueError, match="not a string or integer field"):
        rekey_table(spark, source, f"{sink}-2", "nope")


@pytest.mark.parametrize("max_listed", [layout.MAX_LISTED_BOUNDARIES, 0])
def test_copy_requests_can_run_in_two_batches(spark, sink, monkeypatch, max_listed):
    monkeypatch.setattr(layout, "MAX_LISTED_BOUNDARIES", max_listed)
    source = write_parquet(create_df(spark, SCHEMA, *ROWS))
    first_batch_df = create_df(
        spark, REQUEST_SCHEMA, (1, "main", "2", "1", None), (2, None, None, None, None)
    )
    result = run_copy_requests(spark, source, first_batch_df, sink)
    assert collect_sorted_rows(result.refused.select("request_id", "reason")) == [
        (2, "no_sink")
    ]

    second_batch_df = create_df(
        spark,
        REQUEST_SCHEMA,
        (3, "main", "2", "9", "nope"),
        (4, "idle", "3", "4", None),
    )
    assert list(run_copy_requests(spark, source, second_batch_df, sink).sinks) == [
        "main"
    ]
    expected = [("1", 1, 1), ("10", 2, 1), ("2", None, 3), ("9", None, 3)]
    assert collect_sorted_rows(Table.open(spark, f"{sink}/main")) == expected


def test_queued_schemaless_copies_match_individual_copies(spark, tmp_path, sink):
    def collect_leaves_by_id(table):
        bodies = collect_sorted_rows(table.read().select("_id", "body"))
        return {
            key: slow.typed_leaves(slow.parse_strict_object(body) or {})
            for key, body in bodies
        }

    rows = [(str(i), body) for i, body in enumerate(EDGE_CASE_BODIES)]
    data_path = write_parquet(create_df(spark, "_id string, body string", *rows))
    source = attach_table(
        spark, data_path, str(tmp_path / "source"), schema=SCHEMALESS
    ).path
    field_lists = [
        "",
        "field1.$long,meta.origin.site,big",
        "spec.size,spec,tags,list.*,a/b.~",
    ]
    requests = [
        (i, f"sink{i}", "1", None, fields) for i, fields in enumerate(field_lists)
    ]
    result = run_copy_requests(
        spark, source, create_df(spark, REQUEST_SCHEMA, *requests), sink
    )
    for _, name, *copy_args in requests:
        individual_copy = copy_table(spark, source, str(tmp_path / name), *copy_args)
        assert collect_leaves_by_id(result.sinks[name]) == collect_leaves_by_id(
            individual_copy
        )
        assert is_schemaless(result.sinks[name].schema)
