"""Check queries with no SQL equivalent against a pure-Python reference or their error bounds."""

import bisect
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from docferry.queries import (
    backups,
    copies,
    exports,
    imports,
    previews,
    replicas,
    replicas_sql,
    schemas,
    splits,
    streams,
)
from tests import brute_force as slow
from tests.awkward_tables import FILES
from tests.support import assert_same_rows, read_input_rows, collect_records, run_sql


def parse_bodies_by_id(data_dir):
    rows = read_input_rows(data_dir, "loose_docs")
    return {row["_id"]: slow.parse_strict_object(row["body"]) or {} for row in rows}


def read_rows_with_valid_keys(data_dir):
    rows = read_input_rows(data_dir, "import_lines")
    keyed_rows = [
        row | {"_id": slow.key_of(slow.parse_strict_object(row["raw_text"]))}
        for row in rows
    ]
    return [row for row in keyed_rows if row["_id"] is not None]


def boundaries(data_dir, table):
    split_rows = [
        row
        for row in read_input_rows(data_dir, "table_splits")
        if row["table_name"] == table
    ]
    return sorted({row["start_key"] for row in split_rows} - {None})


def restore_from_tagged_lines(data_dir):
    schema = pq.read_schema(f"{data_dir}/typed_docs.parquet")
    lines = sorted(
        read_input_rows(data_dir, "tagged_lines"), key=lambda line: line["line_id"]
    )
    rows = [slow.decode_tagged_line(line["raw_text"], schema) for line in lines]
    return {row["_id"]: row for row in rows if row}


def assert_lines_match_table(lines, data_dir, table):
    schema = pq.read_schema(f"{data_dir}/{table}.parquet")
    assert all(list(slow.load(line)) == schema.names for line in lines)
    assert_same_rows(
        [slow.decode_tagged_line(line, schema) for line in lines],
        read_input_rows(data_dir, table),
    )


def assert_sorted_export(rows, sort_values, max_files, max_lines=None):
    """Assert that the exported ``rows`` contain each key of ``sort_values`` once, in ascending value order."""

    def sort_key(value):
        return (0, 0) if value is None else (2, 0) if value != value else (1, value)

    expected_order = sorted(map(sort_key, sort_values.values()))
    rows = sorted(rows, key=lambda row: (row["file_no"], row["line_no"]))
    assert sorted(row["_id"] for row in rows) == sorted(sort_values)
    assert [sort_key(sort_values[row["_id"]]) for row in rows] == expected_order
    for row, value in zip(rows, expected_order, strict=True):
        assert row["first_pos"] == bisect.bisect_left(expected_order, value) + 1
        if "last_pos" in row:
            assert row["last_pos"] == bisect.bisect_right(expected_order, value)

    line_counts = Counter(row["file_no"] for row in rows)
    positions = [
        (file, line + 1)
        for file in range(len(line_counts))
        for line in range(line_counts[file])
    ]
    assert [(row["file_no"], row["line_no"]) for row in rows] == positions
    assert len(line_counts) <= max_files
    max_lines = max_lines or len(rows) / 4 + max(
        Counter(expected_order).values(), default=0
    )
    assert all(count <= max_lines for count in line_counts.values())


def test_schemaless_copy_projects_selected_paths(spark, data_dir):
    paths = ["field1", "meta.origin.site", "spec.size", "tags"]
    source = {
        key: body
        for key, body in parse_bodies_by_id(data_dir).items()
        if "4" <= key <= "user6"
    }
    rows = collect_records(copies.copy_schemaless_fields(spark, data_dir))
    assert sorted(row["_id"] for row in rows) == sorted(source)
    for row in rows:
        body, projected = source[row["_id"]], {}
        present_paths = [
            path for path in paths if slow.value_at(body, path) is not slow.ABSENT
        ]
        for path in present_paths:
            *parents, name = path.split(".")
            target = projected
            for parent in parents:
                target = target.setdefault(parent, {})
            target[name] = slow.value_at(body, path)
        assert slow.typed_leaves(slow.load(row["body"])) == slow.typed_leaves(projected)
        assert row["kept_paths"] == ",".join(present_paths)
        assert row["n_scalars"] == slow.count_scalars(projected)
        assert row["site"] == slow.string_at(body, "meta.origin.site")


def test_imports_multi_document_files(spark, data_dir):
    expected = {}
    for file in sorted(
        read_input_rows(data_dir, "json_files"), key=lambda file: file["file_id"]
    ):
        for doc_no, document in enumerate(
            slow.documents_in_file(file["content"]) or [], 1
        ):
            expected[slow.key_of(document)] = {
                "_id": slow.key_of(document),
                "file_id": file["file_id"],
                "doc_no": doc_no,
                "tenant_id": slow.long_at(document, "tenant_id"),
                "field1": slow.string_at(document, "field1"),
                "city": slow.string_at(document, "profile.address.city"),
            }
    expected.pop(None, None)
    rows = collect_records(imports.import_json_multiline_files(spark, data_dir))
    assert_same_rows(rows, list(expected.values()))


def test_salvage_imports_valid_files_and_recovers_only_source_documents(
    spark, data_dir
):
    files = {
        file["file_id"]: file["content"]
        for file in read_input_rows(data_dir, "json_files")
    }
    docs_by_file = {
        file_id: slow.documents_in_file(content) for file_id, content in files.items()
    }
    rows = collect_records(imports.salvage_damaged_json_files(spark, data_dir))
    stored_rows = [row for row in rows if row["outcome"] == "stored"]

    valid_file_keys = {
        slow.key_of(doc)
        for documents in docs_by_file.values()
        for doc in documents or []
    }
    leading_docs = [
        document
        for text in files.values()
        for document in slow.iter_leading_objects(text)
    ]
    keys_before_corruption = set(map(slow.key_of, leading_docs))
    assert (valid_file_keys | keys_before_corruption) - {None} <= {
        row["_id"] for row in stored_rows
    }
    if set(FILES) <= set(files.values()):
        recovered_keys = {
            row["_id"] for row in stored_rows if docs_by_file[row["file_id"]] is None
        }
        assert recovered_keys == {"b", "c", "e"}
    assert all(
        docs_by_file[row["file_id"]] is None
        for row in rows
        if row["outcome"] == "damaged"
    )
    assert all(
        row["text"] in files[row["file_id"]]
        for row in rows
        if row["outcome"] != "stored"
    )
    for row in stored_rows:
        if docs_by_file[row["file_id"]] is None:
            text, body = files[row["file_id"]], slow.load(row["text"])
            starts = [offset for offset, char in enumerate(text) if char == "{"]
            ends = [offset + 1 for offset, char in enumerate(text) if char == "}"]
            candidates = (
                slow.parse_strict_object(text[start:end])
                for start in starts
                for end in ends
            )
            matches = (
                candidate
                for candidate in candidates
                if slow.key_of(candidate) == row["_id"]
            )
            assert any(
                candidate == body | {"_id": candidate["_id"]} for candidate in matches
            )


def test_schemaless_import_preserves_all_fields(spark, data_dir):
    documents = slow.latest_documents_per_key(read_input_rows(data_dir, "import_lines"))
    rows = collect_records(imports.import_json_schemaless(spark, data_dir))
    assert sorted(row["_id"] for row in rows) == sorted(documents)
    for row in rows:
        body = {
            name: value
            for name, value in documents[row["_id"]].items()
            if name != "_id"
        }
        assert slow.typed_leaves(slow.load(row["body"])) == slow.typed_leaves(body)
        assert (row["n_members"], row["n_scalars"]) == (
            len(body),
            slow.count_scalars(body),
        )
        assert row["tenant_type"] == slow.json_type(slow.value_at(body, "tenant_id"))
        assert row["tenant_id"] == slow.long_at(body, "tenant_id")


def test_tagged_import(spark, data_dir):
    expected = list(restore_from_tagged_lines(data_dir).values())
    for row in expected:
        binary = row.pop("v_binary")
        row["v_binary_hex"] = None if binary is None else binary.hex().upper()
        row["v_map"] = row["v_map"] and [
            {"key": k, "value": v} for k, v in sorted(row["v_map"])
        ]
    assert_same_rows(
        collect_records(imports.import_tagged_json(spark, data_dir)), expected
    )


def test_type_tags_round_trip_through_schemaless_table(spark, data_dir):
    expected = {}
    for line in sorted(
        read_input_rows(data_dir, "tagged_lines"), key=lambda line: line["line_id"]
    ):
        document = slow.parse_strict_object(line["raw_text"]) or {}
        leaves = slow.tagged_leaves(document)
        if leaves is not None and isinstance(document.get("_id"), str):
            expected[document["_id"]] = leaves
    rows = exports.import_and_export_keeping_tags(spark, data_dir).collect()
    assert_same_rows(
        rows, [(key, *leaf) for key, leaves in expected.items() for leaf in leaves]
    )


def test_copy_typed_documents_into_schemaless_table(spark, data_dir):
    def to_strings(values):
        return [None if value is None else str(value) for value in values]

    expected = {}
    for key, body in parse_bodies_by_id(data_dir).items():
        strings = slow.string_at(body, "attrs.plan"), slow.string_at(body, "title")
        tagged_values = slow.long_at(body, "tenant_id"), None, None, None
        expected[key] = (
            slow.count_non_null_scalars(body),
            *to_strings(tagged_values),
            *strings,
        )
    for user in read_input_rows(data_dir, "user_docs"):
        user["attrs"] = dict(user["attrs"] or ())
        updated_at = user["updated_at"] and user["updated_at"].isoformat(
            timespec="microseconds"
        )
        logins = ((user["devices"] or [None])[0] or {}).get("logins")
        tagged_values = user["tenant_id"], user["balance"], updated_at, logins
        plan = user["attrs"].get("plan")
        expected[user["_id"]] = (
            slow.count_non_null_scalars(user) - 1,
            *to_strings(tagged_values),
            plan,
            None,
        )
    rows = (
        copies.copy_typed_into_schemaless(spark, data_dir).drop("json_line").collect()
    )
    assert_same_rows(rows, [(key, *values) for key, values in expected.items()])


def test_copy_schemaless_documents_into_typed_table(spark, data_dir):
    expected = {}
    for existing in read_input_rows(data_dir, "replica_docs"):
        n_values = slow.count_non_null_scalars(
            existing | {"_id": None, "attrs": dict(existing["attrs"] or ())}
        )
        json_type = None if existing["field1"] is None else "string"
        field_values = (
            existing["field1"],
            None,
            existing["legacy_code"],
            existing["balance"],
        )
        expected[existing["_id"]] = n_values, json_type, None, *field_values
    for key, body in parse_bodies_by_id(data_dir).items():
        json_type = (
            None if body.get("field1") is None else slow.json_type(body["field1"])
        )
        number = float(body["field1"]) if json_type == "number" else None
        strings = [
            slow.string_at(body, path)
            for path in ("field1", "meta.origin.site", "legacy_code")
        ]
        expected[key] = (
            slow.count_non_null_scalars(body),
            json_type,
            number,
            *strings,
            None,
        )
    rows = copies.copy_schemaless_into_typed(spark, data_dir).collect()
    assert_same_rows(rows, [(key, *values) for key, values in expected.items()])


def test_key_range_restore(spark, data_dir):
    sink_rows = {
        row["_id"]: row | {"restored": False}
        for row in read_input_rows(data_dir, "typed_docs")
    }
    for key, row in restore_from_tagged_lines(data_dir).items():
        if "user2" <= key <= "user6":
            sink_rows[key] = row | {"restored": True}
    result_df = backups.restore_key_range_from_backup(spark, data_dir)
    expected = [
        {name: row[name] for name in result_df.columns} for row in sink_rows.values()
    ]
    assert_same_rows(collect_records(result_df), expected)


def test_unsorted_tagged_export(spark, data_dir):
    rows = collect_records(exports.export_tagged_json(spark, data_dir))
    assert_lines_match_table([row["json_line"] for row in rows], data_dir, "user_docs")
    for row in rows:
        document = slow.load(row.pop("json_line"))
        assert row == {
            "_id": document["_id"],
            "tenant_text": slow.string_at(document, "tenant_id.$long"),
            "balance_text": slow.string_at(document, "balance.$decimal"),
            "updated_text": slow.string_at(document, "updated_at.$timestamp_ntz"),
            "logins_text": slow.string_at(
                (document["devices"] or [None])[0], "logins.$int"
            ),
            "notes": document["notes"],
        }


def test_tagged_export_of_all_types(spark, data_dir):
    rows = collect_records(exports.export_tagged_all_types(spark, data_dir))
    assert_lines_match_table([row["json_line"] for row in rows], data_dir, "typed_docs")
    tags = [
        "byte",
        "long",
        "interval",
        "decimal",
        "date",
        "timestamp",
        "binary",
        "double",
    ]
    for row in rows:
        document = slow.load(row["json_line"])
        for tag in tags:
            assert row[f"{tag}_text"] == slow.string_at(document, f"v_{tag}.${tag}")
        assert row["local_text"] == slow.string_at(document, "v_local.$timestamp_ntz")
        map_keys = list(document["v_map"] or [])
        assert row["map_name"] == (map_keys[0] if len(map_keys) == 1 else None)


def test_export_contains_only_selected_range_and_fields(spark, data_dir):
    documents = slow.latest_documents_per_key(read_input_rows(data_dir, "import_lines"))
    rows = collect_records(exports.import_trim_and_export(spark, data_dir))
    keys_in_range = [key for key in documents if "org-" <= key <= "org."]
    assert sorted(row["_id"] for row in rows) == sorted(keys_in_range)
    allowed_paths = ("/_id", "/tenant_id/$long", "/profile/address/city")
    for row in rows:
        tenant_id = slow.long_at(documents[row["_id"]], "tenant_id")
        assert row["tenant_text"] == (None if tenant_id is None else str(tenant_id))
        assert row["city"] == slow.string_at(
            documents[row["_id"]], "profile.address.city"
        )
        for pointer, _ in slow.iter_leaves(slow.load(row["json_line"])):
            assert any(path.startswith(pointer) for path in allowed_paths)


def test_randomized_export(spark, data_dir):
    sort_values = {
        row["_id"]: row["field1"] for row in read_input_rows(data_dir, "user_docs")
    }
    rows = collect_records(exports.export_randomized(spark, data_dir))
    assert {row["_id"]: row["field1"] for row in rows} == sort_values
    assert_sorted_export(rows, sort_values, max_files=16)


def test_export_sorted_by_map_value(spark, data_dir):
    users = read_input_rows(data_dir, "user_docs")
    sort_values = {row["_id"]: dict(row["attrs"] or ()).get("plan") for row in users}
    rows = collect_records(exports.export_sorted_map_member(spark, data_dir))
    assert {row["_id"]: row["plan"] for row in rows} == sort_values
    assert_sorted_export(rows, sort_values, max_files=16)


def test_export_sorted_by_skewed_field(spark, data_dir):
    sort_values = {
        row["_id"]: row["tenant_id"] for row in read_input_rows(data_dir, "user_docs")
    }
    rows = collect_records(exports.export_sorted_skewed_field(spark, data_dir))
    assert {row["_id"]: row["tenant_id"] for row in rows} == sort_values
    assert_sorted_export(
        rows, sort_values, max_files=64, max_lines=len(sort_values) / 32 + 10
    )


def test_export_sorted_by_typed_fields(spark, data_dir):
    documents = read_input_rows(data_dir, "typed_docs")
    rows = collect_records(exports.export_sorted_typed_fields(spark, data_dir))
    assert len(rows) == 3 * len(documents)
    for field in ("v_binary", "v_double", "v_struct.z"):
        raw_values = {row["_id"]: slow.value_at(row, field) for row in documents}
        sort_values = {
            key: None if value is slow.ABSENT else value
            for key, value in raw_values.items()
        }
        assert_sorted_export(
            [row for row in rows if row["sort_field"] == field], sort_values, 16
        )


def test_schemaless_export_sorted_by_numeric_field(spark, data_dir):
    raw_values = {
        key: body.get("field1") for key, body in parse_bodies_by_id(data_dir).items()
    }
    sort_values = {
        k: float(v) if slow.json_type(v) == "number" else None
        for k, v in raw_values.items()
    }
    rows = collect_records(exports.export_sorted_schemaless(spark, data_dir))
    assert {row["_id"]: row["sort_value"] for row in rows} == sort_values
    assert_sorted_export(rows, sort_values, max_files=16)


def test_schemaless_backup_restores_every_leaf(spark, data_dir):
    expected = []
    for key, body in parse_bodies_by_id(data_dir).items():
        for pointer, leaf in slow.iter_leaves(body):
            json_type = slow.json_type(leaf)
            is_long = (
                json_type == "number" and leaf == int(leaf) and slow.is_long(int(leaf))
            )
            text = (
                leaf
                if json_type == "string"
                else json.dumps(leaf) if json_type == "boolean" else None
            )
            number = float(leaf) if json_type == "number" else None
            expected.append(
                (key, pointer, json_type, text, number, int(leaf) if is_long else None)
            )
    rows = collect_records(backups.backup_restore_schemaless(spark, data_dir))
    assert_same_rows([tuple(row.values()) for row in rows], expected)


def test_manifest_describes_each_non_empty_split(spark, data_dir):
    split_points = boundaries(data_dir, "user_docs")
    keys_by_split = defaultdict(list)
    for row in read_input_rows(data_dir, "user_docs"):
        keys_by_split[bisect.bisect(split_points, row["_id"])].append(row["_id"])
    rows = collect_records(backups.backup_by_split_with_manifest(spark, data_dir))
    assert_same_rows(
        [
            (row["split_no"], row["n_lines"], row["min_key"], row["max_key"])
            for row in rows
        ],
        [
            (split_no, len(keys), min(keys), max(keys))
            for split_no, keys in keys_by_split.items()
        ],
    )
    assert len({row["folder"] for row in rows}) == len(rows)
    assert all(row["n_bytes"] > 0 for row in rows)


def test_split_digest_mismatches_agree_with_document_diff(spark, data_dir):
    split_points = boundaries(data_dir, "user_docs")

    def count_by_split(rows):
        return Counter(bisect.bisect(split_points, row["_id"]) for row in rows)

    diff_counts = count_by_split(
        run_sql(data_dir, replicas_sql.DIFFERING_KEYS).to_pylist()
    )
    source_counts = count_by_split(read_input_rows(data_dir, "user_docs"))
    replica_counts = count_by_split(read_input_rows(data_dir, "replica_docs"))
    rows = collect_records(replicas.compare_split_digests(spark, data_dir))
    assert_same_rows(
        [
            (row["split_no"], row["n_source"], row["n_replica"], row["in_sync"])
            for row in rows
        ],
        [
            (i, source_counts[i], replica_counts[i], i not in diff_counts)
            for i in range(len(split_points) + 1)
        ],
    )
    assert all(
        (row["source_digest"] == row["replica_digest"]) == row["in_sync"]
        for row in rows
    )


def test_estimated_split_points_are_balanced(spark, data_dir):
    keys = sorted({row["_id"] for row in read_rows_with_valid_keys(data_dir)})
    split_points = sorted(
        splits.presplit_from_estimated_keys(spark, data_dir).collect()
    )
    assert [split_no for split_no, _ in split_points] == (
        list(range(1, 32)) if keys else []
    )
    ranks = [keys.index(start_key) for _, start_key in split_points]
    assert ranks == sorted(ranks)
    for split_no, rank in enumerate(ranks, 1):
        assert abs(rank - split_no * len(keys) / 32) <= 0.005 * len(keys) + 1


def test_distinct_key_estimates(spark, data_dir):
    keys_by_scope = defaultdict(list, load=[])
    keys_by_scope["sink_after"] = [
        row["_id"] for row in read_input_rows(data_dir, "user_docs")
    ]
    for row in read_rows_with_valid_keys(data_dir):
        for scope in (f"feed:{row['feed_id']}", "load", "sink_after"):
            keys_by_scope[scope].append(row["_id"])
    rows = previews.estimate_distinct_import_keys(spark, data_dir).collect()
    assert sorted(row.scope for row in rows) == sorted(keys_by_scope)
    for scope, n_rows, estimate in rows:
        n_distinct = len(set(keys_by_scope[scope]))
        assert n_rows == len(keys_by_scope[scope])
        assert abs(estimate - n_distinct) <= 0.05 * n_distinct + 2


def test_hot_keys(spark, data_dir):
    counts = Counter(row["_id"] for row in read_rows_with_valid_keys(data_dir))
    threshold = 0.005 * counts.total()
    rows = previews.estimate_hot_import_keys(spark, data_dir).collect()
    assert_same_rows(
        rows, [(key, count) for key, count in counts.items() if count > threshold]
    )


def test_size_percentiles(spark, data_dir):
    sizes_by_feed = defaultdict(list)
    for row in read_input_rows(data_dir, "import_lines"):
        sizes_by_feed[row["feed_id"]].append(len(row["raw_text"].encode()))
    rows = previews.estimate_document_sizes(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (f, p) for f in sorted(sizes_by_feed) for p in (50, 90, 99)
    ]
    for feed_id, pct, n_rows, total_bytes, max_bytes, estimate in rows:
        sizes = sizes_by_feed[feed_id]
        assert (n_rows, total_bytes, max_bytes) == (len(sizes), sum(sizes), max(sizes))
        assert estimate in sizes
        assert sum(size <= estimate for size in sizes) >= (pct - 0.5) / 100 * n_rows - 1
        assert sum(size < estimate for size in sizes) <= (pct + 0.5) / 100 * n_rows + 1


def test_range_count_estimates(spark, data_dir):
    keys = sorted(row["_id"] for row in read_input_rows(data_dir, "user_docs"))
    requests = {
        row["request_id"]: row for row in read_input_rows(data_dir, "copy_requests")
    }
    rows = previews.estimate_range_counts(spark, data_dir).collect()
    assert sorted(row.request_id for row in rows) == sorted(requests)
    for request_id, low, high, estimate in rows:
        bounds = [requests[request_id]["start_key"], requests[request_id]["end_key"]]
        assert [low, high] == (bounds if None in bounds else sorted(bounds))
        end = len(keys) if high is None else bisect.bisect_right(keys, high)
        tolerance = 0 if bounds == [None, None] else 0.002 * len(keys) + 2
        assert abs(estimate - (end - bisect.bisect_left(keys, low or ""))) <= tolerance
        assert 0 <= estimate <= len(keys)


def test_conversion_to_typed_table_preserves_source_fields(spark, data_dir):
    source = parse_bodies_by_id(data_dir)
    rows = collect_records(schemas.convert_schemaless_to_typed(spark, data_dir))
    assert sorted(row["_id"] for row in rows) == sorted(source)
    for row in rows:
        body, extra_fields = source[row.pop("_id")], row.pop("_rest") or []
        if row.pop("_verbatim") is None:
            non_null_columns = [
                name for name, value in row.items() if value is not None
            ]
            assert sorted(
                non_null_columns + [entry["key"] for entry in extra_fields]
            ) == sorted(body)


def test_documents_are_assigned_to_nearest_centroid(spark, data_dir):
    source = parse_bodies_by_id(data_dir)
    field_counts = Counter(name for body in source.values() for name in body)
    features = [
        name for name, count in field_counts.items() if count * 100 >= len(source)
    ]
    shapes = {
        key: tuple(name in body for name in features) for key, body in source.items()
    }
    rows = schemas.cluster_document_shapes(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(key, sum(shapes[key])) for key in source]
    )

    clusters = defaultdict(list)
    for key, _, cluster_id in rows:
        clusters[cluster_id].append(shapes[key])
    n_shapes = len(set(shapes.values()))
    assert sorted(clusters) == list(range(min(6, n_shapes)))
    assert sum(len(set(cluster)) for cluster in clusters.values()) == n_shapes
    centroids = np.array(
        [np.mean(clusters[cluster_id], axis=0) for cluster_id in sorted(clusters)]
    )
    distances = [
        (((centroids - shapes[key]) ** 2).sum(axis=1), cluster_id)
        for key, _, cluster_id in rows
    ]
    n_nearest = sum(
        math.isclose(sq_dists[cluster_id], sq_dists.min())
        for sq_dists, cluster_id in distances
    )
    assert n_nearest >= 0.99 * len(rows)


def test_stream_export_writes_each_document_once(spark, data_dir):
    result_df = streams.stream_export_tagged_json(spark, data_dir).drop("file_name")
    documents = read_input_rows(data_dir, "typed_docs")
    assert_same_rows(
        collect_records(result_df),
        [{c: row[c] for c in result_df.columns} for row in documents],
    )
