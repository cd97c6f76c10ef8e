"""Tests that reading a file in blocks yields the same documents as a whole-file read.

The corrupt files are synthetic.
"""

import json
import random

import pytest

from docferry import import_json_files
from docferry.runtime import session_settings
from tests import brute_force as slow
from tests.awkward_tables import FILES
from tests.support import collect_sorted_rows, collect_records

BLOCK_BYTES = 2_000
TEXTS = [
    "",
    "{",
    "}",
    "}{",
    '"',
    '"{"',
    "\\",
    '\\"}',
    "{{{",
    "]",
    "\N{GRINNING FACE}{\n",
]


def generate_documents(prefix, count):
    rng = random.Random(prefix)
    return [
        {
            "_id": f"{prefix}{i % (count - 5)}",
            rng.choice(TEXTS): rng.choice(TEXTS),
            "parts": [{"_id": "nested", "inner": {}}] * rng.randrange(3),
            "number": i,
        }
        for i in range(count)
    ]


@pytest.fixture
def load(spark, tmp_path, sink):
    def write_and_import(files, block_bytes=BLOCK_BYTES):
        input_dir = tmp_path / "input"
        input_dir.mkdir()
        for name, content in files.items():
            (input_dir / name).write_bytes(content.encode())
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}
        ):
            result = import_json_files(spark, str(input_dir), sink)
        stored = {
            key: {"_id": key} | json.loads(body)
            for key, body in collect_sorted_rows(result.table)
        }
        return stored, collect_records(spark.read.parquet(result.quarantine))

    return write_and_import


def test_documents_are_parsed_across_block_boundaries(load):
    indented_docs = generate_documents("a", 150)
    concatenated_docs = generate_documents("b", 150)
    array_docs = generate_documents("c", 150)
    stored, rejected = load(
        {
            "indented.json": "\r\n".join(
                json.dumps(document, indent=2) for document in indented_docs
            ),
            "glued.json": "".join(
                json.dumps(document, ensure_ascii=False)
                for document in concatenated_docs
            ),
            "array.json": json.dumps(array_docs) + "\n",
            "empty array.json": "[ ]",
            "empty.json": "",
        }
    )
    assert stored == {
        document["_id"]: document
        for document in indented_docs + concatenated_docs + array_docs
    }
    assert rejected == []


def test_corrupt_file_is_fully_quarantined_in_bounded_chunks(load):
    valid_content = "".join(map(json.dumps, generate_documents("x", 100)))
    corrupt_fragments = ['{"_id":"cut","a":', '{"_id":"cut', "}", '"', "plain text"]
    files = {
        f"damaged{i}.json": valid_content + fragment + valid_content
        for i, fragment in enumerate(corrupt_fragments)
    }
    stored, rejected = load(files | {"sound.json": '{"_id":"a"}'})

    assert list(stored) == ["a"]
    assert {row["file_name"].rpartition("/")[2] for row in rejected} == set(files)
    assert {row["reason"] for row in rejected} == {"refused_file"}
    assert max(len(row["raw_text"]) for row in rejected) < 2.1 * BLOCK_BYTES
    assert sum(row["raw_text"].count('"number"') for row in rejected) == 200 * len(
        corrupt_fragments
    )


@pytest.mark.parametrize("block_bytes", [500, 2**27])
def test_import_result_is_independent_of_block_size(load, block_bytes):
    large_doc = {
        "_id": "long",
        "text": "{x} " * 3_000,
        "parts": [{"n": n} for n in range(1_000)],
    }
    texts = [*FILES, f'{{"_id":"x"}}{json.dumps(large_doc, indent=1)}\n{{"_id":"y"}}']
    texts += [
        '[{"_id":"c1"},{"_id":"c2"},',
        '[{"_id":"c3"}',
        ']]{"_id":"j1"},,,[{"_id":"j2"}',
    ]
    texts += [
        '{"_id":"c4"}\n{',
        "{",
        '{"_id":"c5"}]',
        '[,{"_id":"c6"}]',
        '[[{"_id":"c7"}]]',
    ]
    texts += ['{"_id":"deep","a":' + "[" * 1_100 + "]" * 1_100 + "}"]
    stored, rejected = load({str(i): text for i, text in enumerate(texts)}, block_bytes)

    expected_per_file = list(map(slow.documents_in_file, texts))
    expected_by_key = {
        slow.key_of(document): document
        for file_docs in expected_per_file
        for document in file_docs or []
    }
    assert stored.keys() == expected_by_key.keys() - {None}
    assert (stored["long"], stored["deep"]) == (large_doc, expected_by_key["deep"])
    rejected_files = {
        r["file_name"].rpartition("/")[2]
        for r in rejected
        if r["reason"] == "refused_file"
    }
    assert rejected_files == {
        str(i) for i, documents in enumerate(expected_per_file) if documents is None
    }
