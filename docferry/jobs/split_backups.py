"""Resumable backups with one folder per split, restorable by key range.

<backup>/step-<id>/split_no=7/*.txt   the documents of split 7 as tagged JSON lines
<backup>/_progress/                   checkpoints of completed splits and their folders
<backup>/_manifest.json               written last, once the files have been verified
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    octet_length,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from docferry.errors import SinkExistsError, IncompleteOutputError, VerificationError
from docferry.functions.keys import KEY, KeyRange
from docferry.jobs.imports import ImportResult, import_json
from docferry.jobs.resuming import (
    STEP_BYTES,
    ensure_partitioned_by_split,
    iter_split_batches,
)
from docferry.jobs.tables import open_source
from docferry.operators.layout import ListedLayout, key_statistics
from docferry.operators.lines import classify_lines, encode_tagged_line
from docferry.runtime import (
    create_local_dataframe,
    run_concurrently,
    scratch_path,
    unique_name,
)
from docferry.sources.files import Journal, Location
from docferry.sources.json_text import read_lines, write_lines
from docferry.sources.table import SPLIT, Table

_MANIFEST = "_manifest.json"
_PROGRESS = "_progress"


def backup_by_split(
    spark: SparkSession,
    source: str,
    folder: str,
    max_splits: int | None = None,
    step_bytes: int = STEP_BYTES,
) -> bool:
    """Back up a table in key order and return whether the backup is complete.

    Rerunning after a failure or after reaching ``max_splits`` writes only the remaining splits,
    from the same source version. A failure loses at most one batch: 1/16 of the splits or about
    ``step_bytes``, whichever is smaller.
    """
    source_table = open_source(spark, source, folder)
    root = Location(spark, folder)
    journal = Journal(root / _PROGRESS)
    if not journal.last_number():
        if root.has_more_than({_PROGRESS}):
            raise SinkExistsError(f"{folder} holds files that are not a backup")
        initial_progress = {
            "source": source_table.path,
            "version": source_table.version,
            "next_split": 0,
            "folders": [],
        }
        journal.add(1, initial_progress | {"staging": scratch_path(spark, "by-split")})
    sequence_number = journal.last_number()
    progress = journal.read(sequence_number)
    if progress["source"] != source_table.path:
        raise SinkExistsError(f"{folder} is a backup of {progress['source']}")
    source_table = Table.open(spark, source, progress["version"])

    if (root / _MANIFEST).exists():
        return True
    partitioned_table = ensure_partitioned_by_split(source_table, progress["staging"])
    for splits in iter_split_batches(
        partitioned_table, progress["next_split"], max_splits, step_bytes
    ):
        progress["folders"] += _write_splits(partitioned_table, splits, root)
        progress["next_split"] = splits.stop
        sequence_number += 1
        journal.add(sequence_number, progress)
    if progress["next_split"] < source_table.layout.count:
        return False
    (root / _MANIFEST).write_json(
        _build_verified_manifest(source_table, root, progress["folders"])
    )
    return True


def _write_splits(table: Table, splits: range, root: Location) -> list[str]:
    lines = table.layout.assign(table.read(splits=splits), into=SPLIT).select(
        encode_tagged_line(table.schema).alias("line"), col(SPLIT).alias("split_no")
    )
    batch_dir = unique_name("step")
    write_lines(lines, f"{root}/{batch_dir}", subfolders=["split_no"])
    return [
        f"{batch_dir}/{name}"
        for name in (root / batch_dir).names()
        if name.startswith("split_no=")
    ]


def _build_verified_manifest(table: Table, root: Location, folders: list[str]) -> dict:
    keys_by_split = table.layout.assign(table.read().select(KEY)).groupBy("split_no")
    expected_stats, entries = run_concurrently(
        table.spark,
        [
            keys_by_split.agg(*key_statistics()).collect,
            lambda: _compute_manifest_entries(table.spark, root, folders),
        ],
    )
    actual_stats = [
        (e["split_no"], e["n_lines"], e["min_key"], e["max_key"]) for e in entries
    ]
    if actual_stats != sorted(map(tuple, expected_stats)):
        raise VerificationError(f"the files in {root} do not match {table.path}")
    return {
        "schema": table.schema.jsonValue(),
        "boundaries": table.layout.boundaries,
        "splits": entries,
    }


def _compute_manifest_entries(
    spark: SparkSession, root: Location, folders: list[str]
) -> list[dict]:
    """Compute a manifest entry for each split folder by scanning its files."""
    folder_by_split = {int(folder.rpartition("=")[2]): folder for folder in folders}
    lines = classify_lines(
        read_lines(spark, [f"{root}/{folder}" for folder in folders])
    )
    split_no = (
        regexp_extract("file_name", r"=(\d+)/[^/]+\z", 1).cast("int").alias("split_no")
    )
    split_stats = lines.groupBy(split_no).agg(
        count("*").alias("n_lines"),
        F.min(KEY).alias("min_key"),
        F.max(KEY).alias("max_key"),
        F.sum(octet_length("raw_text") + 1).alias("n_bytes"),
        bit_xor(xxhash64("raw_text")).alias("checksum"),
    )
    entries = [row.asDict() for row in sorted(split_stats.collect())]
    return [entry | {"folder": folder_by_split[entry["split_no"]]} for entry in entries]


def _read_manifest(root: Location) -> dict:
    if not (root / _MANIFEST).exists():
        raise IncompleteOutputError(f"{root} is not a finished backup")
    return (root / _MANIFEST).read_json()


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each non-empty split of a completed backup."""
    column_types = {
        "split_no": "int",
        "folder": "string",
        "n_lines": "bigint",
        "min_key": "string",
        "max_key": "string",
        "n_bytes": "bigint",
    }
    entries = _read_manifest(Location(spark, folder))["splits"]
    rows = [[entry[name] for name in column_types] for entry in entries]
    return create_local_dataframe(
        spark,
        rows,
        ", ".join(f"{name} {data_type}" for name, data_type in column_types.items()),
    )


def restore_split_backup(
    spark: SparkSession,
    folder: str,
    sink: str,
    start_key: str | None = None,
    end_key: str | None = None,
) -> ImportResult:
    """Restore a backup, or a key range of it, into a new or existing table.

    Only the split folders that overlap the range are read, and they are verified against the
    manifest before anything is written.
    """
    root = Location(spark, folder)
    key_range = KeyRange.between(start_key, end_key)
    manifest = _read_manifest(root)
    selected_splits = ListedLayout(manifest["boundaries"]).splits_of(key_range)
    entries = [
        entry for entry in manifest["splits"] if entry["split_no"] in selected_splits
    ]
    folders = [entry["folder"] for entry in entries]
    if _compute_manifest_entries(spark, root, folders) != entries:
        raise VerificationError(f"the files in {folder} do not match its manifest")
    lines = read_lines(spark, [f"{root}/{name}" for name in folders])
    schema = StructType.fromJson(manifest["schema"])
    return import_json(spark, lines, sink, schema=schema, tagged=True, keys=key_range)
