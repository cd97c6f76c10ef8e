"""Command-line interface: ``docferry <job> ...``. Configure Spark through ``spark-submit``."""

import argparse
import functools
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from docferry.errors import DocferryError
from docferry.functions.keys import KEY
from docferry.functions.schemas import SCHEMALESS
from docferry.jobs.copies import copy_table
from docferry.jobs.exports import DEFAULT_SORT_FIELD, export_json, export_sorted
from docferry.jobs.imports import import_json, import_json_files
from docferry.jobs.recovery import restore_export
from docferry.jobs.repair import repair_replica
from docferry.jobs.split_backups import backup_by_split, restore_split_backup
from docferry.jobs.tables import (
    attach_table,
    compact_table,
    create_presplit_table,
    unused_folders,
)
from docferry.jobs.undo import undo_load
from docferry.sources.table import Table

_IMPORTERS = {
    "lines": import_json,
    "any": import_json_files,
    "damaged": functools.partial(import_json_files, salvage=True),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 0 on success, 1 if the job is rejected and 2 on usage errors."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("docferry").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"docferry {command}").getOrCreate()
    try:
        job(spark, **options)
    except (DocferryError, ValueError) as error:
        print(f"docferry {command}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="docferry", description="Move keyed document tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, positionals: str, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=job)
        for arg_name in positionals.split():
            subparser.add_argument(arg_name)
        return subparser

    copy_parser = add_command(
        "copy", copy_table, "source sink", "copy a table into a new or existing one"
    )
    copy_parser.add_argument("--fields", help="the paths to keep, such as a.b,c.d.e")

    import_parser = add_command(
        "import", _run_import, "source sink", "load a JSON file or folder into a table"
    )
    import_parser.add_argument(
        "--key-field", default=KEY, help="the path that becomes the key"
    )
    import_parser.add_argument(
        "--schema", help="the fields in DDL; by default those of the sink"
    )
    import_parser.add_argument(
        "--tagged", action="store_true", help="the input is an export"
    )
    import_parser.add_argument(
        "--form", choices=_IMPORTERS, default="lines", help="how files hold documents"
    )
    import_parser.add_argument(
        "--refuse-repeats", action="store_true", help="fail if a key comes twice"
    )
    import_parser.add_argument(
        "--quarantine", help="a new folder for the rejected lines"
    )
    import_parser.add_argument(
        "--undoable", action="store_true", help="keep a record for the undo command"
    )
    add_command("undo", undo_load, "sink load_id", "take back an undoable import")

    export_parser = add_command(
        "export", export_json, "source sink", "write a table as tagged JSON lines"
    )
    sorted_export_parser = add_command(
        "export-sorted", export_sorted, "source sink", "export sorted by a field"
    )
    sorted_export_parser.add_argument(
        "--num-split", type=int, required=True, help="half the number of files"
    )
    sorted_export_parser.add_argument(
        "--field", default=DEFAULT_SORT_FIELD, help="the path to sort by"
    )
    for command_parser in (export_parser, sorted_export_parser):
        command_parser.add_argument("--compression", help="a text codec, such as gzip")
    add_command(
        "restore-export",
        restore_export,
        "folder sink",
        "rebuild a table from its export",
    )

    presplit_parser = add_command(
        "presplit", create_presplit_table, "source sink", "create an empty clone"
    )
    presplit_parser.add_argument(
        "--splits", type=int, help="cut into so many equal splits instead"
    )

    add_command(
        "repair", repair_replica, "source replica", "make a replica mirror its source"
    )
    add_command(
        "backup",
        backup_by_split,
        "source folder",
        "back up by split, or resume doing so",
    )
    restore_parser = add_command(
        "restore", restore_split_backup, "folder sink", "load a backup into a table"
    )
    for command_parser in (copy_parser, restore_parser):
        command_parser.add_argument("--start-key", help="the first key, included")
        command_parser.add_argument("--end-key", help="the last key, included")

    attach_parser = add_command(
        "attach", attach_table, "parquet path", "make a table of Parquet data"
    )
    attach_parser.add_argument(
        "--boundaries", nargs="*", help="where the splits after the first start"
    )
    attach_parser.add_argument(
        "--schemaless", dest="schema", action="store_const", const=SCHEMALESS
    )
    add_command(
        "compact", compact_table, "path", "move unsorted documents into their splits"
    )
    add_command(
        "describe",
        _describe_table,
        "path",
        "print a table's schema, boundaries and unused folders",
    )
    return parser


def _run_import(
    spark: SparkSession, form: str, schema: str | None, **options: object
) -> None:
    result = _IMPORTERS[form](
        spark, schema=schema and StructType.fromDDL(schema), **options
    )
    n_rejected = spark.read.parquet(result.quarantine).count()
    report = {"n_rejected": n_rejected, "quarantine": result.quarantine}
    print(json.dumps(report | ({"load_id": result.load_id} if result.load_id else {})))


def _describe_table(spark: SparkSession, path: str) -> None:
    table = Table.open(spark, path)
    description = {
        "version": table.version,
        "schema": table.schema.toDDL(),
        "boundaries": table.boundaries,
        "unused_folders": unused_folders(spark, path),
    }
    print(json.dumps(description))
