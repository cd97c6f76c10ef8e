"""Copy, import, export and pre-split keyed document tables with Spark."""

from docferry.functions.keys import KeyRange
from docferry.functions.schemas import SCHEMALESS, with_durations
from docferry.jobs.conversion import convert_to_schemaless, convert_to_typed
from docferry.jobs.copies import (
    copy_resumably,
    copy_table,
    copy_with_links,
    rekey_table,
)
from docferry.jobs.copy_requests import run_copy_requests
from docferry.jobs.daily_loads import import_daily_loads, load_log
from docferry.jobs.exports import export_json, export_sorted
from docferry.jobs.imports import import_json, import_json_files
from docferry.jobs.recovery import (
    apply_differential,
    backup_differential,
    migrate_table,
    restore_export,
    restore_point_in_time,
)
from docferry.jobs.repair import repair_replica
from docferry.jobs.split_backups import (
    backup_by_split,
    read_manifest,
    restore_split_backup,
)
from docferry.jobs.tables import (
    attach_table,
    compact_table,
    create_presplit_table,
    create_table,
    read_table,
    resplit_table,
    unused_folders,
)
from docferry.jobs.undo import undo_load
from docferry.sources.table import Table
from docferry.streaming.monitors import stream_file_audit, stream_split_load
from docferry.streaming.transfers import stream_copy, stream_export, stream_import

__all__ = [
    "SCHEMALESS",
    "KeyRange",
    "Table",
    "apply_differential",
    "attach_table",
    "backup_by_split",
    "backup_differential",
    "compact_table",
    "convert_to_schemaless",
    "convert_to_typed",
    "copy_resumably",
    "copy_table",
    "copy_with_links",
    "create_presplit_table",
    "create_table",
    "export_json",
    "export_sorted",
    "import_daily_loads",
    "import_json",
    "import_json_files",
    "load_log",
    "migrate_table",
    "read_manifest",
    "read_table",
    "rekey_table",
    "repair_replica",
    "resplit_table",
    "restore_export",
    "restore_point_in_time",
    "restore_split_backup",
    "run_copy_requests",
    "stream_copy",
    "stream_export",
    "stream_file_audit",
    "stream_import",
    "stream_split_load",
    "undo_load",
    "unused_folders",
    "with_durations",
]
