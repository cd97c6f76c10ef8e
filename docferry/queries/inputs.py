"""Declared schemas for the query input tables."""

import functools

from pyspark.sql.types import StructType

from docferry.functions.schemas import SCHEMALESS, with_durations

_USER_FIELDS = """
    _id string, tenant_id bigint, field0 string, field1 string,
    profile struct<nick string, email string,
        address struct<city string, zip string, geo struct<lat double, lon double>>>,
    devices array<struct<kind string, logins int>>, attrs map<string, string>,
    balance decimal(12, 2), updated_at timestamp_ntz, notes string
"""

_COLUMNS = {
    "user_docs": f"{_USER_FIELDS}, sponsor_key string",
    "replica_docs": f"{_USER_FIELDS}, legacy_code string",
    "typed_docs": """
        _id string, v_bool boolean, v_byte tinyint, v_short smallint, v_int int, v_long bigint,
        v_float float, v_double double, v_decimal decimal(22, 2), v_date date,
        v_timestamp timestamp_ltz, v_local timestamp_ntz, v_interval bigint, v_binary binary,
        v_string string, v_map map<string, int>, v_array array<bigint>,
        v_struct struct<q string, z decimal(5, 1)>
    """,
    "import_lines": """
        line_id bigint, feed_id bigint, file_name string, sent_at timestamp_ntz, raw_text string
    """,
    "tagged_lines": "line_id bigint, file_name string, raw_text string",
    "json_files": "file_id bigint, file_name string, content string",
    "table_splits": "split_id bigint, table_name string, start_key string",
    "copy_requests": """
        request_id bigint, sink_name string, start_key string, end_key string, field_list string
    """,
}


@functools.cache
def declared_schema(name: str) -> StructType | None:
    """Return an input table's schema, or None for relational tables, which use the file schema."""
    if name == "loose_docs":
        return SCHEMALESS
    if name not in _COLUMNS:
        return None
    schema = StructType.fromDDL(_COLUMNS[name])
    return with_durations(schema, ["v_interval"]) if name == "typed_docs" else schema
