"""DuckDB SQL fragments shared by the reference queries."""


def parse_strict_object(text: str) -> str:
    """Build SQL that parses ``text`` as JSON only if it is a single RFC 8259 object.

    The extra checks are needed because DuckDB also accepts NaN and trailing commas.
    """
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text})
        AND regexp_matches({text}, '^[ \t\r\n]*\{{')
        AND NOT regexp_matches({without_strings}, '(?i),\s*[}}\]]|nan|inf')
        THEN {text}::JSON END"""


def string_at(path: str, doc: str = "doc") -> str:
    """Build SQL that extracts the string at a JSON path, or null."""
    return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN ({doc} ->> '{path}') END"


def integer_at(path: str) -> str:
    """Build SQL that extracts the 64-bit integer at a JSON path in ``doc``, or null."""
    return f"""CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast((doc ->> '{path}') AS BIGINT) END"""


def key_at(path: str) -> str:
    """Build SQL that extracts the document key at a JSON path in ``doc``, or null."""
    return f"coalesce({string_at(path)}, ({integer_at(path)})::VARCHAR)"


def type_name(value: str) -> str:
    """Build SQL that returns the RFC 8259 type name of a JSON value."""
    return f"""CASE coalesce(json_type({value}), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END"""


def splits(table: str) -> str:
    """Build a subquery of a table's configured splits: split_no, start_key and end_key."""
    return f"""(
        SELECT (row_number() OVER in_order - 1)::INT AS split_no, start_key,
               lead(start_key) OVER in_order AS end_key
        FROM (SELECT start_key FROM table_splits WHERE table_name = '{table}' UNION SELECT NULL)
        WINDOW in_order AS (ORDER BY start_key NULLS FIRST))"""


def route_to_splits(relation: str, table: str, output_col: str = "split_no") -> str:
    """Build a subquery that assigns each row to one of a table's configured splits by key."""
    return f"""(
        SELECT *, (SELECT count(DISTINCT b.start_key) FROM table_splits b
                   WHERE b.table_name = '{table}' AND b.start_key <= keyed._id)::INT AS {output_col}
        FROM {relation} keyed)"""


SAMPLE_FIELDS = f"""{integer_at("$.tenant_id")} AS tenant_id, {string_at("$.field1")} AS field1,
    {string_at("$.profile.address.city")} AS city"""

TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6}"

PARSED_LINES = f"""(
    SELECT *, {parse_strict_object("raw_text")} AS doc FROM (SELECT DISTINCT * FROM import_lines))"""

PARSED_BODIES = f"(SELECT _id, coalesce({parse_strict_object('body')}, '{{}}') AS doc FROM loose_docs)"


def usable_lines(key_path: str = "$._id") -> str:
    """Build a subquery of the distinct lines with a valid key, extracting selected fields."""
    updated_at = string_at("$.updated_at")
    return f"""(FROM (
        SELECT *, {key_at(key_path)} AS _id, {SAMPLE_FIELDS},
               CASE WHEN regexp_full_match({updated_at}, '{TIME_PATTERN}')
                    THEN try_cast({updated_at} AS TIMESTAMP) END AS updated_at
        FROM {PARSED_LINES}) WHERE _id IS NOT NULL)"""


def latest_lines_per_key(key_path: str = "$._id", where: str = "true") -> str:
    """Build a subquery that deduplicates valid lines, keeping the latest per key."""
    return f"""(FROM {usable_lines(key_path)} WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY _id ORDER BY line_id DESC) = 1)"""


def users_after_import(where: str = "true") -> str:
    """Build a subquery of ``user_docs`` after upserting the lines that match ``where``."""
    return f"""(
        WITH loaded AS {latest_lines_per_key(where=where)}
        SELECT _id, line_id, tenant_id, field1, city FROM loaded
        UNION ALL
        SELECT _id, NULL, tenant_id, field1, profile.address.city
        FROM user_docs ANTI JOIN loaded USING (_id))"""


REQUESTS = """(
    SELECT request_id, sink_name,
           if(start_key > end_key, end_key, start_key) AS low_key,
           if(start_key > end_key, start_key, end_key) AS high_key,
           list_distinct([trim(item, ' ') FOR item IN string_split(coalesce(field_list, ''), ',')
                          IF trim(item, ' ') <> '']) AS paths
    FROM copy_requests)"""

IN_REQUESTED_RANGE = (
    "coalesce(_id >= low_key, true) AND coalesce(_id <= high_key, true)"
)

_SHARED_FIELDS = (
    "balance devices field0 field1 notes profile tenant_id updated_at".split()
)

REPLICA_DIFFERENCES = f"""(FROM (
    SELECT coalesce(u._id, r._id) AS _id,
           CASE WHEN r._id IS NULL THEN 'missing' WHEN u._id IS NULL THEN 'extra'
                ELSE 'changed' END AS status,
           CASE WHEN status = 'changed' THEN concat_ws(',',
               if(list_sort(map_entries(u.attrs)) IS DISTINCT FROM list_sort(map_entries(r.attrs)),
                  'attrs', NULL),
               {", ".join(f"if(u.{f} IS DISTINCT FROM r.{f}, '{f}', NULL)" for f in _SHARED_FIELDS)}
           ) END AS changed_fields
    FROM user_docs u FULL JOIN replica_docs r ON u._id = r._id)
    WHERE changed_fields IS DISTINCT FROM '')"""
