"""DuckDB reference queries for backups, restores and migrations."""

from docferry.queries.shared_sql import (
    REPLICA_DIFFERENCES,
    latest_lines_per_key,
    route_to_splits,
    users_after_import,
)

RESTORED_TYPES = """
SELECT _id, v_bool, v_byte, v_short, v_int, v_long, v_float, v_double, v_decimal, v_date,
       v_timestamp, v_local, v_interval, hex(v_binary) AS v_binary_hex, v_string,
       list_sort(map_entries(v_map)) AS v_map, v_array, v_struct
FROM typed_docs
"""

RESTORED_TEXTS = """
SELECT 'documents' AS source_table, doc_id::VARCHAR AS _id, source AS origin, text AS content
FROM documents
UNION ALL
SELECT 'pages', page_id::VARCHAR, url, html FROM pages
"""

RESTORED_KEY_RANGE = """
SELECT * REPLACE (list_sort(map_entries(attrs)) AS attrs)
FROM user_docs WHERE _id BETWEEN 'org-' AND 'user3'
"""

CHANGES_SINCE_SNAPSHOT = f"""
SELECT _id, if(status = 'extra', 'remove', 'put') AS action, field1, balance, updated_at
FROM {REPLICA_DIFFERENCES} LEFT JOIN user_docs USING (_id)
"""

UPDATED_SNAPSHOT = f"""
SELECT u.* EXCLUDE (sponsor_key) REPLACE (list_sort(map_entries(u.attrs)) AS attrs),
       if(status IS NULL, legacy_code, NULL) AS legacy_code,
       if(status IS NULL, NULL, sponsor_key) AS sponsor_key
FROM user_docs u LEFT JOIN replica_docs USING (_id) LEFT JOIN {REPLICA_DIFFERENCES} USING (_id)
"""

_IN_FIRST_WEEK = "coalesce(sent_at < '2025-03-08', false)"

USERS_WITHOUT_FIRST_LOAD = f"""
WITH undone AS (SELECT _id, true AS in_first FROM {latest_lines_per_key(where=_IN_FIRST_WEEK)}),
final AS (SELECT *, true AS is_stored FROM {users_after_import(where=f"NOT {_IN_FIRST_WEEK}")})
SELECT _id,
       CASE WHEN in_first IS NULL THEN 'unaffected' WHEN line_id IS NOT NULL THEN 'overwritten'
            WHEN is_stored THEN 'restored' ELSE 'deleted' END AS outcome,
       tenant_id, field1, city
FROM final FULL JOIN undone USING (_id)
"""

USERS_AT_MID_MARCH = f"FROM {users_after_import(where='''sent_at < '2025-03-15' ''')}"

MIGRATED_USERS = f"""
SELECT _id, split_no, row_number() OVER (PARTITION BY split_no ORDER BY _id) AS pos_in_split,
       tenant_id, field1, profile, devices, balance, updated_at
FROM {route_to_splits("user_docs", "user_docs")}
"""
