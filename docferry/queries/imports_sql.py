"""DuckDB reference SQL for the import queries."""

from docferry.queries.shared_sql import (
    PARSED_LINES,
    key_at,
    latest_lines_per_key,
    route_to_splits,
    usable_lines,
    users_after_import,
)

DOCUMENTS_IN_KEY_ORDER = f"""
SELECT _id, tenant_id, field1, city, updated_at, row_number() OVER (ORDER BY _id) AS stored_pos
FROM {latest_lines_per_key()}
"""

DOCUMENTS_BY_EMAIL = f"SELECT _id, tenant_id, field1, city FROM {latest_lines_per_key('$.profile.email')}"

DOCUMENTS_IN_SPLITS = f"""
SELECT _id, split_no, row_number() OVER (PARTITION BY split_no ORDER BY _id) AS pos_in_split, field1
FROM {route_to_splits(latest_lines_per_key(), "user_docs")}
"""

UPSERTED_USERS = f"""
SELECT _id, split_no, tenant_id, field1, city FROM {route_to_splits(users_after_import(), "user_docs")}
"""

REJECTED_LINES = rf"""
SELECT line_id, file_name,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN coalesce(json_type(doc, '$._id'), 'NULL') = 'NULL' THEN 'no_key'
            ELSE 'bad_key' END AS reason,
       raw_text
FROM {PARSED_LINES}
WHERE regexp_matches(raw_text, '[^ \t\r\n]') AND {key_at("$._id")} IS NULL
"""

DUPLICATE_KEYS = f"""
SELECT _id, count(*) AS n_lines, count(DISTINCT file_name) AS n_files,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM {usable_lines()} GROUP BY _id HAVING count(*) > 1
"""

USERS_BEFORE_AND_AFTER = f"""
SELECT 'after_failure' AS stage, _id, tenant_id, field1 FROM user_docs
UNION ALL
SELECT 'after_restart', _id, tenant_id, field1 FROM {users_after_import()}
"""

DAILY_LOAD_LOG = f"""
WITH sent AS (
    SELECT _id, sent_at::DATE AS load_date FROM {usable_lines()} WHERE sent_at IS NOT NULL),
marked AS (
    SELECT *, load_date = min(load_date) OVER (PARTITION BY _id)
              AND _id NOT IN (SELECT _id FROM user_docs) AS is_new
    FROM sent),
loads AS (
    SELECT load_date, count(*) AS n_lines, count(DISTINCT _id) FILTER (is_new) AS n_inserted,
           count(DISTINCT _id) FILTER (NOT is_new) AS n_replaced
    FROM marked GROUP BY load_date)
SELECT *, ((SELECT count(*) FROM user_docs)
           + sum(n_inserted) OVER (ORDER BY load_date))::BIGINT AS n_docs_after
FROM loads
"""

ORDER_DOCUMENTS = """
WITH nested AS (
    SELECT l_orderkey, list({'l_linenumber': l_linenumber, 'l_partkey': l_partkey}
                            ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST) AS order_lines
    FROM lineitem GROUP BY l_orderkey)
SELECT o_orderkey::VARCHAR AS _id, o_custkey, o_orderstatus,
       coalesce(order_lines, []) AS order_lines,
       row_number() OVER (ORDER BY o_orderkey::VARCHAR) AS stored_pos
FROM orders LEFT JOIN nested ON l_orderkey = o_orderkey
"""
