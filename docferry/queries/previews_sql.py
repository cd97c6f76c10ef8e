"""DuckDB reference SQL for the dry-run queries."""

from docferry.queries.shared_sql import (
    IN_REQUESTED_RANGE,
    PARSED_BODIES,
    PARSED_LINES,
    REQUESTS,
    key_at,
    route_to_splits,
    splits,
    usable_lines,
)

IMPORT_EFFECT_PER_SPLIT = f"""
WITH keys AS (
    SELECT _id, n, stored
    FROM (SELECT _id, count(*) AS n FROM {usable_lines()} GROUP BY _id)
    FULL JOIN (SELECT _id, true AS stored FROM user_docs) USING (_id))
SELECT split_no, coalesce(sum(n), 0)::BIGINT AS n_lines,
       count(n) FILTER (stored IS NULL) AS n_inserted, count(n) FILTER (stored) AS n_replaced,
       count(stored) FILTER (n IS NULL) AS n_untouched, coalesce(max(n), 0) AS max_lines_per_key
FROM {splits("user_docs")} LEFT JOIN {route_to_splits("keys", "user_docs")} USING (split_no)
GROUP BY split_no
"""

REQUEST_COVERAGE = f"""
WITH RECURSIVE reachable AS (
    SELECT _id, []::VARCHAR[] AS names, doc FROM {PARSED_BODIES}
    UNION ALL
    SELECT _id, list_append(names, member.key), member.value
    FROM reachable, json_each(doc) member WHERE json_type(doc) = 'OBJECT'),
present AS (SELECT _id, list(names) AS has FROM reachable GROUP BY _id)
SELECT request_id, path, low_key, high_key, count(_id) AS n_in_range,
       count(_id) FILTER (path = '' OR list_contains(has, string_split(path, '.'))) AS n_with_path
FROM (SELECT *, unnest(if(paths = [], [''], paths)) AS path FROM {REQUESTS})
LEFT JOIN present ON {IN_REQUESTED_RANGE}
GROUP BY ALL
"""

KEY_FIELD_FITNESS = " UNION ALL ".join(f"""
    SELECT '{field}' AS key_field, coalesce(sum(n) FILTER (key IS NOT NULL), 0)::BIGINT AS n_usable,
           coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS n_rejected, count(key) AS n_keys,
           count(key) FILTER (n > 1) AS n_repeated_keys,
           coalesce(max(n) FILTER (key IS NOT NULL), 0) AS max_lines_per_key
    FROM (SELECT {key_at("$." + field)} AS key, count(*) AS n
          FROM {PARSED_LINES} WHERE doc IS NOT NULL GROUP BY ALL)
    """ for field in ("_id", "field0", "field1", "profile.email", "tenant_id"))

SORT_FIELD_DISTRIBUTION = " UNION ALL ".join(f"""
    SELECT '{field}' AS sort_field, slice_no, sum(n)::BIGINT AS n_docs, count(*)::INT AS n_splits,
           first(split_no ORDER BY n DESC, split_no) AS top_split_no, max(n) AS top_split_docs
    FROM (SELECT slice_no, split_no, count(*) AS n
          FROM (SELECT split_no,
                       (ntile(16) OVER (ORDER BY {field} NULLS FIRST, _id) - 1)::INT AS slice_no
                FROM {route_to_splits("user_docs", "user_docs")})
          GROUP BY ALL)
    GROUP BY slice_no
    """ for field in ("field1", "tenant_id", "updated_at"))
