"""DuckDB reference SQL for profiling schemaless documents and raw lines."""

from docferry.queries.shared_sql import PARSED_BODIES, PARSED_LINES, type_name

PATHS_AND_TYPES = f"""
WITH RECURSIVE visited AS (
    SELECT _id, '' AS pointer, doc FROM {PARSED_BODIES}
    UNION ALL
    SELECT _id,
           pointer || '/' || if(json_type(doc) = 'ARRAY', '*',
                                replace(replace(child.key, '~', '~0'), '/', '~1')),
           child.value
    FROM visited, json_each(doc) child WHERE json_type(doc) IN ('OBJECT', 'ARRAY')),
counted AS (
    SELECT pointer AS path, {type_name("doc")} AS json_type, count(*) AS n_values,
           count(DISTINCT _id) AS n_docs
    FROM visited WHERE pointer <> '' GROUP BY ALL)
SELECT *, count(*) FILTER (json_type <> 'null') OVER (PARTITION BY path) > 1 AS has_conflict
FROM counted
"""

MEMBERS_PER_FEED = f"""
SELECT feed_id, member.key AS member_name, {type_name("member.value")} AS json_type,
       count(*) AS n_lines, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       member.key IN ('_id', 'tenant_id', 'field0', 'field1', 'profile', 'devices', 'attrs',
                       'balance', 'updated_at', 'notes', 'sponsor_key') AS is_declared
FROM {PARSED_LINES}, json_each(doc) member
GROUP BY ALL
"""
