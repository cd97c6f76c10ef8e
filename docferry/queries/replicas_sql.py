"""DuckDB reference SQL for the replica validation and repair queries."""

from docferry.queries.shared_sql import REPLICA_DIFFERENCES, route_to_splits, splits

DIFFERING_KEYS = f"FROM {REPLICA_DIFFERENCES}"

DIFFERING_PREFIXES = """
WITH compared AS (
    SELECT coalesce(u._id, r._id) AS key,
           (u._id IS NULL OR r._id IS NULL
            OR u.updated_at IS DISTINCT FROM r.updated_at)::INT AS differs
    FROM user_docs u FULL JOIN replica_docs r ON u._id = r._id),
prefixes AS (
    SELECT *, left(key, depth) AS key_prefix
    FROM (SELECT *, unnest(range(length(key) + 2))::INT AS depth FROM compared)),
stale AS (
    SELECT depth, key_prefix, min(key) AS min_key, max(key) AS max_key, count(*) AS n_keys,
           sum(differs)::BIGINT AS n_differing
    FROM prefixes GROUP BY ALL HAVING 2 * sum(differs) >= count(*))
SELECT DISTINCT stale.* FROM prefixes JOIN stale USING (depth, key_prefix)
QUALIFY depth = min(depth) OVER (PARTITION BY key)
"""

REPAIRS_PER_SPLIT = f"""
WITH outcome AS (
    SELECT _id, coalesce(status, 'equal') AS status, legacy_code
    FROM replica_docs FULL JOIN {REPLICA_DIFFERENCES} USING (_id))
SELECT split_no, count(*) FILTER (status = 'missing') AS n_inserted,
       count(*) FILTER (status = 'changed') AS n_replaced,
       count(*) FILTER (status = 'extra') AS n_deleted,
       count(*) FILTER (status <> 'extra') AS n_docs,
       count(legacy_code) FILTER (status = 'equal') AS n_legacy
FROM {splits("replica_docs")} LEFT JOIN {route_to_splits("outcome", "replica_docs")} USING (split_no)
GROUP BY split_no
"""
