"""Expected final results of the streaming jobs, in DuckDB SQL."""

from docferry.queries.shared_sql import (
    key_at,
    route_to_splits,
    parse_strict_object,
    usable_lines,
    users_after_import,
)

USERS_WITH_LATEST_LINES = f"FROM {users_after_import()}"

LATEST_VERSIONS = f"""
FROM (SELECT _id, line_id, updated_at, field1 FROM {usable_lines()}
      UNION ALL
      SELECT _id, NULL, updated_at, field1 FROM user_docs)
QUALIFY row_number() OVER (PARTITION BY _id
                           ORDER BY updated_at DESC NULLS LAST, line_id DESC NULLS LAST) = 1
"""

REPLICA_WITH_REPLICATED_TAIL = """
WITH copied AS (FROM user_docs WHERE _id >= 'user6')
SELECT _id, field1, profile.email, profile.address.city, balance, legacy_code
FROM replica_docs ANTI JOIN copied USING (_id)
UNION ALL
SELECT _id, field1, profile.email, NULL, NULL, NULL FROM copied
"""

LOAD_PER_HOUR_AND_SPLIT = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, split_no, count(*) AS n_lines,
       sum(strlen(raw_text))::BIGINT AS n_bytes, min(_id) AS min_key, max(_id) AS max_key
FROM {route_to_splits(usable_lines(), "user_docs")} WHERE sent_at IS NOT NULL
GROUP BY ALL
"""

LINES_PER_FILE = rf"""
WITH delivered AS (
    SELECT *, {parse_strict_object("raw_text")} AS doc, regexp_matches(raw_text, '[^ \t\r\n]') AS has_text
    FROM (SELECT line_id, file_name, raw_text, count(*) AS n FROM import_lines GROUP BY ALL))
SELECT file_name, count(*) FILTER (NOT has_text) AS n_blank,
       count(*) FILTER (has_text AND doc IS NULL) AS n_malformed,
       count(doc) - count({key_at("$._id")}) AS n_keyless, count({key_at("$._id")}) AS n_usable,
       sum(n - 1)::BIGINT AS n_repeats
FROM delivered GROUP BY file_name
"""

COMPACTED_USERS = f"""
SELECT _id, split_no, row_number() OVER (PARTITION BY split_no ORDER BY _id) AS pos_in_split, field1
FROM {route_to_splits(users_after_import(), "user_docs")}
"""
