"""Expected results of the split reports and plans, in DuckDB SQL."""

from docferry.queries.shared_sql import route_to_splits, splits, usable_lines


def _split_stats_sql(relation: str, table: str) -> str:
    return f"""(
        SELECT split_no, start_key, end_key, count(_id) AS n_docs, min(_id) AS min_key,
               max(_id) AS max_key
        FROM {splits(table)} LEFT JOIN {route_to_splits(relation, table)} USING (split_no) GROUP BY ALL)"""


def _halved_splits_sql(target_splits: int) -> str:
    return f"""
    WITH RECURSIVE size_limit AS (SELECT (count(*) + {target_splits - 1}) // {target_splits} FROM user_docs),
    pieces AS (
        SELECT split_no, start_key, 1::BIGINT AS pos, n_docs, 0 AS n_cuts
        FROM {_split_stats_sql("user_docs", "user_docs")}
        UNION ALL
        SELECT split_no, start_key, unnest([pos, pos + (n_docs + 1) // 2]),
               unnest([(n_docs + 1) // 2, n_docs // 2]), n_cuts + 1
        FROM pieces WHERE n_docs > (FROM size_limit)),
    ranked AS (
        SELECT _id, split_no, row_number() OVER (PARTITION BY split_no ORDER BY _id) AS pos
        FROM {route_to_splits("user_docs", "user_docs")})
    SELECT (row_number() OVER (ORDER BY split_no, pos) - 1)::INT AS new_split_no,
           if(pos = 1, start_key, _id) AS start_key, split_no AS old_split_no, n_cuts, n_docs
    FROM pieces LEFT JOIN ranked USING (split_no, pos) WHERE n_docs <= (FROM size_limit)
    """


PRESPLIT_SINKS = f"""
SELECT 'fresh' AS sink_name, *, 0::BIGINT AS n_docs FROM {splits("user_docs")}
UNION ALL
SELECT 'existing', split_no, start_key, end_key, n_docs
FROM {_split_stats_sql("replica_docs", "replica_docs")}
"""

HASH_PARTITIONS = """
WITH points AS (SELECT _id, [unicode(_id[i]) FOR i IN range(1, length(_id) + 1)] AS points
                FROM user_docs),
units AS (
    SELECT _id, flatten([if(p < 65536, [p], [55296 + (p - 65536) // 1024, 56320 + p % 1024])
                         FOR p IN points])::BIGINT[] AS units
    FROM points),
hashed AS (
    SELECT _id, list_reduce(list_prepend(0, units),
                            lambda total, unit: (total * 31 + unit) % 4294967296) AS bits
    FROM units),
placed AS (
    SELECT _id, if(bits < 2147483648, bits, bits - 4294967296)::INT AS key_hash,
           ((key_hash % 12 + 12) % 12)::INT AS partition_no
    FROM hashed)
SELECT *, count(*) OVER (PARTITION BY partition_no) AS partition_docs FROM placed
"""

KEYS_IN_ARCHIVE_SPLITS = f"""
SELECT _id, split_no, start_key, end_key,
       row_number() OVER (PARTITION BY split_no ORDER BY _id) AS pos_in_split
FROM {route_to_splits("user_docs", "archive_docs")} JOIN {splits("archive_docs")} USING (split_no)
"""

EQUAL_COUNT_SPLITS = """
SELECT split_no, if(split_no > 0, min(_id), NULL) AS start_key, max(_id) AS max_key,
       count(*) AS n_docs
FROM (SELECT _id, (ntile(32) OVER (ORDER BY _id) - 1)::INT AS split_no FROM typed_docs)
GROUP BY split_no
"""

EQUAL_SIZE_SPLITS = """
WITH sized AS (SELECT _id, strlen(_id) + strlen(body) AS size FROM loose_docs),
placed AS (
    SELECT *, (32 * (sum(size) OVER (ORDER BY _id) - size)
               // greatest(sum(size) OVER (), 1))::INT AS split_no
    FROM sized)
SELECT split_no, min(_id) AS min_key, max(_id) AS max_key, count(*) AS n_docs,
       sum(size)::BIGINT AS n_bytes
FROM placed GROUP BY split_no
"""

SPLIT_FILL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, *, n_docs / nullif(avg(n_docs) OVER (), 0) AS fill_ratio
    FROM {_split_stats_sql(table, table)}"""
    for table in ("user_docs", "replica_docs", "loose_docs")
)

LARGEST_PER_SPLIT = f"""
SELECT split_no,
       (row_number() OVER (PARTITION BY split_no ORDER BY n_bytes DESC, _id))::INT AS size_rank,
       _id, n_bytes, (sum(n_bytes) OVER (PARTITION BY split_no))::BIGINT AS split_bytes
FROM {route_to_splits("(SELECT _id, strlen(_id) + strlen(body) AS n_bytes FROM loose_docs)", "loose_docs")}
QUALIFY size_rank <= 10
"""

HALVED_SPLITS = _halved_splits_sql(128)

REBALANCED_SPLITS = f"SELECT new_split_no AS split_no, start_key, n_docs FROM ({_halved_splits_sql(32)})"

MERGED_SPLITS = f"""
WITH RECURSIVE size_limit AS (SELECT (count(*) + 63) // 64 AS most FROM user_docs),
fill AS MATERIALIZED {_split_stats_sql("user_docs", "archive_docs")},
walk AS (
    SELECT split_no, 0 AS group_no, n_docs AS held FROM fill WHERE split_no = 0
    UNION ALL
    SELECT fill.split_no, group_no + (held + n_docs > most)::INT,
           if(held + n_docs > most, n_docs, held + n_docs)
    FROM walk JOIN fill ON fill.split_no = walk.split_no + 1 JOIN size_limit ON true)
SELECT group_no, min(split_no) AS first_split_no, max(split_no) AS last_split_no,
       first(start_key ORDER BY split_no) AS start_key, sum(n_docs)::BIGINT AS n_docs
FROM walk JOIN fill USING (split_no) GROUP BY group_no
"""

SPLIT_GROWTH = f"""
WITH sent AS (SELECT _id, sent_at::DATE - DATE '2025-01-01' AS day_no
              FROM {usable_lines()} WHERE sent_at IS NOT NULL),
arrivals AS (
    SELECT _id, min(day_no) AS arrival
    FROM (FROM sent UNION ALL SELECT _id, (SELECT min(day_no) FROM sent) FROM user_docs)
    GROUP BY _id),
days AS (SELECT split_no, unnest((SELECT range(min(day_no), max(day_no) + 1) FROM sent)) AS day_no
         FROM {splits("user_docs")}),
sizes AS (
    SELECT split_no, day_no, count(*) FILTER (arrival <= day_no) AS size
    FROM days LEFT JOIN {route_to_splits("arrivals", "user_docs")} USING (split_no) GROUP BY ALL)
SELECT split_no, max(size) AS n_docs,
       if(min(size) = max(size), 0, regr_slope(size, day_no)) AS docs_per_day,
       avg(size) + docs_per_day * (max(day_no) + 30 - avg(day_no)) AS forecast_docs
FROM sizes GROUP BY split_no
"""
