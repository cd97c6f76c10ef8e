"""DuckDB reference SQL defining the expected results of the exact corpus queries."""

_FOLD_CASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), passages AS (
    SELECT doc_id, unnest(range(len(words) - 49)) AS place,
        unnest(list_transform(range(len(words) - 49),
            lambda i: array_to_string(words[i + 1:i + 50], ' '))) AS passage
    FROM texts
), repeated AS (
    SELECT doc_id, place FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

LINE_DEDUP_SQL = rf"""
WITH texts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), placed AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM texts
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_FOLD_CASE}
    ) AS line_key
    FROM placed
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS goes
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

JACCARD_JOIN_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_FOLD_CASE}), {_WORD_PATTERN}) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(range(greatest(len(words) - 3, 1)),
        lambda i: array_to_string(words[i + 1:i + 4], ' '))) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n_common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT common.doc_id, other_id
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n_common >= 85 * (a.n_shingles + b.n_shingles - n_common)
), reached(doc_id, root) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT other_id, root FROM reached JOIN links USING (doc_id) WHERE root < other_id
)
SELECT doc_id, n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM sizes
JOIN (SELECT doc_id, min(root) AS component_id FROM reached GROUP BY doc_id) roots USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) degrees USING (doc_id)
"""
