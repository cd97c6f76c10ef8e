"""DuckDB reference queries for table-to-table copies."""

from docferry.queries.shared_sql import (
    IN_REQUESTED_RANGE,
    REQUESTS,
    route_to_splits,
    splits,
)

WHOLE_COPY = "SELECT * REPLACE (list_sort(map_entries(attrs)) AS attrs) FROM user_docs"

PROJECTED_KEY_RANGE = """
SELECT _id, field1,
       CASE WHEN profile IS NOT NULL THEN {
           'email': profile.email,
           'address': CASE WHEN profile.address IS NOT NULL THEN {
               'city': profile.address.city,
               'geo': CASE WHEN profile.address.geo IS NOT NULL
                           THEN {'lat': profile.address.geo.lat} END} END} END AS profile
FROM user_docs WHERE _id BETWEEN 'user2' AND 'user5'
"""

HEAD_AND_TAIL = """
SELECT 'head' AS sink_name, _id, tenant_id, field1, updated_at FROM user_docs WHERE _id <= 'user3'
UNION ALL
SELECT 'tail', _id, tenant_id, field1, updated_at FROM user_docs WHERE _id >= 'user3'
"""

REPLICA_WITH_REFRESHED_RANGE = """
WITH copied AS (FROM user_docs WHERE _id BETWEEN 'org-' AND 'user3')
SELECT _id, field1, profile.address.city, balance, updated_at, sponsor_key, legacy_code
FROM (FROM copied UNION ALL BY NAME FROM replica_docs ANTI JOIN copied USING (_id))
"""

REPLICA_WITH_PROJECTED_DOCUMENTS = """
SELECT _id, field1, balance, legacy_code, profile IS NOT NULL AS has_profile, profile.email,
       profile.address.city, profile.address.zip
FROM replica_docs ANTI JOIN user_docs USING (_id)
UNION ALL
SELECT _id, NULL, balance, NULL, profile IS NOT NULL, NULL, profile.address.city, NULL
FROM user_docs
"""

SPLITS_BY_RUN = f"""
SELECT split_no, if(split_no < count(*) OVER () // 2, 1, 2) AS run_no, count(_id) AS n_docs,
       min(_id) AS min_key, max(_id) AS max_key
FROM {splits("user_docs")} LEFT JOIN {route_to_splits("user_docs", "user_docs")} USING (split_no)
GROUP BY split_no
"""

MOVES_BETWEEN_SPLITS = f"""
SELECT old_split_no, new_split_no, count(*) AS n_docs, min(_id) AS min_key, max(_id) AS max_key
FROM {route_to_splits(route_to_splits("replica_docs", "replica_docs", "old_split_no"), "user_docs", "new_split_no")}
GROUP BY ALL
"""

SINKS_AFTER_REQUESTS = f"""
SELECT sink_name, _id, request_id,
       if(paths = [] OR list_has_any(paths, ['field1']), field1, NULL) AS field1,
       if(paths = [] OR list_has_any(paths, ['profile', 'profile.email']),
          profile.email, NULL) AS email,
       if(paths = [] OR list_has_any(paths, ['profile', 'profile.address', 'profile.address.city']),
          profile.address.city, NULL) AS city
FROM {REQUESTS} JOIN user_docs ON {IN_REQUESTED_RANGE}
WHERE sink_name IS NOT NULL
QUALIFY request_id = max(request_id) OVER (PARTITION BY sink_name, _id)
"""

RANGE_WITH_SPONSORS = """
WITH RECURSIVE taken(_id, sponsor_key, hops) USING KEY (_id) AS (
    SELECT _id, sponsor_key, 0 FROM user_docs WHERE _id BETWEEN 'user2' AND 'user3'
    UNION ALL
    SELECT DISTINCT sponsor._id, sponsor.sponsor_key, hops + 1
    FROM taken JOIN user_docs sponsor ON sponsor._id = taken.sponsor_key
    WHERE sponsor._id NOT IN (SELECT _id FROM recurring.taken))
SELECT _id, taken.sponsor_key, field1, hops FROM taken JOIN user_docs USING (_id)
"""

ARRAY_AND_MAP_PATHS = """
SELECT _id,
       CASE WHEN profile IS NOT NULL THEN {'address': profile.address} END AS profile,
       [CASE WHEN device IS NOT NULL THEN {'kind': device.kind} END
        FOR device IN devices] AS devices,
       list_sort([e FOR e IN map_entries(attrs) IF e.key IN ('plan', 'locale')]) AS attrs
FROM user_docs
"""

USERS_BY_EMAIL = """
SELECT u.profile.email AS _id, u._id AS old_id, tenant_id, field1,
       count(*) OVER same_email AS n_candidates
FROM user_docs u WHERE u.profile.email IS NOT NULL
WINDOW same_email AS (PARTITION BY u.profile.email)
QUALIFY u._id = max(u._id) OVER same_email
"""
