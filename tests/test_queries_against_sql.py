"""Check that each query with a SQL equivalent returns exactly the same rows as its reference SQL."""

import pytest

from docferry.queries import (
    backups,
    backups_sql,
    copies,
    copies_sql,
    imports,
    imports_sql,
    previews,
    previews_sql,
    replicas,
    replicas_sql,
    schemas,
    schemas_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, collect_records, run_sql

SQL_BY_QUERY = {
    copies.copy_table: copies_sql.WHOLE_COPY,
    copies.copy_key_range_fields: copies_sql.PROJECTED_KEY_RANGE,
    copies.copy_open_ended_ranges: copies_sql.HEAD_AND_TAIL,
    copies.copy_into_existing_table: copies_sql.REPLICA_WITH_REFRESHED_RANGE,
    copies.copy_fields_into_existing_table: copies_sql.REPLICA_WITH_PROJECTED_DOCUMENTS,
    copies.copy_resume_after_stop: copies_sql.SPLITS_BY_RUN,
    copies.copy_into_other_splits: copies_sql.MOVES_BETWEEN_SPLITS,
    copies.copy_request_batch: copies_sql.SINKS_AFTER_REQUESTS,
    copies.copy_range_with_references: copies_sql.RANGE_WITH_SPONSORS,
    copies.project_array_and_map_paths: copies_sql.ARRAY_AND_MAP_PATHS,
    copies.rekey_table: copies_sql.USERS_BY_EMAIL,
    imports.import_json_new_table: imports_sql.DOCUMENTS_IN_KEY_ORDER,
    imports.import_json_chosen_key: imports_sql.DOCUMENTS_BY_EMAIL,
    imports.import_json_presplit_table: imports_sql.DOCUMENTS_IN_SPLITS,
    imports.import_json_existing_table: imports_sql.UPSERTED_USERS,
    imports.import_quarantine: imports_sql.REJECTED_LINES,
    imports.import_refuse_repeated_keys: imports_sql.DUPLICATE_KEYS,
    imports.import_restart_after_failure: imports_sql.USERS_BEFORE_AND_AFTER,
    imports.import_daily_loads: imports_sql.DAILY_LOAD_LOG,
    imports.import_nested_order_documents: imports_sql.ORDER_DOCUMENTS,
    backups.backup_restore_all_types: backups_sql.RESTORED_TYPES,
    backups.restore_from_folder_alone: backups_sql.RESTORED_TYPES,
    backups.backup_restore_long_text: backups_sql.RESTORED_TEXTS,
    backups.restore_range_from_split_backup: backups_sql.RESTORED_KEY_RANGE,
    backups.backup_differential: backups_sql.CHANGES_SINCE_SNAPSHOT,
    backups.restore_from_differential: backups_sql.UPDATED_SNAPSHOT,
    backups.restore_point_in_time: backups_sql.USERS_AT_MID_MARCH,
    backups.undo_bad_load: backups_sql.USERS_WITHOUT_FIRST_LOAD,
    backups.migrate_through_randomized_export: backups_sql.MIGRATED_USERS,
    splits.create_presplit_table: splits_sql.PRESPLIT_SINKS,
    splits.hash_partition_by_key: splits_sql.HASH_PARTITIONS,
    splits.route_keys_to_splits: splits_sql.KEYS_IN_ARCHIVE_SPLITS,
    splits.split_points_equal_count: splits_sql.EQUAL_COUNT_SPLITS,
    splits.split_points_equal_size: splits_sql.EQUAL_SIZE_SPLITS,
    splits.split_balance_report: splits_sql.SPLIT_FILL,
    splits.largest_documents: splits_sql.LARGEST_PER_SPLIT,
    splits.split_oversized_ranges: splits_sql.HALVED_SPLITS,
    splits.rebalance_oversized_splits: splits_sql.REBALANCED_SPLITS,
    splits.merge_small_splits: splits_sql.MERGED_SPLITS,
    splits.forecast_split_growth: splits_sql.SPLIT_GROWTH,
    replicas.diff_tables: replicas_sql.DIFFERING_KEYS,
    replicas.locate_differing_ranges: replicas_sql.DIFFERING_PREFIXES,
    replicas.repair_replica: replicas_sql.REPAIRS_PER_SPLIT,
    previews.import_dry_run: previews_sql.IMPORT_EFFECT_PER_SPLIT,
    previews.copy_request_dry_run: previews_sql.REQUEST_COVERAGE,
    previews.key_field_candidates: previews_sql.KEY_FIELD_FITNESS,
    previews.sort_field_candidates: previews_sql.SORT_FIELD_DISTRIBUTION,
    schemas.infer_document_schema: schemas_sql.PATHS_AND_TYPES,
    schemas.import_schema_drift: schemas_sql.MEMBERS_PER_FEED,
    streams.stream_import_upsert: streams_sql.USERS_WITH_LATEST_LINES,
    streams.stream_import_newest_version: streams_sql.LATEST_VERSIONS,
    streams.stream_import_then_compact: streams_sql.COMPACTED_USERS,
    streams.stream_copy_key_range: streams_sql.REPLICA_WITH_REPLICATED_TAIL,
    streams.stream_split_load_by_hour: streams_sql.LOAD_PER_HOUR_AND_SPLIT,
    streams.stream_import_file_audit: streams_sql.LINES_PER_FILE,
}

# These queries compute doubles, whose last digits depend on the order of floating-point operations.
FLOATING_POINT_QUERIES = {splits.split_balance_report, splits.forecast_split_growth}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    result_df = query(spark, data_dir)
    expected = run_sql(data_dir, SQL_BY_QUERY[query])
    assert result_df.columns == expected.column_names
    digits = 8 if query in FLOATING_POINT_QUERIES else None
    assert_same_rows(collect_records(result_df), expected.to_pylist(), digits)
