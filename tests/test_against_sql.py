"""Every job with reference SQL matches DuckDB running that SQL over the same Parquet tables."""

import pytest

from tessera.plans import cells, flow, notes, person, pings, tasks, topics
from tessera.testing import compare, duckdb_rows, spark_rows

CASES = [
    ("flow_report", flow.flow_report, flow.FLOW_REPORT_SQL),
    ("flow_totals", flow.flow_totals, flow.FLOW_TOTALS_SQL),
    ("flow_log_load", flow.flow_log_load, flow.FLOW_LOG_LOAD_SQL),
    ("flow_reject_lines", flow.flow_reject_lines, flow.FLOW_REJECT_LINES_SQL),
    ("flow_route_partitions", flow.flow_route_partitions, flow.FLOW_ROUTE_PARTITIONS_SQL),
    ("flow_daily_totals", flow.flow_daily_totals, flow.FLOW_DAILY_TOTALS_SQL),
    ("flow_top_subscribers", flow.flow_top_subscribers, flow.FLOW_TOP_SUBSCRIBERS_SQL),
    ("flow_status_recode", flow.flow_status_recode, flow.FLOW_STATUS_RECODE_SQL),
    ("flow_line_count", flow.flow_line_count, flow.FLOW_LINE_COUNT_SQL),
    ("flow_hourly_peaks", flow.flow_hourly_peaks, flow.FLOW_HOURLY_PEAKS_SQL),
    ("flow_category_usage", flow.flow_category_usage, flow.FLOW_CATEGORY_USAGE_SQL),
    ("task_retried_runs", tasks.task_retried_runs, tasks.TASK_RETRIED_RUNS_SQL),
    ("person_change_feed", person.person_change_feed, person.PERSON_CHANGE_FEED_SQL),
    ("cell_settings_history", cells.cell_settings_history, cells.CELL_SETTINGS_HISTORY_SQL),
    ("person_load", person.person_load, person.PERSON_LOAD_SQL),
    ("person_precombine", person.person_precombine, person.PERSON_PRECOMBINE_SQL),
    ("person_stamp", person.person_stamp, person.PERSON_STAMP_SQL),
    ("person_upsert", person.person_upsert, person.PERSON_UPSERT_SQL),
    ("person_upsert_global", person.person_upsert_global, person.PERSON_UPSERT_GLOBAL_SQL),
    ("person_merge_on_read", person.person_merge_on_read, person.PERSON_MERGE_ON_READ_SQL),
    ("person_incremental", person.person_incremental, person.PERSON_INCREMENTAL_SQL),
    ("person_range", person.person_range, person.PERSON_RANGE_SQL),
    ("person_as_of", person.person_as_of, person.PERSON_AS_OF_SQL),
    ("person_commits", person.person_commits, person.PERSON_COMMITS_SQL),
    ("person_delete_where", person.person_delete_where, person.PERSON_DELETE_WHERE_SQL),
    ("person_delete_keys", person.person_delete_keys, person.PERSON_DELETE_KEYS_SQL),
    ("person_duplicate_keys", person.person_duplicate_keys, person.PERSON_DUPLICATE_KEYS_SQL),
    ("person_catalog_sync", person.person_catalog_sync, person.PERSON_CATALOG_SYNC_SQL),
    ("person_partition_glob", person.person_partition_glob, person.PERSON_PARTITION_GLOB_SQL),
    ("person_json_roundtrip", person.person_json_roundtrip, person.PERSON_JSON_ROUNDTRIP_SQL),
    ("person_sql_view", person.person_sql_view, person.PERSON_SQL_VIEW_SQL),
    ("person_changes_current", person.person_changes_current, person.PERSON_CHANGES_CURRENT_SQL),
    ("person_key_history", person.person_key_history, person.PERSON_KEY_HISTORY_SQL),
    ("cell_missing_load", cells.cell_missing_load, cells.CELL_MISSING_LOAD_SQL),
    ("cell_reindex", cells.cell_reindex, cells.CELL_REINDEX_SQL),
    ("cell_assign_range", cells.cell_assign_range, cells.CELL_ASSIGN_RANGE_SQL),
    ("cell_date_range", cells.cell_date_range, cells.CELL_DATE_RANGE_SQL),
    ("cell_group_sum", cells.cell_group_sum, cells.CELL_GROUP_SUM_SQL),
    ("cell_indexed_frame_sum", cells.cell_indexed_frame_sum, cells.CELL_INDEXED_FRAME_SUM_SQL),
    ("cell_group_avg", cells.cell_group_avg, cells.CELL_GROUP_AVG_SQL),
    ("settings_group_max", cells.settings_group_max, cells.SETTINGS_GROUP_MAX_SQL),
    ("cell_distinct_days", cells.cell_distinct_days, cells.CELL_DISTINCT_DAYS_SQL),
    ("settings_latest_versions", cells.settings_latest_versions, cells.SETTINGS_LATEST_VERSIONS_SQL),
    ("settings_max_version", cells.settings_max_version, cells.SETTINGS_MAX_VERSION_SQL),
    ("cell_asof_settings", cells.cell_asof_settings, cells.CELL_ASOF_SETTINGS_SQL),
    ("cell_asof_cogrouped", cells.cell_asof_cogrouped, cells.CELL_ASOF_COGROUPED_SQL),
    ("cell_demean", cells.cell_demean, cells.CELL_DEMEAN_SQL),
    ("cell_demean_grouped", cells.cell_demean_grouped, cells.CELL_DEMEAN_GROUPED_SQL),
    ("cell_means", cells.cell_means, cells.CELL_MEANS_SQL),
    ("cell_describe", cells.cell_describe, cells.CELL_DESCRIBE_SQL),
    ("cell_quartiles", cells.cell_quartiles, cells.CELL_QUARTILES_SQL),
    ("cell_drop_missing", cells.cell_drop_missing, cells.CELL_DROP_MISSING_SQL),
    ("cell_fill_missing", cells.cell_fill_missing, cells.CELL_FILL_MISSING_SQL),
    ("cell_stats_rename", cells.cell_stats_rename, cells.CELL_STATS_RENAME_SQL),
    ("cell_stats_parquet_roundtrip", cells.cell_stats_parquet_roundtrip, cells.CELL_STATS_PARQUET_ROUNDTRIP_SQL),
    ("cell_pings_orc_roundtrip", cells.cell_pings_orc_roundtrip, cells.CELL_PINGS_ORC_ROUNDTRIP_SQL),
    ("typed_rows_build", cells.typed_rows_build, cells.TYPED_ROWS_BUILD_SQL),
    ("task_runs_select", tasks.task_runs_select, tasks.TASK_RUNS_SELECT_SQL),
    ("task_runs_earliest", tasks.task_runs_earliest, tasks.TASK_RUNS_EARLIEST_SQL),
    ("task_runs_head", tasks.task_runs_head, tasks.TASK_RUNS_HEAD_SQL),
    ("task_runs_tail", tasks.task_runs_tail, tasks.TASK_RUNS_TAIL_SQL),
    ("task_name_upper", tasks.task_name_upper, tasks.TASK_NAME_UPPER_SQL),
    ("task_failed_runs", tasks.task_failed_runs, tasks.TASK_FAILED_RUNS_SQL),
    ("task_durations", tasks.task_durations, tasks.TASK_DURATIONS_SQL),
    ("task_days_ago", tasks.task_days_ago, tasks.TASK_DAYS_AGO_SQL),
    ("task_date_stamps", tasks.task_date_stamps, tasks.TASK_DATE_STAMPS_SQL),
    ("task_daily_report", tasks.task_daily_report, tasks.TASK_DAILY_REPORT_SQL),
    ("task_scalar_function", tasks.task_scalar_function, tasks.TASK_SCALAR_FUNCTION_SQL),
    ("task_status_enum", tasks.task_status_enum, tasks.TASK_STATUS_ENUM_SQL),
    ("task_runs_csv_roundtrip", tasks.task_runs_csv_roundtrip, tasks.TASK_RUNS_CSV_ROUNDTRIP_SQL),
    ("task_runs_save_modes", tasks.task_runs_save_modes, tasks.TASK_RUNS_SAVE_MODES_SQL),
    ("catalog_table_load", tasks.task_runs_catalog_load, tasks.CATALOG_TABLE_LOAD_SQL),
    ("catalog_text_table", tasks.task_runs_text_table, tasks.CATALOG_TEXT_TABLE_SQL),
    ("word_count", notes.word_count, notes.WORD_COUNT_SQL),
    ("note_split_array", notes.note_split_array, notes.NOTE_SPLIT_ARRAY_SQL),
    ("note_split_columns", notes.note_split_columns, notes.NOTE_SPLIT_COLUMNS_SQL),
    ("note_split_rows", notes.note_split_rows, notes.NOTE_SPLIT_ROWS_SQL),
    ("note_length_or_zero", notes.note_length_or_zero, notes.NOTE_LENGTH_OR_ZERO_SQL),
    ("ping_geohash", pings.ping_geohash, pings.PING_GEOHASH_SQL),
    ("ping_density", pings.ping_density, pings.PING_DENSITY_SQL),
    ("flow_session_gaps", flow.flow_session_gaps, flow.FLOW_SESSION_GAPS_SQL),
    ("flow_usage_map", flow.flow_usage_map, flow.FLOW_USAGE_MAP_SQL),
    ("flow_delivery_audit", flow.flow_delivery_audit, flow.FLOW_DELIVERY_AUDIT_SQL),
    ("note_search_index", notes.note_search_index, notes.NOTE_SEARCH_INDEX_SQL),
    ("cell_setting_effect", cells.cell_setting_effect, cells.CELL_SETTING_EFFECT_SQL),
    ("cell_load_scores", cells.cell_load_scores, cells.CELL_LOAD_SCORES_SQL),
    ("task_backfill_days", tasks.task_backfill_days, tasks.TASK_BACKFILL_DAYS_SQL),
    ("task_load_peaks", tasks.task_load_peaks, tasks.TASK_LOAD_PEAKS_SQL),
    ("consumer_lag", topics.consumer_lag, topics.CONSUMER_LAG_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    got = spark_rows(job(spark, odd_dir))
    _, want = duckdb_rows(odd_dir, sql)
    ok, only_spark, only_sql = compare(got, want)
    assert ok, f"{name}: spark-only {only_spark} sql-only {only_sql}"


@pytest.mark.parametrize("name,job,sql", CASES[:12], ids=[c[0] for c in CASES[:12]])
def test_matches_sql_on_small_scale(spark, small_dir, name, job, sql):
    got = spark_rows(job(spark, small_dir))
    _, want = duckdb_rows(small_dir, sql)
    ok, only_spark, only_sql = compare(got, want)
    assert ok, f"{name}: spark-only {only_spark} sql-only {only_sql}"
