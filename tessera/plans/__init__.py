"""The named jobs. Each takes (spark, data folder) and returns a DataFrame.

:data:`JOBS` lists the jobs that need nothing but the input tables; the database, stream and
text-file jobs take their connection, landing folder or files as arguments and are called
directly (see their modules).
"""

from __future__ import annotations

from tessera.plans import cells, flow, notes, person, pings, tasks, topics

JOBS = {
    "flow_report": flow.flow_report,
    "flow_totals": flow.flow_totals,
    "flow_log_load": flow.flow_log_load,
    "flow_reject_lines": flow.flow_reject_lines,
    "flow_route_partitions": flow.flow_route_partitions,
    "flow_daily_totals": flow.flow_daily_totals,
    "flow_hourly_peaks": flow.flow_hourly_peaks,
    "flow_category_usage": flow.flow_category_usage,
    "flow_top_subscribers": flow.flow_top_subscribers,
    "flow_status_recode": flow.flow_status_recode,
    "flow_line_count": flow.flow_line_count,
    "person_load": person.person_load,
    "person_precombine": person.person_precombine,
    "person_stamp": person.person_stamp,
    "person_upsert": person.person_upsert,
    "person_upsert_global": person.person_upsert_global,
    "person_merge_on_read": person.person_merge_on_read,
    "person_incremental": person.person_incremental,
    "person_range": person.person_range,
    "person_as_of": person.person_as_of,
    "person_change_feed": person.person_change_feed,
    "person_commits": person.person_commits,
    "person_delete_where": person.person_delete_where,
    "person_delete_keys": person.person_delete_keys,
    "person_duplicate_keys": person.person_duplicate_keys,
    "person_catalog_sync": person.person_catalog_sync,
    "person_partition_glob": person.person_partition_glob,
    "person_json_roundtrip": person.person_json_roundtrip,
    "person_sql_view": person.person_sql_view,
    "person_changes_current": person.person_changes_current,
    "person_key_history": person.person_key_history,
    "cell_missing_load": cells.cell_missing_load,
    "cell_reindex": cells.cell_reindex,
    "cell_assign_range": cells.cell_assign_range,
    "cell_date_range": cells.cell_date_range,
    "cell_group_sum": cells.cell_group_sum,
    "cell_indexed_frame_sum": cells.cell_indexed_frame_sum,
    "cell_group_avg": cells.cell_group_avg,
    "settings_group_max": cells.settings_group_max,
    "settings_transpose": cells.settings_transpose,
    "cell_distinct_days": cells.cell_distinct_days,
    "settings_latest_versions": cells.settings_latest_versions,
    "settings_max_version": cells.settings_max_version,
    "cell_settings_history": cells.cell_settings_history,
    "cell_asof_settings": cells.cell_asof_settings,
    "cell_asof_cogrouped": cells.cell_asof_cogrouped,
    "cell_demean": cells.cell_demean,
    "cell_demean_grouped": cells.cell_demean_grouped,
    "cell_means": cells.cell_means,
    "cell_describe": cells.cell_describe,
    "cell_quartiles": cells.cell_quartiles,
    "cell_quartiles_approx": cells.cell_quartiles_approx,
    "cell_drop_missing": cells.cell_drop_missing,
    "cell_fill_missing": cells.cell_fill_missing,
    "cell_stats_rename": cells.cell_stats_rename,
    "cell_stats_parquet_roundtrip": cells.cell_stats_parquet_roundtrip,
    "cell_pings_orc_roundtrip": cells.cell_pings_orc_roundtrip,
    "typed_rows_build": cells.typed_rows_build,
    "ping_geohash": pings.ping_geohash,
    "ping_density": pings.ping_density,
    "task_runs_select": tasks.task_runs_select,
    "task_runs_earliest": tasks.task_runs_earliest,
    "task_runs_head": tasks.task_runs_head,
    "task_runs_tail": tasks.task_runs_tail,
    "task_name_upper": tasks.task_name_upper,
    "task_failed_runs": tasks.task_failed_runs,
    "task_durations": tasks.task_durations,
    "task_days_ago": tasks.task_days_ago,
    "task_date_stamps": tasks.task_date_stamps,
    "task_daily_report": tasks.task_daily_report,
    "task_retried_runs": tasks.task_retried_runs,
    "task_scalar_function": tasks.task_scalar_function,
    "task_status_enum": tasks.task_status_enum,
    "task_runs_csv_roundtrip": tasks.task_runs_csv_roundtrip,
    "task_runs_save_modes": tasks.task_runs_save_modes,
    "catalog_table_load": tasks.task_runs_catalog_load,
    "catalog_text_table": tasks.task_runs_text_table,
    "word_count": notes.word_count,
    "note_split_array": notes.note_split_array,
    "note_split_columns": notes.note_split_columns,
    "note_split_rows": notes.note_split_rows,
    "note_length_or_zero": notes.note_length_or_zero,
    "flow_session_gaps": flow.flow_session_gaps,
    "flow_usage_map": flow.flow_usage_map,
    "flow_delivery_audit": flow.flow_delivery_audit,
    "note_search_index": notes.note_search_index,
    "cell_setting_effect": cells.cell_setting_effect,
    "cell_load_scores": cells.cell_load_scores,
    "task_backfill_days": tasks.task_backfill_days,
    "task_load_peaks": tasks.task_load_peaks,
    "consumer_lag": topics.consumer_lag,
}
