"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from compare import compare
from issuemart.plans import analytics as A
from issuemart.plans import audit as U
from issuemart.plans import files as FI
from issuemart.plans import incremental as INC
from issuemart.plans import issues as I
from issuemart.plans import marts as M
from issuemart.plans import quality as QC
from issuemart.plans import refresh as R
from issuemart.plans import versions as V

CASES = {
    "latest_issue_records": (I.latest_issue_records, I.LATEST_ISSUE_RECORDS_SQL),
    "snapshot_date": (I.snapshot_date, I.SNAPSHOT_DATE_SQL),
    "src_issues": (I.src_issues, I.SRC_ISSUES_SQL),
    "src_owners": (I.src_owners, I.SRC_OWNERS_SQL),
    "src_contributors": (I.src_contributors, I.SRC_CONTRIBUTORS_SQL),
    "src_departments": (I.src_departments, I.SRC_DEPARTMENTS_SQL),
    "src_tags": (I.src_tags, I.SRC_TAGS_SQL),
    "src_attachments": (I.src_attachments, I.SRC_ATTACHMENTS_SQL),
    "src_events": (I.src_events, I.SRC_EVENTS_SQL),
    "src_custom_attributes": (I.src_custom_attributes, I.SRC_CUSTOM_ATTRIBUTES_SQL),
    "normalize_issue_timestamps": (I.normalize_issue_timestamps, I.NORMALIZE_ISSUE_TIMESTAMPS_SQL),
    "resolution_time": (I.resolution_time, I.RESOLUTION_TIME_SQL),
    "owner_count": (I.owner_count, I.OWNER_COUNT_SQL),
    "normalize_titles": (I.normalize_titles, I.NORMALIZE_TITLES_SQL),
    "dim_person": (I.dim_person, I.DIM_PERSON_SQL),
    "bridge_issue_people": (I.bridge_issue_people, I.BRIDGE_ISSUE_PEOPLE_SQL),
    "bridge_issue_departments": (I.bridge_issue_departments, I.BRIDGE_ISSUE_DEPARTMENTS_SQL),
    "fct_issues": (I.fct_issues, I.FCT_ISSUES_SQL),
    "age_bucket_summary": (I.age_bucket_summary, I.AGE_BUCKET_SUMMARY_SQL),
    "fct_issue_attributes": (I.fct_issue_attributes, I.FCT_ISSUE_ATTRIBUTES_SQL),
    "issue_surrogate_keys": (I.issue_surrogate_keys, I.ISSUE_SURROGATE_KEYS_SQL),
    "velocity_kpis": (A.velocity_kpis, A.VELOCITY_KPIS_SQL),
    "monthly_issue_intake": (A.monthly_issue_intake, A.MONTHLY_ISSUE_INTAKE_SQL),
    "impact_matrix": (A.impact_matrix, A.IMPACT_MATRIX_SQL),
    "orphaned_issue_summary": (A.orphaned_issue_summary, A.ORPHANED_ISSUE_SUMMARY_SQL),
    "resolution_percentiles": (A.resolution_percentiles, A.RESOLUTION_PERCENTILES_SQL),
    "issue_ageing_asof": (A.issue_ageing_asof, A.ISSUE_AGEING_ASOF_SQL),
    "issue_durations": (A.issue_durations, A.ISSUE_DURATIONS_SQL),
    "dim_date": (A.dim_date, A.DIM_DATE_SQL),
    "backlog_trend": (A.backlog_trend, A.BACKLOG_TREND_SQL),
    "workload_balance": (A.workload_balance, A.WORKLOAD_BALANCE_SQL),
    "department_issue_counts": (A.department_issue_counts, A.DEPARTMENT_ISSUE_COUNTS_SQL),
    "critical_backlog_by_department": (A.critical_backlog_by_department, A.CRITICAL_BACKLOG_BY_DEPARTMENT_SQL),
    "tag_frequency": (A.tag_frequency, A.TAG_FREQUENCY_SQL),
    "attachment_volume": (A.attachment_volume, A.ATTACHMENT_VOLUME_SQL),
    "event_timeline": (A.event_timeline, A.EVENT_TIMELINE_SQL),
    "status_transition_counts": (A.status_transition_counts, A.STATUS_TRANSITION_COUNTS_SQL),
    "reopened_issues": (A.reopened_issues, A.REOPENED_ISSUES_SQL),
    "hybrid_status": (A.hybrid_status, A.HYBRID_STATUS_SQL),
    "attribute_pivot": (A.attribute_pivot, A.ATTRIBUTE_PIVOT_SQL),
    "check_unique_issue_ids": (QC.check_unique_issue_ids, QC.CHECK_UNIQUE_ISSUE_IDS_SQL),
    "check_modifier_foreign_key": (QC.check_modifier_foreign_key, QC.CHECK_MODIFIER_FOREIGN_KEY_SQL),
    "check_required_fields": (QC.check_required_fields, QC.CHECK_REQUIRED_FIELDS_SQL),
    "issue_null_profile": (QC.issue_null_profile, QC.ISSUE_NULL_PROFILE_SQL),
    "unpack_reconciliation": (QC.unpack_reconciliation, QC.UNPACK_RECONCILIATION_SQL),
    "attribute_key_drift": (QC.attribute_key_drift, QC.ATTRIBUTE_KEY_DRIFT_SQL),
    "delivery_lag_by_source_file": (QC.delivery_lag_by_source_file, QC.DELIVERY_LAG_BY_SOURCE_FILE_SQL),
    "audit_orphan_events": (QC.audit_orphan_events, QC.AUDIT_ORPHAN_EVENTS_SQL),
    "daily_active_actors": (U.daily_active_actors, U.DAILY_ACTIVE_ACTORS_SQL),
    "top_event_actors": (U.top_event_actors, U.TOP_EVENT_ACTORS_SQL),
    "late_event_report": (U.late_event_report, U.LATE_EVENT_REPORT_SQL),
    "event_volume_windows": (U.event_volume_windows, U.EVENT_VOLUME_WINDOWS_SQL),
    "actor_sessions": (U.actor_sessions, U.ACTOR_SESSIONS_SQL),
    "latest_issue_state": (U.latest_issue_state, U.LATEST_ISSUE_STATE_SQL),
    "audit_dedup": (U.audit_dedup, U.AUDIT_DEDUP_SQL),
    "quarantine_malformed_files": (FI.quarantine_malformed_files, FI.QUARANTINE_MALFORMED_FILES_SQL),
    "unwrap_issue_envelope": (FI.unwrap_issue_envelope, FI.UNWRAP_ISSUE_ENVELOPE_SQL),
    "land_raw_issue_files": (FI.land_raw_issue_files, FI.LAND_RAW_ISSUE_FILES_SQL),
}



CASES.update({
    "unpack_issue_files": (FI.unpack_issue_files, FI.UNPACK_ISSUE_FILES_SQL),
    "incremental_mart_refresh": (R.incremental_mart_refresh, R.INCREMENTAL_MART_REFRESH_SQL),
    "versioned_issue_store": (V.versioned_issue_store, V.VERSIONED_ISSUE_STORE_SQL),
    "monthly_open_issue_snapshot": (V.monthly_open_issue_snapshot, V.MONTHLY_OPEN_ISSUE_SNAPSHOT_SQL),
    "events_with_issue_state": (V.events_with_issue_state, V.EVENTS_WITH_ISSUE_STATE_SQL),
    "time_to_close_curves": (V.time_to_close_curves, V.TIME_TO_CLOSE_CURVES_SQL),
    "incremental_extract": (INC.incremental_extract, INC.INCREMENTAL_EXTRACT_SQL),
    "upsert_issue_current": (INC.upsert_issue_current, INC.UPSERT_ISSUE_CURRENT_SQL),
    "incremental_issue_merge": (INC.incremental_issue_merge, INC.INCREMENTAL_ISSUE_MERGE_SQL),
    "audit_log_incremental_load": (INC.audit_log_incremental_load, INC.AUDIT_LOG_INCREMENTAL_LOAD_SQL),
    "rerun_batch_partition": (INC.rerun_batch_partition, INC.RERUN_BATCH_PARTITION_SQL),
    "issue_version_history": (INC.issue_version_history, INC.ISSUE_VERSION_HISTORY_SQL),
    "build_issue_marts": (M.build_issue_marts, M.BUILD_ISSUE_MARTS_SQL),
    "export_marts_csv": (M.export_marts_csv, M.EXPORT_MARTS_CSV_SQL),
    "person_identity_clusters": (I.person_identity_clusters, I.PERSON_IDENTITY_CLUSTERS_SQL),
    "title_near_duplicates": (A.title_near_duplicates, A.TITLE_NEAR_DUPLICATES_SQL),
    "department_velocity_kpis": (A.department_velocity_kpis, A.DEPARTMENT_VELOCITY_KPIS_SQL),
    "issue_reopen_cycle_times": (A.issue_reopen_cycle_times, A.ISSUE_REOPEN_CYCLE_TIMES_SQL),
    "attribute_value_drift": (QC.attribute_value_drift, QC.ATTRIBUTE_VALUE_DRIFT_SQL),
    "department_backlog_trend": (A.department_backlog_trend, A.DEPARTMENT_BACKLOG_TREND_SQL),
    "issue_ownership_changes": (INC.issue_ownership_changes, INC.ISSUE_OWNERSHIP_CHANGES_SQL),
})


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert compare(job(spark, sf001), sf001, sql) == []


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert compare(job(spark, odd_dir), odd_dir, sql) == []
