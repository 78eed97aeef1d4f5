"""Every query that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from lakelayers.plans import (
    columns, files, gold, identity, incremental, logs, profiles, reference_sql, refresh, reports, silver, synthetic,
)
from lakelayers.sources import bronze as bronze_source
from lakelayers.streaming import landing, upsert, windows

JOBS = {
    "bronze_ingest": bronze_source.bronze_ingest,
    "silver_clean": silver.silver_clean,
    "silver_clean_drop_null_email": silver.silver_clean_drop_null_email,
    "silver_clean_dayfirst": silver.silver_clean_dayfirst,
    "silver_publish_partitioned": refresh.silver_publish_partitioned,
    "gold_refresh": refresh.gold_refresh,
    "lake_refresh": refresh.lake_refresh,
    "address_clean": columns.address_clean,
    "signup_date_parse": columns.signup_date_parse,
    "ambiguous_date_impact": reports.ambiguous_date_impact,
    "bronze_csv_roundtrip": synthetic.bronze_csv_roundtrip,
    "log_entries_parse": logs.log_entries_parse,
    "run_outcomes": logs.run_outcomes,
    "error_summary": logs.error_summary,
    "run_resume_point": logs.run_resume_point,
    "stage_timings": logs.stage_timings,
    "generation_throughput": logs.generation_throughput,
    "identity_clusters": identity.identity_clusters,
    "identity_resolved_users": identity.identity_resolved_users,
    "status_normalize": columns.status_normalize,
    "bronze_column_profile": profiles.bronze_column_profile,
    "silver_quality_gates": refresh.silver_quality_gates,
    "silver_rejects": silver.silver_rejects,
    "silver_incremental_merge": incremental.silver_incremental_merge,
    "gold_active_users": gold.gold_active_users,
    "gold_time_analytics": gold.gold_time_analytics,
    "gold_demographic_analytics": gold.gold_demographic_analytics,
    "gold_demographic_left_closed": gold.gold_demographic_left_closed,
    "gold_status_summary": gold.gold_status_summary,
    "gold_yearly_growth": gold.gold_yearly_growth,
    "gold_exec_dashboard": gold.gold_exec_dashboard,
    "gold_exec_dashboard_weighted": gold.gold_exec_dashboard_weighted,
    "dedup_keep_first": columns.dedup_keep_first,
    "email_validity": columns.email_validity,
    "phone_normalize": columns.phone_normalize,
    "name_clean": columns.name_clean,
    "salary_clamp": columns.salary_clamp,
    "age_bin": columns.age_bin,
    "age_coerce": columns.age_coerce,
    "status_vocabulary": profiles.status_vocabulary,
    "null_token_profile": profiles.null_token_profile,
    "date_format_profile": profiles.date_format_profile,
    "phone_format_profile": profiles.phone_format_profile,
    "top_raw_emails": profiles.top_raw_emails,
    "duplicate_copies": profiles.duplicate_copies,
    "duplicate_email_report": profiles.duplicate_email_report,
    "status_year_pivot": reports.status_year_pivot,
    "signup_cumulative_monthly": reports.signup_cumulative_monthly,
    "monthly_growth_by_status": reports.monthly_growth_by_status,
    "top_email_domains": reports.top_email_domains,
    "salary_quartiles_by_age_group": reports.salary_quartiles_by_age_group,
    "demographic_rollup": reports.demographic_rollup,
    "email_case_collisions": reports.email_case_collisions,
    "clamp_report": reports.clamp_report,
    "landing_prefix_scan": files.landing_prefix_scan,
    "layer_manifest": files.layer_manifest,
    "orphan_rows": files.orphan_rows,
    "file_reconciliation": files.file_reconciliation,
    "gen_request_validation": synthetic.gen_request_validation,
    "late_row_report": windows.late_row_report,
    "stream_bronze_landing": landing.stream_bronze_landing,
    "stream_silver_upsert": upsert.stream_silver_upsert,
    "stream_rejects_quarantine": upsert.stream_rejects_quarantine,
    "stream_status_counts": upsert.stream_status_counts,
    "stream_monthly_active_counts": upsert.stream_monthly_active_counts,
    "stream_hourly_intake": windows.stream_hourly_intake,
    "stream_event_time_windows": windows.stream_event_time_windows,
}
SQL = reference_sql.all_queries()


def test_every_reference_file_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_query_matches_reference(spark, request, name, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    want = con.execute(SQL[name]).fetchall()
    got = JOBS[name](spark, folder)
    assert_same_rows(got, want)
