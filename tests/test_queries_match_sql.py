"""Check that every query expressible in plain SQL returns the same rows as its reference SQL in DuckDB."""

import pytest

from chargesift.queries import (
    behaviour,
    cleaning,
    corrections,
    ingest,
    networks,
    operations,
    quality,
    reports,
    scoring,
    sketches,
    streams,
    tuning,
)
from tests.support import assert_same_rows, run_sql, collect_tuples

SQL_BY_QUERY = {
    ingest.land_raw_batches: ingest.LANDED_ROWS_SQL,
    ingest.ingest_json_files: ingest.JSON_ROWS_SQL,
    ingest.ingest_csv_files: ingest.CSV_ROWS_SQL,
    ingest.type_raw_fields: ingest.TYPED_ROWS_SQL,
    ingest.quarantine_invalid_rows: ingest.REJECTED_ROWS_SQL,
    cleaning.clean_transactions: cleaning.CLEANED_SQL,
    cleaning.merge_cleaned_days: cleaning.MERGED_SQL,
    cleaning.compact_day_files: cleaning.COMPACT_LAYOUT_SQL,
    scoring.score_transactions: scoring.SCORED_SQL,
    scoring.score_run_day: scoring.LATEST_DAY_SCORED_SQL,
    scoring.merge_scored_days: scoring.MERGED_SCORED_SQL,
    scoring.batch_clean_and_score: scoring.RELOADED_SQL,
    scoring.backfill_days: scoring.BACKFILLED_SQL,
    scoring.score_across_midnight: scoring.SCORED_ACROSS_DAYS_SQL,
    scoring.score_nulls_as_false: scoring.SCORED_WITHOUT_NULLS_SQL,
    scoring.geo_anomaly_by_listing: scoring.LISTED_GEO_ANOMALY_SQL,
    reports.daily_summary: reports.DAILY_SUMMARY_SQL,
    reports.high_value_flagged: reports.HIGH_VALUE_FLAGGED_SQL,
    reports.top_flagged_users: reports.TOP_FLAGGED_USERS_SQL,
    reports.merchant_summary: reports.MERCHANT_SUMMARY_SQL,
    reports.country_summary: reports.COUNTRY_SUMMARY_SQL,
    reports.registered_table_report: reports.LAST_WEEK_SUMMARY_SQL,
    reports.files_to_daily_report: reports.FILES_DAILY_SUMMARY_SQL,
    reports.hourly_summary: reports.HOURLY_SUMMARY_SQL,
    reports.top_users_per_day: reports.TOP_USERS_PER_DAY_SQL,
    reports.risk_cube: reports.RISK_CUBE_SQL,
    reports.country_daily_trend: reports.COUNTRY_DAILY_TREND_SQL,
    reports.merchant_spike_days: reports.MERCHANT_SPIKE_DAYS_SQL,
    reports.score_drift: reports.SCORE_DRIFT_SQL,
    quality.discover_json_schema: quality.JSON_FIELDS_SQL,
    quality.raw_column_profile: quality.COLUMN_PROFILE_SQL,
    quality.clean_run_metrics: quality.UPLOAD_METRICS_SQL,
    quality.duplicate_conflicts: quality.DUPLICATE_CONFLICTS_SQL,
    quality.late_arrival_profile: quality.LATE_ARRIVALS_SQL,
    quality.day_presence_check: quality.DAY_PRESENCE_SQL,
    quality.cross_day_duplicates: quality.CROSS_DAY_DUPLICATES_SQL,
    quality.raw_store_reconciliation: quality.MERGE_PREVIEW_SQL,
    quality.late_row_score_changes: quality.SCORE_CHANGES_SQL,
    quality.scored_store_audit: quality.STORE_COMPARISON_SQL,
    quality.alerts_changed_by_spelling: quality.SPELLING_EFFECTS_SQL,
    operations.route_arrival_events: operations.ROUTED_NOTICES_SQL,
    operations.run_outcomes: operations.RUN_OUTCOMES_SQL,
    operations.unprocessed_batches: operations.UNPROCESSED_UPLOADS_SQL,
    operations.overlapping_runs: operations.OVERLAPPING_RUNS_SQL,
    tuning.label_evaluation: tuning.LABEL_EVALUATION_SQL,
    tuning.rule_effectiveness: tuning.RULE_EFFECTIVENESS_SQL,
    tuning.rule_overlap: tuning.RULE_OVERLAP_SQL,
    tuning.score_threshold_sweep: tuning.SCORE_THRESHOLD_SWEEP_SQL,
    tuning.amount_threshold_curve: tuning.AMOUNT_THRESHOLD_CURVE_SQL,
    tuning.rule_set_backtest: tuning.RULE_SET_BACKTEST_SQL,
    tuning.search_rule_weights: tuning.RULE_WEIGHT_SEARCH_SQL,
    behaviour.user_risk_profiles: behaviour.USER_PROFILES_SQL,
    behaviour.alert_evidence: behaviour.ALERT_EVIDENCE_SQL,
    behaviour.velocity_bursts: behaviour.VELOCITY_BURSTS_SQL,
    behaviour.long_horizon_velocity: behaviour.LONG_HORIZON_VELOCITY_SQL,
    behaviour.amount_outliers: behaviour.AMOUNT_OUTLIERS_SQL,
    behaviour.country_hops: behaviour.COUNTRY_HOPS_SQL,
    behaviour.new_device_use: behaviour.NEW_DEVICE_USE_SQL,
    behaviour.card_testing: behaviour.CARD_TESTING_SQL,
    behaviour.double_charges: behaviour.DOUBLE_CHARGES_SQL,
    behaviour.uncovered_refunds: behaviour.UNCOVERED_REFUNDS_SQL,
    behaviour.detection_delays: behaviour.DETECTION_DELAYS_SQL,
    networks.shared_devices_and_addresses: networks.SHARED_LINKS_SQL,
    networks.account_rings: networks.ACCOUNT_RINGS_SQL,
    networks.hops_from_fraud: networks.HOPS_FROM_FRAUD_SQL,
    networks.risk_propagation: networks.PROPAGATED_RISK_SQL,
    networks.common_points_of_purchase: networks.COMMON_POINTS_OF_PURCHASE_SQL,
    sketches.heavy_hitter_keys: sketches.HEAVY_HITTERS_SQL,
    streams.stream_clean_and_score: streams.STREAMED_SCORES_SQL,
    streams.stream_restart_after_stop: streams.HISTORY_AND_STREAMED_SCORES_SQL,
    streams.stream_daily_summary: streams.STREAMED_DAILY_SUMMARY_SQL,
    streams.stream_row_rule_alerts: streams.ROW_RULE_ALERTS_SQL,
    streams.stream_velocity_alerts: streams.VELOCITY_ALERTS_SQL,
    streams.stream_merchant_windows: streams.MERCHANT_WINDOWS_SQL,
    streams.stream_user_sessions: streams.USER_SESSIONS_SQL,
    streams.stream_arrival_latency: streams.ARRIVAL_LATENCY_SQL,
    streams.stream_publish_tables: streams.HOURS_OF_STORES_SQL,
    corrections.apply_fraud_reports: corrections.LABELLED_SQL,
    corrections.withdraw_uploads: corrections.SCORED_WITHOUT_LARGEST_UPLOAD_SQL,
    corrections.blocklist_backtest: corrections.BLOCKLIST_HITS_SQL,
}
ORDERED_QUERIES = {
    reports.daily_summary,
    reports.top_flagged_users,
    reports.merchant_summary,
    reports.country_summary,
    reports.registered_table_report,
    reports.files_to_daily_report,
    streams.stream_daily_summary,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


def assert_matches_sql(spark, data_dir, query):
    result = query(spark, data_dir)
    columns, expected = run_sql(data_dir, SQL_BY_QUERY[query])
    assert expected
    assert result.columns == columns
    assert_same_rows(
        collect_tuples(result), expected, in_order=query in ORDERED_QUERIES
    )


@parametrize_queries
def test_matches_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_sql(spark, sample_dir, query)


@parametrize_queries
@pytest.mark.usefixtures("hot_groups", "distant_time_zone")
def test_matches_sql_on_edge_cases_with_hot_keys(spark, awkward_dir, query):
    assert_matches_sql(spark, awkward_dir, query)
