"""Every job with reference SQL returns exactly what the SQL returns, on clean and odd tables."""

import os

import pytest

from table_folder import data_root
from lakecraft.plans import (activity, clusterload, customers, dataage, devices, freshness, lakefiles, noterecords, notes,
                             payments, querylog, retention, risk, subscribers)
from oracle import duck, rows_of_duck, rows_of_spark, same_rows

CASES = [
    (devices.null_counts_report, devices.NULL_AND_BLANK_COUNTS_SQL),
    (devices.odd_steps_count, devices.ODD_STEPS_SQL),
    (devices.daily_steps_per_user, devices.DAILY_STEPS_SQL),
    (devices.daily_steps_refresh, devices.DAILY_STEPS_FOR_LANDING_DAY_SQL),
    (devices.late_readings_report, devices.LATE_READINGS_SQL),
    (devices.timestamp_normalize, devices.TIMESTAMP_NORMALIZE_SQL),
    (devices.device_reading_intervals, devices.READING_INTERVALS_SQL),
    (devices.readings_before_date, devices.READINGS_OF_USER_SEVEN_SQL),
    (devices.device_steps_squared_udf, devices.STEPS_SQUARED_SQL),
    (devices.device_calories_sql_function, devices.CALORIES_SQUARED_SQL),
    (devices.device_scan_check, devices.SCAN_COUNTS_SQL),
    (devices.reading_quarantine, devices.QUARANTINE_SQL),
    (lakefiles.freshness_snapshot, lakefiles.SNAPSHOT_SQL),
    (subscribers.subscriber_quality_suite, subscribers.QUALITY_SUITE_SQL),
    (subscribers.subscribers_profile, subscribers.PROFILE_SQL),
    (activity.user_profiles_latest, activity.LATEST_PROFILES_SQL),
    (activity.user_activity_clean, activity.ACTIVITY_BY_PROFILE_SQL),
    (activity.activity_by_risk_band, activity.ACTIVITY_BY_BAND_SQL),
    (activity.orphan_readings_report, activity.ORPHAN_READINGS_SQL),
    (activity.profile_attributes_long, activity.PROFILE_ATTRIBUTES_LONG_SQL),
    (payments.retailer_amount_sum, payments.AMOUNT_PER_RETAILER_SQL),
    (payments.average_by_count, payments.AVERAGE_BY_HUNDRED_SQL),
    (payments.payments_distinct, payments.DISTINCT_PAYMENTS_SQL),
    (payments.top_retailers_by_revenue, payments.TOP_TEN_RETAILERS_SQL),
    (payments.retailer_share_of_total, payments.SHARE_OF_TOTAL_SQL),
    (payments.retailer_daily_revenue, payments.DAILY_REVENUE_SQL),
    (payments.payments_conditional_dedup, payments.CONDITIONAL_DEDUP_SQL),
    (payments.payments_projection, payments.PROJECTION_SQL),
    (payments.payments_filter_compound, payments.COMPOUND_FILTER_REFERENCE_SQL),
    (payments.payments_calendar_parts, payments.CALENDAR_PARTS_SQL),
    (payments.payments_settlement_lag, payments.SETTLEMENT_LAG_SQL),
    (payments.payments_declared_scan, payments.DECLARED_SCAN_SQL),
    (payments.payments_parquet_export, payments.ROUND_TRIP_SQL),
    (payments.payments_generated_date, payments.GENERATED_DATE_SQL),
    (freshness.freshness_series, freshness.SERIES_SQL),
    (freshness.update_delays, freshness.DELAYS_SQL),
    (freshness.delay_spikes, freshness.SPIKES_SQL),
    (freshness.collector_gaps, freshness.DAILY_GAPS_SQL),
    (freshness.stale_tables, freshness.STALE_SQL),
    (querylog.query_metrics_report, querylog.METRICS_FOR_SHARED_TABLE_SQL),
    (querylog.query_cost_by_table, querylog.COST_BY_TABLE_SQL),
    (querylog.slow_query_runs, querylog.SLOW_RUNS_SQL),
    (querylog.query_failure_rates, querylog.FAILURE_RATES_SQL),
    (lakefiles.table_detail, lakefiles.DETAILS_SQL),
    (lakefiles.lake_file_inventory, lakefiles.PARQUET_INVENTORY_SQL),
    (lakefiles.file_layout_report, lakefiles.LAYOUT_SQL),
    (lakefiles.small_files_compaction_plan, lakefiles.COMPACTION_PLAN_SQL),
    (notes.notes_without_customer, notes.WITHOUT_CUSTOMER_SQL),
    (notes.free_text_union, notes.TEXT_FEED_SQL),
    (notes.notes_text_uniqueness, notes.TEXT_UNIQUENESS_SQL),
    (subscribers.subscribers_first_per_customer, subscribers.FIRST_PER_CUSTOMER_SQL),
    (subscribers.subscriber_company_first_word, subscribers.COMPANY_FIRST_WORD_SQL),
    (subscribers.subscribers_flatten_info, subscribers.FLATTEN_INFO_SQL),
    (subscribers.subscribers_with_notes, subscribers.WITH_NOTES_SQL),
    (subscribers.subscriber_greeting_udf, subscribers.GREETING_SQL),
    (subscribers.subscriber_change_history, subscribers.CHANGE_HISTORY_SQL),
    (customers.customer_master, customers.MASTER_RECORDS_SQL),
    (retention.user_retention_cohorts, retention.WEEKLY_COHORTS_SQL),
    (dataage.query_data_age, dataage.DATA_AGE_SQL),
    (clusterload.cluster_load_peaks, clusterload.LOAD_PEAKS_SQL),
    (noterecords.transaction_note_records, noterecords.NOTE_RECORDS_SQL),
    (risk.risk_training_features, risk.TRAINING_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    ok, why = same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(duck(data_dir), sql))
    assert ok, why


TIME_SENSITIVE = [c for c in CASES if c[0].__name__ in {
    "timestamp_normalize", "payments_calendar_parts", "payments_settlement_lag", "daily_steps_per_user",
    "late_readings_report", "retailer_daily_revenue", "user_activity_clean", "device_reading_intervals",
    "collector_gaps", "update_delays", "payments_generated_date"}]


@pytest.mark.parametrize("job,sql", TIME_SENSITIVE, ids=[c[0].__name__ for c in TIME_SENSITIVE])
def test_results_do_not_depend_on_session_zone_or_ansi(spark, job, sql):
    data_dir = os.path.join(data_root(), "sf0.01")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        got = rows_of_spark(job(spark, data_dir))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    ok, why = same_rows(got, rows_of_duck(duck(data_dir), sql))
    assert ok, why
