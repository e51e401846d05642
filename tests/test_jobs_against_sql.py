"""Check that every job expressible in SQL matches its reference query, on edge-case and sample data."""

import random

import pytest

from churnspark.operators.lookups import BROADCAST_ROWS_SETTING
from churnspark.plans import (
    evaluation,
    evaluation_sql,
    incremental,
    incremental_sql,
    intake,
    intake_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    retention,
    retention_sql,
    splits,
    splits_sql,
    steps,
    steps_sql,
)
from churnspark.schema import TABLE_SCHEMAS
from churnspark.streaming import customers, customers_sql, feed, feed_sql
from tests.odd_tables import example_rows, model_rows, write_rows
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    intake.ingest_panel_csv: intake_sql.PARSED_PANEL_LINES,
    intake.ingest_price_index: intake_sql.CURRENT_PRICE_LEVELS,
    intake.validate_panel: intake_sql.RULE_VIOLATION_COUNTS,
    intake.repeated_customer_months: intake_sql.DUPLICATE_CUSTOMER_MONTHS,
    intake.panel_calendar_gaps: intake_sql.CALENDAR_GAPS,
    intake.sort_panel: intake_sql.SORT_POSITIONS,
    splits.first_churn_filter: splits_sql.ACTIVE_AND_FIRST_CHURN_ROWS,
    splits.truncate_after_churn: splits_sql.ROWS_UNTIL_FIRST_CHURN,
    splits.temporal_split: splits_sql.SPLIT_BY_MONTH,
    splits.split_summary: splits_sql.SPLIT_SUMMARY,
    splits.split_by_cutoff_date: splits_sql.SPLIT_BY_DATE,
    splits.training_matrix: splits_sql.TRAINING_MATRIX,
    preparation.feature_medians: preparation_sql.FEATURE_MEDIANS,
    preparation.median_impute: preparation_sql.IMPUTED_FEATURES,
    preparation.scaler_stats: preparation_sql.SCALER_STATS,
    preparation.standardize: preparation_sql.STANDARDIZED_FEATURES,
    preparation.balanced_class_weights: preparation_sql.CLASS_WEIGHTS,
    preparation.minority_neighbours: preparation_sql.MINORITY_NEIGHBOURS,
    profiling.feature_correlations: profiling_sql.FEATURE_CORRELATIONS,
    profiling.feature_drift: profiling_sql.FEATURE_DRIFT,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.ranking_quality: evaluation_sql.RANKING_QUALITY,
    evaluation.decile_lift: evaluation_sql.DECILE_LIFT,
    evaluation.calibration_table: evaluation_sql.CALIBRATION,
    evaluation.metrics_by_segment: evaluation_sql.METRICS_BY_SEGMENT,
    evaluation.compare_saved_models: evaluation_sql.SAVED_MODEL_COMPARISON,
    evaluation.forecast_backtest: evaluation_sql.FORECAST_BACKTEST,
    evaluation.batch_median_sensitivity: evaluation_sql.BATCH_MEDIAN_SENSITIVITY,
    retention.retention_call_list: retention_sql.CALL_LIST,
    retention.revenue_at_risk: retention_sql.REVENUE_AT_RISK,
    retention.warning_lead_time: retention_sql.WARNING_LEAD_TIMES,
    retention.monthly_churn_rates: retention_sql.MONTHLY_CHURN_RATES,
    retention.cohort_retention: retention_sql.COHORT_RETENTION,
    retention.tenure_survival: retention_sql.TENURE_SURVIVAL,
    retention.plan_transitions: retention_sql.PLAN_TRANSITIONS,
    retention.churn_spells: retention_sql.CHURN_SPELLS,
    incremental.upsert_panel: incremental_sql.UPSERTED_PANEL,
    incremental.refresh_features: incremental_sql.REFRESHED_FEATURES,
    incremental.rescore_changed_rows: incremental_sql.CHANGED_PREDICTIONS,
    incremental.backfill_monthly_scores: incremental_sql.MONTHLY_BATCH_SCORES,
    feed.stream_panel_upsert: feed_sql.LATEST_VERSIONS,
    feed.stream_first_churn: feed_sql.CHURN_ALERTS,
    feed.stream_feed_monitor: feed_sql.DAILY_FEED_COUNTS,
    customers.stream_trend_state: customers_sql.CUSTOMER_TRENDS,
    customers.stream_churn_scores: customers_sql.LATEST_SCORES,
    steps.parsed_dates: steps_sql.PARSED_DATES,
    steps.parsed_customer_ids: steps_sql.PARSED_CUSTOMER_IDS,
    steps.months_of_year: steps_sql.MONTHS_OF_YEAR,
    steps.tenures: steps_sql.TENURES,
    steps.plan_codes: steps_sql.PLAN_CODES,
    steps.next_billing_dates: steps_sql.NEXT_BILLING_DATES,
    steps.period_coverage: steps_sql.PERIOD_COVERAGE,
    steps.price_levels: steps_sql.PRICE_LEVELS,
    steps.lag_features: steps_sql.LAG_FEATURES,
    steps.trailing_means: steps_sql.TRAILING_MEANS,
    steps.trailing_slopes: steps_sql.TRAILING_SLOPES,
    steps.model_inputs: steps_sql.MODEL_INPUTS,
    steps.first_churn_markers: steps_sql.FIRST_CHURN_MARKERS,
    steps.churn_months: steps_sql.CHURN_MONTHS,
    steps.latest_date: steps_sql.LATEST_DATE,
    steps.latest_snapshot: steps_sql.LATEST_SNAPSHOT,
    steps.advanced_snapshot: steps_sql.ADVANCED_SNAPSHOT,
    steps.extended_histories: steps_sql.EXTENDED_HISTORIES,
    steps.future_trends: steps_sql.FUTURE_TRENDS,
    steps.future_inputs: steps_sql.FUTURE_INPUTS,
    evaluation.published_metrics: evaluation_sql.PUBLISHED_METRICS,
}
MAIN_JOBS = [
    intake.ingest_panel_csv,
    splits.training_matrix,
    evaluation.classification_metrics,
    incremental.refresh_features,
]
JOBS_WITH_LOOKUPS = [
    intake.ingest_panel_csv,
    splits.temporal_split,
    splits.split_by_cutoff_date,
    preparation.minority_neighbours,
    retention.warning_lead_time,
]
JOBS_WITH_FIXED_ROWS_OR_STORED_STATE = [
    intake.validate_panel,
    profiling.feature_correlations,
    profiling.feature_drift,
    evaluation.classification_metrics,
    evaluation.threshold_sweep,
    evaluation.ranking_quality,
    evaluation.metrics_by_segment,
    incremental.backfill_monthly_scores,
    customers.stream_churn_scores,
]


def job_name(job):
    return job.__name__


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=job_name)
def test_matches_sql_on_edge_cases(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), REFERENCE_SQL_BY_JOB[job], odd_dir)


@pytest.mark.parametrize("job", MAIN_JOBS, ids=job_name)
def test_matches_sql_on_sample_tables(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), REFERENCE_SQL_BY_JOB[job], small_dir)


@pytest.mark.parametrize("job", JOBS_WITH_LOOKUPS, ids=job_name)
def test_matches_sql_without_broadcast_joins(spark, odd_dir, set_conf, job):
    set_conf(BROADCAST_ROWS_SETTING, "0")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(job(spark, odd_dir), REFERENCE_SQL_BY_JOB[job], odd_dir)


@pytest.mark.parametrize("job", JOBS_WITH_FIXED_ROWS_OR_STORED_STATE, ids=job_name)
def test_matches_sql_on_empty_tables(spark, tmp_path, job):
    for table in TABLE_SCHEMAS:
        write_rows(
            tmp_path,
            table,
            model_rows(random.Random(0)) if table == "saved_models" else [],
        )
    assert_matches_sql(job(spark, str(tmp_path)), REFERENCE_SQL_BY_JOB[job], tmp_path)


@pytest.mark.parametrize(
    ("job", "change"),
    [
        (evaluation.ranking_quality, {"churn": 1}),
        (evaluation.ranking_quality, {"churn": 0}),
        (evaluation.decile_lift, {"churn": 0}),
        (profiling.feature_drift, {"cpi_lag_1m": None}),
        (profiling.feature_drift, {"obs_month": 3}),
        (preparation.feature_medians, {"cpi_lag_1m": None}),
    ],
)
def test_matches_sql_with_single_class_empty_split_or_all_null_feature(
    spark, tmp_path, job, change
):
    write_rows(
        tmp_path,
        "feature_matrix",
        [row | change for row in example_rows(random.Random(0), 300)],
    )
    write_rows(tmp_path, "saved_models", model_rows(random.Random(0)))
    assert_matches_sql(job(spark, str(tmp_path)), REFERENCE_SQL_BY_JOB[job], tmp_path)
