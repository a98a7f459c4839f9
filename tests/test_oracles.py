"""Every report with an exact SQL statement equals DuckDB on the same tables.

The odd-rows tables carry NULLs, repeated rows and repeated keys; the
smallest scale folder checks the same statements on clean-shaped data.
"""

from __future__ import annotations

import pytest

from ledgerlight.operators import (
    breakdowns, card_testing, cards, dedup, distributions, drivers, hot_spots, known_frauds, labels, marts, merchants, quality,
)
from ledgerlight.plans import mart_history, reports, runs
from tests.compare import assert_same, duck

CASES = {
    "fraud_by_category": marts.FRAUD_BY_CATEGORY_SQL,
    "fraud_by_state": marts.FRAUD_BY_STATE_SQL,
    "fraud_by_hour": marts.FRAUD_BY_HOUR_SQL,
    "fraud_by_age_group": marts.FRAUD_BY_AGE_GROUP_SQL,
    "fraud_by_distance": marts.FRAUD_BY_DISTANCE_SQL,
    "stacked_gold_marts": marts.GOLD_MARTS_SQL,
    "fraud_by_night": breakdowns.FRAUD_BY_NIGHT_SQL,
    "fraud_by_merchant": breakdowns.FRAUD_BY_MERCHANT_SQL,
    "fraud_by_category_normalized": breakdowns.FRAUD_BY_CATEGORY_NORMALIZED_SQL,
    "fraud_by_age_distance": breakdowns.FRAUD_BY_AGE_DISTANCE_SQL,
    "fraud_by_category_hour": breakdowns.FRAUD_BY_CATEGORY_HOUR_SQL,
    "fraud_by_state_category": breakdowns.FRAUD_BY_STATE_CATEGORY_SQL,
    "fraud_rollup_category_state": breakdowns.FRAUD_ROLLUP_CATEGORY_STATE_SQL,
    "fraud_by_weekday_hour": breakdowns.FRAUD_BY_WEEKDAY_HOUR_SQL,
    "daily_fraud_trend": breakdowns.DAILY_FRAUD_TREND_SQL,
    "rolling_fraud_rate_7d": breakdowns.ROLLING_FRAUD_RATE_7D_SQL,
    "monthly_fraud_by_category": breakdowns.MONTHLY_FRAUD_BY_CATEGORY_SQL,
    "fraud_state_month_pivot": breakdowns.FRAUD_STATE_MONTH_PIVOT_SQL,
    "state_fraud_rank": breakdowns.STATE_FRAUD_RANK_SQL,
    "top_fraud_merchants": breakdowns.TOP_FRAUD_MERCHANTS_SQL,
    "top_category_per_state": breakdowns.TOP_CATEGORY_PER_STATE_SQL,
    "fraud_amount_share_by_category": breakdowns.FRAUD_AMOUNT_SHARE_BY_CATEGORY_SQL,
    "fraud_geo_grid": breakdowns.FRAUD_GEO_GRID_SQL,
    "fraud_by_category_all_feeds": breakdowns.FRAUD_BY_CATEGORY_ALL_FEEDS_SQL,
    "split_drift_by_category": breakdowns.SPLIT_DRIFT_BY_CATEGORY_SQL,
    "amount_histogram": distributions.AMOUNT_HISTOGRAM_SQL,
    "median_amount_by_category": distributions.MEDIAN_AMOUNT_BY_CATEGORY_SQL,
    "data_quality_profile": quality.DATA_QUALITY_PROFILE_SQL,
    "timestamp_mismatch_report": quality.TIMESTAMP_MISMATCH_REPORT_SQL,
    "late_arrival_report": quality.LATE_ARRIVAL_REPORT_SQL,
    "validation_report": quality.VALIDATED_SILVER_SQL,
    "duplicate_report": dedup.DUPLICATE_REPORT_SQL,
    "dedup_transactions": cards.DEDUP_TRANSACTIONS_SQL,
    "merchant_category_conflicts": merchants.MERCHANT_CATEGORY_CONFLICTS_SQL,
    "merchant_profile": merchants.MERCHANT_PROFILE_SQL,
    "card_profile": cards.CARD_PROFILE_SQL,
    "card_overlap_between_splits": cards.CARD_OVERLAP_BETWEEN_SPLITS_SQL,
    "card_running_totals": cards.CARD_RUNNING_TOTALS_SQL,
    "time_since_last_txn": cards.TIME_SINCE_LAST_TXN_SQL,
    "impossible_travel": cards.IMPOSSIBLE_TRAVEL_SQL,
    "card_sessions": cards.CARD_SESSIONS_SQL,
    "fraud_bursts": cards.FRAUD_BURSTS_SQL,
    "card_velocity": cards.CARD_VELOCITY_SQL,
    "new_merchant_flags": cards.NEW_MERCHANT_FLAGS_SQL,
    "amount_outliers_per_card": cards.AMOUNT_OUTLIERS_PER_CARD_SQL,
    "common_point_of_compromise": cards.COMMON_POINT_OF_COMPROMISE_SQL,
    "label_merge": labels.LABEL_MERGE_SQL,
    "label_history": labels.LABEL_HISTORY_SQL,
    "label_disagreement": labels.LABEL_DISAGREEMENT_SQL,
    "orphan_fraud_reports": labels.ORPHAN_FRAUD_REPORTS_SQL,
    "chargeback_lag_by_category": labels.CHARGEBACK_LAG_BY_CATEGORY_SQL,
    "merchant_daily_anomalies": breakdowns.MERCHANT_DAILY_ANOMALIES_SQL,
    "fraud_signature_breakdown": breakdowns.FRAUD_SIGNATURE_BREAKDOWN_SQL,
    "report_channel_summary": labels.REPORT_CHANNEL_SUMMARY_SQL,
    "card_merchant_affinity": merchants.CARD_MERCHANT_AFFINITY_SQL,
    "card_affinity_shift": merchants.CARD_AFFINITY_SHIFT_SQL,
    "merchant_first_fraud_lead": merchants.MERCHANT_FIRST_FRAUD_LEAD_SQL,
    "card_testing_patterns": card_testing.CARD_TESTING_PATTERNS_SQL,
    "fraud_rate_drivers": drivers.fraud_rate_drivers_sql(*reports.LAST_MONTHS),
    "loss_after_first_report": labels.LOSS_AFTER_FIRST_REPORT_SQL,
}

RUN_CASES = {
    "silver_enrich": runs.SILVER_ENRICH_SQL,
    "gold_marts": marts.GOLD_MARTS_SQL,
    "publish_marts": marts.GOLD_MARTS_SQL,
    "validated_silver": quality.VALIDATED_SILVER_SQL,
    "dedup_table": cards.DEDUP_TRANSACTIONS_SQL,
    "label_table": labels.LABEL_MERGE_SQL,
    "label_history_table": labels.LABEL_HISTORY_SQL,
    "corrected_marts": runs.CORRECTED_MARTS_SQL,
    "daily_mart_history": mart_history.DAILY_MART_HISTORY_SQL,
    "fraud_hot_spots": hot_spots.FRAUD_HOT_SPOTS_SQL,
    "known_fraud_history": known_frauds.KNOWN_FRAUD_HISTORY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(reports, name)(spark, odd_dir), duck(odd_dir), CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_on_small_scale(spark, sf_small, name):
    assert_same(getattr(reports, name)(spark, sf_small), duck(sf_small), CASES[name])


@pytest.mark.parametrize("name", sorted(RUN_CASES))
def test_job_run_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(runs, name)(spark, odd_dir), duck(odd_dir), RUN_CASES[name])
