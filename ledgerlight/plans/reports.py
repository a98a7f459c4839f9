"""The report catalog: each function reads the feed tables from ``data_dir``.

``data_dir`` is a folder holding ``card_txns.parquet``, ``card_txns_test.parquet``
and ``fraud_reports.parquet``.  Each function takes ``(spark, data_dir)`` and
returns a lazy DataFrame; nothing runs until the caller acts on it.  Features
are computed as of :data:`AS_OF` so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.functions.features import enrich, transaction_timestamp
from ledgerlight.operators import breakdowns as bd
from ledgerlight.operators import card_testing, cards, distributions, drivers, labels, marts, merchants, quality
from ledgerlight.operators.dedup import dedup_transactions as _dedup
from ledgerlight.operators.dedup import duplicate_report as _duplicate_report
from ledgerlight.sources.tables import HOLDOUT_FEED, TRAIN_FEED, load_feed, load_reports

AS_OF = "2026-01-01"
TIME = "trans_date_trans_time"
LAST_MONTHS = ("2025-09", "2025-10")


def silver_of(spark: SparkSession, data_dir: str, table: str = TRAIN_FEED) -> DataFrame:
    """A feed as delivered, with the silver features."""
    return enrich(load_feed(spark, data_dir, table), AS_OF)


def dedup_silver_of(spark: SparkSession, data_dir: str, table: str = TRAIN_FEED) -> DataFrame:
    """One row per transaction (latest delivery), with the silver features."""
    return enrich(_dedup(load_feed(spark, data_dir, table)), AS_OF)


def latest_of(spark: SparkSession, data_dir: str, *columns: str, table: str = TRAIN_FEED) -> DataFrame:
    """One row per transaction (latest delivery) with only ``columns``, so nothing else is read or shuffled.

    Where the raw :data:`TIME` is among them, ``transaction_timestamp`` is added.
    """
    latest = _dedup(load_feed(spark, data_dir, table).select("trans_num", "ingested_at", *columns))
    return latest.withColumn("transaction_timestamp", transaction_timestamp(latest)) if TIME in columns else latest


# Gold marts, one at a time.
def fraud_by_category(spark, data_dir):
    return marts.fraud_by_category(silver_of(spark, data_dir))


def fraud_by_state(spark, data_dir):
    return marts.fraud_by_state(silver_of(spark, data_dir))


def fraud_by_hour(spark, data_dir):
    return marts.fraud_by_hour(silver_of(spark, data_dir))


def fraud_by_age_group(spark, data_dir):
    return marts.fraud_by_age_group(silver_of(spark, data_dir))


def fraud_by_distance(spark, data_dir):
    return marts.fraud_by_distance(silver_of(spark, data_dir))


def stacked_gold_marts(spark, data_dir):
    """The five marts of the training feed in one pass, stacked."""
    return marts.stacked_marts(silver_of(spark, data_dir))


# Breakdowns.
def fraud_by_night(spark, data_dir):
    return bd.fraud_by_night(silver_of(spark, data_dir))


def fraud_by_merchant(spark, data_dir):
    return bd.fraud_by_merchant(silver_of(spark, data_dir))


def fraud_by_category_normalized(spark, data_dir):
    return bd.fraud_by_category_normalized(silver_of(spark, data_dir))


def fraud_by_age_distance(spark, data_dir):
    return bd.fraud_by_age_distance(silver_of(spark, data_dir))


def fraud_by_category_hour(spark, data_dir):
    return bd.fraud_by_category_hour(silver_of(spark, data_dir))


def fraud_by_state_category(spark, data_dir):
    return bd.fraud_by_state_category(silver_of(spark, data_dir))


def fraud_by_weekday_hour(spark, data_dir):
    return bd.fraud_by_weekday_hour(silver_of(spark, data_dir))


def fraud_geo_grid(spark, data_dir):
    return bd.fraud_geo_grid(silver_of(spark, data_dir))


def fraud_rollup_category_state(spark, data_dir):
    return bd.fraud_rollup_category_state(silver_of(spark, data_dir))


def fraud_by_category_all_feeds(spark, data_dir):
    return bd.fraud_by_category_all_feeds(load_feed(spark, data_dir, TRAIN_FEED),
                                          load_feed(spark, data_dir, HOLDOUT_FEED))


def daily_fraud_trend(spark, data_dir):
    return bd.daily_fraud_trend(silver_of(spark, data_dir))


def monthly_fraud_by_category(spark, data_dir):
    return bd.monthly_fraud_by_category(silver_of(spark, data_dir))


def rolling_fraud_rate_7d(spark, data_dir):
    return bd.rolling_fraud_rate_7d(silver_of(spark, data_dir))


def fraud_state_month_pivot(spark, data_dir):
    return bd.fraud_state_month_pivot(silver_of(spark, data_dir))


def state_fraud_rank(spark, data_dir):
    return bd.state_fraud_rank(silver_of(spark, data_dir))


def top_fraud_merchants(spark, data_dir):
    return bd.top_fraud_merchants(silver_of(spark, data_dir))


def top_category_per_state(spark, data_dir):
    return bd.top_category_per_state(load_feed(spark, data_dir))


def fraud_amount_share_by_category(spark, data_dir):
    return bd.fraud_amount_share_by_category(silver_of(spark, data_dir))


def split_drift_by_category(spark, data_dir):
    return bd.split_drift_by_category(load_feed(spark, data_dir, TRAIN_FEED),
                                      load_feed(spark, data_dir, HOLDOUT_FEED))


# Distributions and sampling.
def amount_histogram(spark, data_dir):
    return distributions.amount_histogram(silver_of(spark, data_dir))


def approx_amount_quantiles_by_category(spark, data_dir):
    return distributions.approx_amount_quantiles_by_category(silver_of(spark, data_dir))


def median_amount_by_category(spark, data_dir):
    return distributions.median_amount_by_category(silver_of(spark, data_dir))


def stratified_sample_by_label(spark, data_dir):
    return distributions.stratified_sample_by_label(load_feed(spark, data_dir), seed=42)


# Data quality.
def data_quality_profile(spark, data_dir):
    return quality.data_quality_profile(load_feed(spark, data_dir))


def timestamp_mismatch_report(spark, data_dir):
    return quality.timestamp_mismatch_report(silver_of(spark, data_dir))


def late_arrival_report(spark, data_dir):
    return quality.late_arrival_report(silver_of(spark, data_dir))


def validation_report(spark, data_dir):
    return quality.validation_report(silver_of(spark, data_dir))


def duplicate_report(spark, data_dir):
    return _duplicate_report(load_feed(spark, data_dir))


def dedup_transactions(spark, data_dir):
    return _dedup(load_feed(spark, data_dir))


# Cards.
def card_profile(spark, data_dir):
    return cards.card_profile(latest_of(spark, data_dir, TIME, "cc_num", "merchant", "amt", "is_fraud"))


def card_overlap_between_splits(spark, data_dir):
    return cards.card_overlap_between_splits(load_feed(spark, data_dir, TRAIN_FEED),
                                             load_feed(spark, data_dir, HOLDOUT_FEED))


def card_running_totals(spark, data_dir):
    return cards.card_running_totals(latest_of(spark, data_dir, TIME, "cc_num", "amt"))


def time_since_last_txn(spark, data_dir):
    return cards.time_since_last_txn(latest_of(spark, data_dir, TIME, "cc_num"))


def impossible_travel(spark, data_dir):
    return cards.impossible_travel(latest_of(spark, data_dir, TIME, "cc_num", "merch_lat", "merch_long"))


def card_sessions(spark, data_dir):
    return cards.card_sessions(latest_of(spark, data_dir, TIME, "cc_num", "amt", "is_fraud"))


def fraud_bursts(spark, data_dir):
    return cards.fraud_bursts(latest_of(spark, data_dir, TIME, "cc_num", "amt", "is_fraud"))


def card_velocity(spark, data_dir):
    return cards.card_velocity(latest_of(spark, data_dir, TIME, "cc_num", "amt"))


def new_merchant_flags(spark, data_dir):
    return cards.new_merchant_flags(latest_of(spark, data_dir, TIME, "cc_num", "merchant"))


def amount_outliers_per_card(spark, data_dir):
    return cards.amount_outliers_per_card(latest_of(spark, data_dir, "cc_num", "amt"))


def common_point_of_compromise(spark, data_dir):
    return cards.common_point_of_compromise(latest_of(spark, data_dir, TIME, "cc_num", "merchant", "is_fraud"))


# Merchants.
def merchant_profile(spark, data_dir):
    return merchants.merchant_profile(dedup_silver_of(spark, data_dir))


def merchant_category_conflicts(spark, data_dir):
    return merchants.merchant_category_conflicts(load_feed(spark, data_dir))


def approx_distinct_cards_by_merchant(spark, data_dir):
    return merchants.approx_distinct_cards_by_merchant(load_feed(spark, data_dir))


def approx_top_merchants(spark, data_dir):
    return merchants.approx_top_merchants(load_feed(spark, data_dir))


# Labels and reports.
def label_merge(spark, data_dir):
    return labels.label_merge(load_feed(spark, data_dir), load_reports(spark, data_dir))


def label_history(spark, data_dir):
    return labels.label_history(load_feed(spark, data_dir), load_reports(spark, data_dir))


def label_disagreement(spark, data_dir):
    return labels.label_disagreement(load_reports(spark, data_dir), load_feed(spark, data_dir, TRAIN_FEED),
                                     load_feed(spark, data_dir, HOLDOUT_FEED))


def orphan_fraud_reports(spark, data_dir):
    return labels.orphan_fraud_reports(load_reports(spark, data_dir), load_feed(spark, data_dir, TRAIN_FEED),
                                       load_feed(spark, data_dir, HOLDOUT_FEED))


def chargeback_lag_by_category(spark, data_dir):
    return labels.chargeback_lag_by_category(latest_of(spark, data_dir, TIME, "category"), load_reports(spark, data_dir))


# Further reports.
def merchant_daily_anomalies(spark, data_dir):
    return bd.merchant_daily_anomalies(silver_of(spark, data_dir))


def fraud_signature_breakdown(spark, data_dir):
    return bd.fraud_signature_breakdown(silver_of(spark, data_dir))


def report_channel_summary(spark, data_dir):
    return labels.report_channel_summary(load_reports(spark, data_dir), load_feed(spark, data_dir, TRAIN_FEED),
                                         load_feed(spark, data_dir, HOLDOUT_FEED))


def card_merchant_affinity(spark, data_dir):
    return merchants.card_merchant_affinity(latest_of(spark, data_dir, "cc_num", "merchant"))


def card_affinity_shift(spark, data_dir):
    return merchants.card_affinity_shift(latest_of(spark, data_dir, "cc_num", "merchant"),
                                         latest_of(spark, data_dir, "cc_num", "merchant", table=HOLDOUT_FEED))


def merchant_first_fraud_lead(spark, data_dir):
    return merchants.merchant_first_fraud_lead(silver_of(spark, data_dir))


def loss_after_first_report(spark, data_dir):
    """Both feeds count as one."""
    columns = ["trans_num", "ingested_at", TIME, "cc_num", "amt", "is_fraud"]
    feed = load_feed(spark, data_dir, TRAIN_FEED).select(columns).unionByName(load_feed(spark, data_dir, HOLDOUT_FEED).select(columns))
    latest = _dedup(feed.drop("is_fraud"))
    return labels.loss_after_first_report(latest.withColumn("transaction_timestamp", transaction_timestamp(latest)), feed,
                                          load_reports(spark, data_dir))


def card_testing_patterns(spark, data_dir):
    return card_testing.card_testing_patterns(latest_of(spark, data_dir, "cc_num", TIME, "amt", "is_fraud"))


def fraud_rate_drivers(spark, data_dir):
    """The change from September to October 2025, the last two months of the training feed."""
    return drivers.fraud_rate_drivers(silver_of(spark, data_dir), *LAST_MONTHS)
