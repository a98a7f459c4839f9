"""Label table upserts: order-independent, idempotent, and local to the reported transactions."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlight.operators import labels
from ledgerlight.sources.tables import load_feed, load_reports


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_in_parts_equals_merge(spark, odd_dir):
    feed, reports = load_feed(spark, odd_dir), load_reports(spark, odd_dir)
    base = labels.label_merge(feed, reports.limit(0))
    first, second = reports.where(F.col("report_id") % 2 == 0), reports.where(F.col("report_id") % 2 == 1)
    stepwise = labels.upsert_labels(labels.upsert_labels(base, second), first)
    assert _rows(stepwise) == _rows(labels.label_merge(feed, reports))


def test_reapplying_reports_changes_nothing(spark, odd_dir):
    feed, reports = load_feed(spark, odd_dir), load_reports(spark, odd_dir)
    once = labels.label_merge(feed, reports)
    assert _rows(labels.upsert_labels(once, reports)) == _rows(once)


def test_new_report_changes_only_its_transaction(spark, odd_dir):
    feed, reports = load_feed(spark, odd_dir), load_reports(spark, odd_dir)
    once = labels.label_merge(feed, reports)
    target = once.where(F.col("report_id").isNull()).select("trans_num").first()[0]
    late = spark.createDataFrame(
        [(10**9, target, 1, None, 1, "made-up late report", "web")],
        "report_id bigint, trans_num string, cc_num bigint, reported_at timestamp, label int, reason string, "
        "channel string").withColumn("reported_at", F.lit("2026-02-01 00:00:00").cast("timestamp"))
    after = labels.upsert_labels(once, late)
    before_rows = set(tuple(r) for r in once.collect())
    changed = [r for r in after.collect() if tuple(r) not in before_rows]
    assert [r.trans_num for r in changed] == [target]
    assert changed[0].label_source == "report" and changed[0].is_fraud == 1


def test_history_grows_only_by_new_reports(spark, odd_dir):
    feed, reports = load_feed(spark, odd_dir), load_reports(spark, odd_dir)
    whole = labels.label_history(feed, reports)
    assert _rows(labels.extend_label_history(whole, reports)) == _rows(whole)
    odd, even = (reports.where(F.col("report_id") % 2 == r) for r in (1, 0))
    half = labels.label_history(feed, odd)
    grown = labels.extend_label_history(half, even)
    assert _rows(grown) == _rows(whole)
    named = {r[0] for r in even.select("trans_num").collect()}
    untouched = lambda df: [r for r in _rows(df) if r[0] not in named]
    assert untouched(grown) == untouched(half)
