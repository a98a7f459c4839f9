"""Physical plans: silver is map-only and JVM-side, marts read only the columns they need."""

from __future__ import annotations

from ledgerlight.functions.features import enrich
from ledgerlight.operators import marts
from ledgerlight.plans import reports
from ledgerlight.sources.tables import load_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_has_no_shuffle_and_no_python(spark, sf_small):
    plan = _plan(enrich(load_feed(spark, sf_small), "2026-01-01"))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_category_mart_prunes_columns(spark, sf_small):
    df = marts.fraud_by_category(enrich(load_feed(spark, sf_small), "2026-01-01"))
    scans = [line for line in _plan(df).splitlines() if "ReadSchema" in line]
    assert scans and all("merchant" not in s and "dob" not in s for s in scans)
    assert "ReadSchema: struct<category:string,amt:double,is_fraud:int>" in "".join(scans)


def test_stacked_marts_scan_once(spark, sf_small):
    plan = _plan(marts.stacked_marts(enrich(load_feed(spark, sf_small), "2026-01-01")))
    assert plan.count("FileScan") == 1


def test_card_profile_deduplicates_only_its_columns(spark, sf_small):
    scans = [line for line in _plan(reports.card_profile(spark, sf_small)).splitlines() if "ReadSchema" in line]
    assert scans and all(not any(c in s for c in ("street", "job", "dob", "src_file", "merch_lat")) for s in scans)


def test_duplicate_report_does_not_multiply_rows(spark, sf_small):
    assert "Expand" not in _plan(reports.duplicate_report(spark, sf_small))
