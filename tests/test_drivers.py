"""Drivers of the fraud rate, with a planted cause in made-up rows."""

from __future__ import annotations

import datetime as dt

from ledgerlight.operators.drivers import fraud_rate_drivers

SCHEMA = ("transaction_timestamp timestamp, category string, state string, transaction_hour int, customer_age int, "
          "distance_customer_merchant double, is_fraud int")


def _rows():
    for month in (3, 4):
        for i in range(200):
            yield dt.datetime(2025, month, 1 + i % 28), f"c{i % 4}", f"s{i % 5}", i % 24, 20 + i % 50, float(i), int(i % 20 == 0)
    for i in range(30):  # the cause: one category, without a state, at night
        yield dt.datetime(2025, 4, 30, 23), "online", None, 23, 20 + i, 10.0 * i, 1


def test_the_planted_cause_comes_first_under_its_longest_name(spark):
    found = fraud_rate_drivers(spark.createDataFrame(list(_rows()), SCHEMA), "2025-03", "2025-04").collect()
    first = [r for r in found if r["rank"] == 1]
    assert [(r.traits, r.category, r.state, r.transaction_hour, r.frauds_before, r.frauds_after) for r in first] == [
        ("category+state+transaction_hour", "online", None, 23, 0, 30)]
    assert first[0].contribution == 30 / 230
    assert not any(r.traits in ("category", "state") and (r.category == "online" or (r.traits == "state" and r.state is None)) for r in found)


def test_months_without_rows_or_frauds(spark):
    table = spark.createDataFrame(list(_rows()), SCHEMA)
    found = fraud_rate_drivers(table, "2024-01", "2025-03").collect()
    assert found and all(r.frauds_before == 0 and r.contribution == r.frauds_after / 200 for r in found)
    assert fraud_rate_drivers(table, "2024-01", "2024-02").count() == 0
