"""Known frauds at the moment of each transaction, on made-up cards and reports."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerlight.operators.known_frauds import known_fraud_history, with_changes

START = dt.datetime(2025, 3, 1)


@pytest.mark.parametrize("target_rows", [10, 1_000_000])
def test_equals_asking_for_each_transaction(spark, target_rows):
    """With ``target_rows`` of 10, the busy merchant's timeline is cut into many chunks."""
    rnd = random.Random(3)
    hours = lambda n: START + dt.timedelta(hours=n)
    # Whole hours give many ties between transactions and reports.
    txns = [(f"t{i}", rnd.randrange(6), rnd.choice(["busy", "busy", "busy", "quiet"]), None if i % 40 == 7 else hours(rnd.randrange(200)))
            for i in range(300)]
    reports = [(i, rnd.choice([f"t{rnd.randrange(60)}", f"t{rnd.randrange(60)}", "unknown", None]), hours(rnd.randrange(200)),
                rnd.choice([1, 1, 0, None])) for i in range(250)]
    table = spark.createDataFrame(txns, "trans_num string, cc_num long, merchant string, transaction_timestamp timestamp")
    found = known_fraud_history(with_changes(table, spark.createDataFrame(
        reports, "report_id long, trans_num string, reported_at timestamp, label int")), target_rows)

    def known(number, at):
        seen = [(when, key, label) for key, name, when, label in reports if name == number and label is not None and when < at]
        return bool(seen) and max(seen)[2] == 1

    expected = set()
    for number, card, merchant, at in txns:
        if at:
            frauds = [t for t in txns if t[0] != number and known(t[0], at)]
            expected.add((number, card, merchant, at, sum(t[1] == card for t in frauds), sum(t[2] == merchant for t in frauds),
                          sum(t[2] == merchant and t[3] is not None and t[3] < at for t in txns)))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
