"""Tiny payments before a large one, on made-up cards."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerlight.operators.card_testing import card_testing_patterns

START = dt.datetime(2025, 3, 1)


@pytest.mark.parametrize("target_rows", [5, 1_000_000])
def test_equals_walking_along_each_card(spark, target_rows):
    """With ``target_rows`` of 5, the busy card's timeline is cut into many pieces."""
    rnd = random.Random(8)
    amounts = [None, -5.0, 0.0, 0.5, 2.0, 9.99, 3.0, 7.5, 10.0, 50.0, 99.99, 100.0, 800.0]
    # Steps of six hours give many equal times and tests exactly a day old.
    rows = [(f"t{i:03d}", rnd.choice([1, 1, 1, 2, 3]), None if i % 50 == 7 else START + dt.timedelta(hours=6 * rnd.randrange(120)),
             rnd.choice(amounts), rnd.choice([0, 1, None])) for i in range(400)]
    expected, tests, last_large = set(), {}, {}
    for number, card, at, amount, label in sorted((r for r in rows if r[2]), key=lambda r: (r[2], r[0])):
        if amount is not None and 0 < amount < 10:
            tests.setdefault(card, []).append(at)
        elif amount is not None and amount >= 100:
            recent = [t for t in tests.pop(card, []) if at - t <= dt.timedelta(days=1)]
            if len(recent) >= 2:
                expected.add((number, card, at, amount, label, len(recent), recent[0]))
    table = spark.createDataFrame(rows, "trans_num string, cc_num long, transaction_timestamp timestamp, amt double, is_fraud int")
    found = [tuple(r) for r in card_testing_patterns(table, target_rows=target_rows).collect()]
    assert len(expected) > 10 and len(found) == len(expected) and set(found) == expected
