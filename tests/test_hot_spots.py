"""Fraud hot spots and the search for near points, on made-up places."""

from __future__ import annotations

import math
import random

import pytest

from ledgerlight.operators import hot_spots

SCHEMA = "trans_num string, cc_num long, merch_lat double, merch_long double, amt double, is_fraud int"


def _km(a, b):
    """Distance by the angle between two directions from the centre of the globe."""
    (p, l), (q, m) = [tuple(map(math.radians, x)) for x in (a, b)]
    u, v = [(math.cos(x) * math.cos(y), math.cos(x) * math.sin(y), math.sin(x)) for x, y in ((p, l), (q, m))]
    return 6371 * 2 * math.asin(min(1.0, math.dist(u, v) / 2))


def _rows():
    rnd = random.Random(5)
    # Around both poles, the 180th meridian, 0, 0 and an ordinary town.
    centres = [(89.9, 10.0), (-89.8, -100.0), (10.0, 179.9), (10.0, -179.9), (0.1, 0.1), (48.0, 11.0)]
    points = []
    for _ in range(400):
        lat, long = rnd.choice(centres)
        long += rnd.uniform(-1, 1) * (180 if abs(lat) > 80 else 0.6)
        points.append((max(-90.0, min(90.0, lat + rnd.uniform(-0.6, 0.6))), (long + 180) % 360 - 180))
    points += points[:20] + [(0.0, 0.0), (None, 5.0), (float("nan"), 5.0), (91.0, 5.0), (48.0, 181.0)]
    return [(f"t{rnd.randrange(10**6):06d}-{i}", rnd.randrange(40), *p, rnd.choice([None, 5.0, 20.0]), rnd.choice([0, 0, 1, None]))
            for i, p in enumerate(points)]


@pytest.mark.parametrize("most_sent", [hot_spots.MOST_SENT, 0])
def test_equals_comparing_all_pairs(spark, monkeypatch, most_sent):
    monkeypatch.setattr(hot_spots, "MOST_SENT", most_sent)
    rows = _rows()
    table = spark.createDataFrame(rows, SCHEMA)
    found = hot_spots.fraud_hot_spots(table, hot_spots.cards_around(table))

    usable = rows[:420]
    near = {f[0]: [r for r in usable if _km(f[2:4], r[2:4]) <= 50] for f in usable if f[5] == 1}
    cards = {name: len({r[1] for r in around if r[5] == 1}) for name, around in near.items()}
    expected = {}
    for name, around in near.items():
        frauds = [r for r in around if r[5] == 1]
        if min(frauds, key=lambda r: (-cards[r[0]], r[0]))[0] == name:
            expected[name] = (cards[name], len(frauds), sum(r[4] or 0.0 for r in frauds), len(around))
    got = {r.trans_num: (r.cards, r.frauds, r.fraud_amount, r.transactions) for r in found.collect()}
    assert len(expected) > 5 and got == expected


def test_no_frauds(spark):
    table = spark.createDataFrame([("a", 1, 48.0, 11.0, 1.0, 0)], SCHEMA)
    assert hot_spots.fraud_hot_spots(table, hot_spots.cards_around(table)).count() == 0
