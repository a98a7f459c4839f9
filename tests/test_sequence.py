"""Chunked per-card operators against brute force, with chunks far smaller than a day.

Small chunk widths force most rows to take their previous row, running
offsets and session starts from earlier chunks, which is the path a hot card
takes at scale.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerlight.operators import cards
from ledgerlight.operators import sequence as seq

EPOCH = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _rows(n=400, cards_n=3, seed=5):
    """Made-up transactions: one hot card with most rows, ties in time, NULL amounts."""
    rnd = random.Random(seed)
    rows, t = [], 0
    for i in range(n):
        card = 1 if rnd.random() < 0.7 else rnd.randint(2, cards_n + 1)
        t += rnd.choice([0, 5, 60, 700, 1800, 1801, 4000, 90000])
        amt = None if rnd.random() < 0.1 else round(rnd.uniform(1, 300), 2)
        fraud = 1 if rnd.random() < 0.2 else 0
        rows.append((f"t{i:05d}", card, EPOCH + dt.timedelta(seconds=t), amt, fraud,
                     f"m{rnd.randint(0, 5)}", rnd.uniform(-60, 60), rnd.uniform(-170, 170)))
    return rows


SCHEMA = ("trans_num string, cc_num bigint, transaction_timestamp timestamp, amt double, is_fraud int, "
          "merchant string, merch_lat double, merch_long double")


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _naive(t):
    """Collected timestamps come back naive in the (UTC) session zone."""
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def _by_card(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        out.setdefault(r[1], []).append(r)
    return out


@pytest.mark.parametrize("width", [300, 3600, 86400])
def test_previous_and_running(df, rows, width):
    prev = {r.trans_num: r.prev_trans_num for r in
            seq.with_previous(df, "cc_num", [], width=width).select("trans_num", "prev_trans_num").collect()}
    run = {r.trans_num: (r.n, r.s) for r in seq.with_running_sums(
        df, "cc_num", {"n": F.lit(1), "s": F.coalesce("amt", F.lit(0.0))}, width=width)
        .select("trans_num", "n", "s").collect()}
    for txns in _by_card(rows).values():
        total = 0.0
        for i, r in enumerate(txns):
            assert prev[r[0]] == (txns[i - 1][0] if i else None)
            total += r[3] or 0.0
            assert run[r[0]][0] == i + 1 and math.isclose(run[r[0]][1], total, abs_tol=1e-6)


@pytest.mark.parametrize("width", [300, 86400])
def test_sessions(df, rows, width):
    got = {r.trans_num: r.session_start for r in
           seq.with_session_start(df, "cc_num", 1800, width=width).select("trans_num", "session_start").collect()}
    for txns in _by_card(rows).values():
        start = None
        for i, r in enumerate(txns):
            if i == 0 or (r[2] - txns[i - 1][2]).total_seconds() > 1800:
                start = r[2]
            assert _naive(got[r[0]]) == _naive(start)


@pytest.mark.parametrize("width", [300, 86400, "auto"])
def test_trailing_counts(df, rows, width):
    out = seq.trailing_counts(df, "cc_num", {"c1": 3600, "c24": 86400}, {"a24": 86400},
                              carry=["transaction_timestamp"], width=width, target_rows=8)
    got = {r.trans_num: (r.c1, r.c24, r.a24, r.transaction_timestamp) for r in out.collect()}
    assert len(got) == len(rows)
    for txns in _by_card(rows).values():
        for r in txns:
            others = [o for o in txns if o[0] != r[0] and o[2] <= r[2]]
            c1 = sum(1 for o in others if (r[2] - o[2]).total_seconds() <= 3600)
            in24 = [o for o in others if (r[2] - o[2]).total_seconds() <= 86400]
            a24 = sum(o[3] or 0.0 for o in in24)
            assert got[r[0]][0] == c1 and got[r[0]][1] == len(in24)
            assert math.isclose(got[r[0]][2], a24, abs_tol=1e-6)
            assert _naive(got[r[0]][3]) == _naive(r[2])


def test_hot_key_gets_finer_chunks(df):
    widths = {r.cc_num: r._seq_width for r in seq.chunk_widths(df, "cc_num", "transaction_timestamp",
                                                                 target_rows=2).collect()}
    assert widths[1] < min(w for k, w in widths.items() if k != 1)
    assert all(w >= 1 and (w & (w - 1)) == 0 for w in widths.values())


@pytest.mark.parametrize("target", [3, 50])
def test_auto_width_sequences(df, rows, target):
    prev = {r.trans_num: r.prev_trans_num for r in seq.with_previous(
        df, "cc_num", [], width="auto", target_rows=target).select("trans_num", "prev_trans_num").collect()}
    starts = {r.trans_num: r.session_start for r in seq.with_session_start(
        df, "cc_num", 1800, width="auto", target_rows=target).select("trans_num", "session_start").collect()}
    for txns in _by_card(rows).values():
        start = None
        for i, r in enumerate(txns):
            assert prev[r[0]] == (txns[i - 1][0] if i else None)
            if i == 0 or (r[2] - txns[i - 1][2]).total_seconds() > 1800:
                start = r[2]
            assert _naive(starts[r[0]]) == _naive(start)


def test_new_merchant_flags(df, rows):
    got = {r.trans_num: r.is_new_merchant for r in cards.new_merchant_flags(df).collect()}
    for txns in _by_card(rows).values():
        seen = set()
        for r in txns:
            assert got[r[0]] == (r[5] not in seen)
            seen.add(r[5])


def test_results_do_not_depend_on_partitioning(df):
    a = cards.card_running_totals(df.repartition(1), width=600).collect()
    b = cards.card_running_totals(df.repartition(7, "trans_num"), width=600).collect()
    norm = lambda rs: sorted((r.trans_num, r.running_count, round(r.running_amount, 6)) for r in rs)
    assert norm(a) == norm(b)


def test_busy_card_is_spread_over_tasks(spark):
    # Made-up activity: one card has nine tenths of all rows.
    df = spark.range(20_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-1).alias("cc_num"), F.col("id").cast("string").alias("trans_num"),
        F.timestamp_seconds(F.col("id") * 60).alias("transaction_timestamp"))
    # Neither a broadcast nor merged partitions may hide how rows are dealt out.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        chunked = seq._chunked(df, "cc_num", "transaction_timestamp", "auto", target_rows=500)
        tasks = [r["count"] for r in chunked.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert max(tasks) < 10_000


def test_windows_of_one_length_share_their_probes(spark, df):
    both = seq.trailing_counts(df, "cc_num", {"c24": 86400}, {"a24": 86400})
    plan = both._jdf.queryExecution().analyzed().toString()
    assert "_rc_start_86400" in plan and "start_c24" not in plan and "start_a24" not in plan
