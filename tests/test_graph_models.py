"""Graph components against union-find, risk propagation, approximations within their bounds, models."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerlight.functions.features import enrich
from ledgerlight.operators import distributions, graph, merchants
from ledgerlight.sources.tables import load_feed


def _union_find(cards, edges):
    parent = {("c", c): ("c", c) for c in cards}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, m in edges:
        parent.setdefault(("m", m), ("m", m))
        a, b = find(("c", c)), find(("m", m))
        if a != b:
            parent[a] = b
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        cs = [n[1] for n in members if n[0] == "c"]
        ms = [n for n in members if n[0] == "m"]
        for c in cs:
            out[c] = (min(cs), len(cs), len(ms))
    return out


def test_components_match_union_find(spark):
    # Made-up fraud links: two rings joined through merchant m2, one lone card.
    rows = [(1, "m1", 1), (2, "m1", 1), (2, "m2", 1), (3, "m2", 1), (4, "m3", 1), (5, "m3", 0), (6, None, 1),
            (7, "m9", 0)]
    feed = spark.createDataFrame(rows, "cc_num bigint, merchant string, is_fraud int")
    got = {r.cc_num: (r.component_id, r.component_cards, r.component_merchants)
           for r in graph.fraud_ring_components(feed).collect()}
    edges = [(c, m) for c, m, f in rows if f == 1 and m is not None]
    assert got == _union_find({r[0] for r in rows}, edges)


def test_components_on_feed(spark, sf_small):
    feed = load_feed(spark, sf_small)
    got = {r.cc_num: (r.component_id, r.component_cards, r.component_merchants)
           for r in graph.fraud_ring_components(feed).collect()}
    rows = feed.select("cc_num", "merchant", "is_fraud").collect()
    edges = {(r.cc_num, r.merchant) for r in rows if r.is_fraud == 1 and r.merchant is not None}
    assert got == _union_find({r.cc_num for r in rows}, edges)


def test_risk_propagation_settles(spark, sf_small):
    out = graph.merchant_risk_propagation(load_feed(spark, sf_small)).collect()
    assert out and all(0.0 <= r.risk_score <= 1.0 for r in out)
    assert min(r.risk_rank for r in out) == 1
    assert len({r.merchant for r in out}) == len(out)


def test_approx_distinct_within_bounds(spark, odd_dir):
    feed = load_feed(spark, odd_dir)
    approx = {r.merchant: r.approx_cards for r in merchants.approx_distinct_cards_by_merchant(feed).collect()}
    exact = {r.merchant: r.n for r in feed.groupBy("merchant").agg(F.countDistinct("cc_num").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= max(0.1 * exact[m], 0.5) for m in exact)


def test_approx_quantiles_within_bounds(spark, odd_dir):
    silver = enrich(load_feed(spark, odd_dir), "2026-01-01")
    rows = distributions.approx_amount_quantiles_by_category(silver).collect()
    amounts = {}
    for r in silver.where(F.col("amt").isNotNull()).select("category", "amt").collect():
        amounts.setdefault(r.category, []).append(r.amt)
    for r in rows:
        vals = amounts[r.category]
        n, e = len(vals), 0.01 * len(vals) + 1
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in vals) <= q * n + e and sum(x <= v for x in vals) >= q * n - e


def test_top_merchants_within_bounds(spark, odd_dir):
    feed = load_feed(spark, odd_dir)
    top = merchants.approx_top_merchants(feed).collect()
    counts = sorted((r[1] for r in feed.groupBy("merchant").count().collect()), reverse=True)
    n = feed.count()
    assert len(top) == min(10, len(counts))
    exact = {r.merchant: r["count"] for r in feed.groupBy("merchant").count().collect()}
    assert all(abs(r.approx_rows - exact[r.merchant]) <= 0.01 * n for r in top)
    tenth = counts[min(9, len(counts) - 1)]
    must = {m for m, c in exact.items() if c > tenth + 0.01 * n}
    assert must <= {r.merchant for r in top}


def test_long_chain_of_cards_is_one_ring(spark):
    # Made-up frauds: card i shares one merchant with card i + 1.
    rows = [(card, f"m{card + side}", 1) for card in range(300) for side in (0, 1)] + [(900, "m0", 0)]
    feed = spark.createDataFrame(rows, "cc_num bigint, merchant string, is_fraud int")
    got = {r.cc_num: (r.component_id, r.component_cards, r.component_merchants)
           for r in graph.fraud_ring_components(feed).collect()}
    assert got == {card: (0, 300, 301) for card in range(300)} | {900: (900, 1, 0)}


def test_stratified_sample_bounds_and_repeatability(spark, sf_small):
    feed = load_feed(spark, sf_small)
    a = distributions.stratified_sample_by_label(feed, seed=3)
    b = distributions.stratified_sample_by_label(feed.repartition(13), seed=3)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    n0 = feed.where("is_fraud = 0").count()
    kept0 = a.where("is_fraud = 0").count()
    assert abs(kept0 - 0.01 * n0) <= 4 * math.sqrt(0.0099 * n0) + 2
    assert a.where("is_fraud = 1").count() == feed.where("is_fraud = 1").count()
    assert a.where("is_fraud IS NULL").count() == 0


def test_risk_propagation_matches_plain_iteration(spark):
    # Made-up card-merchant activity with a few frauds.
    rows = [(1, "a", 1), (1, "a", 0), (1, "b", 0), (2, "b", 1), (2, "c", 0), (3, "c", 0), (3, "d", 0),
            (4, "d", 0), (4, "a", 1), (5, "e", 0)]
    feed = spark.createDataFrame(rows, "cc_num bigint, merchant string, is_fraud int")
    got = {r.merchant: r.risk_score for r in graph.merchant_risk_propagation(feed, tolerance=1e-7).collect()}
    w, txns, frauds = {}, {}, {}
    for c, m, f in rows:
        w[(c, m)] = w.get((c, m), 0) + 1
        txns[m] = txns.get(m, 0) + 1
        frauds[m] = frauds.get(m, 0) + f
    prior = {m: frauds[m] / txns[m] for m in txns}
    risk = dict(prior)
    for _ in range(200):
        card = {}
        for c in {c for c, _ in w}:
            edges = [(m, n) for (cc, m), n in w.items() if cc == c]
            card[c] = sum(n * risk[m] for m, n in edges) / sum(n for _, n in edges)
        new = {}
        for m in prior:
            edges = [(c, n) for (c, mm), n in w.items() if mm == m]
            spread = sum(n * card[c] for c, n in edges) / sum(n for _, n in edges)
            new[m] = 0.5 * prior[m] + 0.5 * spread
        risk = new
    assert got.keys() == risk.keys()
    assert all(math.isclose(got[m], risk[m], abs_tol=1e-6) for m in risk)
