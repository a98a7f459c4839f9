"""Card-merchant graph jobs: fraud-ring components and risk propagation.

Both iterate joins and grouped aggregates over the edge list until a fixed
point.  Spark's driver program only loops over rounds and reads one number per round (how
many labels changed, or the largest score change); all data stays in Spark.
Each round's result is checkpointed to the session's checkpoint folder so the
lineage, and the work to recover a lost executor, stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.breakdowns import competition_rank
from ledgerlight.operators.components import connected_components, cut_lineage


def fraud_ring_components(feed: DataFrame) -> DataFrame:
    """Connected groups of cards and merchants linked by fraudulent transactions.

    Every card is a node (cards without fraud are their own component); each
    fraud row with a merchant links its card and merchant.  Cards of a merchant
    hang on the merchant's smallest card, and the result is the smallest card
    number of the component.
    """
    edges = cut_lineage(feed.where((F.col("is_fraud") == 1) & F.col("merchant").isNotNull())
                        .select("cc_num", "merchant").distinct())
    first = edges.groupBy("merchant").agg(F.min("cc_num").alias("first"))
    found = connected_components(edges.join(first, "merchant"), "cc_num", "first")
    label = cut_lineage(feed.select("cc_num").distinct().join(found, F.col("cc_num") == F.col("node"), "left")
                        .select("cc_num", F.coalesce("component", "cc_num").alias("component_id")))
    merchant_comp = edges.join(label, "cc_num").select("merchant", "component_id").distinct()
    sizes_m = merchant_comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_merchants"))
    sizes_c = label.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_cards"))
    return (label.join(sizes_c, "component_id").join(sizes_m, "component_id", "left")
            .select("cc_num", "component_id", "component_cards",
                    F.coalesce("component_merchants", F.lit(0)).cast("bigint").alias("component_merchants")))


def merchant_risk_propagation(feed: DataFrame, damping: float = 0.5, tolerance: float = 1e-6) -> DataFrame:
    """Merchant risk spread over the card-merchant graph until scores settle.

    A merchant starts at its own fraud rate.  Each round a card takes the
    transaction-weighted mean risk of its merchants, and a merchant becomes
    ``(1 - damping) * own rate + damping * weighted mean risk of its cards``.
    Rounds stop when no score moves by more than ``tolerance``.  Output: one
    row per merchant with its final score and rank (1 = riskiest).
    """
    if not 0 <= damping < 1:
        raise ValueError("scores settle only if damping is at least 0 and below 1")
    edges = cut_lineage(feed.groupBy("cc_num", "merchant").agg(F.count(F.lit(1)).alias("w")))
    prior = cut_lineage(feed.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("txn_count"),
        (F.coalesce(F.sum("is_fraud"), F.lit(0)) / F.count(F.lit(1))).alias("prior")))
    risk = prior.select("merchant", F.col("prior").alias("risk"))
    rounds = 0
    while True:  # each round shrinks the changes by ``damping`` at least
        rounds += 1
        card = (edges.join(risk, "merchant").groupBy("cc_num")
                .agg((F.sum(F.col("w") * F.col("risk")) / F.sum("w")).alias("card_risk")))
        spread = (edges.join(card, "cc_num").groupBy("merchant")
                  .agg((F.sum(F.col("w") * F.col("card_risk")) / F.sum("w")).alias("spread")))
        new = cut_lineage(prior.join(spread, "merchant", "left").join(risk.withColumnRenamed("risk", "old"), "merchant")
                   .select("merchant",
                           ((1 - damping) * F.col("prior") + damping * F.coalesce("spread", "prior")).alias("risk"),
                           "old"))
        delta = new.agg(F.max(F.abs(F.col("risk") - F.col("old")))).first()[0] or 0.0
        risk = new.drop("old")
        if delta <= tolerance:
            break
    scored = prior.join(risk, "merchant").select(
        "merchant", F.col("risk").alias("risk_score"), F.col("prior").alias("fraud_rate"), "txn_count",
        F.lit(rounds).alias("rounds"))
    return competition_rank(scored, "risk_score", "risk_rank")
