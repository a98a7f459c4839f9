"""Per-merchant summaries, including approximate ones.

Merchant is the skewed key of the feed (one merchant holds about a tenth of
all rows).  Every report here is a grouped aggregate, so that merchant's rows
are folded inside each map task before the shuffle; distinct counts are
planned by Spark in two aggregation levels keyed by (merchant, value) first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.operators.breakdowns import competition_rank

def merchant_profile(silver: DataFrame) -> DataFrame:
    dist = F.col("distance_customer_merchant")
    agg = silver.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.countDistinct("cc_num").alias("distinct_cards"),
        F.avg("amt").alias("avg_amount"),
        F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("bigint").alias("fraud_count"),
        F.avg(F.when(~F.isnan(dist), dist)).alias("avg_distance_km"),
    )
    return agg.select("merchant", "txn_count", "distinct_cards", "avg_amount", "fraud_count",
                      (F.col("fraud_count") / F.col("txn_count")).alias("fraud_rate"), "avg_distance_km")


def merchant_category_conflicts(feed: DataFrame) -> DataFrame:
    """Merchants seen under more than one exact category value (sorted by code point)."""
    agg = feed.groupBy("merchant").agg(F.array_sort(F.collect_set("category")).alias("categories"),
                                       F.count(F.lit(1)).alias("rows"))
    return agg.where(F.size("categories") > 1)


def approx_distinct_cards_by_merchant(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per merchant (relative error about ``rsd``)."""
    return feed.groupBy("merchant").agg(
        F.approx_count_distinct("cc_num", rsd).cast("double").alias("approx_cards"))


def approx_top_merchants(feed: DataFrame, top: int = 10) -> DataFrame:
    """The busiest merchants by row count.

    Counts come from a partially aggregated group-by and the top ``top`` are
    taken with a per-partition top-k merged on one task, so only
    ``top x partitions`` rows ever meet; the counts are exact, which is within
    any approximation budget.
    """
    counts = feed.groupBy("merchant").agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
    return counts.orderBy(F.col("approx_rows").desc(), F.col("merchant").asc_nulls_last()).limit(top)


MERCHANT_CATEGORY_CONFLICTS_SQL = (
    "SELECT merchant, list_sort(list_distinct(list(category))) AS categories, count(*)::BIGINT AS rows "
    "FROM card_txns GROUP BY 1 HAVING count(DISTINCT category) > 1")


def _merchant_profile_sql() -> str:
    from ledgerlight.operators.cards import _dedup_silver
    return _dedup_silver(
        "SELECT merchant, count(*)::BIGINT AS txn_count, count(DISTINCT cc_num)::BIGINT AS distinct_cards, "
        "avg(amt) AS avg_amount, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_count, "
        "coalesce(sum(is_fraud), 0) / count(*) AS fraud_rate, "
        "avg(CASE WHEN NOT isnan(distance_customer_merchant) THEN distance_customer_merchant END) AS avg_distance_km "
        "FROM silver GROUP BY 1")


MERCHANT_PROFILE_SQL = _merchant_profile_sql()


def card_merchant_affinity(silver: DataFrame, top: int = 3) -> DataFrame:
    """How concentrated each card's activity is on its favourite merchants.

    Per card: transactions, distinct merchants, the merchant it used most
    (ties to the smaller name), that merchant's share of the card's
    transactions, and the share of its ``top`` most used merchants.  Rows are
    first folded to one per (card, merchant); the ranking window then runs
    per card over its merchants only.
    """
    pairs = silver.groupBy("cc_num", "merchant").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("cc_num").orderBy(F.col("_n").desc(), F.col("merchant").asc_nulls_last())
    ranked = pairs.withColumn("_rank", F.row_number().over(w))
    agg = ranked.groupBy("cc_num").agg(
        F.sum("_n").alias("txn_count"),
        F.count("merchant").alias("distinct_merchants"),
        F.max(F.when(F.col("_rank") == 1, F.col("merchant"))).alias("top_merchant"),
        F.sum(F.when(F.col("_rank") == 1, F.col("_n"))).alias("_top1"),
        F.sum(F.when(F.col("_rank") <= top, F.col("_n"))).alias("_topk"),
    )
    return agg.select("cc_num", F.col("txn_count").cast("bigint"), "distinct_merchants", "top_merchant",
                      (F.col("_top1") / F.col("txn_count")).alias("top_merchant_share"),
                      (F.col("_topk") / F.col("txn_count")).alias("top3_share"))


def _card_merchant_affinity_sql() -> str:
    from ledgerlight.operators.cards import _dedup_silver
    return _dedup_silver(
        "SELECT cc_num, sum(n)::BIGINT AS txn_count, count(merchant)::BIGINT AS distinct_merchants, "
        "max(CASE WHEN rk = 1 THEN merchant END) AS top_merchant, "
        "sum(CASE WHEN rk = 1 THEN n END) / sum(n) AS top_merchant_share, "
        "sum(CASE WHEN rk <= 3 THEN n END) / sum(n) AS top3_share FROM ("
        "SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY n DESC, merchant ASC NULLS LAST) AS rk FROM ("
        "SELECT cc_num, merchant, count(*) AS n FROM silver GROUP BY 1, 2)) GROUP BY 1")


CARD_MERCHANT_AFFINITY_SQL = _card_merchant_affinity_sql()


def card_affinity_shift(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Per card in either feed: top-merchant share and distinct merchants in each feed,
    and the change of that share from training to holdout (NULL if either is absent)."""
    a = card_merchant_affinity(train).select(
        "cc_num", F.col("distinct_merchants").alias("train_merchants"),
        F.col("top_merchant_share").alias("train_top_share"))
    b = card_merchant_affinity(holdout).select(
        "cc_num", F.col("distinct_merchants").alias("test_merchants"),
        F.col("top_merchant_share").alias("test_top_share"))
    both = a.join(b, "cc_num", "full")
    return both.withColumn("top_share_change", F.col("test_top_share") - F.col("train_top_share"))


def _card_affinity_shift_sql() -> str:
    from ledgerlight.operators.cards import _dedup_sql
    from ledgerlight.oracle import silver_cte

    def affinity(table: str) -> str:
        return (f"SELECT cc_num, count(merchant)::BIGINT AS m, sum(CASE WHEN rk = 1 THEN n END) / sum(n) AS s FROM ("
                "SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY n DESC, merchant ASC NULLS LAST) AS rk "
                f"FROM (SELECT cc_num, merchant, count(*) AS n FROM {table} GROUP BY 1, 2)) GROUP BY 1")

    return (f"WITH d1 AS ({_dedup_sql('card_txns')}), d2 AS ({_dedup_sql('card_txns_test')}), "
            f"s1 AS ({silver_cte('d1')}), s2 AS ({silver_cte('d2')}), "
            f"a AS ({affinity('s1')}), b AS ({affinity('s2')}) "
            "SELECT coalesce(a.cc_num, b.cc_num) AS cc_num, a.m AS train_merchants, a.s AS train_top_share, "
            "b.m AS test_merchants, b.s AS test_top_share, b.s - a.s AS top_share_change "
            "FROM a FULL OUTER JOIN b ON a.cc_num = b.cc_num")


CARD_AFFINITY_SHIFT_SQL = _card_affinity_shift_sql()


def merchant_first_fraud_lead(silver: DataFrame) -> DataFrame:
    """Merchants ranked by how long their first fraud precedes the first fraud of the cards that used them.

    One row per merchant with a fraud.  Its cards are those that used it at any
    time and have a fraud anywhere; a card's lead is negative where the card was
    hit first.  Leads are added up exactly, so that equal means share a rank.
    """
    rows = silver.where(F.col("transaction_timestamp").isNotNull())
    frauds = rows.where("is_fraud = 1")
    hit = frauds.groupBy("merchant").agg(F.min("transaction_timestamp").alias("first_fraud_at")).alias("h")
    cards = frauds.groupBy("cc_num").agg(F.min("transaction_timestamp").alias("_card_hit"))
    used = rows.select("merchant", "cc_num").distinct().join(cards, "cc_num").alias("u")
    lead = F.unix_micros("_card_hit") - F.unix_micros("first_fraud_at")
    found = used.join(hit, F.col("u.merchant").eqNullSafe(F.col("h.merchant"))).groupBy("h.merchant", "first_fraud_at").agg(
        F.count(F.lit(1)).alias("cards"), F.count(F.when(lead > 0, 1)).alias("warned_cards"),
        F.sum(lead.cast("decimal(38,0)")).cast("double").alias("_total"))
    days = found.select("merchant", "first_fraud_at", "cards", "warned_cards",
                        (F.col("_total") / F.col("cards") / 1e6 / 86400).alias("avg_lead_days"))
    return competition_rank(days, "avg_lead_days").select(
        "merchant", "first_fraud_at", "cards", "warned_cards", "avg_lead_days", "rank")


def _merchant_first_fraud_lead_sql() -> str:
    from ledgerlight.oracle import with_silver
    return with_silver(
        "SELECT *, (rank() OVER (ORDER BY avg_lead_days DESC))::INTEGER AS rank FROM ("
        "SELECT h.merchant, h.at AS first_fraud_at, count(*)::BIGINT AS cards, "
        "count(*) FILTER (WHERE c.at > h.at)::BIGINT AS warned_cards, "
        "sum(epoch_us(c.at) - epoch_us(h.at))::DOUBLE / count(*) / 1e6 / 86400 AS avg_lead_days "
        "FROM (SELECT merchant, min(transaction_timestamp) AS at FROM silver WHERE ts IS NOT NULL AND is_fraud = 1 GROUP BY 1) h "
        "JOIN (SELECT DISTINCT merchant, cc_num FROM silver WHERE ts IS NOT NULL) u ON u.merchant IS NOT DISTINCT FROM h.merchant "
        "JOIN (SELECT cc_num, min(transaction_timestamp) AS at FROM silver WHERE ts IS NOT NULL AND is_fraud = 1 GROUP BY 1) c "
        "ON c.cc_num = u.cc_num GROUP BY 1, 2)")


MERCHANT_FIRST_FRAUD_LEAD_SQL = _merchant_first_fraud_lead_sql()
