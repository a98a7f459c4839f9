"""Per-card behaviour: profiles, sequences, velocity, outliers and compromise points.

Inputs are deduplicated transactions (one row per ``trans_num``, latest
delivery) with silver features.  Ordered operations use the chunked sequence
operators, so a card with a huge share of the feed is still spread over many
tasks; everything else is grouped aggregation plus joins against per-card or
per-merchant summaries, which adaptive execution broadcasts when they turn out
small and splits when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.features import haversine_km
from ledgerlight.operators import sequence as seq


def timed(silver: DataFrame) -> DataFrame:
    """Transactions with a readable time, the rows the ordered reports run on."""
    return silver.where(F.col("transaction_timestamp").isNotNull())


def card_profile(silver: DataFrame) -> DataFrame:
    ts, fraud = F.col("transaction_timestamp"), F.col("is_fraud")
    return silver.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amt").alias("total_amount"),
        F.coalesce(F.sum(fraud), F.lit(0)).cast("bigint").alias("fraud_count"),
        F.countDistinct("merchant").alias("distinct_merchants"),
        F.min(ts).alias("first_txn_at"),
        F.max(ts).alias("last_txn_at"),
        F.min(F.when(fraud == 1, ts)).alias("first_fraud_at"),
    )


def card_overlap_between_splits(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Distinct transactions per card in each feed; a card in either feed gets a row."""
    pairs = (train.select("cc_num", "trans_num", F.lit(1).alias("_feed"))
             .unionByName(holdout.select("cc_num", "trans_num", F.lit(2).alias("_feed")))
             .distinct())
    counts = pairs.groupBy("cc_num").agg(
        F.count(F.when(F.col("_feed") == 1, 1)).alias("train_txns"),
        F.count(F.when(F.col("_feed") == 2, 1)).alias("test_txns"),
    )
    return counts.withColumn("in_both", (F.col("train_txns") > 0) & (F.col("test_txns") > 0))


def card_running_totals(silver: DataFrame, width: int | str = "auto") -> DataFrame:
    out = seq.with_running_sums(timed(silver), "cc_num", {
        "running_count": F.lit(1).cast("bigint"),
        "running_amount": F.coalesce(F.col("amt"), F.lit(0.0)),
    }, width=width)
    return out.select("trans_num", "cc_num", "running_count", "running_amount")


def time_since_last_txn(silver: DataFrame, width: int | str = "auto") -> DataFrame:
    out = seq.with_previous(timed(silver), "cc_num", [], width=width)
    seconds = (F.unix_seconds("transaction_timestamp") - F.unix_seconds("prev_transaction_timestamp"))
    return out.select("trans_num", "cc_num", F.col("prev_trans_num"),
                      seconds.cast("bigint").alias("seconds_since_prev"))


def impossible_travel(silver: DataFrame, min_km: float = 100.0, max_kmh: float = 800.0,
                      width: int | str = "auto") -> DataFrame:
    """Consecutive transactions of a card whose merchant points are too far apart for the time."""
    out = seq.with_previous(timed(silver), "cc_num", ["merch_lat", "merch_long"], width=width)
    km = haversine_km("prev_merch_lat", "prev_merch_long", "merch_lat", "merch_long")
    elapsed = F.unix_seconds("transaction_timestamp") - F.unix_seconds("prev_transaction_timestamp")
    pairs = out.where(F.col("prev_trans_num").isNotNull()
                      & F.col("merch_lat").isNotNull() & F.col("merch_long").isNotNull()
                      & F.col("prev_merch_lat").isNotNull() & F.col("prev_merch_long").isNotNull()) \
        .select("trans_num", "prev_trans_num", "cc_num", km.alias("distance_km"),
                elapsed.cast("bigint").alias("elapsed_seconds"))
    speed = F.when(F.col("elapsed_seconds") != 0, F.col("distance_km") / (F.col("elapsed_seconds") / 3600.0))
    return (pairs.withColumn("speed_kmh", speed)
            .where((F.col("distance_km") > min_km)
                   & ((F.col("elapsed_seconds") == 0) | (F.col("speed_kmh") > max_kmh))))


def card_sessions(silver: DataFrame, gap_seconds: int = 1800, width: int | str = "auto") -> DataFrame:
    """Sessions of each card, split where the gap to the previous transaction exceeds ``gap_seconds``."""
    rows = seq.with_session_start(timed(silver), "cc_num", gap_seconds, width=width)
    return rows.groupBy("cc_num", "session_start").agg(
        F.max("transaction_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum("amt"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("bigint").alias("fraud_count"),
    ).select("cc_num", "session_start", "session_end", "txn_count", "total_amount", "fraud_count")


def fraud_bursts(silver: DataFrame, gap_seconds: int = 259200, width: int | str = "auto") -> DataFrame:
    """Bursts of a card's fraudulent transactions, split by gaps over ``gap_seconds``."""
    frauds = timed(silver).where(F.col("is_fraud") == 1)
    rows = seq.with_session_start(frauds, "cc_num", gap_seconds, width=width, out="burst_start")
    return rows.groupBy("cc_num", "burst_start").agg(
        F.max("transaction_timestamp").alias("burst_end"),
        F.count(F.lit(1)).alias("frauds"),
        F.coalesce(F.sum("amt"), F.lit(0.0)).alias("fraud_amount"),
    ).select("cc_num", "burst_start", "burst_end", "frauds", "fraud_amount")


def card_velocity(silver: DataFrame, width: int | str = "auto") -> DataFrame:
    """How many transactions (and how much money) the card had in the hour and day before each one."""
    out = seq.trailing_counts(timed(silver), "cc_num", {"txns_prev_1h": 3600, "txns_prev_24h": 86400},
                              {"amount_prev_24h": 86400}, carry=["transaction_timestamp"], width=width)
    return out.select("trans_num", "cc_num", "transaction_timestamp", "txns_prev_1h",
                      "txns_prev_24h", "amount_prev_24h")


def new_merchant_flags(silver: DataFrame) -> DataFrame:
    """Flag transactions at a merchant the card had not used earlier in its order.

    The first use of each (card, merchant) is a grouped minimum, so no window
    over a whole card is needed.  NULL merchants never match, so they are new.
    """
    tx = timed(silver)
    order = F.struct("transaction_timestamp", "trans_num")
    first = (tx.where(F.col("merchant").isNotNull()).groupBy("cc_num", "merchant")
             .agg(F.min(order).alias("_first")))
    joined = tx.join(first, ["cc_num", "merchant"], "left")
    is_new = F.col("_first").isNull() | (order == F.col("_first"))
    return joined.select("trans_num", "cc_num", "merchant", is_new.alias("is_new_merchant"))


def amount_outliers_per_card(silver: DataFrame, min_rows: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Transactions more than ``z_limit`` sample deviations above their card's mean amount."""
    stats = (silver.where(F.col("amt").isNotNull()).groupBy("cc_num")
             .agg(F.count("amt").alias("_n"), F.avg("amt").alias("card_mean"),
                  F.stddev_samp("amt").alias("card_stddev"))
             .where((F.col("_n") >= min_rows) & (F.col("card_stddev") != 0)))
    z = (F.col("amt") - F.col("card_mean")) / F.col("card_stddev")
    return (silver.join(stats, "cc_num")
            .select("trans_num", "cc_num", "amt", "card_mean", "card_stddev", z.alias("z"))
            .where(F.col("z") > z_limit))


def common_point_of_compromise(silver: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Merchants compromised cards used in the ``lookback_days`` before their first fraud."""
    tx = timed(silver)
    first = (tx.where(F.col("is_fraud") == 1).groupBy("cc_num")
             .agg(F.min("transaction_timestamp").alias("_first_fraud")))
    t, f = F.unix_micros("transaction_timestamp"), F.unix_micros("_first_fraud")
    exposures = (tx.where(~F.col("is_fraud").eqNullSafe(1)).join(first, "cc_num")
                 .where((t >= f - F.lit(lookback_days * 86400 * 1_000_000)) & (t < f))
                 .select("merchant", "cc_num").repartition("merchant", "cc_num").distinct())
    compromised = exposures.groupBy("merchant").agg(F.count(F.lit(1)).alias("compromised_cards"))
    active = tx.groupBy("merchant").agg(F.countDistinct("cc_num").alias("active_cards"))
    return (compromised.join(active, "merchant")
            .withColumn("compromise_share", F.col("compromised_cards") / F.col("active_cards")))


# DuckDB statements of the same reports, over plain per-card windows.
def _dedup_sql(table: str = "card_txns") -> str:
    """Latest delivery per transaction; ties broken like Spark's ``max(struct)`` (NULL lowest)."""
    from ledgerlight.schema import TRANSACTION_COLUMNS
    rest = [c for c in TRANSACTION_COLUMNS if c not in ("trans_num", "ingested_at")]
    order = ", ".join(f'"{c}" DESC NULLS LAST' for c in ["ingested_at", *rest])
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY {order}) = 1"


_DEDUP = _dedup_sql()


def _dedup_silver(select: str) -> str:
    from ledgerlight.oracle import silver_cte
    return f"WITH dd AS ({_DEDUP}), silver AS ({silver_cte('dd')}), tx AS (SELECT * FROM silver WHERE ts IS NOT NULL)\n{select}"


CARD_PROFILE_SQL = _dedup_silver(
    "SELECT cc_num, count(*)::BIGINT AS txn_count, sum(amt) AS total_amount, "
    "coalesce(sum(is_fraud), 0)::BIGINT AS fraud_count, count(DISTINCT merchant)::BIGINT AS distinct_merchants, "
    "min(transaction_timestamp) AS first_txn_at, max(transaction_timestamp) AS last_txn_at, "
    "min(CASE WHEN is_fraud = 1 THEN transaction_timestamp END) AS first_fraud_at FROM silver GROUP BY 1")
CARD_OVERLAP_BETWEEN_SPLITS_SQL = (
    "SELECT cc_num, count(DISTINCT trans_num) FILTER (WHERE f = 1)::BIGINT AS train_txns, "
    "count(DISTINCT trans_num) FILTER (WHERE f = 2)::BIGINT AS test_txns, "
    "count(DISTINCT trans_num) FILTER (WHERE f = 1) > 0 AND count(DISTINCT trans_num) FILTER (WHERE f = 2) > 0 AS in_both "
    "FROM (SELECT cc_num, trans_num, 1 AS f FROM card_txns UNION ALL SELECT cc_num, trans_num, 2 FROM card_txns_test) GROUP BY 1")
CARD_RUNNING_TOTALS_SQL = _dedup_silver(
    "SELECT trans_num, cc_num, row_number() OVER w::BIGINT AS running_count, "
    "coalesce(sum(amt) OVER w, 0.0) AS running_amount FROM tx "
    "WINDOW w AS (PARTITION BY cc_num ORDER BY ts, trans_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
TIME_SINCE_LAST_TXN_SQL = _dedup_silver(
    "SELECT trans_num, cc_num, lag(trans_num) OVER w AS prev_trans_num, "
    "(epoch(ts) - epoch(lag(ts) OVER w))::BIGINT AS seconds_since_prev FROM tx "
    "WINDOW w AS (PARTITION BY cc_num ORDER BY ts, trans_num)")
IMPOSSIBLE_TRAVEL_SQL = _dedup_silver(
    "SELECT trans_num, prev_trans_num, cc_num, distance_km, elapsed_seconds, speed_kmh FROM ("
    "SELECT *, CASE WHEN elapsed_seconds <> 0 THEN distance_km / (elapsed_seconds / 3600.0) END AS speed_kmh FROM ("
    "SELECT trans_num, prev_trans_num, cc_num, "
    "6371.0 * 2 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km, elapsed_seconds FROM ("
    "SELECT *, sin(radians(merch_lat - plat) / 2) * sin(radians(merch_lat - plat) / 2) "
    "+ cos(radians(plat)) * cos(radians(merch_lat)) * sin(radians(merch_long - plong) / 2) * sin(radians(merch_long - plong) / 2) AS a "
    "FROM (SELECT trans_num, cc_num, merch_lat, merch_long, lag(trans_num) OVER w AS prev_trans_num, "
    "lag(merch_lat) OVER w AS plat, lag(merch_long) OVER w AS plong, "
    "(epoch(ts) - epoch(lag(ts) OVER w))::BIGINT AS elapsed_seconds FROM tx "
    "WINDOW w AS (PARTITION BY cc_num ORDER BY ts, trans_num)) "
    "WHERE prev_trans_num IS NOT NULL AND merch_lat IS NOT NULL AND merch_long IS NOT NULL "
    "AND plat IS NOT NULL AND plong IS NOT NULL))) "
    "WHERE distance_km > 100 AND (elapsed_seconds = 0 OR speed_kmh > 800)")


def _sessions_sql(gap: int, where: str, names: tuple[str, str, str, str, str], with_fraud: bool) -> str:
    start, end, count, amount, frauds = names
    fraud_col = f", coalesce(sum(is_fraud), 0)::BIGINT AS {frauds}" if with_fraud else ""
    return _dedup_silver(
        f"SELECT cc_num, min(transaction_timestamp) AS {start}, max(transaction_timestamp) AS {end}, "
        f"count(*)::BIGINT AS {count}, coalesce(sum(amt), 0.0) AS {amount}{fraud_col} FROM ("
        "SELECT *, sum(s) OVER (PARTITION BY cc_num ORDER BY ts, trans_num ROWS UNBOUNDED PRECEDING) AS sid FROM ("
        f"SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > {gap} THEN 1 ELSE 0 END AS s "
        f"FROM tx WHERE {where} WINDOW w AS (PARTITION BY cc_num ORDER BY ts, trans_num))) GROUP BY cc_num, sid")


CARD_SESSIONS_SQL = _sessions_sql(1800, "true", ("session_start", "session_end", "txn_count", "total_amount",
                                                  "fraud_count"), True)
FRAUD_BURSTS_SQL = _sessions_sql(259200, "is_fraud = 1", ("burst_start", "burst_end", "frauds", "fraud_amount",
                                                           ""), False)
CARD_VELOCITY_SQL = _dedup_silver(
    "SELECT a.trans_num, a.cc_num, a.transaction_timestamp, "
    "count(b.trans_num) FILTER (WHERE epoch(b.ts) >= epoch(a.ts) - 3600)::BIGINT AS txns_prev_1h, "
    "count(b.trans_num)::BIGINT AS txns_prev_24h, coalesce(sum(b.amt), 0.0) AS amount_prev_24h "
    "FROM tx a LEFT JOIN tx b ON a.cc_num = b.cc_num AND b.trans_num <> a.trans_num "
    "AND b.ts <= a.ts AND epoch(b.ts) >= epoch(a.ts) - 86400 GROUP BY 1, 2, 3")
NEW_MERCHANT_FLAGS_SQL = _dedup_silver(
    "SELECT trans_num, cc_num, merchant, merchant IS NULL OR row_number() OVER "
    "(PARTITION BY cc_num, merchant ORDER BY ts, trans_num) = 1 AS is_new_merchant FROM tx")
AMOUNT_OUTLIERS_PER_CARD_SQL = _dedup_silver(
    "SELECT trans_num, cc_num, amt, card_mean, card_stddev, z FROM ("
    "SELECT s.trans_num, s.cc_num, s.amt, c.card_mean, c.card_stddev, (s.amt - c.card_mean) / c.card_stddev AS z "
    "FROM silver s JOIN (SELECT cc_num, count(amt) AS n, avg(amt) AS card_mean, stddev_samp(amt) AS card_stddev "
    "FROM silver WHERE amt IS NOT NULL GROUP BY 1) c ON s.cc_num = c.cc_num "
    "WHERE c.n >= 10 AND c.card_stddev <> 0) WHERE z > 3")
COMMON_POINT_OF_COMPROMISE_SQL = _dedup_silver(
    ", ff AS (SELECT cc_num, min(ts) AS f FROM tx WHERE is_fraud = 1 GROUP BY 1), "
    "ex AS (SELECT DISTINCT tx.merchant, tx.cc_num FROM tx JOIN ff ON tx.cc_num = ff.cc_num "
    "WHERE is_fraud IS DISTINCT FROM 1 AND tx.ts >= ff.f - INTERVAL 30 DAY AND tx.ts < ff.f), "
    "act AS (SELECT merchant, count(DISTINCT cc_num) AS active_cards FROM tx GROUP BY 1) "
    "SELECT ex.merchant, count(*)::BIGINT AS compromised_cards, any_value(act.active_cards)::BIGINT AS active_cards, "
    "count(*) / any_value(act.active_cards) AS compromise_share FROM ex JOIN act ON ex.merchant = act.merchant GROUP BY 1"
).replace("tx AS (SELECT * FROM silver WHERE ts IS NOT NULL)\n,", "tx AS (SELECT * FROM silver WHERE ts IS NOT NULL),")
DEDUP_TRANSACTIONS_SQL = _DEDUP
