"""Fraud-rate breakdowns beyond the five gold marts.

Every report here is a grouped aggregate over silver (or over the raw feeds),
planned as partial aggregation, one shuffle of pre-folded rows, and final
aggregation.  Windows appear only over already-aggregated rows whose count is
bounded by the calendar or by the number of distinct values, never over raw
transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.operators.components import cut_lineage
from ledgerlight.functions.features import age_group, distance_bucket, utc_date, utc_weekday
from ledgerlight.operators.marts import FRAUDS, RATE, TOTAL, fraud_rate_by
from ledgerlight.oracle import AGE_GROUP_SQL, DISTANCE_BUCKET_SQL, fraud_rate_sql, with_silver


def _fraud_sum(label: str = "is_fraud") -> Column:
    """Sum of non-NULL labels, 0 when there are none."""
    return F.coalesce(F.sum(label), F.lit(0)).cast("bigint")


def _fraud_amount() -> Column:
    return F.coalesce(F.sum(F.when(F.col("is_fraud") == 1, F.col("amt"))), F.lit(0.0))


def fraud_by_night(silver: DataFrame) -> DataFrame:
    """Night (1) against day (0); unreadable times count as day."""
    return fraud_rate_by(silver, ["is_night_transaction"])


def fraud_by_merchant(silver: DataFrame) -> DataFrame:
    """Per exact merchant value, with the average amount of its rows."""
    return fraud_rate_by(silver, ["merchant"], [F.avg("amt").alias("avg_amount")])


def normalized_category(c: str | Column = "category") -> Column:
    """Category folded to lower case without surrounding white space; empty becomes NULL."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(trimmed != "", trimmed)


def fraud_by_category_normalized(silver: DataFrame) -> DataFrame:
    src = silver.withColumn("category_key", normalized_category())
    return fraud_rate_by(src, ["category_key"], [F.avg("amt").alias("avg_amount")])


def fraud_by_age_distance(silver: DataFrame) -> DataFrame:
    src = silver.withColumns({"age_group": age_group(), "distance_bucket": distance_bucket()})
    return fraud_rate_by(src, ["age_group", "distance_bucket"])


def fraud_by_category_hour(silver: DataFrame) -> DataFrame:
    return fraud_rate_by(silver, ["category", "transaction_hour"])


def fraud_by_state_category(silver: DataFrame) -> DataFrame:
    return fraud_rate_by(silver, ["state", "category"])


def fraud_by_weekday_hour(silver: DataFrame) -> DataFrame:
    """Weekly profile: ISO weekday (1 Monday) and hour, both in UTC."""
    src = silver.withColumn("weekday", utc_weekday("transaction_timestamp"))
    return fraud_rate_by(src, ["weekday", "transaction_hour"])


def fraud_geo_grid(silver: DataFrame) -> DataFrame:
    """Per one-degree cell of merchant location (floor of the coordinates)."""
    src = (silver.where(F.col("merch_lat").isNotNull() & F.col("merch_long").isNotNull())
           .withColumns({"cell_lat": F.floor("merch_lat").cast("int"),
                         "cell_long": F.floor("merch_long").cast("int")}))
    return fraud_rate_by(src, ["cell_lat", "cell_long"])


def fraud_rollup_category_state(silver: DataFrame) -> DataFrame:
    """(category, state) pairs, category subtotals and a grand total, told apart by ``level``.

    ``grouping_id`` separates the levels, because NULL is also a real key value.
    """
    agg = silver.rollup("category", "state").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias(TOTAL),
        F.sum("is_fraud").cast("bigint").alias(FRAUDS),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return agg.select(level.alias("level"), "category", "state", TOTAL, FRAUDS,
                      (F.col(FRAUDS) / F.col(TOTAL)).alias(RATE))


def fraud_by_category_all_feeds(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Category mart over both feeds together, repeated rows included."""
    cols = ["category", "amt", "is_fraud"]
    both = train.select(*cols).unionByName(holdout.select(*cols))
    return fraud_rate_by(both, ["category"], [F.avg("amt").alias("avg_amount")])


def daily_fraud_trend(silver: DataFrame) -> DataFrame:
    """Per UTC day: rows, frauds, fraud amount and rate; rows without a time are left out."""
    src = silver.where(F.col("transaction_timestamp").isNotNull()) \
        .withColumn("txn_date", utc_date("transaction_timestamp"))
    agg = src.groupBy("txn_date").agg(F.count(F.lit(1)).alias(TOTAL), _fraud_sum().alias(FRAUDS),
                                      _fraud_amount().alias("fraud_amount"))
    return agg.withColumn(RATE, F.col(FRAUDS) / F.col(TOTAL))


def monthly_fraud_by_category(silver: DataFrame) -> DataFrame:
    """Per UTC calendar month ('yyyy-MM') and category."""
    src = silver.where(F.col("transaction_timestamp").isNotNull()) \
        .withColumn("month", F.date_format(utc_date("transaction_timestamp"), "yyyy-MM"))
    return fraud_rate_by(src, ["month", "category"])


def rolling_fraud_rate_7d(silver: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day fraud rate per category, for each day the category has rows.

    Rows are first folded to one row per (category, day); the range window then
    runs over those daily rows, whose number per category is bounded by the
    calendar, not by the data volume.
    """
    daily = (silver.where(F.col("transaction_timestamp").isNotNull())
             .withColumn("txn_date", utc_date("transaction_timestamp"))
             .groupBy("category", "txn_date")
             .agg(F.count(F.lit(1)).alias("n"), _fraud_sum().alias("f")))
    w = Window.partitionBy("category").orderBy(F.unix_date("txn_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "category", "txn_date",
        F.sum("n").over(w).cast("bigint").alias("rolling_total"),
        F.sum("f").over(w).cast("bigint").alias("rolling_frauds"),
    ).withColumn("rolling_rate", F.col("rolling_frauds") / F.col("rolling_total"))


def fraud_state_month_pivot(silver: DataFrame, year: int = 2025, months: range = range(1, 11)) -> DataFrame:
    """Fraud counts per state, one column ``m<year>_<MM>`` per month (UTC).

    The pivot values are given up front, so Spark needs no extra pass to find
    them; rows outside those months count in no column but keep their state.
    """
    month_key = F.date_format(utc_date("transaction_timestamp"), "yyyy-MM")
    cols = []
    for m in months:
        tag = f"{year}-{m:02d}"
        cols.append(F.coalesce(F.sum(F.when(month_key == tag, F.col("is_fraud"))), F.lit(0))
                    .cast("bigint").alias(f"m{year}_{m:02d}"))
    return silver.groupBy("state").agg(*cols)


def competition_rank(df: DataFrame, value: str, rank_col: str = "rank", descending: bool = True) -> DataFrame:
    """Add ``1 + number of rows with a strictly better value``; NULL values get a NULL rank.

    Distinct values are dealt out by range and ranked within each range; the
    only window over all ranges has one row for each.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranges = cut_lineage(counts.repartitionByRange(order).withColumn("_range", F.spark_partition_id()))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("_range").agg(F.sum("_n").alias("_total")).select("_range", F.coalesce(
        F.sum("_total").over(before(Window.orderBy("_range"))), F.lit(0)).alias("_offset"))
    inside = F.coalesce(F.sum("_n").over(before(Window.partitionBy("_range").orderBy(order))), F.lit(0))
    ranks = ranges.withColumn("_inside", inside).join(offsets, "_range").select(
        value, (F.col("_offset") + F.col("_inside") + 1).cast("int").alias(rank_col))
    return df.join(ranks, on=value, how="left")


def state_fraud_rank(silver: DataFrame) -> DataFrame:
    """States (non-NULL) ranked by fraud rate, ties sharing a rank."""
    states = fraud_rate_by(silver.where(F.col("state").isNotNull()), ["state"])
    return competition_rank(states, RATE).select("state", TOTAL, FRAUDS, RATE, "rank")


def top_fraud_merchants(silver: DataFrame, top: int = 20) -> DataFrame:
    """Merchants ranked by fraud count; everything tied at the cut is kept."""
    per = (silver.groupBy("merchant")
           .agg(F.sum("is_fraud").cast("bigint").alias(FRAUDS), F.count(F.lit(1)).alias(TOTAL))
           .where(F.col(FRAUDS) > 0)
           .withColumn(RATE, F.col(FRAUDS) / F.col(TOTAL)))
    ranked = competition_rank(per, FRAUDS)
    return ranked.where(F.col("rank") <= top).select("merchant", FRAUDS, TOTAL, RATE, "rank")


def top_category_per_state(feed: DataFrame) -> DataFrame:
    """For each state, the categories with the most frauds (at least one); ties kept."""
    pairs = (feed.where(F.col("state").isNotNull() & F.col("category").isNotNull())
             .groupBy("state", "category")
             .agg(_fraud_sum().alias(FRAUDS), F.count(F.lit(1)).alias(TOTAL)))
    best = pairs.groupBy("state").agg(F.max(FRAUDS).alias("_best"))
    return (pairs.join(best, "state")
            .where((F.col(FRAUDS) == F.col("_best")) & (F.col(FRAUDS) >= 1))
            .select("state", "category", FRAUDS, TOTAL))


def fraud_amount_share_by_category(silver: DataFrame) -> DataFrame:
    """Share of each category's money (refunds included) that went to fraud."""
    agg = silver.groupBy("category").agg(F.sum("amt").alias("total_amount"),
                                         _fraud_amount().alias("fraud_amount"))
    share = F.when(F.col("total_amount") != 0, F.col("fraud_amount") / F.col("total_amount"))
    return agg.withColumn("fraud_amount_share", share)


def split_drift_by_category(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Each category's fraud rate in the training feed against the holdout feed."""
    cols = ["category", "is_fraud"]
    both = (train.select(*cols, F.lit(True).alias("_train"))
            .unionByName(holdout.select(*cols, F.lit(False).alias("_train"))))
    agg = both.groupBy("category").agg(
        F.count(F.when(F.col("_train"), 1)).alias("train_total"),
        F.sum(F.when(F.col("_train"), F.col("is_fraud"))).alias("_train_f"),
        F.count(F.when(~F.col("_train"), 1)).alias("test_total"),
        F.sum(F.when(~F.col("_train"), F.col("is_fraud"))).alias("_test_f"),
    )
    train_rate = F.when(F.col("train_total") > 0, F.col("_train_f") / F.col("train_total"))
    test_rate = F.when(F.col("test_total") > 0, F.col("_test_f") / F.col("test_total"))
    return agg.select(
        "category", "train_total", train_rate.alias("train_rate"),
        "test_total", test_rate.alias("test_rate"),
    ).withColumn("rate_change", F.col("test_rate") - F.col("train_rate"))


FRAUD_BY_NIGHT_SQL = fraud_rate_sql(["is_night_transaction"])
FRAUD_BY_MERCHANT_SQL = fraud_rate_sql(["merchant"], extra="avg(amt) AS avg_amount")
FRAUD_BY_CATEGORY_NORMALIZED_SQL = fraud_rate_sql(
    ["category_key"],
    {"category_key": "nullif(lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')), '')"},
    extra="avg(amt) AS avg_amount")
FRAUD_BY_AGE_DISTANCE_SQL = fraud_rate_sql(
    ["age_group", "distance_bucket"], {"age_group": AGE_GROUP_SQL, "distance_bucket": DISTANCE_BUCKET_SQL})
FRAUD_BY_CATEGORY_HOUR_SQL = fraud_rate_sql(["category", "transaction_hour"])
FRAUD_BY_STATE_CATEGORY_SQL = fraud_rate_sql(["state", "category"])
FRAUD_BY_WEEKDAY_HOUR_SQL = fraud_rate_sql(["weekday", "transaction_hour"],
                                           {"weekday": "isodow(ts)::INTEGER"})
FRAUD_GEO_GRID_SQL = with_silver(
    "SELECT floor(merch_lat)::INTEGER AS cell_lat, floor(merch_long)::INTEGER AS cell_long, "
    "count(*)::BIGINT AS total_transactions, sum(is_fraud)::BIGINT AS fraud_transactions, "
    "sum(is_fraud) / count(*) AS fraud_rate FROM silver "
    "WHERE merch_lat IS NOT NULL AND merch_long IS NOT NULL GROUP BY 1, 2")
FRAUD_ROLLUP_CATEGORY_STATE_SQL = with_silver(
    "SELECT CASE GROUPING(category, state) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END::INTEGER AS level, "
    "category, state, count(*)::BIGINT AS total_transactions, sum(is_fraud)::BIGINT AS fraud_transactions, "
    "sum(is_fraud) / count(*) AS fraud_rate FROM silver GROUP BY ROLLUP (category, state)")
FRAUD_BY_CATEGORY_ALL_FEEDS_SQL = (
    "SELECT category, count(*)::BIGINT AS total_transactions, sum(is_fraud)::BIGINT AS fraud_transactions, "
    "avg(amt) AS avg_amount, sum(is_fraud) / count(*) AS fraud_rate FROM ("
    "SELECT category, amt, is_fraud FROM card_txns UNION ALL "
    "SELECT category, amt, is_fraud FROM card_txns_test) GROUP BY 1")
DAILY_FRAUD_TREND_SQL = with_silver(
    "SELECT CAST(ts AS DATE) AS txn_date, count(*)::BIGINT AS total_transactions, "
    "coalesce(sum(is_fraud), 0)::BIGINT AS fraud_transactions, "
    "coalesce(sum(CASE WHEN is_fraud = 1 THEN amt END), 0.0) AS fraud_amount, "
    "coalesce(sum(is_fraud), 0) / count(*) AS fraud_rate FROM silver WHERE ts IS NOT NULL GROUP BY 1")
MONTHLY_FRAUD_BY_CATEGORY_SQL = with_silver(
    "SELECT strftime(ts, '%Y-%m') AS month, category, count(*)::BIGINT AS total_transactions, "
    "sum(is_fraud)::BIGINT AS fraud_transactions, sum(is_fraud) / count(*) AS fraud_rate "
    "FROM silver WHERE ts IS NOT NULL GROUP BY 1, 2")
ROLLING_FRAUD_RATE_7D_SQL = with_silver(
    "SELECT category, txn_date, rolling_total, rolling_frauds, rolling_frauds / rolling_total AS rolling_rate "
    "FROM (SELECT category, txn_date, "
    "sum(n) OVER w::BIGINT AS rolling_total, sum(f) OVER w::BIGINT AS rolling_frauds FROM ("
    "SELECT category, CAST(ts AS DATE) AS txn_date, count(*) AS n, coalesce(sum(is_fraud), 0) AS f "
    "FROM silver WHERE ts IS NOT NULL GROUP BY 1, 2) "
    "WINDOW w AS (PARTITION BY category ORDER BY txn_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))")
FRAUD_STATE_MONTH_PIVOT_SQL = with_silver(
    "SELECT state, " + ", ".join(
        f"coalesce(sum(CASE WHEN strftime(ts, '%Y-%m') = '2025-{m:02d}' THEN is_fraud END), 0)::BIGINT "
        f"AS m2025_{m:02d}" for m in range(1, 11)) + " FROM silver GROUP BY 1")
STATE_FRAUD_RANK_SQL = with_silver(
    "SELECT state, total_transactions, fraud_transactions, fraud_rate, "
    "CASE WHEN fraud_rate IS NULL THEN NULL ELSE rank() OVER (ORDER BY fraud_rate DESC NULLS LAST) END::INTEGER AS rank "
    "FROM (SELECT state, count(*)::BIGINT AS total_transactions, sum(is_fraud)::BIGINT AS fraud_transactions, "
    "sum(is_fraud) / count(*) AS fraud_rate FROM silver WHERE state IS NOT NULL GROUP BY 1)")
TOP_FRAUD_MERCHANTS_SQL = (
    "SELECT merchant, fraud_transactions, total_transactions, fraud_rate, rank FROM ("
    "SELECT *, rank() OVER (ORDER BY fraud_transactions DESC)::INTEGER AS rank FROM ("
    "SELECT merchant, sum(is_fraud)::BIGINT AS fraud_transactions, count(*)::BIGINT AS total_transactions, "
    "sum(is_fraud) / count(*) AS fraud_rate FROM card_txns GROUP BY 1) WHERE fraud_transactions > 0) "
    "WHERE rank <= 20")
TOP_CATEGORY_PER_STATE_SQL = (
    "SELECT state, category, fraud_transactions, total_transactions FROM ("
    "SELECT *, max(fraud_transactions) OVER (PARTITION BY state) AS best FROM ("
    "SELECT state, category, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_transactions, "
    "count(*)::BIGINT AS total_transactions FROM card_txns "
    "WHERE state IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2)) "
    "WHERE fraud_transactions = best AND fraud_transactions >= 1")
FRAUD_AMOUNT_SHARE_BY_CATEGORY_SQL = (
    "SELECT category, total_amount, fraud_amount, "
    "CASE WHEN total_amount <> 0 THEN fraud_amount / total_amount END AS fraud_amount_share FROM ("
    "SELECT category, sum(amt) AS total_amount, "
    "coalesce(sum(CASE WHEN is_fraud = 1 THEN amt END), 0.0) AS fraud_amount FROM card_txns GROUP BY 1)")
SPLIT_DRIFT_BY_CATEGORY_SQL = (
    "SELECT category, train_total, train_rate, test_total, test_rate, test_rate - train_rate AS rate_change FROM ("
    "SELECT category, count(*) FILTER (WHERE tr)::BIGINT AS train_total, "
    "CASE WHEN count(*) FILTER (WHERE tr) > 0 THEN sum(is_fraud) FILTER (WHERE tr) / count(*) FILTER (WHERE tr) END AS train_rate, "
    "count(*) FILTER (WHERE NOT tr)::BIGINT AS test_total, "
    "CASE WHEN count(*) FILTER (WHERE NOT tr) > 0 THEN sum(is_fraud) FILTER (WHERE NOT tr) / count(*) FILTER (WHERE NOT tr) END AS test_rate "
    "FROM (SELECT category, is_fraud, true AS tr FROM card_txns UNION ALL "
    "SELECT category, is_fraud, false AS tr FROM card_txns_test) GROUP BY 1)")


def merchant_daily_anomalies(silver: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Merchant-days with fraud, against the merchant's trailing baseline.

    Per merchant and UTC day with at least one fraud: the day's frauds and rows,
    and the mean and (population) standard deviation of daily frauds over the
    ``baseline_days`` days before it, days without rows counting as zero;
    ``z`` is NULL when that deviation is 0.  Rows are folded to one per
    merchant-day before the window, which then runs per merchant over its days.
    """
    daily = (silver.where(F.col("transaction_timestamp").isNotNull())
             .withColumn("txn_date", utc_date("transaction_timestamp"))
             .groupBy("merchant", "txn_date")
             .agg(F.count(F.lit(1)).alias("rows"), _fraud_sum().alias("frauds")))
    w = Window.partitionBy("merchant").orderBy(F.unix_date("txn_date")).rangeBetween(-baseline_days, -1)
    n = float(baseline_days)
    with_base = daily.select(
        "merchant", "txn_date", "rows", "frauds",
        (F.coalesce(F.sum("frauds").over(w), F.lit(0)) / n).alias("baseline_mean"),
        (F.coalesce(F.sum(F.col("frauds") * F.col("frauds")).over(w), F.lit(0)) / n).alias("_sq"))
    std = F.sqrt(F.greatest(F.col("_sq") - F.col("baseline_mean") * F.col("baseline_mean"), F.lit(0.0)))
    out = with_base.withColumn("baseline_std", std).drop("_sq")
    z = F.when(F.col("baseline_std") > 0, (F.col("frauds") - F.col("baseline_mean")) / F.col("baseline_std"))
    return out.withColumn("z", z).where(F.col("frauds") > 0)


def fraud_signature_breakdown(silver: DataFrame, small_amount: float = 10.0) -> DataFrame:
    """Fraud rate by night flag, online category, distance band and small amount.

    These are the traits a compromised card tends to show together: night-time,
    online, far from home, and a small first charge.
    """
    online = F.coalesce(normalized_category().endswith("_web"), F.lit(False))
    small = F.coalesce(F.col("amt") < small_amount, F.lit(False))
    src = silver.withColumns({"is_online": online, "distance_bucket": distance_bucket(),
                              "is_small_amount": small})
    return fraud_rate_by(src, ["is_night_transaction", "is_online", "distance_bucket", "is_small_amount"])


MERCHANT_DAILY_ANOMALIES_SQL = with_silver(
    "SELECT merchant, txn_date, rows, frauds, baseline_mean, baseline_std, "
    "CASE WHEN baseline_std > 0 THEN (frauds - baseline_mean) / baseline_std END AS z FROM ("
    "SELECT *, sqrt(greatest(sq - baseline_mean * baseline_mean, 0.0)) AS baseline_std FROM ("
    "SELECT merchant, txn_date, rows, frauds, coalesce(sum(frauds) OVER w, 0) / 28.0 AS baseline_mean, "
    "coalesce(sum(frauds * frauds) OVER w, 0) / 28.0 AS sq FROM ("
    "SELECT merchant, CAST(ts AS DATE) AS txn_date, count(*)::BIGINT AS rows, "
    "coalesce(sum(is_fraud), 0)::BIGINT AS frauds FROM silver WHERE ts IS NOT NULL GROUP BY 1, 2) "
    "WINDOW w AS (PARTITION BY merchant ORDER BY txn_date "
    "RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))) WHERE frauds > 0")
FRAUD_SIGNATURE_BREAKDOWN_SQL = fraud_rate_sql(
    ["is_night_transaction", "is_online", "distance_bucket", "is_small_amount"],
    {"is_online": "coalesce(ends_with(nullif(lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')), ''), '_web'), false)",
     "distance_bucket": DISTANCE_BUCKET_SQL,
     "is_small_amount": "coalesce(amt < 10.0, false)"})
