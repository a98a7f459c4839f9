"""Fraud-rate marts.

Every mart is one grouped aggregate: the row count, the sum of the fraud label
and their ratio.  A NULL label counts in the denominator only, so a group whose
labels are all NULL has a NULL fraud count and rate.  A NULL key is its own
group.  Spark plans each mart as partial aggregation before the shuffle, so a
hot key (one merchant with a tenth of all rows) is folded inside the map tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.features import age_group, distance_bucket, number
from ledgerlight.oracle import AGE_GROUP_SQL, DISTANCE_BUCKET_SQL, fraud_rate_sql, with_silver

TOTAL = "total_transactions"
FRAUDS = "fraud_transactions"
RATE = "fraud_rate"


def fraud_rate_by(df: DataFrame, keys: Sequence[str | Column], extra: Sequence[Column] = (),
                  label: str = "is_fraud") -> DataFrame:
    """Group by ``keys``: total rows, sum of ``label``, any ``extra`` measures, then the rate."""
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(TOTAL),
        F.sum(label).cast("bigint").alias(FRAUDS),
        *extra,
    )
    return agg.withColumn(RATE, F.col(FRAUDS) / F.col(TOTAL))


# The five gold marts: name -> (key column, key expression over silver or None, has avg_amount).
MARTS: dict[str, tuple[str, Callable[[], Column] | None, bool]] = {
    "fraud_by_category": ("category", None, True),
    "fraud_by_state": ("state", None, False),
    "fraud_by_hour": ("transaction_hour", None, False),
    "fraud_by_age_group": ("age_group", lambda: age_group("customer_age"), False),
    "fraud_by_distance": ("distance_bucket", lambda: distance_bucket("distance_customer_merchant"), False),
}


def mart(silver: DataFrame, name: str) -> DataFrame:
    """One gold mart with its own typed key column."""
    key, expr, with_avg = MARTS[name]
    src = silver if expr is None else silver.withColumn(key, expr())
    extra = [F.avg("amt").alias("avg_amount")] if with_avg else []
    return fraud_rate_by(src, [key], extra)


def fraud_by_category(silver: DataFrame) -> DataFrame:
    return mart(silver, "fraud_by_category")


def fraud_by_state(silver: DataFrame) -> DataFrame:
    return mart(silver, "fraud_by_state")


def fraud_by_hour(silver: DataFrame) -> DataFrame:
    return mart(silver, "fraud_by_hour")


def fraud_by_age_group(silver: DataFrame) -> DataFrame:
    return mart(silver, "fraud_by_age_group")


def fraud_by_distance(silver: DataFrame) -> DataFrame:
    return mart(silver, "fraud_by_distance")


STACKED_COLUMNS = ["mart", "key", TOTAL, FRAUDS, "avg_amount", RATE]


def stacked_marts(silver: DataFrame) -> DataFrame:
    """All five marts in one pass: ``(mart, key as text, measures)``.

    Each row is expanded into its five (mart, key) pairs inside the scan stage
    and folded by partial aggregation before a single shuffle, so silver is
    read once instead of five times.  ``avg_amount`` is filled for the category
    mart only.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("mart"),
                 (F.col(key) if expr is None else expr()).cast("string").alias("key"),
                 (number(silver, "amt") if with_avg else F.lit(None).cast("double")).alias("amount"))
        for name, (key, expr, with_avg) in MARTS.items()
    ])
    exploded = silver.select(number(silver, "is_fraud", "int").alias("is_fraud"), F.inline(pairs))
    out = exploded.groupBy("mart", "key").agg(
        F.count(F.lit(1)).alias(TOTAL),
        F.sum("is_fraud").cast("bigint").alias(FRAUDS),
        F.avg("amount").alias("avg_amount"),
    )
    return out.withColumn(RATE, F.col(FRAUDS) / F.col(TOTAL)).select(*STACKED_COLUMNS)


def stack(marts: dict[str, DataFrame]) -> DataFrame:
    """Stack separately computed marts into the ``(mart, key, measures)`` shape."""
    parts = []
    for name, df in marts.items():
        key = MARTS[name][0]
        avg = F.col("avg_amount") if "avg_amount" in df.columns else F.lit(None).cast("double")
        parts.append(df.select(F.lit(name).alias("mart"), F.col(key).cast("string").alias("key"),
                               F.col(TOTAL), F.col(FRAUDS), avg.alias("avg_amount"), F.col(RATE)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_stacked(stacked: DataFrame) -> dict[str, DataFrame]:
    """Typed per-mart tables from the stacked form (key cast back to its type)."""
    types = {"transaction_hour": "int"}
    result = {}
    for name, (key, _, with_avg) in MARTS.items():
        cols = [F.col("key").cast(types.get(key, "string")).alias(key), F.col(TOTAL), F.col(FRAUDS)]
        if with_avg:
            cols.append(F.col("avg_amount"))
        cols.append(F.col(RATE))
        result[name] = stacked.where(F.col("mart") == name).select(*cols)
    return result


FRAUD_BY_CATEGORY_SQL = fraud_rate_sql(["category"], extra="avg(amt) AS avg_amount")
FRAUD_BY_STATE_SQL = fraud_rate_sql(["state"])
FRAUD_BY_HOUR_SQL = fraud_rate_sql(["transaction_hour"])
FRAUD_BY_AGE_GROUP_SQL = fraud_rate_sql(["age_group"], {"age_group": AGE_GROUP_SQL})
FRAUD_BY_DISTANCE_SQL = fraud_rate_sql(["distance_bucket"], {"distance_bucket": DISTANCE_BUCKET_SQL})


def stacked_marts_sql(table: str = "card_txns") -> str:
    parts = [
        f"SELECT 'fraud_by_category' AS mart, category AS key, count(*)::BIGINT AS total_transactions, "
        f"sum(is_fraud)::BIGINT AS fraud_transactions, avg(amt) AS avg_amount, "
        f"sum(is_fraud) / count(*) AS fraud_rate FROM silver GROUP BY 2",
    ]
    for name, key in [("fraud_by_state", "state"),
                      ("fraud_by_hour", "CAST(transaction_hour AS VARCHAR)"),
                      ("fraud_by_age_group", AGE_GROUP_SQL),
                      ("fraud_by_distance", DISTANCE_BUCKET_SQL)]:
        parts.append(
            f"SELECT '{name}' AS mart, {key} AS key, count(*)::BIGINT AS total_transactions, "
            f"sum(is_fraud)::BIGINT AS fraud_transactions, NULL::DOUBLE AS avg_amount, "
            f"sum(is_fraud) / count(*) AS fraud_rate FROM silver GROUP BY 2")
    return with_silver("\nUNION ALL\n".join(parts), table)


GOLD_MARTS_SQL = stacked_marts_sql("card_txns")
HOLDOUT_MARTS_SQL = stacked_marts_sql("card_txns_test")
