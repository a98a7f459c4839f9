"""Cards tried out with a few tiny payments before a large one.

Whoever buys stolen card numbers first checks which of them still work.  The
tiny payments of a card are numbered in time order, so the tests of a large
payment are a range of these numbers: they begin after the card's previous
large payment and not before the time limit, and end at the payment itself.
Running counts give both ends of the range, whichever task holds which piece
of the card, and no payment is ever compared with all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.sequence import DAY_SECONDS, TARGET_ROWS, drop_internal, with_previous, with_running_sums
from ledgerlight.oracle import silver_cte

TINY_BELOW = 10
LARGE_FROM = 100
LEAST_TESTS = 2


def card_testing_patterns(transactions: DataFrame, tiny_below: float = TINY_BELOW, large_from: float = LARGE_FROM,
                          least_tests: int = LEAST_TESTS, within_seconds: int = DAY_SECONDS,
                          target_rows: int = TARGET_ROWS) -> DataFrame:
    """Large payments with at least ``least_tests`` tiny ones of the same card shortly before them.

    ``transactions`` has one row per ``trans_num``.  A tiny payment is above 0
    and below ``tiny_below``; a large one is ``large_from`` or more.  Other
    payments, refunds, NULL amounts and rows without a time play no part.
    """
    tiny = (F.col("amt") > 0) & (F.col("amt") < tiny_below)
    payments = transactions.where("transaction_timestamp is not null").where(tiny | (F.col("amt") >= large_from)).select(
        "trans_num", "cc_num", "transaction_timestamp", "amt", "is_fraud", tiny.cast("long").alias("_tiny"))

    # Every large payment also asks how many tiny ones lie before the time limit; at equal times it asks first.
    limit = F.timestamp_micros(F.unix_micros("transaction_timestamp") - within_seconds * 1_000_000)
    asks = payments.where("_tiny = 0").select("trans_num", "cc_num", limit.alias("transaction_timestamp"), F.lit(0).alias("_real"))
    line = payments.withColumn("_real", F.lit(1)).unionByName(asks, allowMissingColumns=True)
    counted = drop_internal(with_running_sums(line, "cc_num", {"_tinies": F.coalesce("_tiny", F.lit(0))}, tie=["_real", "trans_num"],
                                              target_rows=target_rows))

    large = counted.where("_real = 0 or _tiny = 0").groupBy("trans_num", "cc_num").agg(
        *[F.max(F.when(F.col("_real") == 1, F.col(c))).alias(c) for c in ("transaction_timestamp", "amt", "is_fraud", "_tinies")],
        F.max(F.when(F.col("_real") == 0, F.col("_tinies"))).alias("_too_old"))
    ranges = drop_internal(with_previous(large, "cc_num", ["_tinies"], target_rows=target_rows)).withColumn(
        "_before", F.greatest("_too_old", F.coalesce("prev__tinies", F.lit(0))))
    tested = ranges.withColumn("tests", F.col("_tinies") - F.col("_before")).where(F.col("tests") >= least_tests)

    numbered = counted.where("_tiny = 1").select("cc_num", (F.col("_tinies") - 1).alias("_before"),
                                                 F.col("transaction_timestamp").alias("first_test_at"))
    return tested.join(numbered, ["cc_num", "_before"]).select(
        "trans_num", "cc_num", "transaction_timestamp", "amt", "is_fraud", "tests", "first_test_at")


CARD_TESTING_PATTERNS_SQL = f"""
WITH latest AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY ingested_at DESC, cc_num DESC,
  trans_date_trans_time DESC NULLS LAST, amt DESC NULLS LAST, is_fraud DESC NULLS LAST) = 1),
tx AS (SELECT trans_num, cc_num, transaction_timestamp, amt, is_fraud FROM ({silver_cte("latest")}) WHERE transaction_timestamp IS NOT NULL),
large AS (SELECT *, lag({{'t': transaction_timestamp, 'n': trans_num}}) OVER (PARTITION BY cc_num ORDER BY transaction_timestamp, trans_num) AS previous
          FROM tx WHERE amt >= {LARGE_FROM})
SELECT l.trans_num, l.cc_num, l.transaction_timestamp, l.amt, l.is_fraud, count(*)::BIGINT AS tests, min(t.transaction_timestamp) AS first_test_at
FROM large l JOIN tx t ON t.cc_num = l.cc_num AND t.amt > 0 AND t.amt < {TINY_BELOW}
  AND (t.transaction_timestamp, t.trans_num) < (l.transaction_timestamp, l.trans_num)
  AND t.transaction_timestamp >= l.transaction_timestamp - INTERVAL {DAY_SECONDS} SECOND
  AND (previous IS NULL OR (t.transaction_timestamp, t.trans_num) > (previous.t, previous.n))
GROUP BY ALL HAVING count(*) >= {LEAST_TESTS}
"""
