"""What was known about fraud at the moment of each transaction.

A report makes its transaction a known fraud from the next instant on, and a
later report may take that back.  So a transaction's reports turn into a few
events of +1 and -1, and the frauds known on a card at some time are the sum of
its events before that time.  One sweep per card and one per merchant read
these sums off for every transaction; a busy merchant's sweep is cut into
chunks that run in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.operators.labels import applying_reports
from ledgerlight.operators.sequence import TARGET_ROWS, drop_internal, with_running_sums
from ledgerlight.oracle import silver_cte


def finding_changes(reports: DataFrame) -> DataFrame:
    """Per reported transaction, ``changes``: when it became a known fraud (+1) and when that was taken back (-1)."""
    known = (F.col("label") == 1).cast("int")
    order = Window.partitionBy("trans_num").orderBy("reported_at", "report_id")
    change = known - F.lag(known, 1, 0).over(order)
    return (applying_reports(reports).select("trans_num", F.col("reported_at").alias("at"), change.alias("change"))
            .where("change != 0").groupBy("trans_num").agg(F.collect_list(F.struct("at", "change")).alias("changes")))


def with_changes(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """``transactions`` with the ``changes`` that their own reports bring, NULL for most."""
    return transactions.join(finding_changes(reports), "trans_num", "left")


def known_fraud_history(transactions: DataFrame, target_rows: int = TARGET_ROWS) -> DataFrame:
    """For every timed transaction, the other frauds already known on its card and merchant.

    ``transactions`` has one row per ``trans_num`` with ``cc_num``, ``merchant``,
    ``transaction_timestamp`` and ``changes`` (see :func:`with_changes`); it is
    read several times, so pass a stored table.  Only reports received before a
    transaction count for it.  ``merchant_earlier_txns`` counts the merchant's
    transactions with an earlier time.
    """
    events = transactions.where("changes is not null").select("trans_num", "cc_num", "merchant", F.inline("changes")).select(
        "cc_num", "merchant", F.col("at").alias("transaction_timestamp"), F.col("change").cast("long").alias("_frauds"))
    own = F.aggregate(F.coalesce("changes", F.array().cast("array<struct<at:timestamp,change:int>>")), F.lit(0).cast("long"),
                      lambda total, c: total + F.when(c["at"] < F.col("transaction_timestamp"), c["change"]).otherwise(0))
    timed = transactions.where("transaction_timestamp is not null").select(
        "trans_num", "cc_num", "merchant", "transaction_timestamp", own.alias("_own"))

    def known(asking: DataFrame, happened: DataFrame, key: str, sums: list[str]) -> DataFrame:
        """``asking`` with the sums over what ``happened`` before each of its rows."""
        # At equal times those who ask come first: only earlier events count.
        line = asking.withColumn("_asks", F.lit(0)).unionByName(happened.withColumn("_asks", F.lit(1)), allowMissingColumns=True)
        run = with_running_sums(line, key, {f"_sum{s}": F.coalesce(F.col(s), F.lit(0)) for s in sums}, tie=["_asks", "trans_num"],
                                target_rows=target_rows)
        return drop_internal(run).where("_asks = 0").drop("_asks", *sums)

    by_card = known(timed, events.drop("merchant"), "cc_num", ["_frauds"]).withColumnRenamed("_sum_frauds", "_card")
    passed = timed.select("merchant", "transaction_timestamp", F.lit(1).cast("long").alias("_txns"))
    by_merchant = known(by_card, events.drop("cc_num").unionByName(passed, allowMissingColumns=True), "merchant", ["_frauds", "_txns"])
    return by_merchant.select(
        "trans_num", "cc_num", "merchant", "transaction_timestamp", (F.col("_card") - F.col("_own")).alias("card_known_frauds"),
        (F.col("_sum_frauds") - F.col("_own")).alias("merchant_known_frauds"), F.col("_sum_txns").alias("merchant_earlier_txns"))


KNOWN_FRAUD_HISTORY_SQL = f"""
WITH both_feeds AS (SELECT * FROM card_txns UNION ALL SELECT * FROM card_txns_test),
latest AS (SELECT * FROM both_feeds QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY
  ingested_at DESC, cc_num DESC, merchant DESC, trans_date_trans_time DESC NULLS LAST) = 1),
tx AS ({silver_cte("latest")}),
reports AS (SELECT * FROM fraud_reports WHERE trans_num IS NOT NULL AND label IS NOT NULL),
reported AS (SELECT * FROM tx WHERE trans_num IN (SELECT trans_num FROM reports)),
known AS (
  SELECT a.trans_num, b.cc_num = a.cc_num AS same_card, b.merchant = a.merchant AS same_merchant,
         list(r.label ORDER BY r.reported_at DESC, r.report_id DESC)[1] AS finding
  FROM tx a JOIN reported b ON b.trans_num <> a.trans_num AND (b.cc_num = a.cc_num OR b.merchant = a.merchant)
  JOIN reports r ON r.trans_num = b.trans_num AND r.reported_at < a.transaction_timestamp
  GROUP BY a.trans_num, b.trans_num, 2, 3),
counts AS (
  SELECT trans_num, count(*) FILTER (same_card) AS cards, count(*) FILTER (same_merchant) AS merchants
  FROM known WHERE finding = 1 GROUP BY 1)
SELECT trans_num, cc_num, merchant, transaction_timestamp, coalesce(cards, 0)::BIGINT AS card_known_frauds,
       coalesce(merchants, 0)::BIGINT AS merchant_known_frauds,
       (rank() OVER (PARTITION BY merchant ORDER BY transaction_timestamp) - 1)::BIGINT AS merchant_earlier_txns
FROM tx LEFT JOIN counts USING (trans_num) WHERE transaction_timestamp IS NOT NULL
"""
