"""Fraud reports matched with the transactions they are about, as both arrive.

Either side may come first, so unmatched rows of both wait in the state of a
stream-stream join, for months if need be.  A transaction can be delivered
several times; each report is told once, with the earliest delivery.  Only
matched rows reach the step that remembers which reports were told.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

CASE_COLUMNS = ("report_id long, trans_num string, cc_num long, label int, reported_at timestamp, delivered_at timestamp, "
                "matched_at timestamp, merchant string, category string, amt double")


def _tell_once(key: tuple, batches: Iterator[pd.DataFrame], told: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches))
    if not told.exists:
        told.update((True,))
        yield rows.nsmallest(1, "delivered_at")


def matched_reports(reports: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per report on a delivered transaction, once both have arrived.

    ``transactions`` are read in the order of ``ingested_at``, so the first
    delivery seen is the earliest; of several in one batch the earliest counts.
    How far either stream is ahead of the other makes no difference.  Reports
    without ``trans_num`` match nothing.
    """
    delivered = transactions.select(F.col("trans_num").alias("delivered_num"), F.col("ingested_at").alias("delivered_at"),
                                    "merchant", "category", "amt")
    both = reports.where(F.col("trans_num").isNotNull()).join(delivered, F.col("trans_num") == F.col("delivered_num"))
    cases = both.select("report_id", "trans_num", "cc_num", "label", "reported_at", "delivered_at",
                        F.greatest("reported_at", "delivered_at").alias("matched_at"), "merchant", "category", "amt")
    return cases.groupBy("report_id").applyInPandasWithState(_tell_once, CASE_COLUMNS, "told boolean", "append", GroupStateTimeout.NoTimeout)


def matches_writer(reports: DataFrame, transactions: DataFrame, sink: str, checkpoint: str) -> DataStreamWriter:
    """Append every match to ``sink`` once; waiting rows and progress are kept in ``checkpoint``."""
    return (matched_reports(reports, transactions).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", sink))


STREAMING_REPORT_MATCH_SQL = """
SELECT r.report_id, r.trans_num, r.cc_num, r.label, r.reported_at, t.ingested_at AS delivered_at,
       greatest(r.reported_at, t.ingested_at) AS matched_at, nullif(t.merchant, '') AS merchant, nullif(t.category, '') AS category, t.amt
FROM fraud_reports r JOIN (
  SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY ingested_at) = 1) t ON t.trans_num = r.trans_num
"""
