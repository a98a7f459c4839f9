"""Repeated deliveries: keep the last one, or report them.

Both are grouped aggregates keyed by ``trans_num``.  Picking the latest row is
an aggregate of ``max(struct(ingested_at, ...))`` rather than a window, so a
transaction delivered very many times is folded by partial aggregation instead
of landing whole in one task, and the choice among rows with the same
``ingested_at`` is deterministic (it orders by the remaining columns), which
keeps recomputed partitions identical after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str = "trans_num", order: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the one with the largest ``order``; columns unchanged."""
    others = [c for c in df.columns if c not in (key, order)]
    packed = F.struct(F.col(order), *[F.col(f"`{c}`") for c in others])
    best = df.groupBy(key).agg(F.max(packed).alias("_row"))
    return best.select(*[(F.col(key) if c == key else F.col(f"_row.`{c}`")).alias(c) for c in df.columns])


def dedup_transactions(feed: DataFrame) -> DataFrame:
    """One row per transaction number: the one delivered last (a corrected amount wins)."""
    return latest_per_key(feed, "trans_num", "ingested_at")


def duplicate_report(feed: DataFrame) -> DataFrame:
    """Transactions delivered more than once and whether the copies differ.

    Only one aggregate is distinct, so Spark folds equal copies in the map tasks
    and need not multiply the rows.
    """
    amounts = F.count("amt")
    whole = F.struct(*[F.col(f"`{c}`") for c in feed.columns])
    return (feed.groupBy("trans_num").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(whole).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        (F.coalesce(F.min("amt") != F.max("amt"), F.lit(False))
         | ((amounts > 0) & (amounts < F.count(F.lit(1))))).alias("amount_changed"),
    ).where(F.col("rows") > 1))


DEDUP_VIEW_SQL = ("SELECT * FROM card_txns QUALIFY row_number() OVER "
                  "(PARTITION BY trans_num ORDER BY ingested_at DESC) = 1")
DUPLICATE_REPORT_SQL = (
    "SELECT trans_num, count(*)::BIGINT AS rows, count(DISTINCT card_txns)::BIGINT AS versions, "
    "min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at, "
    "count(DISTINCT {'a': amt}) > 1 AS amount_changed FROM card_txns GROUP BY 1 HAVING count(*) > 1")
