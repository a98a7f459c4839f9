"""Fraud labels corrected by later reports.

A report applies to a transaction when its ``trans_num`` matches exactly and
its label is not NULL.  The current report is the applying one with the latest
``reported_at``, ties going to the larger ``report_id``; it is picked with a
grouped ``max(struct(...))``, which is order-independent, so replaying or
reordering reports cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LABEL_COLUMNS = ["trans_num", "feed_label", "is_fraud", "label_source", "report_id", "reported_at"]


def applying_reports(reports: DataFrame) -> DataFrame:
    return reports.where(F.col("trans_num").isNotNull() & F.col("label").isNotNull())


def current_reports(reports: DataFrame) -> DataFrame:
    """One row per transaction: ``trans_num, label, report_id, reported_at`` of its current report."""
    best = (applying_reports(reports).groupBy("trans_num")
            .agg(F.max(F.struct("reported_at", "report_id", "label")).alias("_r")))
    return best.select("trans_num", F.col("_r.label").alias("label"),
                       F.col("_r.report_id").alias("report_id"), F.col("_r.reported_at").alias("reported_at"))


def feed_labels(*feeds: DataFrame) -> DataFrame:
    """Largest non-NULL feed label per transaction over all given feeds."""
    rows = feeds[0].select("trans_num", "is_fraud")
    for f in feeds[1:]:
        rows = rows.unionByName(f.select("trans_num", "is_fraud"))
    return rows.groupBy("trans_num").agg(F.max("is_fraud").alias("feed_label"))


def label_merge(feed: DataFrame, reports: DataFrame) -> DataFrame:
    """Label table keyed by ``trans_num``: the current report's label, else the feed's."""
    current = current_reports(reports)
    merged = feed_labels(feed).join(current, "trans_num", "left")
    has_report = F.col("report_id").isNotNull()
    return merged.select(
        "trans_num", "feed_label",
        F.when(has_report, F.col("label")).otherwise(F.col("feed_label")).cast("int").alias("is_fraud"),
        F.when(has_report, "report").otherwise("feed").alias("label_source"),
        "report_id", "reported_at",
    )


def upsert_labels(labels: DataFrame, new_reports: DataFrame) -> DataFrame:
    """Apply ``new_reports`` to an existing label table (as :func:`label_merge` builds it).

    Only transactions named by an applying new report change; applying the same
    reports again changes nothing, because the newer of the stored and the new
    report wins by ``(reported_at, report_id)``.
    """
    incoming = current_reports(new_reports).join(labels.select("trans_num"), "trans_num", "left_semi")
    stored = labels.where(F.col("report_id").isNotNull()).select(
        "trans_num", F.col("is_fraud").alias("label"), "report_id", "reported_at")
    best = (stored.unionByName(incoming).groupBy("trans_num")
            .agg(F.max(F.struct("reported_at", "report_id", "label")).alias("_r")))
    updated = labels.join(best, "trans_num", "left")
    has = F.col("_r").isNotNull()
    return updated.select(
        "trans_num", "feed_label",
        F.when(has, F.col("_r.label")).otherwise(F.col("is_fraud")).cast("int").alias("is_fraud"),
        F.when(has, F.lit("report")).otherwise(F.col("label_source")).alias("label_source"),
        F.when(has, F.col("_r.report_id")).otherwise(F.col("report_id")).alias("report_id"),
        F.when(has, F.col("_r.reported_at")).otherwise(F.col("reported_at")).alias("reported_at"),
    )


def corrected_feed(dedup: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicated transactions with ``is_fraud`` replaced by the merged label."""
    return (dedup.drop("is_fraud")
            .join(labels.select("trans_num", "is_fraud"), "trans_num", "left")
            .select(*dedup.columns))


def _report_labels(reports: DataFrame) -> DataFrame:
    """Applying reports, each report once."""
    return applying_reports(reports).select("report_id", "trans_num", "reported_at", "label").dropDuplicates(["report_id"])


def _versions(first: DataFrame, reports: DataFrame) -> DataFrame:
    """Version 0 of every transaction from ``first`` (its feed label), then one version per report in order."""
    order = Window.partitionBy("trans_num").orderBy("reported_at", "report_id")
    later = reports.select(
        "trans_num", F.row_number().over(order).cast("int").alias("version"),
        F.col("label").cast("int").alias("label"), F.col("reported_at").alias("valid_from"), "report_id")
    zero = first.select("trans_num", F.lit(0).alias("version"), F.col("label").cast("int").alias("label"),
                        F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("bigint").alias("report_id"))
    following = Window.partitionBy("trans_num").orderBy("version")
    return zero.unionByName(later).select(
        "trans_num", "version", "label", "valid_from", F.lead("valid_from").over(following).alias("valid_to"), "report_id",
        F.lead("version").over(following).isNull().alias("is_current"))


def label_history(feed: DataFrame, reports: DataFrame) -> DataFrame:
    """Every version of each transaction's label: version 0 from the feed, then one per report.

    Reports on unknown transactions are left out.  The version windows run per
    transaction over its reports only.
    """
    first = feed_labels(feed).withColumnRenamed("feed_label", "label")
    return _versions(first, _report_labels(reports).join(first.select("trans_num"), "trans_num", "left_semi"))


def extend_label_history(history: DataFrame, reports: DataFrame) -> DataFrame:
    """Apply ``reports`` to a stored history, as :func:`label_history` builds it.

    Reports that the history holds already add nothing.  Only transactions with
    a new report are numbered anew, so that a late report finds its place in
    time; all others keep their rows as they are.
    """
    known = history.where("version > 0").select("report_id")
    new = (_report_labels(reports).join(history.where("version = 0").select("trans_num"), "trans_num", "left_semi")
           .join(known, "report_id", "left_anti"))
    touched = new.select("trans_num").distinct()
    old = history.join(touched, "trans_num", "left_semi")
    stored = old.where("version > 0").select("report_id", "trans_num", F.col("valid_from").alias("reported_at"), "label")
    return history.join(touched, "trans_num", "left_anti").unionByName(
        _versions(old.where("version = 0").select("trans_num", "label"), stored.unionByName(new)))


def label_disagreement(reports: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Transactions whose current report disagrees with (or has no) feed label."""
    joined = feed_labels(*feeds).join(current_reports(reports), "trans_num")
    return (joined.where(F.col("feed_label").isNull() | (F.col("feed_label") != F.col("label")))
            .select("trans_num", F.col("feed_label").cast("int").alias("feed_label"),
                    F.col("label").cast("int").alias("report_label"), "report_id", "reported_at"))


def orphan_fraud_reports(reports: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Reports naming a transaction found in no feed (NULL names are not orphans)."""
    known = feeds[0].select("trans_num")
    for f in feeds[1:]:
        known = known.unionByName(f.select("trans_num"))
    return reports.where(F.col("trans_num").isNotNull()).join(known.distinct(), "trans_num", "left_anti") \
        .select(*reports.columns)


def chargeback_lag_by_category(silver: DataFrame, reports: DataFrame) -> DataFrame:
    """Days from transaction to its earliest fraud confirmation, per category."""
    confirmed = (reports.where(F.col("trans_num").isNotNull() & (F.col("label") == 1))
                 .groupBy("trans_num").agg(F.min("reported_at").alias("_first_report")))
    lag = (F.unix_micros("_first_report") - F.unix_micros("transaction_timestamp")) / 1e6 / 86400.0
    rows = (silver.where(F.col("transaction_timestamp").isNotNull()).join(confirmed, "trans_num")
            .withColumn("_lag", lag))
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("reports"),
                                        F.avg("_lag").alias("avg_lag_days"),
                                        F.max("_lag").alias("max_lag_days"))


CURRENT_REPORT_SQL = ("SELECT * FROM fraud_reports WHERE trans_num IS NOT NULL AND label IS NOT NULL "
                      "QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY reported_at DESC, report_id DESC) = 1")
LABEL_MERGE_SQL = (
    f"WITH cur AS ({CURRENT_REPORT_SQL}), fl AS (SELECT trans_num, max(is_fraud) AS feed_label FROM card_txns GROUP BY 1) "
    "SELECT fl.trans_num, fl.feed_label, (CASE WHEN cur.report_id IS NOT NULL THEN cur.label ELSE fl.feed_label END)::INTEGER AS is_fraud, "
    "CASE WHEN cur.report_id IS NOT NULL THEN 'report' ELSE 'feed' END AS label_source, cur.report_id, cur.reported_at "
    "FROM fl LEFT JOIN cur ON fl.trans_num = cur.trans_num")
LABEL_HISTORY_SQL = (
    "WITH fl AS (SELECT trans_num, max(is_fraud) AS feed_label FROM card_txns GROUP BY 1), "
    "v AS (SELECT trans_num, 0 AS version, feed_label AS label, NULL::TIMESTAMPTZ AS valid_from, NULL::BIGINT AS report_id FROM fl "
    "UNION ALL SELECT r.trans_num, row_number() OVER (PARTITION BY r.trans_num ORDER BY reported_at, report_id) AS version, "
    "label, reported_at, report_id FROM fraud_reports r WHERE label IS NOT NULL AND r.trans_num IN (SELECT trans_num FROM fl)) "
    "SELECT trans_num, version::INTEGER AS version, label::INTEGER AS label, valid_from, "
    "lead(valid_from) OVER (PARTITION BY trans_num ORDER BY version) AS valid_to, report_id, "
    "lead(version) OVER (PARTITION BY trans_num ORDER BY version) IS NULL AS is_current FROM v")
LABEL_DISAGREEMENT_SQL = (
    f"WITH cur AS ({CURRENT_REPORT_SQL}), fl AS (SELECT trans_num, max(is_fraud) AS feed_label FROM "
    "(SELECT trans_num, is_fraud FROM card_txns UNION ALL SELECT trans_num, is_fraud FROM card_txns_test) GROUP BY 1) "
    "SELECT fl.trans_num, fl.feed_label::INTEGER AS feed_label, cur.label::INTEGER AS report_label, cur.report_id, cur.reported_at "
    "FROM fl JOIN cur ON fl.trans_num = cur.trans_num WHERE fl.feed_label IS NULL OR fl.feed_label <> cur.label")
ORPHAN_FRAUD_REPORTS_SQL = (
    "SELECT * FROM fraud_reports r WHERE trans_num IS NOT NULL AND NOT EXISTS ("
    "SELECT 1 FROM (SELECT trans_num FROM card_txns UNION ALL SELECT trans_num FROM card_txns_test) t "
    "WHERE t.trans_num = r.trans_num)")


def _chargeback_lag_sql() -> str:
    from ledgerlight.operators.cards import _dedup_silver
    return _dedup_silver(
        "SELECT category, count(*)::BIGINT AS reports, avg(lag) AS avg_lag_days, max(lag) AS max_lag_days FROM ("
        "SELECT tx.category, (epoch_us(r.first_report) - epoch_us(tx.ts)) / 1e6 / 86400.0 AS lag FROM tx JOIN ("
        "SELECT trans_num, min(reported_at) AS first_report FROM fraud_reports "
        "WHERE trans_num IS NOT NULL AND label = 1 GROUP BY 1) r ON tx.trans_num = r.trans_num) GROUP BY 1")


CHARGEBACK_LAG_BY_CATEGORY_SQL = _chargeback_lag_sql()


def report_channel_summary(reports: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Per reporting channel (NULL its own): volume, outcome mix, and how many reports
    name a transaction found in a feed."""
    known = feeds[0].select("trans_num")
    for f in feeds[1:]:
        known = known.unionByName(f.select("trans_num"))
    matched = reports.join(known.distinct().withColumn("_known", F.lit(True)), "trans_num", "left")
    agg = matched.groupBy("channel").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("label") == 1, 1)).alias("confirmed"),
        F.count(F.when(F.col("label") == 0, 1)).alias("cleared"),
        F.count(F.when(F.col("label").isNull(), 1)).alias("unlabelled"),
        F.count(F.when(F.col("_known"), 1)).alias("matched_reports"),
    )
    share = F.when(F.col("confirmed") + F.col("cleared") > 0,
                   F.col("confirmed") / (F.col("confirmed") + F.col("cleared")))
    return agg.withColumn("confirmed_share", share)


REPORT_CHANNEL_SUMMARY_SQL = (
    "SELECT channel, count(*)::BIGINT AS reports, count(*) FILTER (WHERE label = 1)::BIGINT AS confirmed, "
    "count(*) FILTER (WHERE label = 0)::BIGINT AS cleared, count(*) FILTER (WHERE label IS NULL)::BIGINT AS unlabelled, "
    "count(*) FILTER (WHERE trans_num IN (SELECT trans_num FROM card_txns UNION SELECT trans_num FROM card_txns_test))::BIGINT "
    "AS matched_reports, CASE WHEN count(*) FILTER (WHERE label IN (0, 1)) > 0 THEN "
    "count(*) FILTER (WHERE label = 1) / count(*) FILTER (WHERE label IN (0, 1)) END AS confirmed_share "
    "FROM fraud_reports GROUP BY 1")


def loss_after_first_report(transactions: DataFrame, feed: DataFrame, reports: DataFrame) -> DataFrame:
    """Per card with a confirmed report, its frauds in all and those after the first such report.

    ``transactions`` has one row per transaction with its time, ``feed`` every
    delivered line.  The later frauds are what blocking the card would have saved.
    """
    first = reports.where("label = 1 AND cc_num IS NOT NULL").groupBy("cc_num").agg(F.min("reported_at").alias("first_report_at"))
    frauds = (transactions.select("trans_num", "cc_num", "amt", "transaction_timestamp")
              .join(label_merge(feed, reports).where("is_fraud = 1").select("trans_num"), "trans_num", "left_semi"))
    late = F.col("transaction_timestamp") > F.col("first_report_at")
    # A card with a large part of all frauds is folded in the map tasks, as the join side is one row per card.
    amount = lambda when: F.coalesce(F.sum(F.when(when, F.col("amt"))), F.lit(0.0))
    is_fraud = F.col("trans_num").isNotNull()
    return first.join(frauds, "cc_num", "left").groupBy("cc_num", "first_report_at").agg(
        F.count(F.when(is_fraud, 1)).alias("frauds"), amount(is_fraud).alias("fraud_amount"),
        F.count(F.when(late, 1)).alias("later_frauds"), amount(late).alias("later_amount"))


def _loss_after_first_report_sql() -> str:
    from ledgerlight.oracle import silver_cte
    both = "(SELECT * FROM card_txns UNION ALL SELECT * FROM card_txns_test)"
    return (
        f"WITH dd AS (SELECT * FROM {both} QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY ingested_at DESC NULLS LAST, "
        f"trans_date_trans_time DESC NULLS LAST, cc_num DESC NULLS LAST, amt DESC NULLS LAST) = 1), silver AS ({silver_cte('dd')}), cur AS ({CURRENT_REPORT_SQL}), "
        f"fl AS (SELECT trans_num, max(is_fraud) AS label FROM {both} GROUP BY 1), "
        "fr AS (SELECT silver.* FROM silver JOIN fl ON fl.trans_num = silver.trans_num LEFT JOIN cur ON cur.trans_num = fl.trans_num "
        "WHERE CASE WHEN cur.report_id IS NOT NULL THEN cur.label ELSE fl.label END = 1), "
        "first AS (SELECT cc_num, min(reported_at) AS at FROM fraud_reports WHERE label = 1 AND cc_num IS NOT NULL GROUP BY 1) "
        "SELECT first.cc_num, first.at AS first_report_at, count(fr.trans_num)::BIGINT AS frauds, coalesce(sum(amt), 0.0) AS fraud_amount, "
        "count(*) FILTER (WHERE transaction_timestamp > first.at)::BIGINT AS later_frauds, "
        "coalesce(sum(amt) FILTER (WHERE transaction_timestamp > first.at), 0.0) AS later_amount "
        "FROM first LEFT JOIN fr ON fr.cc_num = first.cc_num GROUP BY 1, 2")


LOSS_AFTER_FIRST_REPORT_SQL = _loss_after_first_report_sql()
