"""Job runs over a folder of feed tables, writing their layers under the checkpoint root.

Each function takes ``(spark, data_dir)``, treats the Parquet feed in
``data_dir`` as bronze, writes its own layers into a new folder under the
session's ``spark.checkpoint.dir`` and returns the written result read back.
They are the end-to-end forms of the jobs in :mod:`ledgerlight.plans.jobs`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.features import enrich, transaction_timestamp, utc_date
from ledgerlight.operators import graph, hot_spots, labels, marts, models
from ledgerlight.operators.dedup import dedup_transactions
from ledgerlight.operators.known_frauds import known_fraud_history as history_of
from ledgerlight.operators.known_frauds import with_changes
from ledgerlight.plans import date_ranges, jobs
from ledgerlight.plans.mart_history import add_days, read_history
from ledgerlight.plans.reports import AS_OF, dedup_silver_of, latest_of, silver_of
from ledgerlight.session import join_path, run_folder
from ledgerlight.sources.files import parquet_overwrite, parquet_scan
from ledgerlight.sources.sinks import TableSink
from ledgerlight.sources.tables import HOLDOUT_FEED, TRAIN_FEED, feed_path, load_feed, load_reports

DATE_RANGES = [(dt.date(2025, 1, 1), dt.date(2025, 10, 31)), (dt.date(2025, 3, 15), dt.date(2025, 4, 14)),
               (dt.date(2025, 10, 25), dt.date(2025, 10, 31))]


def silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "silver")
    return jobs.silver_enrich(spark, feed_path(data_dir, TRAIN_FEED), join_path(root, "silver"), AS_OF)


def gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written from the feed, then the five marts; returns the five marts stacked."""
    layers = jobs.Layers.under(run_folder(spark, "gold"))
    jobs.silver_enrich(spark, feed_path(data_dir, TRAIN_FEED), layers.silver, AS_OF)
    return marts.stack(jobs.gold_marts(spark, layers.silver, layers.gold))


def catalog_sink(spark: SparkSession, root: str, database: str = "fraud_detection_analytics") -> TableSink:
    return TableSink(mode="catalog", format="parquet", database=database, location=join_path(root, "published"))


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marts published to session-catalog tables."""
    root = run_folder(spark, "publish")
    layers = jobs.Layers.under(root)
    jobs.silver_enrich(spark, feed_path(data_dir, TRAIN_FEED), layers.silver, AS_OF)
    jobs.gold_marts(spark, layers.silver, layers.gold)
    return jobs.publish_marts(spark, layers.gold, catalog_sink(spark, root))


def validated_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = jobs.Layers.under(run_folder(spark, "validated"))
    return jobs.validated_silver(spark, feed_path(data_dir, TRAIN_FEED), layers.silver, layers.quarantine, AS_OF)


def dedup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated transaction table, written and read back."""
    path = join_path(run_folder(spark, "dedup"), "transactions_dedup")
    parquet_overwrite(dedup_transactions(load_feed(spark, data_dir)), path)
    return parquet_scan(spark, path)


def label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label table built from the feed, then upserted with the reports."""
    root = run_folder(spark, "labels")
    feed, reports = load_feed(spark, data_dir), load_reports(spark, data_dir)
    base = join_path(root, "v0")
    no_reports = reports.where(F.lit(False))
    parquet_overwrite(labels.label_merge(feed, no_reports), base)
    corrected = join_path(root, "v1")
    parquet_overwrite(labels.upsert_labels(parquet_scan(spark, base), reports), corrected)
    return parquet_scan(spark, corrected)


def label_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label history: a stored table of feed labels, extended by the reports."""
    root = run_folder(spark, "label-history")
    feed, reports = load_feed(spark, data_dir), load_reports(spark, data_dir)
    base, extended = join_path(root, "v0"), join_path(root, "v1")
    parquet_overwrite(labels.label_history(feed, reports.where(F.lit(False))), base)
    parquet_overwrite(labels.extend_label_history(parquet_scan(spark, base), reports), extended)
    return parquet_scan(spark, extended)


def known_fraud_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction of both feeds, the frauds known on its card and merchant at that moment."""
    columns = ["trans_num", "ingested_at", "cc_num", "merchant", "trans_date_trans_time"]
    both = load_feed(spark, data_dir, TRAIN_FEED).select(*columns).unionByName(load_feed(spark, data_dir, HOLDOUT_FEED).select(*columns))
    latest = dedup_transactions(both)
    timed = latest.withColumn("transaction_timestamp", transaction_timestamp(latest))
    path = join_path(run_folder(spark, "known-frauds"), "transactions")
    parquet_overwrite(with_changes(timed, load_reports(spark, data_dir)), path)
    return history_of(parquet_scan(spark, path))


def fraud_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places around which fraud hits the most cards; transactions and card counts are stored as they are read again."""
    root = run_folder(spark, "hot-spots")
    paths = [join_path(root, name) for name in ("transactions", "cards")]
    parquet_overwrite(latest_of(spark, data_dir, "cc_num", "merch_lat", "merch_long", "amt", "is_fraud"), paths[0])
    transactions = parquet_scan(spark, paths[0])
    parquet_overwrite(hot_spots.cards_around(transactions), paths[1])
    return hot_spots.fraud_hot_spots(transactions, parquet_scan(spark, paths[1]))


def marts_for_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five marts for ten months, for 31 days across two months and for one week, from daily summaries."""
    root = run_folder(spark, "daily-summaries")
    date_ranges.add_summaries(silver_of(spark, data_dir), root, "training")
    return date_ranges.marts_for_date_ranges(spark, root, DATE_RANGES)


def corrected_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five marts over deduplicated transactions with labels corrected by the reports."""
    layers = jobs.Layers.under(run_folder(spark, "corrected"))
    feed, reports = load_feed(spark, data_dir), load_reports(spark, data_dir)
    corrected = labels.corrected_feed(dedup_transactions(feed), labels.label_merge(feed, reports))
    parquet_overwrite(enrich(corrected, AS_OF), layers.silver)
    return marts.stack(jobs.gold_marts(spark, layers.silver, layers.gold))


def daily_mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marts of every day with arrivals: all days but the last are filled in at once, the last is added on its own."""
    root = run_folder(spark, "mart-history")
    lines, reports = load_feed(spark, data_dir), load_reports(spark, data_dir)
    arrivals = lines.select(F.col("ingested_at").alias("at")).union(reports.select("reported_at"))
    last_day = F.lit(arrivals.agg(F.max(utc_date("at"))).first()[0])
    for is_part in (lambda day: day < last_day, lambda day: day == last_day):
        add_days(spark, lines.where(is_part(utc_date("ingested_at"))), reports.where(is_part(utc_date("reported_at"))), root)
    return read_history(spark, root)


def _model_inputs(spark: SparkSession, silver: DataFrame, path: str) -> DataFrame:
    """What the fraud model reads of ``silver``, stored, so that times, distances and latest deliveries are worked out once."""
    parquet_overwrite(silver.select(*models.SILVER_INPUTS), path)
    return parquet_scan(spark, path)


def fraud_model_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the training feed, store the model, report ROC AUC on the holdout feed."""
    root = run_folder(spark, "fraud-model")
    training = _model_inputs(spark, silver_of(spark, data_dir, TRAIN_FEED), join_path(root, "training"))
    model = models.train_fraud_model(training, join_path(root, "model"))
    return models.evaluate(model, _model_inputs(spark, silver_of(spark, data_dir, HOLDOUT_FEED), join_path(root, "holdout")))


def fraud_scoring_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every holdout transaction (latest delivery) and write the scores to a table."""
    root = run_folder(spark, "fraud-scores")
    training = _model_inputs(spark, silver_of(spark, data_dir, TRAIN_FEED), join_path(root, "training"))
    model = models.train_fraud_model(training, join_path(root, "model"))
    holdout = _model_inputs(spark, dedup_silver_of(spark, data_dir, HOLDOUT_FEED), join_path(root, "holdout"))
    scores = models.score(model, holdout).select("trans_num", F.col("fraud_score").cast("double"))
    path = join_path(root, "scores")
    parquet_overwrite(scores, path)
    return parquet_scan(spark, path)


def card_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.card_kmeans_segments(silver_of(spark, data_dir))


def fraud_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.fraud_ring_components(load_feed(spark, data_dir))


def merchant_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.merchant_risk_propagation(load_feed(spark, data_dir))


def _sql():
    from ledgerlight.operators.cards import _dedup_sql
    from ledgerlight.operators.labels import LABEL_MERGE_SQL
    from ledgerlight.operators.marts import stacked_marts_sql
    from ledgerlight.oracle import silver_cte
    from ledgerlight.schema import FEATURE_COLUMNS, TRANSACTION_COLUMNS
    cols = ", ".join(f'"{c}"' for c in TRANSACTION_COLUMNS + FEATURE_COLUMNS)
    silver = f"WITH silver AS ({silver_cte('card_txns')}) SELECT {cols} FROM silver"
    corrected = (f"WITH dd AS ({_dedup_sql()}), lm AS ({LABEL_MERGE_SQL}), "
                 "card_txns_corrected AS (SELECT dd.* REPLACE (lm.is_fraud AS is_fraud) "
                 "FROM dd JOIN lm ON dd.trans_num = lm.trans_num) ")
    stacked = stacked_marts_sql("card_txns_corrected")
    assert stacked.startswith("WITH ")
    return silver, corrected + ", " + stacked[len("WITH "):]


SILVER_ENRICH_SQL, CORRECTED_MARTS_SQL = _sql()
