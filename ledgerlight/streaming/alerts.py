"""Fraud alerts on transactions as they arrive, from a model trained beforehand.

A transaction is judged once, at its first arrival, by what is known then: its
own row, the card's profile in the training feed, and what the card did during
the last day.  That last part is kept as state per card and holds one day of
the card's arrivals.  Nothing that arrives later can change an alert.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlight.functions.features import enrich
from ledgerlight.operators.models import fraud_pipeline, row_columns
from ledgerlight.operators.sequence import DAY_SECONDS, trailing_counts
from ledgerlight.session import join_path
from ledgerlight.streaming.jobs import earliest_arrivals

INPUTS = ["log_amt", "amt_clipped", "transaction_hour", "is_night_transaction", "age", "log_distance", "log_city_pop", "is_online",
          "is_refund", "txns_24h", "log_amount_24h", "amt_vs_card", "dist_vs_card"]
FALSE_ALARMS = 0.035
JUDGED_BY = ("trans_num string, cc_num long, ingested_at timestamp, amt double, category string, gender string, city_pop int, "
             "transaction_hour int, customer_age int, is_night_transaction int, distance_customer_merchant double")
COLUMNS = [c.split()[0] for c in JUDGED_BY.split(", ")]


def card_profiles(silver: DataFrame) -> DataFrame:
    """Each card's usual amount and distance."""
    distance = F.col("distance_customer_merchant")
    return silver.groupBy("cc_num").agg(F.avg("amt").alias("usual_amount"), F.avg(F.when(~F.isnan(distance), distance)).alias("usual_distance"))


def _inputs(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """``rows`` with the model's inputs; they already say how many other rows the card had in a day, and for how much."""
    distance = F.col("distance_customer_merchant")
    return rows.join(profiles, "cc_num", "left").withColumns({
        "txns_24h": F.col("txns_24h").cast("double"), "log_amount_24h": F.log1p(F.greatest("amount_24h", F.lit(0.0))),
        "amt_vs_card": F.coalesce(F.col("amt") / F.greatest(F.abs("usual_amount"), F.lit(1.0)), F.lit(1.0)),
        "dist_vs_card": F.coalesce(F.when(~F.isnan(distance), distance) / F.greatest("usual_distance", F.lit(1.0)), F.lit(1.0)),
    }).withColumns(row_columns())


def train_alert_model(feed: DataFrame, path: str, as_of: str | dt.date | None = None) -> None:
    """Train on the labelled transactions of ``feed`` and store model, card profiles and alert threshold under ``path``.

    A fifth of the cards is left out of the training.  Their legitimate
    transactions set the threshold, so that about ``FALSE_ALARMS`` of them
    would be alerted.
    """
    spark = feed.sparkSession
    # Kept, as several steps read it and finding first arrivals shuffles whole transactions.
    silver = enrich(earliest_arrivals(feed), as_of).select(*COLUMNS, "is_fraud").persist(StorageLevel.DISK_ONLY)
    card_profiles(silver).write.mode("overwrite").parquet(join_path(path, "profiles"))
    recent = trailing_counts(silver, "cc_num", {"txns_24h": DAY_SECONDS}, {"amount_24h": DAY_SECONDS}, ts="ingested_at")
    rows = _inputs(silver.join(recent, ["cc_num", "trans_num"]), spark.read.parquet(join_path(path, "profiles"))).where(
        "is_fraud is not null").select(F.col("is_fraud").cast("double").alias("label"), "category_key", "gender_key", *INPUTS,
                                       (F.pmod(F.xxhash64("cc_num"), F.lit(5)) == 0).alias("held_out"))
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        model = fraud_pipeline(max_depth=4, inputs=INPUTS).fit(rows.where("not held_out"))
        model.write().overwrite().save(join_path(path, "model"))
        scores = model.transform(rows.where("held_out and label = 0")).select(vector_to_array("probability")[1].alias("score"))
        threshold = scores.agg(F.percentile_approx("score", 1 - FALSE_ALARMS, 10_000).alias("threshold"))
        threshold.select(F.coalesce("threshold", F.lit(0.5)).alias("threshold")).write.mode("overwrite").parquet(join_path(path, "threshold"))
    finally:
        rows.unpersist()
        silver.unpersist()


def _recent_activity(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The card's new rows in order of arrival, each with the number and amount of its others in the day before."""
    rows = pd.concat(list(batches)).sort_values(["ingested_at", "trans_num"], kind="stable")
    times, amounts = map(np.frombuffer, state.get if state.exists else (b"", b""), ("<i8", "<f8"))
    at = rows["ingested_at"].astype("datetime64[us]").astype("int64").to_numpy()
    times, amounts = np.concatenate([times, at]), np.concatenate([amounts, rows["amt"].fillna(0.0).to_numpy()])
    order = np.argsort(times, kind="stable")
    times, amounts = times[order], amounts[order]
    low, high = np.searchsorted(times, at - DAY_SECONDS * 1_000_000), np.searchsorted(times, at, "right")
    sums = np.concatenate([[0.0], np.cumsum(amounts)])
    rows["txns_24h"] = high - low - 1
    rows["amount_24h"] = sums[high] - sums[low] - rows["amt"].fillna(0.0)
    kept = times >= times[-1] - DAY_SECONDS * 1_000_000
    state.update((times[kept].tobytes(), amounts[kept].tobytes()))
    yield rows.drop_duplicates("trans_num")


def fraud_alerts(stream: DataFrame, path: str, as_of: str | dt.date | None = None) -> DataFrame:
    """``(trans_num, cc_num, ingested_at, fraud_score)`` of every arriving transaction that the model at ``path`` finds suspicious.

    ``stream`` is read in the order of ``ingested_at``.  Repeated deliveries are
    not judged again.
    """
    spark = stream.sparkSession
    threshold = spark.read.parquet(join_path(path, "threshold")).first()[0]
    arrived = enrich(stream, as_of).select(*COLUMNS).groupBy("cc_num").applyInPandasWithState(
        _recent_activity, f"{JUDGED_BY}, txns_24h long, amount_24h double", "times binary, amounts binary", "append",
        GroupStateTimeout.NoTimeout)
    # Rows from Python can't be shuffled as they come; computing a column turns them into Spark's own.
    arrived = arrived.withColumn("txns_24h", F.col("txns_24h").cast("double"))
    judged = _inputs(arrived.dropDuplicates(["trans_num"]), spark.read.parquet(join_path(path, "profiles")))
    scored = PipelineModel.load(join_path(path, "model")).transform(judged)
    return scored.select("trans_num", "cc_num", "ingested_at", vector_to_array("probability")[1].alias("fraud_score")).where(
        F.col("fraud_score") >= threshold)


def alerts_writer(stream: DataFrame, path: str, sink: str, checkpoint: str, as_of: str | dt.date | None = None) -> DataStreamWriter:
    """Append every alert to ``sink`` once; what cards did lately and progress are kept in ``checkpoint``."""
    return (fraud_alerts(stream, path, as_of).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", sink))
