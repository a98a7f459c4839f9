"""Loading the feed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRAIN_FEED = "card_txns"
HOLDOUT_FEED = "card_txns_test"
REPORTS = "fraud_reports"


def feed_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load_feed(spark: SparkSession, data_dir: str, table: str = TRAIN_FEED) -> DataFrame:
    """One transaction feed (training by default) as delivered, repeated rows included."""
    return spark.read.parquet(feed_path(data_dir, table))


def load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud reports received after the transactions."""
    return spark.read.parquet(feed_path(data_dir, REPORTS))
