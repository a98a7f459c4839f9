"""Layer jobs: landing CSV -> bronze -> silver -> gold marts -> published tables.

Each job reads its input layer, writes its output layer replacing earlier
contents, and returns the written table read back.  :func:`full_refresh` runs
them in order; a stage starts only after the one before succeeded, and a
failure is raised as :class:`StageFailed` naming the stage, so later layers
stay as they were.  Rerunning is the recovery: every write is an overwrite, so
two runs equal one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight.functions.features import enrich
from ledgerlight.operators import marts as M
from ledgerlight.operators.quality import with_validation
from ledgerlight.schema import TRANSACTION_SCHEMA
from ledgerlight.session import join_path
from ledgerlight.sources.files import csv_scan, parquet_overwrite, parquet_scan
from ledgerlight.sources.sinks import TableSink

STACKED_TABLE = "all_marts"


@dataclass(frozen=True)
class Layers:
    """Locations of one feed's layers (any Hadoop-compatible URIs)."""

    bronze: str
    silver: str
    gold: str
    quarantine: str | None = None

    @classmethod
    def under(cls, root: str) -> "Layers":
        return cls(bronze=join_path(root, "bronze", "transactions"),
                   silver=join_path(root, "silver", "transactions_clean"),
                   gold=join_path(root, "gold", "fraud_analytics"),
                   quarantine=join_path(root, "silver", "quarantine"))


class StageFailed(RuntimeError):
    """A refresh stage failed; later stages did not run."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage!r} failed: {cause}")
        self.stage = stage


def bronze_ingest(spark: SparkSession, landing: str, bronze: str,
                  schema: T.StructType | None = TRANSACTION_SCHEMA, infer: bool = False) -> DataFrame:
    """Convert landing CSV files to the bronze Parquet table, rows and values unchanged.

    With a declared schema the files are read once; ``schema=None, infer=True``
    reproduces type inference at the cost of a second pass.
    """
    parquet_overwrite(csv_scan(spark, landing, schema=schema, infer=infer), bronze)
    return parquet_scan(spark, bronze)


def silver_enrich(spark: SparkSession, bronze: str, silver: str,
                  as_of: str | dt.date | None = None) -> DataFrame:
    """Append the five features to every bronze row and write silver (a map-only job)."""
    parquet_overwrite(enrich(parquet_scan(spark, bronze), as_of), silver)
    return parquet_scan(spark, silver)


def validated_silver(spark: SparkSession, bronze: str, silver: str, quarantine: str,
                     as_of: str | dt.date | None = None) -> DataFrame:
    """Split bronze into clean silver rows and quarantined rows with their failed checks.

    Both tables are written straight from bronze, and every row goes to exactly
    one of them.  Returns ``(trans_num, ingested_at, valid, reasons)`` for every
    row, as read back from the two.
    """
    checked = with_validation(enrich(parquet_scan(spark, bronze), as_of))
    parquet_overwrite(checked.where("valid").drop("valid", "reasons"), silver)
    parquet_overwrite(checked.where("NOT valid").drop("valid"), quarantine)
    good = parquet_scan(spark, silver).withColumn("reasons", F.array().cast("array<string>"))
    bad = parquet_scan(spark, quarantine)
    return good.select("trans_num", "ingested_at", F.lit(True).alias("valid"), "reasons").unionByName(
        bad.select("trans_num", "ingested_at", F.lit(False).alias("valid"), "reasons"))


def gold_marts(spark: SparkSession, silver: str, gold: str) -> dict[str, DataFrame]:
    """Compute the five marts from silver in one scan and write each to ``gold/<mart>``.

    The stacked result (a few rows per key value) is written first as
    ``gold/all_marts``; every mart is then a filter of that small table, so
    silver is read once instead of five times.
    """
    stacked_path = join_path(gold, STACKED_TABLE)
    parquet_overwrite(M.stacked_marts(parquet_scan(spark, silver)).repartition(1), stacked_path)
    stacked = parquet_scan(spark, stacked_path)
    out = {}
    for name, df in M.split_stacked(stacked).items():
        path = join_path(gold, name)
        parquet_overwrite(df.coalesce(1), path)
        out[name] = parquet_scan(spark, path)
    return out


def read_marts(spark: SparkSession, gold: str) -> dict[str, DataFrame]:
    return {name: parquet_scan(spark, join_path(gold, name)) for name in M.MARTS}


def publish_marts(spark: SparkSession, gold: str, sink: TableSink) -> DataFrame:
    """Copy the five marts to ``sink`` under their own names; returns them stacked, read back."""
    for name, df in read_marts(spark, gold).items():
        sink.write(df, name)
    return M.stack({name: sink.read(spark, name) for name in M.MARTS})


def run_stage(name: str, fn, *args, **kwargs):
    try:
        return fn(*args, **kwargs)
    except Exception as exc:
        raise StageFailed(name, exc) from exc


def refresh_layers(spark: SparkSession, landing: str, layers: Layers, as_of: str | dt.date | None = None,
                   schema: T.StructType | None = TRANSACTION_SCHEMA) -> DataFrame:
    """Ingest, enrich and marts for one feed; returns the stacked marts read back."""
    run_stage("ingest", bronze_ingest, spark, landing, layers.bronze, schema, infer=schema is None)
    run_stage("enrich", silver_enrich, spark, layers.bronze, layers.silver, as_of)
    marts = run_stage("marts", gold_marts, spark, layers.silver, layers.gold)
    return M.stack(marts)


def full_refresh(spark: SparkSession, landing: str, layers: Layers, sink: TableSink,
                 as_of: str | dt.date | None = None,
                 schema: T.StructType | None = TRANSACTION_SCHEMA) -> DataFrame:
    """The daily refresh in one call: CSV to bronze, silver, five marts and published tables."""
    refresh_layers(spark, landing, layers, as_of, schema)
    return run_stage("publish", publish_marts, spark, layers.gold, sink)
