"""Layer jobs: CSV round trip, reruns replace, publishing twice, failing stages stop the refresh."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlight.operators.marts import MARTS
from ledgerlight.plans import jobs
from ledgerlight.sources.files import write_csv
from ledgerlight.sources.sinks import TableSink
from ledgerlight.sources.tables import load_feed


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ledgerlight-job-")


def test_bronze_rerun_replaces(spark, scratch, odd_dir):
    landing = os.path.join(scratch, "landing")
    write_csv(load_feed(spark, odd_dir), landing)
    bronze = os.path.join(scratch, "bronze")
    n1 = jobs.bronze_ingest(spark, landing, bronze).count()
    n2 = jobs.bronze_ingest(spark, landing, bronze).count()
    assert n1 == n2 == load_feed(spark, odd_dir).count()


def test_inferred_bronze_reads_the_same_rows(spark, scratch, odd_dir):
    landing = os.path.join(scratch, "landing")
    write_csv(load_feed(spark, odd_dir), landing)
    inferred = jobs.bronze_ingest(spark, landing, os.path.join(scratch, "bronze"), schema=None, infer=True)
    assert inferred.count() == load_feed(spark, odd_dir).count()


def test_refresh_publish_twice_and_invariants(spark, scratch, odd_dir):
    landing = os.path.join(scratch, "landing")
    write_csv(load_feed(spark, odd_dir), landing)
    layers = jobs.Layers.under(scratch)
    sink = TableSink(mode="catalog", database="refresh_test", location=os.path.join(scratch, "published"))
    first = jobs.full_refresh(spark, landing, layers, sink, "2026-01-01").collect()
    second = jobs.full_refresh(spark, landing, layers, sink, "2026-01-01").collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)
    silver_rows = spark.read.parquet(layers.silver).count()
    assert silver_rows == spark.read.parquet(layers.bronze).count()
    for name in MARTS:
        table = sink.read(spark, name)
        assert table.agg(F.sum("total_transactions")).first()[0] == silver_rows
        assert table.count() == table.select(MARTS[name][0]).distinct().count()


def test_failed_stage_stops_later_stages(spark, scratch):
    layers = jobs.Layers.under(scratch)
    sink = TableSink(mode="catalog", database="refresh_fail", location=os.path.join(scratch, "published"))
    with pytest.raises(jobs.StageFailed) as err:
        jobs.full_refresh(spark, os.path.join(scratch, "no-such-landing"), layers, sink, "2026-01-01")
    assert err.value.stage == "ingest"
    assert not os.path.exists(layers.silver) and not os.path.exists(layers.gold)


def test_format_sink_replaces(spark, scratch, odd_dir):
    layers = jobs.Layers.under(scratch)
    jobs.silver_enrich(spark, f"{odd_dir}/card_txns.parquet", layers.silver, "2026-01-01")
    jobs.gold_marts(spark, layers.silver, layers.gold)
    sink = TableSink(mode="format", format="parquet", options={"path": os.path.join(scratch, "out", "{name}")})
    a = jobs.publish_marts(spark, layers.gold, sink).count()
    b = jobs.publish_marts(spark, layers.gold, sink).count()
    assert a == b > 0


def test_validated_silver_splits_rows(spark, scratch, odd_dir):
    layers = jobs.Layers.under(scratch)
    report = jobs.validated_silver(spark, f"{odd_dir}/card_txns.parquet", layers.silver, layers.quarantine,
                                   "2026-01-01")
    total = load_feed(spark, odd_dir).count()
    silver, quarantine = spark.read.parquet(layers.silver), spark.read.parquet(layers.quarantine)
    assert report.count() == total == silver.count() + quarantine.count()
    assert quarantine.where(F.size("reasons") == 0).count() == 0
    assert "transaction_hour" in silver.columns


def test_refresh_with_inferred_types_gives_the_same_marts(spark, scratch, odd_dir):
    landing = os.path.join(scratch, "landing")
    write_csv(spark.read.parquet(f"{odd_dir}/card_txns.parquet"), landing)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        marts = [jobs.refresh_layers(spark, landing, jobs.Layers.under(os.path.join(scratch, name)), "2026-01-01", **options)
                 for name, options in (("declared", {}), ("inferred", {"schema": None}))]
        declared, inferred = (sorted(map(repr, m.collect())) for m in marts)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert declared == inferred


def test_one_unreadable_value_changes_only_its_own_row(spark, scratch, odd_dir):
    """Made-up unreadable numbers turn their inferred columns into text; the marts are those of a feed with NULLs instead."""
    numbers = ["amt", "is_fraud", "lat", "long", "merch_lat", "merch_long"]
    feed = spark.read.parquet(f"{odd_dir}/card_txns.parquet")
    order = F.dense_rank().over(Window.orderBy("trans_num"))
    marts = []
    for name, broken in (("null", None), ("text", "n/a")):
        rows = feed.withColumn("_n", order).withColumns({c: F.when(F.col("_n") == i + 1, F.lit(broken)).otherwise(F.col(c).cast("string"))
                                                         for i, c in enumerate(numbers)}).drop("_n")
        landing = os.path.join(scratch, name, "landing")
        write_csv(rows, landing)
        marts.append(jobs.refresh_layers(spark, landing, jobs.Layers.under(os.path.join(scratch, name)), "2026-01-01", schema=None))
    rows = [sorted((r.mart, str(r["key"]), r.total_transactions, r.fraud_transactions, round(r.avg_amount or 0, 6)) for r in m.collect()) for m in marts]
    assert rows[0] == rows[1]
