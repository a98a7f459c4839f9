"""Per-row features on hand-made edge rows: hour and age boundaries, NULLs, malformed text."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlight.functions.features import (
    age_group, bucketize, distance_bucket, enrich, haversine_km, parse_utc_timestamp,
    utc_date, utc_hour, utc_weekday,
)
from ledgerlight.operators.marts import fraud_by_category

# Edge rows written for these tests (not real transactions).
EDGE_ROWS = [
    (0, "2024-01-01 00:00:00", "food", 10.0, "MA", 0.0, 0.0, "2002-12-31", 0.0, 0.0, 0),
    (1, "2024-01-01 05:59:59", "food", 30.0, "MA", 0.0, 0.0, "2001-12-31", 0.0, 0.05, 1),
    (2, "2024-01-01 06:00:00", "food", None, "NY", 0.0, 0.0, "1992-06-15", 0.0, 0.2, 0),
    (3, "2024-01-01 21:59:59", "air, rail", 100.0, "NY", 0.0, 0.0, "1991-06-15", 1.0, 0.0, 1),
    (4, "2024-01-01 22:00:00", "air, rail", 300.0, "NY", 0.0, 179.0, "1977-06-15", 0.0, -179.0, None),
    (5, "2024-01-01 23:59:59", "air, rail", 200.0, "CA", 0.0, 0.0, "1976-06-15", 0.0, 180.0, 0),
    (6, "junk", None, 5.0, None, 0.0, 0.0, "junk", None, None, None),
    (7, "2024-01-01 12:00:00", "food", 20.0, "CA", 60.0, 0.0, "2015-01-01", 60.0, 1.0, 0),
]
EDGE_SCHEMA = ("id int, trans_date_trans_time string, category string, amt double, state string, "
               "lat double, long double, dob string, merch_lat double, merch_long double, is_fraud int")

# id -> (hour, night, age, age_group, km, distance_bucket)
EXPECTED = {
    0: (0, 1, 24, "18-24", 0.0, "<10km"),
    1: (5, 1, 25, "25-34", 5.559746, "<10km"),
    2: (6, 0, 34, "25-34", 22.238985, "10-50km"),
    3: (21, 0, 35, "35-49", 111.194927, "50-200km"),
    4: (22, 1, 49, "35-49", 222.389853, ">200km"),
    5: (23, 1, 50, "50+", 20015.086796, ">200km"),
    6: (None, 0, None, "50+", None, ">200km"),
    7: (12, 0, 11, "18-24", 55.596934, "50-200km"),
}


def _edge(spark):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


def _features(spark):
    silver = enrich(_edge(spark), "2026-01-01")
    rows = silver.select("id", "transaction_hour", "is_night_transaction", "customer_age",
                         age_group().alias("g"), "distance_customer_merchant",
                         distance_bucket().alias("b")).collect()
    return {r[0]: tuple(r[1:]) for r in rows}


def _check(got):
    for key, (hour, night, age, group, km, bucket) in EXPECTED.items():
        g = got[key]
        assert g[0] == hour and g[1] == night and g[2] == age and g[3] == group and g[5] == bucket, (key, g)
        if km is None:
            assert g[4] is None
        else:
            assert math.isclose(g[4], km, abs_tol=1e-6), (key, g[4])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_rows(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        _check(_features(spark))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_features_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        _check(_features(spark))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_category_mart_on_edge_rows(spark):
    rows = {r["category"]: r for r in fraud_by_category(enrich(_edge(spark), "2026-01-01")).collect()}
    assert set(rows) == {"food", "air, rail", None}
    food, air, none = rows["food"], rows["air, rail"], rows[None]
    assert (food.total_transactions, food.fraud_transactions, food.avg_amount, food.fraud_rate) == (4, 1, 20.0, 0.25)
    assert (air.total_transactions, air.fraud_transactions, air.avg_amount) == (3, 1, 200.0)
    assert math.isclose(air.fraud_rate, 1 / 3)
    assert (none.total_transactions, none.fraud_transactions, none.avg_amount, none.fraud_rate) == (1, None, 5.0, None)


def test_distance_bucket_boundaries(spark):
    df = spark.createDataFrame([(10.0,), (50.0,), (200.0,), (float("nan"),), (None,), (9.999,)], "d double")
    got = [r[0] for r in df.select(distance_bucket("d")).collect()]
    assert got == ["10-50km", "50-200km", ">200km", ">200km", ">200km", "<10km"]


def test_bucketize_needs_one_more_label():
    with pytest.raises(ValueError):
        bucketize("x", [1, 2], ["a", "b"])


def test_timestamp_parsing_rejects_impossible_dates(spark):
    texts = [" 2025-06-12 04:32:44 ", "2025-02-30 11:00:00", "0000-00-00 00:00:00", "31/03/2025 14:02",
             "yesterday", "", None, "2025-13-01 00:00:00", "2025-04-31 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_utc_timestamp("s"))).collect()]
    assert got[0] == 1749702764
    assert got[1:] == [None] * (len(texts) - 1)


def test_dob_must_be_iso(spark):
    df = spark.createDataFrame([(" 1990-01-01",), ("1990-1-5",), ("unknown",), ("00/00/0000",), ("2030-01-01",)],
                               "dob string")
    from ledgerlight.functions.features import customer_age
    got = [r[0] for r in df.select(customer_age("dob", "2026-01-01")).collect()]
    assert got == [None, None, None, None, -4]


def test_utc_parts(spark):
    df = spark.createDataFrame([("2025-01-05 23:30:00",), ("2025-01-06 00:00:00",)], "s string") \
        .select(parse_utc_timestamp("s").alias("t"))
    rows = df.select(utc_hour("t"), utc_weekday("t"), utc_date("t").cast("string")).collect()
    assert [tuple(r) for r in rows] == [(23, 7, "2025-01-05"), (0, 1, "2025-01-06")]


def test_distance_is_symmetric_and_zero_on_same_point(spark):
    df = spark.createDataFrame([(10.0, 20.0, -30.0, 150.0)], "a double, b double, c double, d double")
    r = df.select(haversine_km("a", "b", "c", "d"), haversine_km("c", "d", "a", "b"),
                  haversine_km("a", "b", "a", "b")).first()
    assert math.isclose(r[0], r[1]) and r[2] == 0.0


def test_extra_columns_pass_through(spark):
    df = _edge(spark).withColumn("extra_note", F.lit("kept"))
    out = enrich(df, "2026-01-01")
    assert out.columns[: len(df.columns)] == df.columns
    assert out.columns[len(df.columns):] == ["transaction_timestamp", "transaction_hour", "customer_age",
                                             "is_night_transaction", "distance_customer_merchant"]
    assert out.count() == df.count()


def test_marts_do_not_depend_on_partitioning(spark, odd_dir):
    from ledgerlight.operators.marts import stacked_marts
    from ledgerlight.sources.tables import load_feed
    silver = enrich(load_feed(spark, odd_dir), "2026-01-01")
    norm = lambda df: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                              for r in df.collect()), key=repr)
    assert norm(stacked_marts(silver.repartition(1))) == norm(stacked_marts(silver.repartition(13, "cc_num")))
