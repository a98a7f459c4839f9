"""Properties of the distance and banding expressions over generated values."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlight.functions.features import (
    AGE_LABELS, DISTANCE_LABELS, EARTH_RADIUS_KM, age_group, distance_bucket, haversine_km,
)

lat = st.floats(min_value=-90, max_value=90, allow_nan=False)
lon = st.floats(min_value=-180, max_value=180, allow_nan=False)
points = st.lists(st.tuples(lat, lon, lat, lon), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(points)
def test_haversine_symmetric_and_bounded(spark, pts):
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    rows = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y"),
                     haversine_km("a", "b", "a", "b").alias("z")).collect()
    for r in rows:
        if math.isnan(r.x):
            continue
        assert math.isclose(r.x, r.y, rel_tol=1e-9, abs_tol=1e-6)
        assert -1e-9 <= r.x <= math.pi * EARTH_RADIUS_KM + 1e-6
        assert r.z == 0.0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-1e4, max_value=1e5, allow_nan=False), min_size=2, max_size=40))
def test_bands_are_monotone(spark, values):
    df = spark.createDataFrame([(v, int(v)) for v in values], "d double, a int")
    rows = df.select("d", "a", distance_bucket("d").alias("db"), age_group("a").alias("ag")).collect()
    by_d = sorted(rows, key=lambda r: r.d)
    by_a = sorted(rows, key=lambda r: r.a)
    ranks_d = [DISTANCE_LABELS.index(r.db) for r in by_d]
    ranks_a = [AGE_LABELS.index(r.ag) for r in by_a]
    assert ranks_d == sorted(ranks_d) and ranks_a == sorted(ranks_a)
