"""Tables published together or not at all."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlight.plans.release import Releases


def _contents(tables):
    return {name: sorted(r[0] for r in df.collect()) for name, df in tables.items()}


def test_all_tables_change_at_once(spark):
    releases = Releases(tempfile.mkdtemp(prefix="ledgerlight-release-"))
    with pytest.raises(LookupError):
        releases.read(spark)
    tables = lambda n: {name: spark.range(n, n + 2) for name in "abcde"}
    releases.publish(spark, tables(1))
    reading = releases.read(spark)
    failing = tables(5) | {"d": spark.range(2).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id"))}
    with pytest.raises(Exception, match="made up for the test"):
        releases.publish(spark, failing)
    assert _contents(releases.read(spark)) == {name: [1, 2] for name in "abcde"}
    for _ in range(2):
        releases.publish(spark, tables(5))
    assert _contents(releases.read(spark)) == {name: [5, 6] for name in "abcde"}
    assert _contents(reading) == {name: [1, 2] for name in "abcde"}  # who began before stays with that run
