"""Marts for date ranges from daily summaries, against the feed itself."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgerlight.functions.features import utc_date
from ledgerlight.operators.marts import MARTS, STACKED_COLUMNS, stacked_marts
from ledgerlight.plans import reports, runs
from tests.compare import _close, rows_of_spark


def _same(found, silver):
    got, want = rows_of_spark(found.select(*STACKED_COLUMNS)), rows_of_spark(stacked_marts(silver))
    assert len(got) == len(want) and all(_close(g, w, 1e-9) for g, w in zip(got, want))


def test_counts_are_exact_and_estimates_close(spark, sf_mid):
    silver = reports.silver_of(spark, sf_mid).where("transaction_timestamp is not null").cache()
    found = runs.marts_for_date_range(spark, sf_mid).cache()
    keys = F.array(*[F.struct(F.lit(name).alias("mart"), (F.col(key) if make is None else make()).cast("string").alias("key"))
                     for name, (key, make, _) in MARTS.items()])
    for start, end in runs.DATE_RANGES:
        part = silver.where(utc_date("transaction_timestamp").between(F.lit(start), F.lit(end)))
        answer = found.where((F.col("range_start") == F.lit(start)) & (F.col("range_end") == F.lit(end)))
        _same(answer, part)
        exact = part.select("cc_num", "amt", F.inline(keys)).groupBy("mart", "key").agg(
            F.countDistinct("cc_num").alias("cards"), F.sort_array(F.collect_list("amt")).alias("amounts"))
        truth = {(r.mart, r["key"]): (r.cards, r.amounts) for r in exact.collect()}
        for row in answer.collect():
            cards, amounts = truth[row.mart, row["key"]]
            assert abs(row.approx_cards - cards) <= max(1, 0.05 * cards)
            slack = 0.01 * len(amounts) + 1
            for value, q in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
                if not amounts:
                    assert value is None
                else:
                    assert sum(a < value for a in amounts) <= q * len(amounts) + slack
                    assert sum(a <= value for a in amounts) >= q * len(amounts) - slack
    silver.unpersist()
    found.unpersist()
