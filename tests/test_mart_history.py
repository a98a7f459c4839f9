"""The history of daily marts, kept up day by day on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from ledgerlight.plans.mart_history import add_days, read_history

AT = lambda day, hour=9: dt.datetime(2025, 12, day, hour)
LINES = ("trans_num string, category string, state string, amt double, dob string, lat double, long double, merch_lat double, "
         "merch_long double, trans_date_trans_time string, is_fraud int, ingested_at timestamp")
REPORTS = "report_id long, trans_num string, reported_at timestamp, label int"


def _line(number, day, category="a", amt=10.0, label=0):
    return (number, category, "NY", amt, "2001-05-05", 40.0, -70.0, 40.0, -70.0, "2025-12-01 08:00:00", label, AT(day))


# "x" is corrected to another category on the 3rd; the report on "z" comes before "z" itself.
DAYS = {1: ([_line("x", 1), _line("y", 1, amt=None, label=None)], []), 2: ([], [(1, "y", AT(2), 1), (2, "z", AT(2), 1), (3, "x", AT(2), None)]),
        3: ([_line("x", 3, "b", 12.0)], []), 5: ([_line("z", 5)], [(4, "y", AT(5), 0)])}


def _rows(marts, mart="fraud_by_category"):
    return sorted((r.run_date.day, r["key"], r.total_transactions, r.fraud_transactions, r.avg_amount) for r in marts.where(f"mart = '{mart}'").collect())


def test_days_one_by_one_at_once_and_repeated(spark):
    root = tempfile.mkdtemp(prefix="ledgerlight-history-")
    frames = {day: (spark.createDataFrame(lines, LINES), spark.createDataFrame(reports, REPORTS)) for day, (lines, reports) in DAYS.items()}
    for day in (1, 2, 3, 5, 5, 3):  # the 5th and the 3rd are run again
        add_days(spark, *frames[day], os.path.join(root, "single"))
    marts = read_history(spark, os.path.join(root, "single"))
    assert _rows(marts) == [(1, "a", 2, 0, 10.0), (2, "a", 2, 1, 10.0), (3, "a", 1, 1, None), (3, "b", 1, 0, 12.0),
                            (5, "a", 2, 1, 10.0), (5, "b", 1, 0, 12.0)]
    assert _rows(marts, "fraud_by_age_group") == [(1, "18-24", 2, 0, None), (2, "18-24", 2, 1, None), (3, "18-24", 2, 1, None), (5, "18-24", 3, 1, None)]
    lines, reports = (spark.createDataFrame([r for day in DAYS.values() for r in day[i]], s) for i, s in enumerate((LINES, REPORTS)))
    at_once = add_days(spark, lines, reports, os.path.join(root, "at-once"))
    assert sorted(map(repr, at_once.collect())) == sorted(map(repr, marts.collect()))
