"""Live fraud alerts: what is remembered of a card, and alerts that later rows can't change."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
from ledgerlight.streaming.alerts import _recent_activity


class _State:
    """Stands in for Spark's state of one card."""

    def __init__(self):
        self.exists, self.get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_recent_activity_does_not_depend_on_batches():
    rnd = np.random.default_rng(2)
    at = pd.Timestamp("2025-11-01") + pd.to_timedelta(np.sort(rnd.choice(400_000, 120, replace=False)), unit="s")
    rows = pd.DataFrame({"trans_num": [f"t{i}" for i in range(120)], "ingested_at": at,
                         "amt": np.where(rnd.random(120) < 0.1, np.nan, rnd.integers(1, 90, 120))})
    for cuts in ([], [60], [1, 2, 90]):
        state, found = _State(), []
        for part in np.split(np.arange(120), cuts):
            found += _recent_activity((1,), iter([rows.iloc[part].sample(frac=1, random_state=1)]), state)
        found = pd.concat(found).reset_index(drop=True)
        for i, row in found.iterrows():
            before = rows[(rows.ingested_at <= row.ingested_at) & (rows.ingested_at >= row.ingested_at - pd.Timedelta(days=1))
                          & (rows.trans_num != row.trans_num)]
            assert (row.txns_24h, row.amount_24h) == (len(before), before.amt.sum())
