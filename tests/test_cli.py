"""The command line runs the refresh stage by stage and in one go."""

from __future__ import annotations

import os
import tempfile

from ledgerlight.__main__ import main
from ledgerlight.sources.files import write_csv
from ledgerlight.sources.tables import load_feed


def test_cli_refresh_and_stages(spark, sf_small):
    root = tempfile.mkdtemp(prefix="ledgerlight-cli-")
    landing = os.path.join(root, "landing")
    write_csv(load_feed(spark, sf_small), landing)
    common = ["--root", root, "--as-of", "2026-01-01", "--sink-database", "cli_test",
              "--sink-location", os.path.join(root, "published")]
    assert main(["refresh", "--landing", landing, *common]) == 0
    for stage in ("ingest", "enrich", "marts", "publish"):
        assert main([stage, "--landing", landing, *common]) == 0
    assert spark.table("cli_test.fraud_by_category").count() > 0
    assert main(["ingest", *common]) == 1
