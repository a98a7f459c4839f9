"""Command line for the layer jobs: ``python -m ledgerlight <stage> ...`` or via spark-submit.

Stages: ``ingest`` (landing CSV -> bronze), ``enrich`` (bronze -> silver),
``marts`` (silver -> gold), ``publish`` (gold -> table store) and ``refresh``
(all four in order; a stage starts only after the one before succeeded).
Layer folders default to ``<root>/bronze/transactions``,
``<root>/silver/transactions_clean`` and ``<root>/gold/fraud_analytics``.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from ledgerlight.plans import jobs
from ledgerlight.session import build_session
from ledgerlight.sources.sinks import TableSink


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ledgerlight", description=__doc__.splitlines()[0])
    p.add_argument("stage", choices=["ingest", "enrich", "marts", "publish", "refresh"])
    p.add_argument("--root", required=True, help="folder holding the bronze, silver and gold layers")
    p.add_argument("--landing", help="landing CSV folder (ingest, refresh)")
    p.add_argument("--as-of", help="reference date for customer age, yyyy-MM-dd (default: today)")
    p.add_argument("--infer-schema", action="store_true", help="infer CSV types instead of the declared schema")
    p.add_argument("--sink-mode", default="catalog", choices=["catalog", "format"])
    p.add_argument("--sink-format", default="parquet")
    p.add_argument("--sink-database", default="fraud_detection_analytics")
    p.add_argument("--sink-location", help="folder for catalog tables (default: catalog warehouse)")
    p.add_argument("--sink-options", default="{}", help="JSON object of writer options; {name} is the mart name")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.stage in ("ingest", "refresh") and not args.landing:
        print("--landing is required for this stage", file=sys.stderr)
        return 1
    # Reuse a session that is already running (spark-submit, notebooks) with its settings.
    spark = SparkSession.getActiveSession() or build_session("ledgerlight-" + args.stage)
    layers = jobs.Layers.under(args.root)
    sink = TableSink(mode=args.sink_mode, format=args.sink_format, options=json.loads(args.sink_options),
                     database=args.sink_database if args.sink_mode == "catalog" else None,
                     location=args.sink_location)
    schema = None if args.infer_schema else jobs.TRANSACTION_SCHEMA
    if args.stage == "ingest":
        jobs.bronze_ingest(spark, args.landing, layers.bronze, schema, infer=args.infer_schema)
    elif args.stage == "enrich":
        jobs.silver_enrich(spark, layers.bronze, layers.silver, args.as_of)
    elif args.stage == "marts":
        jobs.gold_marts(spark, layers.silver, layers.gold)
    elif args.stage == "publish":
        jobs.publish_marts(spark, layers.gold, sink)
    else:
        jobs.full_refresh(spark, args.landing, layers, sink, args.as_of, schema)
    return 0


if __name__ == "__main__":
    sys.exit(main())
