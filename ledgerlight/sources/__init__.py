"""Sources and sinks: landing CSV, Parquet layers, published tables."""

from ledgerlight.sources.files import csv_scan, parquet_overwrite, parquet_scan, write_csv
from ledgerlight.sources.sinks import TableSink
from ledgerlight.sources.tables import feed_path, load_feed, load_reports

__all__ = ["csv_scan", "parquet_overwrite", "parquet_scan", "write_csv", "TableSink",
           "feed_path", "load_feed", "load_reports"]
