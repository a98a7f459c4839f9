"""Data-quality reports on the transaction feed and the silver validation split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.features import utc_date
from ledgerlight.oracle import with_silver


def data_quality_profile(feed: DataFrame) -> DataFrame:
    """Row, NULL and distinct counts for every column.

    One small aggregate per column, unioned: each reads a single column from
    the columnar scan, so the whole profile reads the table's bytes once and
    shuffles only pre-folded distinct values.  Text compares exactly.
    """
    parts = []
    for name in feed.columns:
        c = F.col(f"`{name}`")
        parts.append(feed.select(c.alias("v")).agg(
            F.count(F.lit(1)).alias("row_count"),
            (F.count(F.lit(1)) - F.count("v")).alias("null_count"),
            F.countDistinct("v").alias("distinct_count"),
        ).select(F.lit(name).alias("column_name"), "row_count", "null_count", "distinct_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def timestamp_mismatch_report(silver: DataFrame) -> DataFrame:
    """Rows whose text time and ``unix_time`` are missing, unreadable or disagree."""
    ts, ux = F.col("transaction_timestamp"), F.col("unix_time")
    issue = (F.when(ts.isNull() & ux.isNull(), "both_missing")
             .when(ts.isNull(), "unparsable_text")
             .when(ux.isNull(), "missing_unix_time")
             .when(F.unix_seconds(ts) != ux, "mismatch"))
    return (silver.select("trans_num", "ingested_at", "transaction_timestamp", "unix_time",
                          issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def late_arrival_report(silver: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """Per UTC arrival day: rows, rows without a time, rows later than a day, worst lag."""
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("transaction_timestamp")
    src = silver.select(utc_date("ingested_at").alias("ingest_date"),
                        F.col("transaction_timestamp").isNull().alias("_unknown"),
                        lag_us.alias("_lag_us"))
    return src.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_unknown"), 1)).alias("unknown_time_rows"),
        F.count(F.when(F.col("_lag_us") > late_after_seconds * 1_000_000, 1)).alias("late_rows"),
        F.floor(F.max("_lag_us") / 1_000_000).cast("bigint").alias("max_lag_seconds"),
    )


# Validation checks, named as they appear in ``reasons`` (alphabetical order).
def _validation_rules() -> list[tuple[str, Column]]:
    def bad_lat(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) < -90) | (F.col(c) > 90)

    def bad_lon(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) < -180) | (F.col(c) > 180)

    return [
        ("bad_dob", F.col("customer_age").isNull()),
        ("bad_label", F.col("is_fraud").isNull() | ~F.col("is_fraud").isin(0, 1)),
        ("bad_location", bad_lat("lat") | bad_lon("long") | bad_lat("merch_lat") | bad_lon("merch_long")),
        ("bad_time", F.col("transaction_timestamp").isNull()),
        ("missing_amount", F.col("amt").isNull()),
        ("missing_category", F.col("category").isNull() | F.col("category").rlike(r"^\s*$")),
    ]


def with_validation(silver: DataFrame) -> DataFrame:
    """Append ``reasons`` (sorted failed checks) and ``valid`` (no failed check); nothing is corrected."""
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in _validation_rules()])))
    return silver.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def validation_report(silver: DataFrame) -> DataFrame:
    return with_validation(silver).select("trans_num", "ingested_at", "valid", "reasons")


DATA_QUALITY_PROFILE_COLUMNS = [
    "trans_num", "trans_date_trans_time", "cc_num", "merchant", "category", "amt", "first", "last",
    "gender", "street", "city", "state", "zip", "lat", "long", "city_pop", "job", "dob", "unix_time",
    "merch_lat", "merch_long", "is_fraud", "src_file", "ingested_at"]
DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS row_count, "
    f"(count(*) - count(\"{c}\"))::BIGINT AS null_count, count(DISTINCT \"{c}\")::BIGINT AS distinct_count "
    f"FROM card_txns" for c in DATA_QUALITY_PROFILE_COLUMNS)
TIMESTAMP_MISMATCH_REPORT_SQL = with_silver(
    "SELECT trans_num, ingested_at, transaction_timestamp, unix_time, issue FROM ("
    "SELECT *, CASE WHEN ts IS NULL AND unix_time IS NULL THEN 'both_missing' "
    "WHEN ts IS NULL THEN 'unparsable_text' WHEN unix_time IS NULL THEN 'missing_unix_time' "
    "WHEN epoch(ts)::BIGINT <> unix_time THEN 'mismatch' END AS issue FROM silver) WHERE issue IS NOT NULL")
LATE_ARRIVAL_REPORT_SQL = with_silver(
    "SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date, count(*)::BIGINT AS rows, "
    "count(*) FILTER (WHERE ts IS NULL)::BIGINT AS unknown_time_rows, "
    "count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 86400000000)::BIGINT AS late_rows, "
    "floor(max(epoch_us(ingested_at) - epoch_us(ts)) / 1000000)::BIGINT AS max_lag_seconds "
    "FROM silver GROUP BY 1")
VALIDATED_SILVER_SQL = with_silver(
    "SELECT trans_num, ingested_at, len(reasons) = 0 AS valid, reasons FROM ("
    "SELECT trans_num, ingested_at, list_filter(["
    "CASE WHEN customer_age IS NULL THEN 'bad_dob' END, "
    "CASE WHEN is_fraud IS NULL OR is_fraud NOT IN (0, 1) THEN 'bad_label' END, "
    "CASE WHEN lat IS NULL OR long IS NULL OR merch_lat IS NULL OR merch_long IS NULL "
    "OR lat < -90 OR lat > 90 OR merch_lat < -90 OR merch_lat > 90 "
    "OR long < -180 OR long > 180 OR merch_long < -180 OR merch_long > 180 THEN 'bad_location' END, "
    "CASE WHEN ts IS NULL THEN 'bad_time' END, "
    "CASE WHEN amt IS NULL THEN 'missing_amount' END, "
    "CASE WHEN category IS NULL OR regexp_full_match(category, '\\s*') THEN 'missing_category' END"
    "], lambda x: x IS NOT NULL) AS reasons FROM silver)")
