"""The five marts as each day's run would have published them, kept up day by day.

A transaction changes when a line delivers it again or a report judges it.  A
new day doesn't recount the others: every transaction that changed takes back
its old version, a row of -1, and adds its new one.  The day's sums of these
rows are all that its marts need besides the sums of the days before.

Under ``root`` the history keeps three tables, each with a partition per day:

- ``versions``: what is known of the transactions that changed that day;
- ``changes``: the day's signed sums per mart and key;
- ``marts``: the published rows.

Ages depend on the year in which a day lies, so sums are kept by year of birth
and become age groups only in the marts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.features import age_group, distance_bucket, haversine_km, transaction_timestamp, utc_date, utc_hour
from ledgerlight.operators.marts import FRAUDS, RATE, TOTAL
from ledgerlight.oracle import AGE_GROUP_SQL, DISTANCE_BUCKET_SQL, silver_cte
from ledgerlight.session import join_path

LINE = "line struct<ingested_at:timestamp,category:string,state:string,hour:int,born:int,band:string,amt:double>"
REPORT = "report struct<reported_at:timestamp,report_id:long,label:int>"
VERSIONS = f"trans_num string, {LINE}, feed_label int, {REPORT}, run_date date"
SUMS = ["rows", "labels", "frauds", "amounts", "amount"]
CHANGES = "mart string, key string, rows long, labels long, frauds long, amounts long, amount decimal(38,6), run_date date"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty as long as nothing was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _write_days(df: DataFrame, path: str) -> None:
    """Replace the partitions of the days in ``df`` and leave all others."""
    df.repartition("run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)


def _arrivals(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Per transaction and day of arrival: its latest line, largest feed label and latest report of that day."""
    timed = lines.withColumn("_hour", utc_hour(transaction_timestamp(lines)))
    born = F.year(F.try_to_date("dob", "yyyy-MM-dd"))
    band = distance_bucket(haversine_km("lat", "long", "merch_lat", "merch_long"))
    line = F.struct("ingested_at", "category", "state", F.col("_hour").alias("hour"), born.alias("born"), band.alias("band"), "amt")
    delivered = timed.select("trans_num", utc_date("ingested_at").alias("run_date"), line.alias("line"), F.col("is_fraud").alias("feed_label"))
    judged = reports.where("trans_num is not null and label is not null").select(
        "trans_num", utc_date("reported_at").alias("run_date"), F.struct("reported_at", "report_id", "label").alias("report"))
    return delivered.unionByName(judged, allowMissingColumns=True).groupBy("trans_num", "run_date").agg(
        *[F.max(c).alias(c) for c in ("line", "feed_label", "report")])


def _signed(version: str, sign: int) -> Column:
    """One row per mart for a version of a transaction, counted ``sign`` times."""
    line, label = F.col(f"{version}.line"), F.coalesce(F.col(f"{version}.report.label"), F.col(f"{version}.feed_label"))
    keys = {"fraud_by_category": line["category"], "fraud_by_state": line["state"], "fraud_by_hour": line["hour"],
            "fraud_by_age_group": line["born"], "fraud_by_distance": line["band"]}
    sums = [F.lit(sign).alias("rows"), (F.when(label.isNotNull(), 1).otherwise(0) * sign).alias("labels"),
            (F.coalesce(label, F.lit(0)) * sign).alias("frauds"), (F.when(line["amt"].isNotNull(), 1).otherwise(0) * sign).alias("amounts"),
            (F.coalesce(line["amt"], F.lit(0.0)).cast("decimal(20,6)") * sign).alias("amount")]
    rows = F.array(*[F.struct(F.lit(name).alias("mart"), key.cast("string").alias("key"), *sums) for name, key in keys.items()])
    return F.when(line.isNotNull(), rows).otherwise(F.slice(rows, 1, 0))  # a report may come before its transaction


def add_days(spark: SparkSession, lines: DataFrame, reports: DataFrame, root: str) -> DataFrame:
    """Add the days on which ``lines`` and ``reports`` arrived to the history at ``root``; returns the marts of all days.

    Pass whole days, and days in order: one day's arrivals in a daily run, or
    many days' at once to fill up a history.  No earlier day's feed is read.
    Adding a day again replaces it.
    """
    arrived = _arrivals(lines, reports)
    days = sorted(r[0] for r in lines.select(utc_date("ingested_at")).union(reports.select(utc_date("reported_at"))).distinct().collect())
    if not days:
        return read_history(spark, root)
    paths = {name: join_path(root, name) for name in ("versions", "changes", "marts")}
    earlier = F.col("run_date") < F.lit(days[0])

    known = _table(spark, paths["versions"], VERSIONS).where(earlier).join(arrived.select("trans_num").distinct(), "trans_num", "left_semi")
    # Everything in a version only grows (a later line, a later report), so its latest state is a running maximum.
    so_far = Window.partitionBy("trans_num").orderBy("run_date")
    versions = known.unionByName(arrived).select(
        "trans_num", "run_date", F.struct(*[F.max(c).over(so_far).alias(c) for c in ("line", "feed_label", "report")]).alias("new"))
    versions = versions.withColumn("old", F.lag("new").over(so_far)).where(~earlier)
    _write_days(versions.select("trans_num", "new.*", "run_date"), paths["versions"])
    changed = versions.select("run_date", F.inline(F.concat(_signed("new", 1), _signed("old", -1))))
    _write_days(changed.groupBy("run_date", "mart", "key").agg(*[F.sum(c).alias(c) for c in SUMS]).select(
        "mart", "key", *[F.col(c).cast("decimal(38,6)" if c == "amount" else "long").alias(c) for c in SUMS], "run_date"), paths["changes"])
    _write_days(_marts(_table(spark, paths["changes"], CHANGES), days), paths["marts"])
    return read_history(spark, root)


def _marts(changes: DataFrame, days: list) -> DataFrame:
    """The marts of ``days`` from the signed sums of these and all earlier days."""
    by_key = Window.partitionBy("mart", "key").orderBy("run_date")
    totals = changes.where(F.col("run_date") <= F.lit(days[-1])).select(
        "mart", "key", "run_date", F.lead("run_date").over(by_key).alias("until"), *[F.sum(c).over(by_key).alias(c) for c in SUMS])
    # A total holds from its day to the key's next change.
    held = F.filter(F.array(*map(F.lit, days)), lambda d: (d >= F.col("run_date")) & (F.col("until").isNull() | (d < F.col("until"))))
    daily = totals.where("rows > 0").select("mart", "key", F.explode(held).alias("run_date"), *SUMS)
    age = F.year("run_date") - F.col("key").cast("int")
    key = F.when(F.col("mart") == "fraud_by_age_group", age_group(age)).otherwise(F.col("key")).alias("key")
    sums = daily.groupBy("run_date", "mart", key).agg(*[F.sum(c).alias(c) for c in SUMS])
    frauds = F.when(F.col("labels") > 0, F.col("frauds"))
    average = F.when((F.col("mart") == "fraud_by_category") & (F.col("amounts") > 0), F.col("amount").cast("double") / F.col("amounts"))
    return sums.select("mart", "key", F.col("rows").alias(TOTAL), frauds.alias(FRAUDS), average.alias("avg_amount"),
                       (frauds / F.col("rows")).alias(RATE), "run_date")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """``(run_date, mart, key, measures)`` for every day in the history."""
    marts = _table(spark, join_path(root, "marts"), f"mart string, key string, {TOTAL} long, {FRAUDS} long, avg_amount double, "
                                                    f"{RATE} double, run_date date")
    return marts.select("run_date", *[c for c in marts.columns if c != "run_date"])


DAILY_MART_HISTORY_SQL = f"""
WITH silver AS ({silver_cte()}),
days AS (SELECT DISTINCT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS run_date FROM card_txns
         UNION SELECT CAST(reported_at AT TIME ZONE 'UTC' AS DATE) FROM fraud_reports),
latest AS (
  SELECT run_date, s.* REPLACE (year(run_date) - year(dob_date) AS customer_age),
         max(is_fraud) OVER (PARTITION BY run_date, trans_num) AS feed_label
  FROM days JOIN silver s ON CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) <= run_date
  QUALIFY row_number() OVER (PARTITION BY run_date, trans_num ORDER BY ingested_at DESC, category DESC NULLS LAST, state DESC NULLS LAST,
    transaction_hour DESC NULLS LAST, year(dob_date) DESC NULLS LAST, {DISTANCE_BUCKET_SQL} DESC, amt DESC NULLS LAST) = 1),
judged AS (
  SELECT run_date, trans_num, label FROM days JOIN fraud_reports ON CAST(reported_at AT TIME ZONE 'UTC' AS DATE) <= run_date
  WHERE trans_num IS NOT NULL AND label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_date, trans_num ORDER BY reported_at DESC, report_id DESC) = 1),
corrected AS (SELECT latest.*, coalesce(label, feed_label) AS found FROM latest LEFT JOIN judged USING (run_date, trans_num)),
stacked AS (
  SELECT run_date, found, amt, unnest([
    {{'mart': 'fraud_by_category', 'key': category}}, {{'mart': 'fraud_by_state', 'key': state}},
    {{'mart': 'fraud_by_hour', 'key': transaction_hour::VARCHAR}}, {{'mart': 'fraud_by_age_group', 'key': {AGE_GROUP_SQL}}},
    {{'mart': 'fraud_by_distance', 'key': {DISTANCE_BUCKET_SQL}}}], recursive := true) FROM corrected)
SELECT run_date, mart, key, count(*)::BIGINT AS total_transactions, sum(found)::BIGINT AS fraud_transactions,
       avg(CASE WHEN mart = 'fraud_by_category' THEN amt END) AS avg_amount, sum(found) / count(*) AS fraud_rate
FROM stacked GROUP BY 1, 2, 3
"""
