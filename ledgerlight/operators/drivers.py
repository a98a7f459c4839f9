"""Which groups of transactions moved the fraud rate between two months.

A group is what agrees in some traits, such as one category late at night.
Frauds are first counted by all traits together; the groups for every choice of
traits are then made from these few counts instead of from the feed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.features import age_group, distance_bucket, utc_date
from ledgerlight.oracle import AGE_GROUP_SQL, DISTANCE_BUCKET_SQL, silver_cte

TRAITS = ["category", "state", "transaction_hour", "age_group", "distance_bucket"]
LEAST_PERCENT = 5


def fraud_rate_drivers(silver: DataFrame, before: str, after: str, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The groups behind the change of the fraud rate from month ``before`` to month ``after`` (``yyyy-MM``, UTC).

    A group is listed if it holds ``least_percent`` or more of one month's
    frauds, so at most a few thousand are.  Its ``contribution`` is its part of
    the later month's fraud rate less its part of the earlier one's.  Where
    groups consist of the same frauds, only the one that names the most traits
    is listed: a trait that all frauds of a group share belongs to its name.
    """
    month = F.date_format(utc_date("transaction_timestamp"), "yyyy-MM")
    timed = silver.withColumn("_month", month).where(F.col("_month").isin(before, after))
    earlier, later, fraud = F.col("_month") == before, F.col("_month") == after, F.col("is_fraud") == 1
    rows_before, rows_after, all_before, all_after = timed.agg(
        F.count_if(earlier), F.count_if(later), F.count_if(earlier & fraud), F.count_if(later & fraud)).first()

    traits = {"age_group": age_group(), "distance_bucket": distance_bucket()}
    counts = timed.where(fraud).withColumns(traits).groupBy(*TRAITS).agg(
        F.count_if(earlier).alias("_before"), F.count_if(later).alias("_after"))
    # Struct copies keep each trait's values, NULL among them, where a group leaves the trait open.
    groups = counts.withColumns({f"_of_{t}": F.struct(t) for t in TRAITS}).cube(*TRAITS).agg(
        F.sum("_before").alias("frauds_before"), F.sum("_after").alias("frauds_after"),
        *[(F.grouping(t) == 0).alias(f"_named_{t}") for t in TRAITS],
        *[(F.min(f"_of_{t}") != F.max(f"_of_{t}")).alias(f"_varies_{t}") for t in TRAITS])
    for t in TRAITS:
        groups = groups.where(F.col(f"_named_{t}") | F.col(f"_varies_{t}"))
    large = [(F.col(f"frauds_{n}") > 0) & (F.col(f"frauds_{n}") * 100 >= least_percent * total)
             for n, total in (("before", all_before), ("after", all_after))]
    names = F.concat_ws("+", *[F.when(F.col(f"_named_{t}"), F.lit(t)) for t in TRAITS])
    part = lambda frauds, rows: F.col(frauds) / F.lit(rows) if rows else F.lit(0.0)
    listed = groups.where(large[0] | large[1]).withColumn("traits", names).where("traits != ''").withColumn(
        "contribution", part("frauds_after", rows_after) - part("frauds_before", rows_before))
    rank = F.rank().over(Window.orderBy(F.abs("contribution").desc()))
    return listed.select("traits", *TRAITS, "frauds_before", "frauds_after", "contribution", rank.alias("rank"))


def fraud_rate_drivers_sql(before: str, after: str) -> str:
    """Every choice of traits is grouped on its own, and groups are compared by the frauds they hold."""
    groups = []
    for n in range(1, len(TRAITS) + 1):
        for named in combinations(TRAITS, n):
            columns = ", ".join(t if t in named else f"NULL AS {t}" for t in TRAITS)
            groups.append(f"SELECT '{'+'.join(named)}' AS traits, {n} AS named, {columns}, list(id ORDER BY id) AS ids, "
                          f"count(*) FILTER (month = '{before}') AS frauds_before, count(*) FILTER (month = '{after}') AS frauds_after "
                          f"FROM tx WHERE is_fraud = 1 GROUP BY {', '.join(named)}")
    return f"""
WITH tx AS (SELECT category, state, transaction_hour, {AGE_GROUP_SQL} AS age_group, {DISTANCE_BUCKET_SQL} AS distance_bucket, is_fraud,
                   strftime(ts, '%Y-%m') AS month, row_number() OVER () AS id
            FROM ({silver_cte()}) WHERE strftime(ts, '%Y-%m') IN ('{before}', '{after}')),
totals AS (SELECT count(*) FILTER (month = '{before}') AS rows_before, count(*) FILTER (month = '{after}') AS rows_after,
                  count(*) FILTER (month = '{before}' AND is_fraud = 1) AS all_before,
                  count(*) FILTER (month = '{after}' AND is_fraud = 1) AS all_after FROM tx),
groups AS ({" UNION ALL ".join(groups)}),
listed AS (SELECT *, coalesce(frauds_after / nullif(rows_after, 0), 0) - coalesce(frauds_before / nullif(rows_before, 0), 0) AS contribution
           FROM groups, totals WHERE (frauds_before > 0 AND frauds_before * 100 >= {LEAST_PERCENT} * all_before)
                                  OR (frauds_after > 0 AND frauds_after * 100 >= {LEAST_PERCENT} * all_after)
           QUALIFY row_number() OVER (PARTITION BY ids ORDER BY named DESC) = 1)
SELECT traits, {", ".join(TRAITS)}, frauds_before::BIGINT AS frauds_before, frauds_after::BIGINT AS frauds_after, contribution,
       rank() OVER (ORDER BY abs(contribution) DESC)::INTEGER AS rank FROM listed
"""
