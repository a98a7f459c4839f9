"""SQL statements of what the queries compute, for checking them with DuckDB.

Each statement runs over the feed tables registered as views under their own
names (``card_txns``, ``card_txns_test``, ``fraud_reports``).  ``SILVER_CTE``
restates the silver features in DuckDB's dialect: ISO text is checked by shape
before parsing because DuckDB's ``strptime`` is laxer than Spark's reader.
"""

from __future__ import annotations

AS_OF = "2026-01-01"


def silver_cte(table: str = "card_txns", as_of: str = AS_OF) -> str:
    """A ``silver`` CTE body over ``table`` with the five features (naive UTC ``ts``)."""
    return f"""
    SELECT *,
      CASE WHEN ts IS NULL THEN NULL ELSE hour(ts) END::INTEGER AS transaction_hour,
      (year(DATE '{as_of}') - year(dob_date))::INTEGER AS customer_age,
      CASE WHEN hour(ts) >= 22 OR hour(ts) <= 5 THEN 1 ELSE 0 END::INTEGER AS is_night_transaction,
      6371.0 * 2 * atan2(sqrt(hav_a), sqrt(1 - hav_a)) AS distance_customer_merchant
    FROM (
      SELECT *,
        ts AT TIME ZONE 'UTC' AS transaction_timestamp,
        sin(radians(merch_lat - lat) / 2) * sin(radians(merch_lat - lat) / 2)
          + cos(radians(lat)) * cos(radians(merch_lat))
            * sin(radians(merch_long - long) / 2) * sin(radians(merch_long - long) / 2) AS hav_a
      FROM (
        SELECT *,
          CASE WHEN regexp_full_match(trim(trans_date_trans_time), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
               THEN try_strptime(trim(trans_date_trans_time), '%Y-%m-%d %H:%M:%S') END AS ts,
          CASE WHEN regexp_full_match(dob, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
               THEN try_strptime(dob, '%Y-%m-%d') END AS dob_date
        FROM {table}
      )
    )
    """


def with_silver(select: str, table: str = "card_txns") -> str:
    return f"WITH silver AS ({silver_cte(table)})\n{select}"


AGE_GROUP_SQL = ("CASE WHEN customer_age < 25 THEN '18-24' WHEN customer_age < 35 THEN '25-34' "
                 "WHEN customer_age < 50 THEN '35-49' ELSE '50+' END")
DISTANCE_BUCKET_SQL = ("CASE WHEN distance_customer_merchant < 10 THEN '<10km' "
                       "WHEN distance_customer_merchant < 50 THEN '10-50km' "
                       "WHEN distance_customer_merchant < 200 THEN '50-200km' ELSE '>200km' END")


def rate_columns(label: str = "is_fraud") -> str:
    return (f"count(*)::BIGINT AS total_transactions, sum({label})::BIGINT AS fraud_transactions")


def fraud_rate_sql(keys: list[str], key_exprs: dict[str, str] | None = None,
                   extra: str = "", table: str = "card_txns") -> str:
    """A grouped fraud-rate statement over silver."""
    key_exprs = key_exprs or {}
    select_keys = ", ".join(f"{key_exprs.get(k, k)} AS {k}" for k in keys)
    groups = ", ".join(str(i + 1) for i in range(len(keys)))
    extra_sql = f", {extra}" if extra else ""
    body = (f"SELECT {select_keys}, {rate_columns()}{extra_sql}, "
            f"sum(is_fraud) / count(*) AS fraud_rate FROM silver GROUP BY {groups}")
    return with_silver(body, table)
