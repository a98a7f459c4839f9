"""Per-row transaction features as native Spark column expressions.

All expressions stay inside whole-stage code generation: no Python runs per
row.  Times are read and split in UTC through epoch arithmetic, so results do
not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EARTH_RADIUS_KM = 6371.0

# Night runs from 22:00:00 to 05:59:59.
NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 5

# Age groups: first bound the age is below wins; anything else (NULL too) is the last label.
AGE_BOUNDS = [25, 35, 50]
AGE_LABELS = ["18-24", "25-34", "35-49", "50+"]

# Distance bands in km, same rule: exactly 10, 50 or 200 goes to the higher band.
DISTANCE_BOUNDS = [10, 50, 200]
DISTANCE_LABELS = ["<10km", "10-50km", "50-200km", ">200km"]

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(c: str | Column, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Read text as a UTC time in ``fmt`` after trimming spaces; NULL when unreadable.

    The zone is appended to the text, so the instant is the same whatever the
    session time zone.  Impossible dates (Feb 30, month 13) give NULL.
    """
    text = F.concat(F.trim(_col(c)), F.lit(" +0000"))
    return F.try_to_timestamp(text, F.lit(fmt + " Z"))


def transaction_timestamp(df: DataFrame, c: str = "trans_date_trans_time") -> Column:
    """The event time of each row: parsed text, or the column itself if already a timestamp."""
    if isinstance(df.schema[c].dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.col(c).cast(T.TimestampType())
    return parse_utc_timestamp(c)


def utc_hour(ts: str | Column) -> Column:
    """Hour of day 0-23 of a timestamp, in UTC."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp, in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_weekday(ts: str | Column) -> Column:
    """ISO weekday of a timestamp in UTC: 1 Monday to 7 Sunday (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY)
    return (F.pmod(days + 3, F.lit(7)) + 1).cast("int")


def customer_age(dob: str | Column, as_of: str | dt.date | Column | None = None) -> Column:
    """Year of ``as_of`` minus year of birth; the birthday itself is ignored.

    ``dob`` is read as ISO ``yyyy-MM-dd`` (NULL when not a real date).  ``as_of``
    defaults to the current date; pass a fixed date for reproducible results.
    """
    birth = F.try_to_date(_col(dob), DATE_FORMAT)
    if as_of is None:
        ref = F.current_date()
    elif isinstance(as_of, Column):
        ref = as_of
    else:
        ref = F.lit(str(as_of)).cast("date")
    return (F.year(ref) - F.year(birth)).cast("int")


def night_flag(hour: str | Column, start: int = NIGHT_START_HOUR, end: int = NIGHT_END_HOUR) -> Column:
    """1 when the hour is at or after ``start`` or at or before ``end``, else 0 (NULL hour gives 0)."""
    h = _col(hour)
    return F.when((h >= start) | (h <= end), 1).otherwise(0).cast("int")


def haversine_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    NULL when any coordinate is NULL.  Rounding can push ``a`` just above 1 for
    antipodal points, which yields NaN; that is kept rather than clamped.
    """
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lon2) - _col(lon1))
    s_phi, s_lmb = F.sin(dphi / 2), F.sin(dlmb / 2)
    a = s_phi * s_phi + F.cos(phi1) * F.cos(phi2) * s_lmb * s_lmb
    return F.lit(radius_km) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def bucketize(c: str | Column, bounds: list[float], labels: list[str]) -> Column:
    """Label of the first bound the value is below; the last label otherwise.

    NULL and NaN fall through every comparison and get the last label.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    v = _col(c)
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(v < bound, label) if expr is None else expr.when(v < bound, label)
    return expr.otherwise(labels[-1])


def age_group(age: str | Column = "customer_age") -> Column:
    return bucketize(age, AGE_BOUNDS, AGE_LABELS)


def distance_bucket(km: str | Column = "distance_customer_merchant") -> Column:
    return bucketize(km, DISTANCE_BOUNDS, DISTANCE_LABELS)


def _age_of(df: DataFrame, as_of) -> Column:
    if isinstance(df.schema["dob"].dataType, T.DateType):
        ref = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
        return (F.year(ref) - F.year("dob")).cast("int")
    return customer_age("dob", as_of)


def number(df: DataFrame, c: str, kind: str = "double") -> Column:
    """Column ``c`` as a number.  Where inference left a column as text, unreadable values become NULL."""
    return F.col(c).try_cast(kind) if isinstance(df.schema[c].dataType, T.StringType) else F.col(c)


def enrich(df: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Append the five silver features to every row; all input columns pass through.

    One projection over the input: no shuffle, and Catalyst drops any feature a
    downstream query does not use.
    """
    ts = transaction_timestamp(df)
    with_ts = df.withColumn("transaction_timestamp", ts)
    hour = utc_hour("transaction_timestamp")
    return with_ts.withColumns({
        "transaction_hour": hour,
        "customer_age": _age_of(df, as_of),
        "is_night_transaction": night_flag(hour),
        "distance_customer_merchant": haversine_km(*[number(df, c) for c in ("lat", "long", "merch_lat", "merch_long")]),
    })
