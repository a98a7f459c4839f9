"""Column expressions: per-row features of a transaction."""

from ledgerlight.functions.features import (
    AGE_BOUNDS, AGE_LABELS, DISTANCE_BOUNDS, DISTANCE_LABELS, EARTH_RADIUS_KM,
    age_group, bucketize, customer_age, distance_bucket, enrich, haversine_km,
    night_flag, parse_utc_timestamp, utc_date, utc_hour, utc_weekday,
)

__all__ = [
    "AGE_BOUNDS", "AGE_LABELS", "DISTANCE_BOUNDS", "DISTANCE_LABELS", "EARTH_RADIUS_KM",
    "age_group", "bucketize", "customer_age", "distance_bucket", "enrich", "haversine_km",
    "night_flag", "parse_utc_timestamp", "utc_date", "utc_hour", "utc_weekday",
]
