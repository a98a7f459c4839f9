"""Places around which fraud hits the most cards.

Points near each other are found through cells: the globe is laid into a grid
of cubes whose edge is a little longer than the distance asked for, so two near
points always lie in the same or in touching cubes.  Cubes, unlike cells of
latitude and longitude, need no special care at the poles or the 180th meridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.features import EARTH_RADIUS_KM, haversine_km

RADIUS_KM = 50
# Hot spots up to this number are sent to every task (about 100 MB with their cells); more are joined by shuffling.
MOST_SENT = 50_000
_POINT = ["merch_lat", "merch_long"]


def usable_point(lat: str = "merch_lat", long: str = "merch_long") -> Column:
    """True for a point on the globe other than 0, 0, which stands for an unknown place."""
    return F.col(lat).between(-90, 90) & F.col(long).between(-180, 180) & ((F.col(lat) != 0) | (F.col(long) != 0))


def _cubes(km: float, around: bool) -> Column:
    """The cube of each point, or with ``around`` an array of it and its 26 neighbours."""
    # A straight line is shorter than the way over the ground, so ``km`` is enough; 1% covers rounding.
    edge = km * 1.01
    lat, long = F.radians("merch_lat"), F.radians("merch_long")
    axes = [F.floor(F.lit(EARTH_RADIUS_KM) * a / edge) for a in (F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat))]
    side = 2 * math.ceil(EARTH_RADIUS_KM / edge) + 5  # cubes in a row, with room for neighbours
    cube = (axes[0] * side + axes[1]) * side + axes[2]
    steps = (-1, 0, 1)
    return F.array(*[cube + (x * side + y) * side + z for x in steps for y in steps for z in steps]) if around else cube


def near(left: DataFrame, right: DataFrame, km: float, how: str = "inner", extra: Column | None = None) -> DataFrame:
    """Join ``left`` to the rows of ``right`` at most ``km`` away, by ``merch_lat`` and ``merch_long``.

    Columns of ``right`` get the prefix ``near_``.  ``how`` may be ``inner``, or
    ``left_semi``, which returns a row of ``left`` once for each cube with a match.
    """
    asking = left.withColumn("_cube", F.explode(_cubes(km, around=True)))
    there = right.withColumn("_cube", _cubes(km, around=False))
    there = there.select(*[F.col(c).alias(f"near_{c}") for c in there.columns])
    match = (F.col("_cube") == F.col("near__cube")) & (haversine_km(*_POINT, *[f"near_{c}" for c in _POINT]) <= km)
    joined = asking.join(there, match if extra is None else match & extra, how)
    return joined.drop("_cube", "near__cube")


def cards_around(transactions: DataFrame, km: float = RADIUS_KM) -> DataFrame:
    """Every fraud with a usable point and ``cards``, the number of different cards among the frauds near it.

    Frauds of a card at one and the same point are compared once.
    """
    frauds = transactions.where("is_fraud = 1").where(usable_point())
    places = frauds.select(*_POINT).distinct()
    found = near(places, frauds.select("cc_num", *_POINT).distinct(), km).groupBy(*_POINT).agg(F.countDistinct("near_cc_num").alias("cards"))
    return frauds.select("trans_num", *_POINT).join(found, _POINT)


def fraud_hot_spots(transactions: DataFrame, counted: DataFrame, km: float = RADIUS_KM) -> DataFrame:
    """The frauds with more ``cards`` than any other near them, and what happened around each.

    ``counted`` is the result of :func:`cards_around`, which is read several
    times: pass a stored table.  Of frauds with equally many cards, the smallest
    ``trans_num`` counts as more.  No two hot spots are near each other, so
    their number is bounded by the area of the globe, not by the feed.
    """
    ahead = (F.col("near_cards") > F.col("cards")) | ((F.col("near_cards") == F.col("cards")) & (F.col("near_trans_num") < F.col("trans_num")))
    # Only the best fraud of a point can be a hot spot.
    best = counted.groupBy(*_POINT).agg(F.min("trans_num").alias("trans_num"), F.max("cards").alias("cards"))
    beaten = near(best, best, km, "left_semi", ahead).select("trans_num").distinct()
    spots = best.join(beaten, "trans_num", "left_anti").checkpoint()

    # The spots ask for their neighbours, so each transaction stays a single row.
    asking = spots.withColumn("_cube", F.explode(_cubes(km, around=True))).withColumnsRenamed({c: f"spot_{c}" for c in _POINT})
    there = transactions.where(usable_point()).select(*_POINT, "amt", "is_fraud", _cubes(km, around=False).alias("_cube"))
    if spots.count() <= MOST_SENT:
        asking = F.broadcast(asking)
    around = there.join(asking, "_cube").where(haversine_km("spot_merch_lat", "spot_merch_long", *_POINT) <= km)
    fraud = F.col("is_fraud") == 1
    sums = around.groupBy("trans_num", "spot_merch_lat", "spot_merch_long", "cards").agg(
        F.count_if(fraud).alias("frauds"), F.coalesce(F.sum(F.when(fraud, F.col("amt"))), F.lit(0.0)).alias("fraud_amount"),
        F.count(F.lit(1)).alias("transactions"))
    return sums.withColumnsRenamed({f"spot_{c}": c for c in _POINT}).withColumn("fraud_rate", F.col("frauds") / F.col("transactions"))


FRAUD_HOT_SPOTS_SQL = f"""
WITH latest AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY ingested_at DESC, cc_num DESC,
  merch_lat DESC NULLS LAST, merch_long DESC NULLS LAST, amt DESC NULLS LAST, is_fraud DESC NULLS LAST) = 1),
tx AS (SELECT trans_num, cc_num, merch_lat, merch_long, amt, is_fraud, radians(merch_lat) AS phi, radians(merch_long) AS lambda FROM latest
       WHERE merch_lat BETWEEN -90 AND 90 AND merch_long BETWEEN -180 AND 180 AND NOT (merch_lat = 0 AND merch_long = 0)),
pairs AS (
  SELECT a.trans_num, b.trans_num AS other, b.cc_num, b.amt, b.is_fraud,
         pow(sin((b.phi - a.phi) / 2), 2) + cos(a.phi) * cos(b.phi) * pow(sin((b.lambda - a.lambda) / 2), 2) AS h
  FROM tx a, tx b WHERE a.is_fraud = 1 AND {EARTH_RADIUS_KM} * 2 * atan2(sqrt(h), sqrt(1 - h)) <= {RADIUS_KM}),
cards AS (SELECT trans_num, count(DISTINCT cc_num) AS cards FROM pairs WHERE is_fraud = 1 GROUP BY 1),
beaten AS (SELECT p.trans_num FROM pairs p JOIN cards a USING (trans_num) JOIN cards b ON b.trans_num = p.other
           WHERE b.cards > a.cards OR (b.cards = a.cards AND b.trans_num < a.trans_num))
SELECT trans_num, any_value(tx.merch_lat) AS merch_lat, any_value(tx.merch_long) AS merch_long, any_value(cards)::BIGINT AS cards,
       count(*) FILTER (p.is_fraud = 1)::BIGINT AS frauds, coalesce(sum(p.amt) FILTER (p.is_fraud = 1), 0.0) AS fraud_amount,
       count(*)::BIGINT AS transactions, count(*) FILTER (p.is_fraud = 1) / count(*) AS fraud_rate
FROM pairs p JOIN cards USING (trans_num) JOIN tx USING (trans_num)
WHERE trans_num NOT IN (SELECT trans_num FROM beaten) GROUP BY 1
"""
