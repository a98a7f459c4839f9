"""Amount distributions, quantiles and label-stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def amount_histogram(silver: DataFrame) -> DataFrame:
    """Power-of-two amount bins: ``bin_low = 2^floor(log2(amt))`` for positive amounts.

    NULL, zero and negative amounts share the row whose ``bin_low`` is NULL.
    """
    amt = F.col("amt")
    bin_low = F.when(amt > 0, F.pow(F.lit(2.0), F.floor(F.log2(amt))))
    return (silver.withColumn("bin_low", bin_low.cast("double"))
            .groupBy("bin_low")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("bigint").alias("fraud_rows")))


def approx_amount_quantiles_by_category(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile amounts per category.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    about ``1/accuracy``), merged across partitions, so a hot category costs no
    more memory than a small one.
    """
    q = F.percentile_approx("amt", [0.5, 0.9, 0.99], accuracy)
    agg = (silver.where(F.col("amt").isNotNull()).groupBy("category")
           .agg(F.count("amt").alias("n"), q.alias("_q")))
    return agg.select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def median_amount_by_category(silver: DataFrame) -> DataFrame:
    """Exact median amount per category (mean of the two middle values for even counts).

    Spark's exact ``median`` aggregates counts per distinct amount, so memory
    follows the number of distinct amounts in a category, not its row count.
    """
    return silver.groupBy("category").agg(F.count("amt").alias("amounts"),
                                          F.median("amt").cast("double").alias("median_amount"))


def stratified_sample_by_label(feed: DataFrame, fractions: dict[int, float] | None = None,
                               seed: int = 42) -> DataFrame:
    """Keep each row with the chance given for its label; rows with a NULL label never.

    A row's chance is drawn from a hash of its values and the seed, so the same
    rows are kept however the input is split into files and tasks.  Exact copies
    are numbered, and the number is hashed too, so each is kept or not by itself.
    """
    fractions = fractions if fractions is not None else {1: 1.0, 0: 0.01}
    columns = [F.col(f"`{c}`") for c in feed.columns]
    copies = feed.where(F.col("is_fraud").isin(list(fractions))).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    draw = F.pmod(F.xxhash64(F.lit(seed), *columns, "_copy"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    chance = F.coalesce(*[F.when(F.col("is_fraud") == label, F.lit(float(share))) for label, share in fractions.items()])
    return numbered.where(draw < chance).select(*columns)


AMOUNT_HISTOGRAM_SQL = (
    "SELECT CASE WHEN amt > 0 THEN pow(2.0, floor(log2(amt))) END AS bin_low, count(*)::BIGINT AS rows, "
    "coalesce(sum(is_fraud), 0)::BIGINT AS fraud_rows FROM card_txns GROUP BY 1")
MEDIAN_AMOUNT_BY_CATEGORY_SQL = (
    "SELECT category, count(amt)::BIGINT AS amounts, median(amt)::DOUBLE AS median_amount "
    "FROM card_txns GROUP BY 1")
