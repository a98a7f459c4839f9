"""Connected components of a graph given as an edge list.

Alternates two star contractions: every node first hands its larger neighbours
to its smallest neighbour, then its smaller neighbours.  Long chains halve in
each pass, so the number of rounds grows with the logarithm of the longest
path and needs no cap.  Only one summary row per round reaches Spark's driver
program.  Per-node minima are checkpointed before they are joined back, which
lets adaptive execution split the partition of a hub with very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _summary(edges: DataFrame) -> tuple:
    # A decimal sum: adding many 64-bit hashes must not overflow under ANSI mode.
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an edge; ``component`` is its smallest node.

    Edges have no direction.  Loops and edges with a NULL end connect nothing
    and are left out, so a node that has only such edges is not returned.
    """
    a, b = F.col(left), F.col(right)
    edges = cut_lineage(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = _summary(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = cut_lineage(both.groupBy("u").agg(F.min("v").alias("low")))
        hung = cut_lineage(edges.join(lowest.withColumnRenamed("u", "v"), "v")
                           .select("u", F.least("v", "low").alias("v")).distinct())
        lowest = cut_lineage(hung.groupBy("u").agg(F.min("v").alias("low")))
        moved = (hung.join(lowest, "u").where(F.col("v") != F.col("low"))
                 .select(F.col("v").alias("u"), F.col("low").alias("v")))
        edges = cut_lineage(moved.unionByName(lowest.withColumnRenamed("low", "v")).distinct())
        after = _summary(edges)
        if after == before:
            break
        before = after
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
