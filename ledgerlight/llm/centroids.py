"""Clustering of vectors around centroids in exact integer arithmetic.

Components are scaled and rounded down to integers, so every run gives the same
clusters, however the rows are spread over tasks.  Which of two centroids is
nearer to a vector is told by the side of their bisecting plane that it lies
on.  The planes of all pairs are computed once a round; a vector then meets the
centroids one after the other, and each test eliminates one of two.  Zero, on
the plane itself, leaves the centroid with the smaller number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.session import run_folder

# Larger components would let squared distances leave 64 bits.
LARGEST = 1 << 27


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normal and threshold of the plane between centroids ``i`` and ``j``; beyond the threshold ``j`` is nearer."""
    squares = (centroids * centroids).sum(axis=1)
    return 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None]


def nearest(vectors: np.ndarray, normals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The number of the nearest centroid of each vector, the smaller of equally near ones."""
    winner = np.zeros(len(vectors), np.int64)
    for rival in range(1, len(normals)):
        side = np.einsum("nd,nd->n", vectors, normals[winner, rival]) - thresholds[winner, rival]
        winner[side > 0] = rival
    return winner


def _unpacked(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("vector").to_pylist()), "<i8").reshape(-1, dimensions)


def _integers(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``(id, vector)`` of the usable rows, written once: every round reads them again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(batch.column("vector").flatten().to_numpy(zero_copy_only=False)).astype("<i8").reshape(-1, dimensions)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([v.tobytes() for v in values], pa.binary())],
                                             names=["id", "vector"])

    scaled = F.transform(F.col(f"`{vector_col}`"), lambda x: x.cast("double") * scale)
    # NaN is larger than any number, so one comparison leaves out all that is not finite.
    usable = (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), scaled.alias("vector")).where(usable)
    kind, path = rows.schema["id"].dataType.simpleString(), run_folder(vectors.sparkSession, "vectors")
    rows.mapInArrow(run, f"id {kind}, vector binary").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _clusters(rows: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """For every centroid with vectors: their number, sum of squared distances and sum by component."""
    normals, thresholds = bisectors(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _unpacked(batch, centroids.shape[1])
            winner = nearest(vectors, normals, thresholds)
            found = []
            for number in np.unique(winner).tolist():
                mine = vectors[winner == number]
                # Python's integers: the sum of many distances may leave 64 bits.
                spread = sum(((mine - centroids[number]) ** 2).sum(axis=1).tolist())
                found += [(number, place, str(total)) for place, total in enumerate((len(mine), spread, *mine.sum(axis=0).tolist()))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int32(), pa.string()))],
                                             names=["cluster", "place", "total"])

    totals = rows.mapInArrow(run, "cluster int, place int, total string").groupBy("cluster", "place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    found: dict[int, dict[int, int]] = {}
    for number, place, total in totals.collect():  # clusters x (dimensions + 2) rows
        found.setdefault(number, {})[place] = int(total)
    return {number: (sums[0], sums[1], [sums[i + 2] for i in range(centroids.shape[1])]) for number, sums in found.items()}


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
                    seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id_col, cluster, distance, cluster_inertia, inertia, centroid)`` for every usable row of ``vectors``.

    A component ``x`` becomes ``floor(scale * x)``.  The vectors whose
    ``seed:id`` has the smallest SHA-256 are the first centroids, fewer if there
    are fewer vectors.  Each of ``rounds`` moves every centroid to the rounded-down
    mean of its vectors; one without vectors stays.  ``distance`` is squared, and
    an inertia is the sum of distances, over the cluster or over all.

    Left out are NULL vectors, those of another length, and those with a
    component that is NULL, not finite, or too large for exact distances
    (``LARGEST`` after scaling).  Rows that repeat are clustered like any others.
    """
    spark = vectors.sparkSession
    rows = _integers(vectors, id_col, vector_col, dimensions, scale)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = rows.orderBy(rank, "vector").limit(clusters).collect()
    if not chosen:
        kind = rows.schema["id"].dataType.simpleString()
        return spark.createDataFrame([], f"`{id_col}` {kind}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid array<long>")
    centroids = np.array([np.frombuffer(r["vector"], "<i8") for r in chosen])
    for _ in range(rounds):
        for number, (count, _, sums) in _clusters(rows, centroids).items():
            centroids[number] = [total // count for total in sums]
    spread = {number: found[1] for number, found in _clusters(rows, centroids).items()}
    normals, thresholds = bisectors(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _unpacked(batch, dimensions)
            winner = nearest(found, normals, thresholds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(winner, pa.int32()), pa.array(((found - centroids[winner]) ** 2).sum(axis=1))],
                names=["id", "cluster", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    # One row a centroid: a table of fixed size, whatever the number of vectors.
    about = spark.createDataFrame([(n, spread[n], sum(spread.values()), centroids[n].tolist()) for n in spread],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    found = rows.mapInArrow(run, f"id {kind}, cluster int, distance long")
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
