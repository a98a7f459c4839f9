"""Exact deduplication by composable polynomial fingerprints.

A text is read as a number in base ``BASE``, one digit per byte, modulo two
primes.  Such fingerprints compose: appending a chunk shifts the fingerprint by
the chunk's length and adds the chunk's own, so a very long text is hashed
chunk by chunk in bounded memory.

Texts with equal fingerprints are then compared chunk by chunk.  The comparison
groups equal chunks, so copies fold into one row in the map tasks and a group
of any size never meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.text import ascii_lower, keyed_texts, pieces
from ledgerlight.operators.components import cut_lineage

PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 1_000_003
CHUNK_BYTES = 1 << 20
PRINT = ["bytes", "h0", "h1"]


def _powers(prime: int) -> np.ndarray:
    """``BASE ** i % prime`` for every ``i`` below the chunk length, largest power first."""
    powers = np.ones(1, np.uint64)
    while len(powers) < CHUNK_BYTES:
        step = np.uint64(pow(BASE, len(powers), prime))
        powers = np.concatenate([powers, powers * step % np.uint64(prime)])
    return powers[:CHUNK_BYTES][::-1].copy()


def fingerprint(value: bytes, prime: int, powers: np.ndarray) -> int:
    """``value`` as a number in base ``BASE`` modulo ``prime``, its digits being the bytes plus one."""
    total = 0
    for start in range(0, len(value), CHUNK_BYTES):
        digits = np.frombuffer(value[start:start + CHUNK_BYTES], np.uint8).astype(np.uint64) + np.uint64(1)
        # Products stay below 2**40, so the sum over one chunk stays below 2**60.
        chunk = int(np.dot(digits, powers[CHUNK_BYTES - len(digits):])) % prime
        total = (total * pow(BASE, len(digits), prime) + chunk) % prime
    return total


def _rows(primes: tuple[int, int], with_chunks: bool):
    """A task that returns each row's fingerprint, or one row per chunk of its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = [_powers(p) for p in primes]
        for batch in pieces(batches):
            texts = [(v or b"").lower() for v in batch.column("text").cast(pa.binary()).to_pylist()]
            prints = [(len(t), *(fingerprint(t, p, w) for p, w in zip(primes, powers))) for t in texts]
            if not with_chunks:
                columns = zip(*prints)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), *(pa.array(c, pa.int64()) for c in columns)], names=["id", *PRINT])
                continue
            found = [(*p, i // CHUNK_BYTES, t[i:i + CHUNK_BYTES]) for p, t in zip(prints, texts)
                     for i in range(0, len(t) or 1, CHUNK_BYTES)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in list(zip(*found))[:4]), pa.array([f[4] for f in found], pa.binary())],
                names=[*PRINT, "part", "chunk"])
    return run


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     primes: tuple[int, int] = PRIMES) -> DataFrame:
    """``(id_col, keep_id, group_size, kept)`` for every row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z.  ``keep_id``
    is the largest key among equal texts and ``kept`` marks its row.  NULL texts
    count as empty, and empty texts equal each other.  Rows that repeat a key
    are rows of their own; if they share text and largest key, each is kept.  A
    NULL key is kept only where all keys of its group are NULL.
    """
    texts = keyed_texts(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    prints = cut_lineage(texts.mapInArrow(_rows(primes, False), f"id {kind}, bytes long, h0 long, h1 long"))
    groups = cut_lineage(prints.groupBy(*PRINT).agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                         .where("group_size > 1"))

    # Chunkwise comparison: a group is sound if every part of its texts has one content.
    members = prints.join(groups, PRINT, "left_semi").select(F.col("id").alias("member")).distinct()
    candidates = texts.join(members, F.col("id").eqNullSafe(F.col("member")), "left_semi")
    differing = cut_lineage(
        candidates.mapInArrow(_rows(primes, True), "bytes long, h0 long, h1 long, part long, chunk binary")
        .groupBy(*PRINT, "part", "chunk").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*PRINT, "part").agg(F.count(F.lit(1)).alias("contents"))
        .where("contents > 1").select(*PRINT).distinct().join(groups, PRINT, "left_semi"))
    sound = groups if differing.isEmpty() else groups.join(differing, PRINT, "left_anti")
    keep = F.coalesce("keep_id", "id")
    found = prints.join(sound, PRINT, "left")
    if sound is not groups:
        # Different texts with one fingerprint: group these few by their whole text.
        clashing = prints.join(differing, PRINT, "left_semi").select(F.col("id").alias("member")).distinct()
        whole = texts.join(clashing, F.col("id").eqNullSafe(F.col("member")), "left_semi").select(
            "id", ascii_lower(F.col("text")).alias("norm"))
        by_text = whole.groupBy("norm").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        rest = prints.join(clashing, F.col("id").eqNullSafe(F.col("member")), "left_anti").join(sound, PRINT, "left")
        found = rest.select("id", "keep_id", "group_size").unionByName(
            whole.join(by_text, "norm").select("id", "keep_id", "group_size"))
    return found.select(
        F.col("id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"))
