"""Leaving out rows before a shuffle that have no partner on the other side.

A sieve is a bitmap of fixed size: one bit for every remainder that a listed
hash leaves.  A row whose bit is clear is certainly not listed and needn't
travel.  A set bit proves nothing, so the join or count that follows still
decides.  The more hashes are listed, the less a sieve holds back, but results
never depend on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.text import pieces

BITS = 1 << 26
PART = 1 << 15  # bits of one bitmap that Spark builds


def sieve(hashes: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The bytes of a sieve over the 64-bit hashes in ``column``; ``bits`` is a multiple of 32768."""
    place = F.pmod(F.col(column), F.lit(bits))
    parts = hashes.select(F.floor(place / PART).cast("int").alias("part"), (place % PART).alias("bit")).groupBy("part").agg(
        F.bitmap_construct_agg("bit"))
    found = np.zeros(bits // 8, np.uint8)
    for part, bitmap in parts.collect():  # bits / 8 bytes in all
        found[part * PART // 8:(part + 1) * PART // 8] = np.frombuffer(bitmap, np.uint8)
    return found


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the signed 64-bit ``hashes`` may be listed."""
    place = hashes % (len(bitmap) * 8)
    return bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1


def with_rows(texts: DataFrame, rows: DataFrame, bitmap: np.ndarray, how: str = "inner") -> DataFrame:
    """``texts`` (``id``, ``print``, ``text``) that pass ``bitmap``, joined with ``rows`` by ``id`` and ``print``.

    Texts travel compressed; ``unpacked`` restores them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in pieces(batches):
            batch = batch.filter(pa.array(passes(bitmap, batch.column("print").to_numpy())))
            packed = [pack(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("print"), pa.array(packed, pa.binary())],
                                             names=["id", "print", "packed"])

    kind = texts.schema["id"].dataType.simpleString()
    packed = texts.mapInArrow(run, f"id {kind}, print long, packed binary")
    rows = rows.withColumnsRenamed({"id": "row_id", "print": "row_print"})
    return packed.join(rows.hint("merge"), F.col("id").eqNullSafe(F.col("row_id")) & (F.col("print") == F.col("row_print")), how).drop(
        "row_id", "row_print")


def unpacked(batch: pa.RecordBatch) -> list[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [unpack(t) for t in batch.column("packed").to_pylist()]
