"""Removal of passages that repeat word for word, found by recompressing texts.

Recompression replaces neighbouring symbols of a text by one, round after
round: first runs of one word, then neighbours whose seam isn't kept in that
round.  A hash of the two words at a seam decides how long it is kept, and a
symbol is named by a hash of its words.  So every task gives equal passages the
same symbols with the same names, but for the words at their ends, and no
dictionary has to be exchanged.

A window is a passage of the length that counts as a repeat.  Among the symbols
that lie whole in a window with a word on each side, the longest of the highest
round is its anchor.  That depends on nothing outside the window, so equal
windows have equal anchors:

1. Spark counts the names of anchors.  What has an anchor of its own repeats
   nowhere.
2. Neighbouring windows around one anchor form a stretch.  Stretches with a
   shared anchor are kept as digests; equal ones repeat as a whole.
3. Where stretches around one anchor differ, as at the ends of a copied passage,
   the digests of their single windows are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.sieve import passes, sieve, unpacked, with_rows
from ledgerlight.llm.text import keyed_texts, pieces
from ledgerlight.session import run_folder

ROUNDS = 3
ANCHOR_BITS = 1 << 27
BLOCK_WORDS = 1 << 20
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)  # odd, so each has an inverse modulo 2**64
LONG_WORD = 256


def _mixed(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


@lru_cache(maxsize=6)
def _powers(factor: int, size: int) -> np.ndarray:
    """The first powers of ``factor`` modulo 2**64."""
    return np.cumprod(np.full(size, factor, np.uint64))


class Sums:
    """Hashes of any run of ``values``, from running sums of the values times the powers of ``factor``."""

    def __init__(self, values: np.ndarray, factor: int):
        size = 1 << len(values).bit_length()
        self.sums = np.r_[np.uint64(0), np.cumsum(values * _powers(factor, size)[:len(values)])]
        self.inverse = _powers(pow(factor, -1, 1 << 64), size)

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[first]) * self.inverse[first])


class Words:
    """The words of several texts in a row, by hash, with hashes of any run of them."""

    def __init__(self, texts: list[list[bytes]]):
        data = b" ".join(map(b" ".join, texts)) + b" "
        letters = np.frombuffer(data, np.uint8)
        ends = np.flatnonzero(letters == 32)
        starts = np.r_[0, ends[:-1] + 1]
        self.single = Sums(letters + np.uint64(1), FACTORS[0]).hashes(starts, ends)
        # Such sums can't tell some very long regular words apart; a digest can.
        for word in np.flatnonzero(ends - starts > LONG_WORD):
            self.single[word] = int.from_bytes(blake2b(data[starts[word]:ends[word]], digest_size=8).digest())
        self.names, self.digests = (Sums(self.single, f) for f in FACTORS[1:])


def stretches(words: Words, windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For windows that start at ``windows``: places where an anchor's windows begin and end, and the anchor's name.

    A stretch of equal windows, inside a long run of one word, is given twice.
    """
    single = words.single
    joined = single[1:] == single[:-1]  # runs come first
    kept = _mixed(single[:-1] * np.uint64(3) + single[1:] * np.uint64(5))
    first, last = windows.copy(), windows + length - 1  # with no symbol inside, the window stands for itself
    seams = np.r_[0, 0, np.cumsum(~joined)]
    inside = seams[windows + length] - seams[windows + 1]
    run = inside == 0
    run_start = np.maximum.accumulate(np.where(np.r_[True, ~joined], np.arange(len(single)), 0))
    first[run] = last[run] = run_start[windows[run]]
    left = np.flatnonzero(inside > 1)
    for bits in range(ROUNDS, -1, -1):
        seam = np.flatnonzero(~joined & (kept & np.uint64((1 << bits) - 1) == 0)) + 1
        low, high = seam[:-1] - 1, seam[1:]
        fits = high - low < length
        low, high = low[fits], high[fits]
        if not len(low):
            continue
        start = windows[left]
        a, b = np.searchsorted(low, start), np.searchsorted(high, start + length)
        found = a < b
        a, b, where = a[found], b[found], left[found]
        # The longest wins, then the smallest name, then the leftmost.
        order = ((length - (high - low)).astype(np.uint64) << np.uint64(48)) | words.names.hashes(low, high + 1) >> np.uint64(16)
        best = a.copy()
        for step in range(1, int((b - a).max(initial=0))):
            more = np.flatnonzero(a + step < b)
            better = more[order[a[more] + step] < order[best[more]]]
            best[better] = a[better] + step
        first[where], last[where] = low[best], high[best]
        left = left[~found]
    changes = np.r_[True, (first[1:] != first[:-1]) | (last[1:] != last[:-1]) | (windows[1:] != windows[:-1] + 1)]
    begin = np.flatnonzero(changes)
    end = np.r_[begin[1:], len(windows)] - 1
    twice = np.repeat(np.arange(len(begin)), np.where(run[begin] & (end > begin), 2, 1))
    begin, end = begin[twice], end[twice]
    return windows[begin], windows[end], words.names.hashes(first[begin], last[begin] + 1).view(np.int64)


def _parse(length: int, shared: np.ndarray | None):
    """A task that names the anchors of texts; with ``shared`` it describes the stretches whose anchor passes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows, before, texts = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                words = text.split()
                # Anchors depend on their window alone, so blocks of a long text need only share whole windows.
                for start in range(0, len(words) - length + 1, BLOCK_WORDS):
                    rows.append(row)
                    before.append(start)
                    texts.append(words[start:start + BLOCK_WORDS + length - 1])
            if not texts:
                continue
            sizes = np.array([len(t) for t in texts])
            begins, starts = np.cumsum(sizes) - sizes, sizes - length + 1
            owner = np.repeat(np.arange(len(texts)), starts)
            windows = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts) + begins[owner]
            words = Words(texts)
            first, last, anchor = stretches(words, windows, length)
            if shared is None:
                yield pa.RecordBatch.from_arrays([pa.array(anchor)], names=["anchor"])
                continue
            chosen = passes(shared, anchor)
            first, last, anchor = first[chosen], last[chosen], anchor[chosen]
            owner = np.searchsorted(begins, first, "right") - 1
            row = pa.array(np.array(rows)[owner])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(row), batch.column("print").take(row),
                 pa.array(np.array(before)[owner] + first - begins[owner]), pa.array((last - first).astype(np.int32)),
                 pa.array(anchor), pa.array(words.digests.hashes(first, last + length).view(np.int64))],
                names=["id", "print", "first", "more", "anchor", "stretch"])
    return run


def _windows(length: int):
    """A task that gives the digest of every window in the stretches asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "packed"):
            for text, asked in zip(unpacked(batch), batch.column("asked").to_pylist()):
                words = Words([text.split()])
                counts = np.array([a["more"] + 1 for a in asked])
                rows = np.repeat(np.arange(len(asked)), counts)
                offset = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = np.array([a["first"] for a in asked])[rows] + offset
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array([a["anchor"] for a in asked])[rows]), pa.array(np.array([a["stretch"] for a in asked])[rows]),
                     pa.array(offset.astype(np.int32)), pa.array(words.digests.hashes(start, start + length).view(np.int64))],
                    names=["anchor", "stretch", "offset", "window"])
    return run


def _stripped(ids: pa.Array, texts: list[bytes], found: list[list[dict] | None]) -> pa.RecordBatch:
    counts, spans, kept = [], [], []
    for text, places in zip(texts, found):
        words, merged = text.split(), []
        for start, end in sorted((p["start"], p["end"]) for p in places or ()):
            if merged and start <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], end)
            else:
                merged.append({"start": start, "end": end})
        counts.append(len(words))
        spans.append(merged)
        for span in reversed(merged):
            del words[span["start"]:span["end"]]
        kept.append(b" ".join(words))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
         pa.array(kept, pa.binary())], names=["id", "n_words", "spans", "kept"])


def _stored(df: DataFrame) -> DataFrame:
    path = run_folder(df.sparkSession, "passages")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_passages(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, spans, kept)`` for every row of ``docs``.

    Words are what ASCII white space separates.  ``spans`` are the maximal runs
    of words that lie in a window of ``length`` words whose words also stand
    elsewhere, in any row, the same one included; all occurrences go.  ``kept``
    holds the other words, joined by a space, as UTF-8.  NULL texts have no
    words, and texts shorter than a window stay whole.  Repeated rows are
    copies of each other like any others, whatever their keys.
    """
    if length < 4:
        raise ValueError("windows this short hold no symbol between two words")
    texts = keyed_texts(docs, id_col, text_col).select("id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("print", F.xxhash64("text"))
    kind = texts.schema["id"].dataType.simpleString()
    anchors = texts.mapInArrow(_parse(length, None), "anchor long").groupBy("anchor").count().where("count > 1")
    shared = _stored(texts.mapInArrow(
        _parse(length, sieve(anchors, "anchor", ANCHOR_BITS)), f"id {kind}, print long, first long, more int, anchor long, stretch long"))
    kinds = _stored(shared.groupBy("anchor", "stretch").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "print", "first", "more")).alias("one")))
    whole = kinds.where("n > 1").select("anchor", "stretch", F.lit(0).alias("low"), F.col("one.more").alias("high"))

    contested = _stored(kinds.groupBy("anchor").count().where("count > 1").select("anchor"))
    asked = _stored(kinds.join(contested, "anchor", "left_semi").select("one.*", "anchor", "stretch").groupBy("id", "print").agg(
        F.collect_list(F.struct("first", "more", "anchor", "stretch")).alias("asked")))
    windows = _stored(with_rows(texts, asked, sieve(asked, "print")).select("packed", "asked").mapInArrow(
        _windows(length), "anchor long, stretch long, offset int, window long"))
    often = _stored(windows.groupBy("anchor", "window").count().where("count > 1").select("anchor", "window"))
    # All windows of a stretch hold its anchor, so the first and the last tell all that they cover.
    partial = windows.join(often, ["anchor", "window"], "left_semi").groupBy("anchor", "stretch").agg(
        F.min("offset").alias("low"), F.max("offset").alias("high"))

    place = F.struct((F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + length).alias("end"))
    found = _stored(shared.join(whole.unionByName(partial), ["anchor", "stretch"]).groupBy("id", "print").agg(
        F.collect_set(place).alias("found")))
    listed = sieve(found, "print")

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            batch = batch.filter(pa.array(~passes(listed, batch.column("print").to_numpy())))
            yield _stripped(batch.column("id"), batch.column("text").cast(pa.binary()).to_pylist(), [None] * batch.num_rows)

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "packed"):
            yield _stripped(batch.column("id"), unpacked(batch), batch.column("found").to_pylist())

    columns = f"id {kind}, n_words long, spans array<struct<start: long, end: long>>, kept binary"
    return texts.mapInArrow(untouched, columns).unionByName(
        with_rows(texts, found, listed, "left").select("id", "packed", "found").mapInArrow(touched, columns)).withColumnRenamed("id", id_col)
