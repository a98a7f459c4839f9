"""Removal of long strings that occur more than once in a corpus, found with suffix arrays.

A string of ``length`` bytes that occurs twice holds the same anchor both times:
the k-gram with the smallest hash in it.  So only strings around equal anchors
can be equal, and the work spreads over the cluster by anchor:

1. Every text is cut into stretches: runs of starting points whose strings share
   an anchor.  Stretches are kept as digests; equal ones repeat as a whole.
2. Where stretches around one anchor differ, as at the ends of a copied passage,
   their bytes are fetched and cut into slices of ``SLICE`` starting points.  All
   strings of a slice share its core and anchor, and slices meet by these.
3. Slices that share a core go into a suffix array over words of eight bytes.
   Neighbours in it that agree in all whole words of a string are candidates,
   and comparing the bytes left over at both ends decides.
4. An anchor with more than ``MOST_ALIKE`` different stretches, as in a passage
   that very many texts quote, would bring too many slices to one task.  Their
   strings are counted by digest instead, which needs no two of them together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.sieve import passes, sieve, unpacked, with_rows
from ledgerlight.llm.suffix_array import suffix_array
from ledgerlight.llm.text import keyed_texts, pieces
from ledgerlight.session import run_folder

GRAM = 32
WORD = 8
SLICE = 64
BLOCK_BYTES = 1 << 22
POSITION_BITS = 28
SYMBOLS_AT_ONCE = 400_000
MOST_ALIKE = 4000


def _words_at(data: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit word that starts at each byte of ``data``."""
    words = data.astype(np.uint64)
    for half in (1, 2, 4):
        words = words[:-half] | words[half:] << np.uint64(8 * half)
    return words


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor place, first and last starting point, and anchor hash of each stretch of ``data``."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4
    words, mixed = _words_at(data), np.uint64(0)
    for k, factor in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)):
        part = words[WORD * k:len(words) - GRAM + WORD * (k + 1)] * np.uint64(factor)
        mixed = (mixed ^ part ^ part >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    # The leftmost of the smallest: hash above, place below.
    low = np.uint64((1 << POSITION_BITS) - 1)
    best = mixed & ~low | np.arange(len(mixed), dtype=np.uint64)
    width, span = length - GRAM + 1, 1
    while span < width:
        step = min(span, width - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    at = (best & low).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return at[first], first, np.r_[first[1:], len(at)] - 1, mixed[at[first]].view(np.int64)


def _digest(*parts: bytes) -> bytes:
    return blake2b(b"".join(parts), digest_size=16).digest()


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows, places, digests = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                # An anchor depends on its string alone, so blocks of a long text need only share whole strings.
                for start in range(0, len(text) - length + 1, BLOCK_BYTES):
                    at, first, last, anchor = stretches(np.frombuffer(text[start:start + BLOCK_BYTES + length - 1], np.uint8), length)
                    found = np.stack((at + start, first + start, last + start, anchor))
                    for at, first, last, _ in zip(*found.tolist()):
                        digests.append(_digest((at - first).to_bytes(4, "little"), text[first:last + length]))
                    rows += [row] * found.shape[1]
                    places.append(found)
            if rows:
                columns = np.concatenate(places, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)), batch.column("print").take(pa.array(rows)),
                     *(pa.array(c) for c in columns), pa.array(digests, pa.binary())],
                    names=["id", "print", "at", "first", "last", "anchor", "stretch"])
    return run


def _slices(length: int):
    """A task that fetches the stretches asked for in each text and cuts them into slices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "packed"):
            found = []
            for text, asked in zip(unpacked(batch), batch.column("asked").to_pylist()):
                for want in asked:
                    at, first, last = want["at"], want["first"], want["last"]
                    for number in range((at - last) // SLICE, (at - first) // SLICE + 1):
                        core = at - SLICE * number  # the last starting point that the slice can have
                        low, high = max(first, core - SLICE + 1), min(last, core)
                        found.append((_digest(number.to_bytes(4, "little"), text[at:at + GRAM], text[core:core - SLICE + 1 + length]),
                                      want["stretch"], low - first, core - low, high - low + 1, text[low:high + length]))
            if found:
                types = (pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                                 names=["core", "stretch", "offset", "lead", "starts", "bytes"])
    return run


def _strings(length: int):
    """A task that gives the digest and the starting point of every string in each slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "bytes"):
            starts = batch.column("starts").to_pylist()
            rows = np.repeat(np.arange(len(starts)), starts)
            inner = np.concatenate([np.arange(n, dtype=np.int32) for n in starts] or [np.empty(0, np.int32)])
            digests = [_digest(data[k:k + length]) for data, n in zip(batch.column("bytes").to_pylist(), starts) for k in range(n)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), batch.column("stretch").take(pa.array(rows)),
                 pa.array(batch.column("offset").to_numpy()[rows] + inner, pa.int32())], names=["string", "stretch", "start"])
    return run


def repeated_starts(slices: list[tuple[int, int, bytes]], length: int) -> list[np.ndarray]:
    """For each slice, which of its starting points begin a string of ``length`` bytes that another slice holds too.

    A slice is ``(lead, starts, bytes)``: the bytes before the common alignment
    point, the number of starting points, and the bytes.
    """
    whole = (length - WORD + 1) // WORD  # words that any string holds, however it lies
    blocks, owners, valid = [], [], []
    for number, (lead, starts, data) in enumerate(slices):
        before = -lead % WORD
        padded = bytes(before) + data + bytes(-(before + len(data)) % WORD)
        words = np.frombuffer(padded, "<u8")
        blocks.append(words)
        owners.append(np.full(len(words), number))
        valid.append((before, starts))
    sizes = np.array([len(b) for b in blocks])
    begins = np.cumsum(sizes + 1) - sizes - 1
    words, owner = np.concatenate(blocks), np.concatenate(owners)
    inner = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    symbols = np.empty(len(words) + len(slices), np.int64)
    position = begins[owner] + inner
    symbols[position] = np.unique(words, return_inverse=True)[1] + len(slices)
    symbols[begins + sizes] = np.arange(len(slices))  # every slice ends in a mark of its own
    order = np.array(suffix_array(symbols))

    # Runs of neighbours whose first ``whole`` words agree.
    a, b = order[:-1], order[1:]
    alike = np.flatnonzero(np.maximum(a, b) + whole <= len(symbols))
    for k in range(whole):
        alike = alike[symbols[a[alike] + k] == symbols[b[alike] + k]]
    joined = np.zeros(len(order), bool)
    joined[alike + 1] = True
    run = np.cumsum(~joined)
    member = joined | np.r_[joined[1:], False]
    where = np.full(len(symbols), -1)
    where[position] = np.arange(len(words))
    chosen = where[order[member]]
    run = run[member][chosen >= 0]
    chosen = chosen[chosen >= 0]

    shift = np.array([v[0] for v in valid])
    count = np.array([v[1] for v in valid])
    result = [np.zeros(v[1], bool) for v in valid]
    following = np.append(words, np.zeros(2, np.uint64))
    for left in range(WORD):  # bytes of the string before its first whole word
        start = inner[chosen] * WORD - left - shift[owner[chosen]]
        fits = (start >= 0) & (start < count[owner[chosen]])
        mine, group, start = chosen[fits], run[fits], start[fits]
        rest = [group]
        if left:
            rest.append(words[mine - 1] >> np.uint64(8 * (WORD - left)))
        after = length - WORD * whole - left
        for k in range(-(-after // WORD)):
            unused = max(0, WORD * (k + 1) - after)
            rest.append(following[mine + whole + k] << np.uint64(8 * unused))
        by = np.lexsort(rest)
        same = np.logical_and.reduce([r[by][1:] == r[by][:-1] for r in rest])
        for k in by[np.r_[same, False] | np.r_[False, same]]:
            result[owner[mine[k]]][start[k]] = True
    return result


def _match(length: int):
    """A task over slices sorted by core; returns the repeated starting points as runs within their stretches."""
    def settle(groups: list[list[tuple]]) -> Iterator[pa.RecordBatch]:
        rows = [row for group in groups for row in group]
        found = []
        for (_, stretch, offset, *_), hit in zip(rows, repeated_starts([row[3:] for row in rows], length)):
            edges = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8)))
            found += [(stretch, offset + a, offset + b - 1) for a, b in edges.reshape(-1, 2).tolist()]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.binary(), pa.int32(), pa.int32()))],
                                             names=["stretch", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, group, size = [], [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and group[0][0] != row[0]:
                    if len(group) > 1:  # a core that only one slice has repeats nothing
                        groups.append(group)
                        size += sum(len(r[5]) for r in group) // WORD
                    group = []
                    if size > SYMBOLS_AT_ONCE:
                        yield from settle(groups)
                        groups, size = [], 0
                group.append(row)
        if len(group) > 1:
            groups.append(group)
        if groups:
            yield from settle(groups)
    return run


def _stripped(ids: pa.Array, texts: list[bytes], found: list[list[dict] | None]) -> pa.RecordBatch:
    kept, spans = [], []
    for text, places in zip(texts, found):
        merged: list[list[int]] = []
        for span in sorted((s["start"], s["end"]) for s in places or ()):
            if merged and span[0] <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], span[1])
            else:
                merged.append(list(span))
        ends = [0, *(e for _, e in merged)]
        starts = [*(s for s, _ in merged), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(ends, starts)))
        spans.append([{"start": s, "end": e} for s, e in merged])
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([len(t) for t in texts], pa.int64()),
         pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
        names=["id", "n_bytes", "spans", "kept"])


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder as a table, which takes far less room than a checkpoint."""
    path = run_folder(df.sparkSession, "repeats")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _counted(slices: DataFrame, length: int) -> DataFrame:
    """What ``_match`` finds, by counting strings; any number of ``slices`` may share a core."""
    slices = _stored(slices)
    cores = _stored(slices.groupBy("core").count().where("count > 1").select("core"))
    strings = _stored(slices.join(cores, "core", "left_semi").mapInArrow(
        _strings(length), "string binary, stretch binary, start int"))
    often = _stored(strings.groupBy("string").count().where("count > 1").select("string"))
    # Any two strings of a stretch overlap in their anchor, so the first and the last tell all that they cover.
    return strings.join(often, "string", "left_semi").groupBy("stretch").agg(F.min("start").alias("low"), F.max("start").alias("high"))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, spans, kept)`` for every row of ``docs``.

    ``spans`` are the maximal runs of bytes that lie in a string of ``length``
    bytes occurring elsewhere too, in any row, the same one included; all
    occurrences go.  ``kept`` holds the other bytes.  NULL texts are empty.
    Texts shorter than ``length`` stay whole.  Repeated rows are copies of each
    other like any others, whatever their keys.
    """
    if length < GRAM + WORD * 2 + SLICE:
        raise ValueError("strings this short hold no core")
    texts = keyed_texts(docs, id_col, text_col).select("id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("print", F.xxhash64("text"))
    kind = texts.schema["id"].dataType.simpleString()
    cut = _stored(texts.mapInArrow(
        _cut(length), f"id {kind}, print long, at long, first long, last long, anchor long, stretch binary"))
    # Most anchors occur once; nothing around them repeats.  The others are stored before the join, so that
    # adaptive execution can split the partition of an anchor that very many texts share.
    often = _stored(cut.groupBy("anchor").count().where("count > 1").select("anchor"))
    shared = _stored(cut.join(often, "anchor", "left_semi"))
    kinds = _stored(shared.groupBy("anchor", "stretch").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("print", "id", "at", "first", "last")).alias("one")))
    repeated = kinds.where("n > 1").select("stretch", F.lit(0).alias("low"), (F.col("one.last") - F.col("one.first")).cast("int").alias("high"))

    def slices(anchors: DataFrame) -> DataFrame:
        """One copy of each stretch around ``anchors``, in slices."""
        asked = _stored(kinds.join(anchors, "anchor", "left_semi").select("one.*", "stretch").groupBy("id", "print").agg(
            F.collect_list(F.struct("stretch", "at", "first", "last")).alias("asked")))
        return with_rows(texts, asked, sieve(asked, "print")).select("packed", "asked").mapInArrow(
            _slices(length), "core binary, stretch binary, offset int, lead int, starts int, bytes binary")

    contested = _stored(kinds.groupBy("anchor").count().where("count > 1"))
    partial = slices(contested.where(F.col("count") <= MOST_ALIKE)).repartition("core").sortWithinPartitions("core").mapInArrow(
        _match(length), "stretch binary, low int, high int")
    crowded = contested.where(F.col("count") > MOST_ALIKE)
    if not crowded.isEmpty():
        partial = partial.unionByName(_counted(slices(crowded), length))

    hits = repeated.unionByName(partial)
    found = _stored(shared.join(hits, "stretch").groupBy("id", "print").agg(F.collect_set(F.struct(
        (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + length).alias("end"))).alias("found")))
    listed = sieve(found, "print")

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            batch = batch.filter(pa.array(~passes(listed, batch.column("print").to_numpy())))
            yield _stripped(batch.column("id"), batch.column("text").cast(pa.binary()).to_pylist(), [None] * batch.num_rows)

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "packed"):
            yield _stripped(batch.column("id"), unpacked(batch), batch.column("found").to_pylist())

    columns = f"id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return texts.mapInArrow(untouched, columns).unionByName(
        with_rows(texts, found, listed, "left").select("id", "packed", "found").mapInArrow(touched, columns)).withColumnRenamed("id", id_col)
