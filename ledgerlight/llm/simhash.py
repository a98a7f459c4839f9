"""Near-duplicate groups by SimHash fingerprints and anchor points.

A fingerprint sums up a text in 64 bits: bit i is set where over half of the
shingles' hashes have it set.  Fingerprints within ``max_distance`` bits link.

Links are found without comparing all fingerprints.  The 64 bits are cut into
blocks; two fingerprints within ``max_distance`` agree in at least one block up
to ``max_distance // blocks`` bits.  In each block a covering code supplies the
anchors: every value lies within one bit (the covering radius) of an anchor,
its home.  A fingerprint is sent to its home and to every anchor that can be
home to a value within the block's threshold, so linked fingerprints always
meet at the home of either.  Equal fingerprints are one row throughout.

The code joins a perfect Hamming code over 15 bits with free bits, so a block of
21 bits has 2**17 anchors and a fingerprint visits 14 of them at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.text import keyed_texts, pieces
from ledgerlight.operators.components import connected_components, cut_lineage

SEED = 42
BLOCK_WIDTHS = (21, 21, 22)
CODE_BITS = 15
HOMES_PER_TASK = 4096
PAIRS_AT_ONCE = 1 << 21


def shingle_hashes(text: bytes, shingle: int) -> np.ndarray:
    """XXH64 of each run of ``shingle`` words, repeats included; of all words where there are fewer."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    spans = zip(starts, ends[shingle - 1:]) if len(words) > shingle else [(0, len(line) + 1)]
    return np.array([xxhash.xxh64_intdigest(line[s:e - 1], SEED) for s, e in spans], np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """The bits set in over half of ``hashes``; zero for none."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, print)`` for every row; ``print`` holds the 64 bits as a long.

    Words are runs of anything but ASCII white space, A-Z in lower case.  NULL
    texts and texts without words have fingerprint zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [simhash(shingle_hashes(t or b"", shingle))
                     for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(found, np.uint64).view(np.int64))], names=["id", "print"])

    texts = keyed_texts(docs, id_col, text_col)
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, print long")


def _homes() -> np.ndarray:
    """The nearest code word of each 15-bit value: flip the bit that its syndrome names."""
    values = np.arange(1 << CODE_BITS)
    syndrome = np.zeros_like(values)
    for bit in range(CODE_BITS):
        syndrome ^= np.where(values >> bit & 1, bit + 1, 0)
    return values ^ np.where(syndrome, 1 << np.maximum(syndrome - 1, 0), 0)


def visits(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Pairs of an anchor and a row number, and whether the anchor is home; each pair comes once."""
    home, rows, shift = _homes(), np.arange(len(prints)), 0
    for block, width in enumerate(BLOCK_WIDTHS):
        value = (prints >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64)
        shift += width
        code, free, label = value & (1 << CODE_BITS) - 1, value >> CODE_BITS << CODE_BITS, block << 24
        yield label | free | home[code], rows, True
        for bit in range(CODE_BITS, width):
            yield label | (free ^ 1 << bit) | home[code], rows, False
        seen = [home[code]]
        for bit in range(CODE_BITS):
            other = home[code ^ 1 << bit]
            new = np.logical_and.reduce([other != s for s in seen])
            seen.append(other)
            yield (label | free | other)[new], rows[new], False


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("print").to_numpy()
        for anchor, rows, at_home in visits(prints.view(np.uint64)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(np.full(len(rows), at_home)), pa.array(prints[rows])],
                names=["anchor", "home", "print"])


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect the same nodes as the links ``a`` - ``b``: each node with its smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (left, right):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    kept = root != np.arange(len(nodes))
    return nodes[kept], nodes[root[kept]]


def _compare(max_distance: int):
    """A task over rows sorted by anchor, homes first; returns links that connect all that are near."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, open_prints = None, np.empty(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, part, home, prints = (
                batch.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "slice", "home", "print"))
            starts = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])])
            carried = open_key == (anchor[0], part[0])
            kept = len(open_prints) if carried else 0
            homes = np.concatenate([open_prints[:kept], prints[home]])
            # Homes before each group's first row, and each group's number of homes.
            before = np.r_[0, np.cumsum(home)]
            first = before[starts] + kept
            first[0] = 0
            ends = np.r_[starts[1:], len(anchor)]
            group_homes = before[ends] + kept - first
            of_row = np.repeat(np.arange(len(starts)), ends - starts)
            pairs = np.cumsum(group_homes[of_row])
            low = 0
            while low < len(anchor):
                done = pairs[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(pairs, done + PAIRS_AT_ONCE, "right")))
                count = group_homes[of_row[low:high]]
                row = np.repeat(np.arange(low, high), count)
                other = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[of_row[row]]
                differing = np.bitwise_count((prints[row] ^ homes[other]).view(np.uint64))
                near = (differing > 0) & (differing <= max_distance)
                if near.any():
                    a, b = forest(prints[row[near]], homes[other[near]])
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
                low = high
            open_key = anchor[-1], part[-1]
            open_prints = homes[first[-1]:]
    return run


def links(prints: DataFrame, max_distance: int) -> DataFrame:
    """``(a, b)``: links that connect the distinct fingerprints ``print`` as all near pairs would.

    An anchor that is home to very many fingerprints is dealt over several
    tasks, each comparing a slice of the homes with all visitors.
    """
    if max_distance // len(BLOCK_WIDTHS) > 1:
        raise ValueError("anchors cover one differing bit a block; use more blocks for larger distances")
    sent = prints.mapInArrow(_send, "anchor long, home boolean, print long")
    crowded = cut_lineage(sent.where("home").groupBy("anchor").count().where(F.col("count") > HOMES_PER_TASK)
                          .select("anchor", F.ceil(F.col("count") / HOMES_PER_TASK).cast("int").alias("slices")))
    if crowded.isEmpty():
        dealt = sent.withColumn("slice", F.lit(0))
    else:
        slices = F.coalesce("slices", F.lit(1))
        own = F.array(F.pmod(F.xxhash64("print"), slices).cast("int"))
        every = F.sequence(F.lit(0), slices - 1)
        dealt = sent.join(crowded, "anchor", "left").withColumn(
            "slice", F.explode(F.when(F.col("home"), own).otherwise(every)))
        # A home also visits the other slices of its anchor.
        visiting = sent.where("home").join(crowded, "anchor").withColumn("slice", F.explode(every)).where(
            F.col("slice") != own[0]).withColumn("home", F.lit(False))
        dealt = dealt.unionByName(visiting)
    return (dealt.select("anchor", "slice", "home", "print").repartition("anchor", "slice")
            .sortWithinPartitions("anchor", "slice", F.desc("home")).mapInArrow(_compare(max_distance), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``; keys may be of any type with an order.

    ``fingerprint`` is written as 16 hex digits.  ``component_id`` is the
    smallest key reachable over links of at most ``max_distance`` bits, the
    row's own included.  Texts without words (NULL ones too) have fingerprint
    zero and link like any other.  Rows that repeat a key belong each to the
    component of their own text.  A NULL key never names a component unless all
    keys of the fingerprint are NULL; then ``component_id`` is NULL.
    """
    prints = cut_lineage(fingerprints(docs, shingle, id_col, text_col))
    nodes = cut_lineage(prints.groupBy("print").agg(F.min("id").alias("low")))
    found = connected_components(cut_lineage(links(nodes.select("print"), max_distance)), "a", "b")
    placed = nodes.join(found, F.col("print") == F.col("node"), "left").select(
        "print", "low", F.coalesce("component", "print").alias("component"))
    named = placed.join(placed.groupBy("component").agg(F.min("low").alias("component_id")), "component")
    return prints.join(cut_lineage(named.select("print", "component_id")), "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
