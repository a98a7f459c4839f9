"""How text filters interact: what each removes in every order that they can run in.

Filters that look at one text are simple.  The one that drops copies has to
compare texts, and does so with tries:

1. Every task puts its texts into tries whose edges are runs of bytes and whose
   ends hold the smallest key.  Of a text that is very common, only one row a
   trie goes on; the others are copies already.
2. The remaining texts are dealt out by ranges of their first characters.  The
   ranges adapt to the texts: Spark draws the limits from a sample, and where
   very many texts begin alike, a digest of the rest splits them.
3. A second trie over each range tells which rows are copies in the whole table.

What is left of a row is a mask of the filters that it fails.  All orders are
answered from the number of rows with each mask.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.text import pieces
from ledgerlight.session import run_folder

TRIE_BYTES = 32 << 20
PREFIX = 64
UPPER = string.ascii_uppercase.encode()
FOLLOWING = bytes(range(0x80, 0xC0))  # bytes of a character after its first
SIGNS = b"#$%&*|"


def few_words(text: bytes) -> bool:
    return len(text.split()) < 50


def repetitive(text: bytes) -> bool:
    words = text.split()
    return 100 * len(set(words)) < 65 * len(words)


def shouting(text: bytes) -> bool:
    return 100 * (len(text) - len(text.translate(None, UPPER))) > 5 * len(text.translate(None, FOLLOWING))


def has_signs(text: bytes) -> bool:
    return len(text.translate(None, SIGNS)) < len(text)


CHECKS = (few_words, repetitive, shouting, has_signs)


class End:
    """The rows of one text: the smallest key so far and how many rows of each part have it."""

    __slots__ = ("mask", "key", "parts")

    def __init__(self, mask: int):
        self.mask, self.key, self.parts = mask, None, Counter()


class Trie:
    """Texts by shared beginnings; each edge holds as many bytes as all texts below it share."""

    def __init__(self):
        self.root, self.size = [{}, None], 0  # a node is its edges by first byte, and the end of a text or None

    def find(self, text: bytes, mask: Callable[[], int]) -> End:
        """The end of ``text``, made with ``mask`` if the text is new."""
        node, at = self.root, 0
        while at < len(text):
            edges = node[0]
            edge = edges.get(text[at])
            if edge is None:
                node = [{}, None]
                edges[text[at]] = (text[at:], node)
                self.size += len(text) - at
                break
            label, below = edge
            if not text.startswith(label, at):
                shared = _agree(label, text[at:at + len(label)])
                middle = [{label[shared]: (label[shared:], below)}, None]
                edges[text[at]] = (label[:shared], middle)
                label, below = label[:shared], middle
            node, at = below, at + len(label)
        if node[1] is None:
            node[1] = End(mask())
        return node[1]

    def ends(self) -> Iterator[tuple[bytes, End]]:
        """Every text with its end."""
        open_nodes = [(b"", self.root)]
        while open_nodes:
            text, (edges, end) = open_nodes.pop()
            if end is not None:
                yield text, end
            open_nodes += [(text + label, below) for label, below in edges.values()]


def _agree(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common from the start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _insert(copy: int, checks: Sequence[Callable[[bytes], bool]] | None, keep_text: bool):
    """A task that marks all rows but the first of each text as copies.

    With ``checks`` the rows come with their texts alone, without them with the
    masks found before.  Rows with the smallest key keep their text if
    ``keep_text``, as another task may know a smaller one.
    """
    schema = pa.schema([("part", pa.string()), ("mask", pa.int32()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, ids, rows, texts, held = Trie(), [], [], [], 0
        kind = None

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal ids, rows, texts, held
            if ids:
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, kind), *(pa.array(c, f.type) for c, f in zip(columns, schema)), pa.array(texts, pa.binary())],
                    names=["id", *schema.names, "text"])
            ids, rows, texts, held = [], [], [], 0

        def put(end: End, mask: int, text: bytes | None) -> None:
            nonlocal held
            for part, n in end.parts.items():
                ids.append(end.key[1])
                rows.append((part, mask, n))
                texts.append(text)
                held += len(text or b"") + 64

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal trie
            for text, end in trie.ends():
                put(end, end.mask, text if keep_text else None)
                if held > TRIE_BYTES // 8:
                    yield from flush()
            trie = Trie()
            yield from flush()

        previous = None
        for batch in pieces(batches):
            kind = batch.column("id").type
            found = batch.column("mask").to_pylist() if checks is None else [None] * batch.num_rows
            counts = batch.column("n").to_pylist() if checks is None else [1] * batch.num_rows
            for key, part, text, mask, n in zip(batch.column("id").to_pylist(), batch.column("part").to_pylist(),
                                                batch.column("text").cast(pa.binary()).to_pylist(), found, counts):
                if trie.size > TRIE_BYTES and text != previous:
                    yield from close()
                end = trie.find(text, (lambda: sum(check(text) << bit for bit, check in enumerate(checks))) if mask is None
                                else lambda: mask)
                key = (key is None, key)
                if end.key is None or key < end.key:
                    if end.key is not None:
                        put(end, end.mask | copy, None)
                    end.key, end.parts = key, Counter({part: n})
                elif key == end.key:
                    end.parts[part] += n
                else:
                    ids.append(key[1])
                    rows.append((part, end.mask | copy, n))
                    texts.append(None)
                    held += 64
                previous = text
            if held > TRIE_BYTES // 8:
                yield from flush()
        yield from close()
    return run


def failures(docs: DataFrame, checks: Sequence[Callable[[bytes], bool]] = CHECKS, part_col: str = "source",
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, part, mask, n)``: ``n`` rows of ``docs`` with this key and part fail the filters in ``mask``.

    Bit ``i`` stands for ``checks[i]``, which sees the text as UTF-8; the bit
    after them for copies: rows whose text a row with a smaller key has too.  A
    missing key is larger than any other, and rows with the same key are no
    copies of each other.  NULL texts are empty, NULL parts an empty string.
    """
    copy = 1 << len(checks)
    part = F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), part,
                        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    columns = f"id {texts.schema['id'].dataType.simpleString()}, part string, mask int, n long, text binary"
    path = run_folder(docs.sparkSession, "filter-audit")
    texts.mapInArrow(_insert(copy, checks, True), columns).write.parquet(path)
    first = docs.sparkSession.read.parquet(path)
    ranges = first.where("text is not null").repartitionByRange(F.substring("text", 1, PREFIX), F.xxhash64("text"))
    rest = ranges.sortWithinPartitions("text").mapInArrow(_insert(copy, None, False), columns)
    return first.where("text is null").unionByName(rest).drop("text")


def _orders(filters: int) -> str:
    """SQL for one row per order and step: the order, the step, the filters before it as a mask, and its own bit."""
    rows = []
    for order in permutations(range(filters)):
        name, before = "".join(string.ascii_uppercase[i] for i in order), 0
        for step, i in enumerate(order, 1):
            rows.append(f"('{name}', {step}, {before}, {i})")
            before |= 1 << i
    return f"inline(array({', '.join(rows)}))"


def filter_interactions(docs: DataFrame, labels: DataFrame, checks: Sequence[Callable[[bytes], bool]] = CHECKS,
                        part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What each filter removes from each part of ``docs``, for all orders of the filters.

    Filters are named A, B, ... as in ``checks``; the last letter drops copies
    (see ``failures``).  ``labels`` has ``id_col``, ``quality`` and ``toxic``; a
    key counts as good or toxic if any of its rows says so.  One row per
    ``part``, ``filter_order`` and ``step``: rows ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail its filter but went before),
    ``unique_fails`` (fail no other), ``good_lost`` and ``toxic_lost`` among the
    removed, and ``shapley``, what the filter removes summed over all orders.
    """
    filters = len(checks) + 1
    sides = range(1 << filters)
    known = labels.groupBy(F.col(f"`{id_col}`").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    counted = failures(docs, checks, part_col, id_col, text_col).join(known, "id", "left").groupBy("part", "mask").agg(
        F.sum("n").alias("all"), *[F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")])

    # For every set of filters, the rows that pass all of them.
    passing = [F.array(*[F.sum(F.when(F.col("mask").bitwiseAND(s) == 0, F.col(c)).otherwise(0)) for s in sides]).alias(c)
               for c in ("all", "good", "toxic")]
    steps = counted.groupBy("part").agg(*passing).select("*", F.expr(_orders(filters)).alias("filter_order", "step", "before", "filter"))
    kept = lambda c, mask: F.get(c, mask)
    own = F.expr("shiftleft(1, filter)")
    after, full = F.col("before").bitwiseOR(own), F.lit(len(sides) - 1)
    removed = kept("all", F.col("before")) - kept("all", after)
    lost = lambda c: kept(c, F.col("before")) - kept(c, after)
    # In how many orders exactly the filters of a set come before this one.
    share = F.array(*[F.lit(factorial(s.bit_count()) * factorial(max(0, filters - 1 - s.bit_count()))) for s in sides])
    shapley = F.aggregate(F.array(*map(F.lit, sides)), F.lit(0).cast("long"), lambda total, s: total + F.when(
        s.bitwiseAND(own) == 0, F.get(share, s) * (kept("all", s) - kept("all", s.bitwiseOR(own)))).otherwise(0))
    return steps.select(
        "part", "filter_order", "step", kept("all", after).alias("kept"), removed.alias("removed"),
        (kept("all", F.lit(0)) - kept("all", own) - removed).alias("redundant"),
        (kept("all", full.bitwiseXOR(own)) - kept("all", full)).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"), shapley.alias("shapley"))
