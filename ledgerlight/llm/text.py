"""Text helpers shared by the operators: folding, words, and Arrow batches of documents."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything that is neither an ASCII letter or digit nor outside ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BATCH_BYTES = 2 << 20
REMEMBERED_WORDS = 250_000
WORDS_AT_ONCE = 4000


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; NULL becomes empty.

    Texts of ASCII characters alone take the faster ``lower``, which agrees on them.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The lower-case words of ``text`` in order; NULL and empty texts have none."""
    return F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` reduced to the columns ``id`` and ``text``."""
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches whose ``column`` holds about ``BATCH_BYTES`` at most.

    A text longer than that is a batch of its own, so memory is bounded by the longest text.
    """
    for batch in batches:
        size = max(1, batch.column(column).nbytes)
        rows = max(1, batch.num_rows * BATCH_BYTES // size)
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            if part.column(column).nbytes > 2 * BATCH_BYTES and part.num_rows > 1:
                yield from (part.slice(i, 1) for i in range(part.num_rows))
            else:
                yield part


class WordMemory:
    """What ``encode`` makes of words, each computed once while the word stays in use.

    Holds two generations of ``REMEMBERED_WORDS`` each.  When the young one is
    full, the old one is dropped, and words that come up again return from it.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self.encode, self.young, self.old = encode, {}, {}

    def known(self, texts: list[list[str]]) -> dict[str, bytes]:
        """A mapping that holds every word of ``texts``."""
        if len(self.young) > REMEMBERED_WORDS:
            self.old, self.young = self.young, {}
        unknown = set().union(*texts) - self.young.keys()
        again = unknown & self.old.keys()
        self.young.update(zip(again, map(self.old.__getitem__, again)))
        missing = list(unknown - again)
        for start in range(0, len(missing), WORDS_AT_ONCE):
            part = missing[start:start + WORDS_AT_ONCE]
            self.young.update(zip(part, self.encode(part)))
        return self.young
