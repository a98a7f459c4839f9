"""Byte-pair encoding and decoding with an index of pair occurrences.

The new words of a batch are encoded together.  An index maps every pair
that the vocabulary can merge to all its positions in these words.  Merges are
then applied rank by rank, lowest first: all positions of a pair at once, each
merge filing the two pairs that it creates under their own ranks.  As words
don't influence each other and a merge never makes a pair of lower rank, this
gives each word the result of merging it alone.  Words are remembered, so a
task encodes a frequent word once.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.text import WordMemory, keyed_texts, pieces

# How byte-level vocabularies split text: contractions, then runs of letters, digits, other
# characters (each with one space before it), and white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary file: printable Latin-1 as it is, the rest from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Ids, merges and special tokens of a byte-level BPE file (JSON text)."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        ids, characters = spec["model"]["vocab"], byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        self.byte_ids = [ids[c] for c in characters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.pairs = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(self.pairs)}
        made = {whole: rank for rank, (_, _, whole) in reversed(list(enumerate(self.pairs)))}
        if any(max(made.get(a, -1), made.get(b, -1)) >= rank for rank, (a, b, _) in enumerate(self.pairs)):
            raise ValueError("a merge comes before one that makes its parts")
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()
                         if all(c in byte_of for c in token)} | {i: t.encode() for t, i in self.special.items()}

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        ranks, pairs = self.ranks, self.pairs
        ids: list[int] = []
        starts = [0]
        for word in words:
            ids += [self.byte_ids[b] for b in word.encode()]
            ids.append(-1)  # keeps words apart
            starts.append(len(ids))
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        where: dict[int, list[int]] = defaultdict(list)
        for at, pair in enumerate(zip(ids, ids[1:])):
            if (rank := ranks.get(pair)) is not None:
                where[rank].append(at)
        active = list(where)
        heapify(active)
        while active:
            rank = heappop(active)
            left, right, whole = pairs[rank]
            places = where.pop(rank)
            for at in sorted(places) if left == right else places:
                then = after[at]
                if ids[at] != left or ids[then] != right:
                    continue  # an earlier merge took one of the two
                ids[at], ids[then] = whole, -2
                following, previous = after[then], before[at]
                after[at], before[following] = following, at
                for place, pair in ((previous, (ids[previous], whole)), (at, (whole, ids[following]))):
                    if (new := ranks.get(pair)) is not None:
                        if new not in where:
                            heappush(active, new)
                        where[new].append(place)
        return [[i for i in ids[a:b] if i >= 0] for a, b in zip(starts, starts[1:])]


class Encoder:
    """Encodes texts into packed 32-bit ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.memory = vocabulary, WordMemory(self._pack)
        self.words = regex.compile(WORDS)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def _pack(self, words: list[str]) -> list[bytes]:
        special = self.vocabulary.special
        return [np.array([special[w]] if w in special else ids, "<u4").tobytes()
                for w, ids in zip(words, self.vocabulary.encode_words(words))]

    def _split(self, text: str) -> list[str]:
        special = self.vocabulary.special
        if self.special is None or not any(s in text for s in special):
            return self.words.findall(text)
        found = []
        for part in self.special.split(text):
            found += [part] if part in special else self.words.findall(part)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self._split(t) for t in texts]
        known = self.memory.known(split)
        return [b"".join(map(known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _encoder(spec: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that it keeps the words it knows."""
    return Encoder(Vocabulary(spec))


def _lists(packed: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(p) // 4 for p in packed]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids)`` for every row of ``docs``: the token ids of the whole text.

    ``tokenizer`` is the path of a byte-level BPE file.  Strings of special
    tokens in a text get their ids.  NULL and empty texts have no ids.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec)
        for batch in pieces(batches):
            packed = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("id"), _lists(packed)], names=["id", "ids"])

    texts = keyed_texts(docs, id_col, text_col)
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``(id_col, ids, text)`` for every row of ``encoded``; special tokens are written out.

    Bytes that are no valid UTF-8 become replacement characters, ids outside the
    vocabulary nothing.  NULL ids give an empty text.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _encoder(spec).vocabulary.bytes_of
        table = [known.get(i, b"") for i in range(max(known) + 1)]
        for batch in pieces(batches, "ids"):
            texts = []
            for ids in batch.column("ids"):
                values = ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.empty(0, np.int32)
                values = values[(values >= 0) & (values < len(table))]
                texts.append(b"".join([table[i] for i in values.tolist()]).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("ids"), pa.array(texts, pa.string())],
                                             names=["id", "ids", "text"])

    source = encoded.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{ids_col}`").alias("ids"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, ids array<int>, text string"
                             ).withColumnRenamed("id", id_col)
