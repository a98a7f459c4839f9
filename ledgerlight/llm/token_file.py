"""Token ids in files of compressed byte planes.

Documents are encoded in ascending key order and their ids cut into blocks of
fixed size.  A block is transposed into byte planes: first the lowest byte of
every id, then the next, and so on.  Bytes of one plane are alike, so each plane
is compressed on its own and the high ones take next to no room.

A folder holds ``chunks`` and ``index``.  A chunk is a run of whole documents
with the blocks of their ids; the index tells how many ids come before it, so
any document's place in the whole sequence is known from its chunk alone.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.llm.bpe import byte_characters
from ledgerlight.llm.text import WordMemory, keyed_texts, pieces

BLOCK_IDS = 1 << 16
ID_BYTES = 4
# Latin letters, digits and signs: composed already, and in lower case the same to every library.
PLAIN_WORDS = re.compile(r"^[!-~\u00A1-\u02FF]+$", re.MULTILINE)

CONTROLS = "\x1c\x1d\x1e\x1f"  # white space to Python, but not to Unicode
ODD_WORDS = re.compile(rf"[\S{CONTROLS}]+")


def pack_block(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of ``ids`` (unsigned 32-bit, little-endian)."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, ID_BYTES).T
    return [zstandard.ZstdCompressor(level=3).compress(p.tobytes()) for p in planes]


def unpack_block(planes: list[bytes]) -> np.ndarray:
    whole = [np.frombuffer(zstandard.ZstdDecompressor().decompress(p), np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(whole, axis=1)).view("<u4").reshape(-1)


def piece_pattern(spec: dict) -> regex.Pattern | None:
    """What cuts a lower-case word into the pieces that the model merges; None for files that prepare words differently."""
    steps = (spec["normalizer"] or {}).get("normalizers", [])
    cuts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cuts] != ["Split", "ByteLevel"]:
        return None
    split, in_bytes = cuts
    if steps[1]["pattern"] != {"Regex": r"\s+"} or not split["invert"] or split["behavior"] != "Removed" or (
            in_bytes["add_prefix_space"] or in_bytes["use_regex"]):
        return None
    return regex.compile(split["pattern"]["Regex"])


class WordEncoder:
    """Encodes texts word by word with the tokenizers library; each word is encoded once.

    Valid for tokenizers that drop white space and never join words across it.
    Most of the library's time goes into preparing words, not into merging.  So
    plain words are lower-cased and cut here, thousands at once, and the
    library's model merges each piece once; all other words take the library's
    whole path.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.memory, self.merged = Tokenizer.from_str(spec), WordMemory(self._pack), WordMemory(self._merge)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(spec)
        self.special, pattern, suffix = [t["content"] for t in spec["added_tokens"]], piece_pattern(spec), spec["model"]["end_of_word_suffix"]
        self.cut = regex.compile(f"(?:{pattern.pattern})|\n") if pattern and suffix else None
        if self.cut:
            # The model alone: pieces come written byte by byte, with spaces between them.
            self.merger = Tokenizer.from_str(json.dumps(spec | {
                "added_tokens": [], "normalizer": None, "post_processor": None, "truncation": None, "padding": None,
                "pre_tokenizer": {"type": "WhitespaceSplit"}}))
            vocabulary = spec["model"]["vocab"]
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            self.in_bytes = dict(enumerate(byte_characters())) | {ord(" "): " "}

    def _merge(self, parts: list[str]) -> list[bytes]:
        """The ids of each piece; its last one ends a word to the model."""
        text = " ".join(parts)
        if not text.isascii():
            text = text.encode().decode("latin-1").translate(self.in_bytes)
        ids = np.array(self.merger.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = ((np.flatnonzero(self.ends[ids]) + 1) * ID_BYTES).tolist()
        if len(ends) != len(parts):
            raise ValueError("the vocabulary lacks characters, so pieces can't be told apart")
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _pack(self, words: list[str]) -> list[bytes]:
        plain = PLAIN_WORDS.findall("\n".join(words)) if self.cut else []
        text = "\n".join(plain)
        if any(s in text for s in self.special):
            plain = [w for w in plain if not any(s in w for s in self.special)]
            text = "\n".join(plain)
        parts = self.cut.findall(text.lower()) if plain else []
        known = self.merged.known([parts])
        known["\n"] = b"\n"
        breaks = [-1, *(i for i, p in enumerate(parts) if p == "\n"), len(parts)]
        ids = list(map(known.__getitem__, parts))
        packed = {w: b"".join(ids[a + 1:b]) for w, a, b in zip(plain, breaks, breaks[1:])}
        others = [w for w in words if w not in packed]
        packed |= {w: np.array(found.ids, "<u4").tobytes()
                   for w, found in zip(others, self.tokenizer.encode_batch(others, add_special_tokens=False))}
        return [packed[w] for w in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [ODD_WORDS.findall(t) if any(c in t for c in CONTROLS) else t.split() for t in texts]
        known = self.memory.known(split)
        return [b"".join(map(known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _encoder(spec: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that it keeps the words it knows."""
    return WordEncoder(spec)


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                     text_col: str = "text") -> None:
    """Encode every whole text of ``docs``, append ``end_id`` to each, and write the ids to the new folder ``path``.

    NULL and empty texts hold the end id alone.  NULL keys come first; rows that
    repeat a key follow each other in no set order.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, chunk = _encoder(spec), TaskContext.get().partitionId(), 0
        keys, lengths, ids, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            values = np.frombuffer(b"".join(ids), "<u4")
            blocks = [pack_block(values[i:i + BLOCK_IDS]) for i in range(0, len(values), BLOCK_IDS)]
            row = [[part], [chunk], [len(values)], [pa.concat_arrays(keys).to_pylist()], [lengths], [blocks]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(keys[0].type), pa.list_(pa.int64()), pa.list_(pa.list_(pa.binary()))]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)],
                                              names=["part", "chunk", "n_ids", "keys", "lengths", "blocks"])

        for batch in pieces(batches):
            for i, packed in enumerate(encoder.encode([t or "" for t in batch.column("text").to_pylist()])):
                keys.append(batch.column("id").slice(i, 1))
                lengths.append(len(packed) // ID_BYTES + 1)
                ids.append(packed + end)
                held += lengths[-1]
                if held >= BLOCK_IDS:
                    yield close()
                    chunk += 1
                    keys, lengths, ids, held = [], [], [], 0
        if keys:
            yield close()

    texts = keyed_texts(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    (texts.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(run, f"part int, chunk int, n_ids long, keys array<{kind}>, lengths array<long>, blocks array<array<binary>>")
     .write.parquet(f"{path}/chunks"))
    chunks = docs.sparkSession.read.parquet(f"{path}/chunks").select("part", "chunk", "n_ids")
    # One row per written partition: small enough for the one task that adds them up.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", (F.sum("n").over(
        Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("chunk")) - F.col("n_ids")
    chunks.withColumn("within", within).join(parts, "part").select(
        "part", "chunk", "n_ids", (F.col("before") + F.col("within")).alias("start")).write.parquet(f"{path}/index")


def read_token_file(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, start, ids)`` for every document of a folder: the ids before it, and its own as packed 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, lengths, blocks = (batch.column(c)[row].as_py() for c in ("start", "lengths", "blocks"))
                ids = np.concatenate([unpack_block(b) for b in blocks])
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys")[row].values, pa.array(start + ends - lengths, pa.int64()),
                     pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, lengths)], pa.binary())], names=["id", "start", "ids"])

    chunks = spark.read.parquet(f"{path}/chunks")
    starts = spark.read.parquet(f"{path}/index").select("part", "chunk", "start")
    kind = chunks.schema["keys"].dataType.elementType.simpleString()
    return (chunks.join(starts, ["part", "chunk"]).select("start", "keys", "lengths", "blocks")
            .mapInArrow(run, f"id {kind}, start long, ids binary").withColumnRenamed("id", id_col))
