"""Language identification by the nearest of several centroids per language.

A text is the vector of its letter trigrams, hashed into ``BUCKETS`` counts,
weighted by inverse document frequency and scaled to length one.  Each
language's training vectors are clustered, since one centroid would blur
registers and topics.  A text gets the language of the centroid with the
highest cosine, and is rejected where even that one is farther away than the
language's own texts are.  Short and repetitive texts hold few of a language's
trigrams and lie far from every centroid, so the limit depends on the variety of
a text.  It is learned from the training texts, whole and thinned out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.text import pieces

BUCKETS = 2048
CENTROIDS = 3
SAMPLE_PER_LANGUAGE = 1500
UNKNOWN = "und"
LENGTHS = (8, 16, 32, 64, 128, 256, 512, 1024)
FARTHEST = 0.01  # share of a language's training texts that may lie beyond its limit, before slack
SLACK = 0.9  # texts unlike those learned from score less; other languages score far less


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigram_counts(text: str) -> np.ndarray | None:
    """Counts of the hashed letter trigrams of ``text``, word ends included; None if it has no letter."""
    codes = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = _letters()[codes]
    if not letters.any():
        return None
    codes = np.where(letters, codes, 0).astype(np.uint64)
    mixed = codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)
    mixed = (mixed ^ mixed >> np.uint64(15)) * np.uint64(0x27D4EB2F)
    return np.bincount((mixed >> np.uint64(16) & np.uint64(BUCKETS - 1)).astype(np.int64)[letters[1:-1]], minlength=BUCKETS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Up to ``count`` centroids of unit vectors by cosine, starting from vectors far from each other."""
    chosen = [_unit(rows.mean(axis=0, keepdims=True))[0]]
    while len(chosen) <= min(count, len(rows)):
        chosen.append(rows[np.argmin((rows @ np.array(chosen).T).max(axis=1))])
    centres = np.array(chosen[1:])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.array([rows[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k]
                                  for k in range(len(centres))]))
    return centres


def _thinned(counts: np.ndarray, length: int, random: np.random.Generator) -> np.ndarray:
    """``length`` of the trigrams counted in ``counts``."""
    drawn = random.choice(np.repeat(np.arange(BUCKETS), counts.astype(np.int64)), length, replace=False, shuffle=False)
    return np.bincount(drawn, minlength=BUCKETS)


def variety(rows: np.ndarray) -> np.ndarray:
    """The class of each row of trigram counts by its number of different trigrams, two classes to an octave."""
    return (2 * np.log2(np.maximum((rows > 0).sum(axis=1), 1))).astype(np.int64)


def least_cosines(rows: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each class of ``variety``, the cosine to the nearest of ``centres`` that texts of their language reach.

    ``rows`` are trigram counts of such texts.  Classes that none of them is in take the limit of the class below.
    """
    random, classes, cosines = np.random.default_rng(0), [], []
    for length in (None, *LENGTHS):
        some = rows if length is None else np.array([_thinned(row, length, random) for row in rows if row.sum() > length])
        if len(some):
            classes.append(variety(some))
            cosines.append((_unit(some * weights) @ centres.T).max(axis=1))
    classes, cosines, limits = np.concatenate(classes), np.concatenate(cosines), [0.0]
    for k in range(2 * BUCKETS.bit_length()):
        own = cosines[classes == k]
        limits.append(SLACK * np.quantile(own, FARTHEST, method="lower") if len(own) else limits[-1])
    return np.array(limits[1:])


@dataclass
class LanguageModel:
    """Weights of the trigram buckets, centroids, the language of each centroid, and each language's least cosines."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    limits: dict[str, np.ndarray]

    def predict(self, counts: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The nearest centroid's language and cosine for each row of trigram counts."""
        if not self.languages:
            return [UNKNOWN] * len(counts), np.zeros(len(counts))
        cosines = _unit(counts * self.weights) @ self.centroids.T
        return [self.languages[k] for k in cosines.argmax(axis=1)], np.clip(cosines.max(axis=1), 0, 1)

    def known(self, counts: np.ndarray, found: list[str], scores: np.ndarray) -> np.ndarray:
        """Whether each row of trigram counts is as near to the language ``found`` as that language's texts are."""
        return np.array([language in self.limits and score >= self.limits[language][k]
                         for language, score, k in zip(found, scores, variety(counts))], bool)


def _labelled(docs: DataFrame, text_col: str, label_col: str) -> DataFrame:
    return docs.select(F.col(f"`{text_col}`").cast("string").alias("text"), F.col(f"`{label_col}`").cast("string").alias("label"),
                       F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c not in (text_col, label_col)]),
                              F.lit(1 << 20)).alias("draw")).where("text is not null and label is not null")


def _fit_one(rows: pa.Table, weights: np.ndarray) -> pa.Table:
    """The centroids and least cosines of one language from the trigram counts of its sample."""
    # Sorted, as the order in which rows arrive differs from run to run.
    counts = np.array([np.frombuffer(v, np.float32) for v in sorted(rows.column("vector").to_pylist())])
    found = cluster(_unit(counts * weights), CENTROIDS)
    least = least_cosines(counts, weights, found)
    return pa.table({"label": rows.column("label").slice(0, 1), "centroids": [found.astype(float).tobytes()],
                     "limits": [least.astype(float).tobytes()]})


def fit_languages(docs: DataFrame, text_col: str = "text", label_col: str = "lang",
                  sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a text and a label.

    Document frequencies are counted over all of them.  Centroids are fitted to
    about ``sample_per_language`` rows of each language, drawn by a hash of the
    remaining columns.  Each language is fitted in a task of its own, and only
    its centroids and limits, about 50 KB, reach Spark's driver program.
    """
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in pieces(batches):
            for text in batch.column("text").to_pylist():
                if (counts := trigram_counts(text)) is not None:
                    total += np.append(counts > 0, True)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(total)], names=["bucket", "n"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [(label, counts.astype(np.float32).tobytes()) for label, text in zip(
                batch.column("label").to_pylist(), batch.column("text").to_pylist()) if (counts := trigram_counts(text)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.binary())], names=["label", "vector"])

    rows = _labelled(docs, text_col, label_col)
    seen = dict(rows.select("text").mapInArrow(frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect())
    weights = np.log((1 + seen.get(BUCKETS, 0)) / (1 + np.array([seen.get(b, 0) for b in range(BUCKETS)]))) + 1
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    share = F.lit(float(sample_per_language << 20)) / F.col("n")
    sample = rows.join(F.broadcast(sizes), "label").where(F.col("draw") < share)  # one row per language
    fitted = sample.select("label", "text").mapInArrow(vectors, "label string, vector binary").groupBy("label").applyInArrow(
        lambda rows: _fit_one(rows, weights), "label string, centroids binary, limits binary")
    centroids, languages, limits = [], [], {}
    for label, found, least in sorted(fitted.collect()):
        found = np.frombuffer(found).reshape(-1, BUCKETS)
        centroids += list(found)
        languages += [label] * len(found)
        limits[label] = np.frombuffer(least)
    return LanguageModel(weights, np.array(centroids).reshape(-1, BUCKETS), languages, limits)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       least_cosine: float = 0.05) -> DataFrame:
    """``(id_col, language, score, rejected)`` for every row of ``docs``.

    ``score`` is the cosine of the nearest centroid.  Texts that are NULL or have
    no letter are ``und`` with score 0.  They are rejected, as are texts whose
    score is below ``least_cosine`` or below what their language's texts of that
    length reach.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                counts = [trigram_counts(t or "") for t in part.column("text").to_pylist()]
                rows = np.array([np.zeros(BUCKETS) if c is None else c for c in counts])
                found, scores = model.predict(rows)
                known = model.known(rows, found, scores)
                languages = [UNKNOWN if c is None else f for c, f in zip(counts, found)]
                scores = np.where([c is None for c in counts], 0.0, scores)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64()),
                                                  pa.array(known)], names=["id", "language", "score", "known"])

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    found = texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, language string, score double, known boolean")
    return found.select(F.col("id").alias(id_col), "language", "score",
                        ((F.col("language") == UNKNOWN) | ~F.col("known") | (F.col("score") < least_cosine)).alias("rejected"))
