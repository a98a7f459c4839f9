"""Quality classifier: an additive model of lookup tables, with tables for pairs of features.

Each feature is cut into bins and has a table with one value per bin.  Training
goes round the features and adds a small tree, fitted to what is still
unexplained, to one table at a time, so that no feature takes credit for
another.  Then the pairs that explain most of the rest get tables over both
features' bins.  Scoring a text is a lookup per table and a sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.text import keyed_texts, pieces

FEATURES = ["words", "word_length", "distinct_words", "repeated_neighbours", "distinct_lines", "line_length",
            "capitals", "digits", "symbols", "exclamations", "bars", "stops"]
SYMBOLS = b"#$%&*+<=>@[\\]^_`{}~"
TRAINING_ROWS = 20_000


def features(text: str) -> list[float]:
    """What the model looks at, in the order of :data:`FEATURES`."""
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    of_words = lambda characters: counts[list(characters)].sum() / n
    letters = max(counts[65:91].sum() + counts[97:123].sum(), 1)
    return [np.log1p(len(words)), sum(map(len, words)) / n, len(set(words)) / n,
            sum(a == b for a, b in zip(words, words[1:])) / n, len(set(lines)) / len(lines), np.log1p(n / len(lines)),
            counts[65:91].sum() / letters, of_words(range(48, 58)), of_words(SYMBOLS), of_words(b"!"), of_words(b"|"), of_words(b".,;")]


def _best_cut(gradient: np.ndarray, curvature: np.ndarray, least: float) -> tuple[float, int]:
    """Gain and place of the best cut of ordered bins into two leaves; place 0 if none gains."""
    g, h = np.cumsum(gradient)[:-1], np.cumsum(curvature)[:-1]
    all_g, all_h = gradient.sum(), curvature.sum()
    gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
    gain = np.where((h >= least) & (all_h - h >= least), gain, 0)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) and gain.max() > 1e-9 else (0.0, 0)


def shallow_tree(gradient: np.ndarray, curvature: np.ndarray, least: float = 1.0, depth: int = 2) -> np.ndarray:
    """The leaf value of every bin of a tree with at most ``depth`` cuts above a leaf."""
    cut = _best_cut(gradient, curvature, least)[1] if depth else 0
    if not cut:
        return np.full(len(gradient), gradient.sum() / (curvature.sum() + 1))
    return np.concatenate([shallow_tree(gradient[s], curvature[s], least, depth - 1) for s in (slice(cut), slice(cut, None))])


def crossed_cut(gradient: np.ndarray, curvature: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree that cuts both axes once, making four leaves."""
    g, h = gradient.cumsum(0).cumsum(1), curvature.cumsum(0).cumsum(1)
    corners = lambda t: (t[:-1, :-1], t[:-1, -1:] - t[:-1, :-1], t[-1:, :-1] - t[:-1, :-1], t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + t[:-1, :-1])
    gain = sum(a ** 2 / (b + 1) for a, b in zip(corners(g), corners(h)))
    if not gain.size:
        return 0.0, np.zeros_like(gradient)
    i, j = (int(k) + 1 for k in np.unravel_index(gain.argmax(), gain.shape))
    leaves = np.empty_like(gradient)
    for quadrant in ((slice(i), slice(j)), (slice(i), slice(j, None)), (slice(i, None), slice(j)), (slice(i, None), slice(j, None))):
        leaves[quadrant] = gradient[quadrant].sum() / (curvature[quadrant].sum() + 1)
    return float(gain.max()), leaves


def _chance(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature, and tables for pairs of features."""

    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, rows[:, f], "right") for f, e in enumerate(self.edges)]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        bins, total = self.bins(rows), np.full(len(rows), self.start)
        for table, found in zip(self.tables, bins):
            total += table[found]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return _chance(total)


def train(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, most_bins: int = 32,
          most_pairs: int = 6) -> AdditiveModel:
    """Fit an :class:`AdditiveModel`; without rows it gives every text a chance of one half."""
    if not len(rows):
        return AdditiveModel()
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, most_bins + 1)[1:-1])) for column in rows.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges])
    bins, total = model.bins(rows), np.full(len(rows), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = _chance(total)
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for table, found in zip(model.tables, bins):
            step = rate * shallow_tree(*(np.bincount(found, s, len(table)) for s in slopes()))
            table += step
            total += step[found]

    def crossed(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[a]), len(model.tables[b])
        flat = bins[a] * shape[1] + bins[b]
        return crossed_cut(*(np.bincount(flat, s, shape[0] * shape[1]).reshape(shape) for s in slopes()))

    ranked = sorted(combinations(range(rows.shape[1]), 2), key=lambda p: -crossed(*p)[0])[:most_pairs]
    model.pairs = {(a, b): np.zeros((len(model.tables[a]), len(model.tables[b]))) for a, b in ranked}
    for _ in range(rounds // 3):
        for (a, b), table in model.pairs.items():
            step = rate * crossed(a, b)[1]
            table += step
            total += step[bins[a], bins[b]]
    return model


def _featured(texts: DataFrame, finish, columns: str) -> DataFrame:
    """``texts`` with its text replaced by the columns that ``finish`` makes of a batch's features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = np.array([features(t or "") for t in batch.column("text").to_pylist()], float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("id"), finish(rows)], names=["id", columns.split(" ")[0]])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, {columns}")


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                most_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn ``label_col`` (0 or 1) of ``labels`` from the texts of ``docs`` with the same key.

    Uses about ``most_rows`` labelled rows, drawn by a hash of the key, so that
    training on Spark's driver program stays bounded.  Rows with a NULL key or
    label teach nothing.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("key"), F.col(f"`{label_col}`").cast("double").alias("label")).dropna()
    share = most_rows / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share * (1 << 20)).limit(2 * most_rows)
    texts = keyed_texts(docs, id_col, text_col).join(F.broadcast(drawn), F.col("id") == F.col("key")).select(
        F.col("label").alias("id"), "text")
    found = _featured(texts, lambda rows: pa.array(list(rows), pa.list_(pa.float64())), "row array<double>").collect()
    found.sort()  # the order of rows must not change sums
    return train(np.array([r[1] for r in found], float).reshape(-1, len(FEATURES)), np.array([r[0] for r in found], float))


def score_quality(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for every row of ``docs``: the chance of label 1; NULL texts score as empty ones."""
    return _featured(keyed_texts(docs, id_col, text_col), lambda rows: pa.array(model.predict(rows)), "score double"
                     ).withColumnRenamed("id", id_col)
