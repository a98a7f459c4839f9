"""The corpus pipeline and the queries on small made-up rows with missing and repeated keys."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

import corpus_pipeline
from ledgerlight.llm import queries

RANDOM = np.random.default_rng(11)
SCHEMA = "doc_id long, text string, lang string, row string, print long"  # the last two clash with names used inside


def _text(count: int = 200) -> str:
    return " ".join("".join(RANDOM.choice(list("abcdefgh"), 5)) for _ in range(count))


A, B, C, D, LEAK, NEAR = (_text() for _ in range(6))
ITEM = " ".join(LEAK.split()[20:35])
ROWS = [(1, A), (2, A.upper()), (2, A.upper()), (2, B), (None, C), (None, D), (None, D), (3, LEAK), (4, NEAR), (5, NEAR + " end"),
        (6, None), (7, ""), (8, "12 34"), (3, "a short but clean text")]


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(i, t, "xx", "same", None) for i, t in ROWS]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_drop_what_they_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        docs = spark.createDataFrame(found.collect(), docs.schema)
        kept[name] = sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr)
    expected = [r for r in ROWS if r[1] not in (None, "", "12 34")]
    assert kept["language"] == sorted(expected, key=repr)
    expected = [r for r in dict.fromkeys(expected) if r != (1, A)]
    assert kept["exact_dedup"] == sorted(expected, key=repr)
    expected.remove((5, NEAR + " end"))
    assert kept["near_dedup"] == sorted(expected, key=repr)
    expected.remove((3, LEAK))
    assert kept["decontamination"] == sorted(expected, key=repr)


def test_pipeline_encodes_what_is_left(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert sorted((r.doc_id for r in found), key=repr) == sorted([2, 2, None, None, 4, 3], key=repr)
    assert all(r.ids for r in found)


def test_pipeline_of_an_empty_table(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").where("false").write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_exact_copies_report_each_row_once(spark, folder):
    norm = [(i, (t or "").lower()) for i, t in ROWS]
    largest = {}
    for i, t in norm:
        largest[t] = max(largest.get(t, -1), -1 if i is None else i)
    expected = [(i, None if largest[t] < 0 else largest[t], sum(t == u for _, u in norm), (-1 if i is None else i) == largest[t],
                 hashlib.sha256(t.encode()).hexdigest()) for i, t in norm]
    assert sorted(map(tuple, queries.exact_copies(spark, folder).collect()), key=repr) == sorted(expected, key=repr)
