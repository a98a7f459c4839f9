"""The filter audit against filters applied one after the other, on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from ledgerlight.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, part string, mask string"  # the last two clash with names used inside
PROSE = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", "A B C", "a a a a", PROSE, PROSE + "\x1cend", PROSE.upper(), PROSE + " #", PROSE, "", "École " * 60, PROSE * 5000,
         PROSE * 5000 + "x", PROSE * 5000]


def _rows():
    rows = [(i, t, [None, "web", "", "books"][i % 4], "x", "y") for i, t in enumerate(TEXTS)]
    rows += [(i, PROSE, "hot", None, None) for i in range(100, 160)]
    return rows + [rows[8], (None, PROSE, "web", None, None), (None, "only here", None, None, None)]


def _failures(rows):
    first = {}
    for key, text, *_ in rows:
        if key is not None:
            first[text or ""] = min(first.get(text or "", key), key)
    for key, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  re.search(r"[#$%&*|]", text) is not None, text in first and (key is None or first[text] < key)]
        yield key, source or "", sum(f << bit for bit, f in enumerate(failed))


@pytest.mark.parametrize("trie_bytes", [filter_audit.TRIE_BYTES, 100])
def test_failures_equal_brute_force(spark, monkeypatch, trie_bytes):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", trie_bytes)  # with 100, hardly two texts share a trie
    docs = spark.createDataFrame(_rows(), SCHEMA).repartition(3)
    got = Counter()
    for r in filter_audit.failures(docs).collect():
        got[r.id, r.part, r["mask"]] += r.n
    assert got == Counter(_failures(_rows()))


def test_every_order_equals_filters_in_a_row(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    labels = spark.createDataFrame([(0, 1, 0), (4, 0, 1), (8, 1, 1), (8, 1, None), (101, None, 1), (None, 1, 1), (999, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    good, toxic = {0, 8}, {4, 8, 101}
    rows = list(_failures(_rows()))
    expected, removed_in_all = {}, Counter()
    for part in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                bit = 1 << "ABCDE".index(letter)
                gone, left = [r for r in left if r[2] & bit], [r for r in left if not r[2] & bit]
                removed_in_all[part, letter] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(r[2] & bit > 0 for r in mine) - len(gone), sum(r[2] == bit for r in mine),
                    sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.filter_interactions(docs, labels).collect()}
    assert got == {k: (*v, removed_in_all[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(spark.createDataFrame([], SCHEMA), labels).isEmpty()
