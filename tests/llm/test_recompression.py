"""Removal of repeated passages against counting every window, on made-up texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from ledgerlight.llm import recompression
from ledgerlight.llm.sieve import passes, sieve

SCHEMA = "doc_id long, text string, id string, print string"  # the last two clash with names used inside
RANDOM = np.random.default_rng(11)


def _words(count: int, kinds: int = 5000) -> str:
    return " ".join(f"w{i}" for i in RANDOM.integers(0, kinds, count))


def _texts() -> list[str | None]:
    passage, long = _words(90), _words(20_000)
    texts = [None, "", " \t ", "one two", "a " * 34, "a " * 35, "b " * 36, "c " * 200, "d " * 50 + "e " * 50, "d " * 60, "f g " * 40,
             "f g " * 17 + "f h", "x\x00 " * 36, "École\x0bé " * 30, passage, passage.replace(" ", "\n  ", 3), long, long[:9000] + " " + long[5000:]]
    texts += [_words(int(RANDOM.integers(0, 40))) + " " + passage[a:a + 260] + " " + _words(30) for a in RANDOM.integers(0, 90, 40).tolist()]
    texts += [_words(120, 2) for _ in range(8)] + [_words(150, 3) for _ in range(8)]  # few different words give many runs and chance repeats
    return texts


def _brute_force(rows, length):
    split = [(key, (text or "").encode().split()) for key, text, *_ in rows]
    windows = Counter(tuple(words[i:i + length]) for _, words in split for i in range(len(words) - length + 1))
    for key, words in split:
        gone = set()
        for i in range(len(words) - length + 1):
            if windows[tuple(words[i:i + length])] > 1:
                gone |= set(range(i, i + length))
        yield key, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("length, block", [(35, recompression.BLOCK_WORDS), (35, 50), (7, 1000)])
def test_equals_counting_every_window(spark, monkeypatch, length, block):
    monkeypatch.setattr(recompression, "BLOCK_WORDS", block)  # small blocks cut all longer texts
    rows = [(i, t, "x", "y") for i, t in enumerate(_texts())]
    rows += [rows[16], (3, "the key comes twice, the text does not", None, None), (None, rows[14][1], None, None)]
    got = recompression.remove_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), length=length).collect()
    found = [(r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in got]
    order = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(found, key=order) == sorted(_brute_force(rows, length), key=order)


def test_no_documents(spark):
    assert recompression.remove_passages(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_a_full_sieve_only_holds_back_less(spark, monkeypatch):
    monkeypatch.setattr(recompression, "ANCHOR_BITS", 1 << 15)
    rows = [(i, t, "x", "y") for i, t in enumerate(_texts())]
    got = recompression.remove_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in got) == sorted((r[0], r[3]) for r in _brute_force(rows, 35))


def test_sieve_passes_all_that_is_listed(spark):
    hashes = RANDOM.integers(-2**63, 2**63 - 1, 4000)
    bitmap = sieve(spark.createDataFrame([(int(h),) for h in hashes[:2000]], "h long"), "h")
    assert passes(bitmap, hashes[:2000]).all() and passes(bitmap, hashes[2000:]).mean() < 0.01
