"""The corpus operators on small made-up rows, against brute force, round trips and held-out rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from ledgerlight.llm import (bpe, decontamination, exact_dedup, language, license_scan, quality, repeats, simhash,
                             token_file, url_filter)
from ledgerlight.llm.suffix_array import suffix_array
from ledgerlight.session import run_folder

SCHEMA = "doc_id long, text string, id string, word string"  # the last two clash with names used inside
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RANDOM = np.random.default_rng(7)


def _words(count: int) -> str:
    return " ".join("".join(RANDOM.choice(list("abcdefgh"), 5)) for _ in range(count))


PASSAGE, LONG = _words(120), _words(3000)
TEXTS = [None, "", " ", "One Text", "one text", "ONE TEXT", "École", "école", PASSAGE, PASSAGE.replace(" ", "  ", 1), LONG,
         LONG + " end", _words(40) + " " + PASSAGE + " " + _words(30), "x" * 900, "1 2 3", "a\nb\x00c", PASSAGE]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "same", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[8]], SCHEMA)  # one row comes twice


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("primes", [exact_dedup.PRIMES, (3, 2)])
def test_exact_duplicates(docs, primes):
    # With tiny primes different texts of one length share fingerprints, which the comparison must tell apart.
    rows = docs.collect()
    groups = Counter(_lower(r.text) for r in rows)
    largest = {_lower(r.text): r.doc_id for r in sorted(rows, key=lambda r: r.doc_id)}
    got = exact_dedup.exact_duplicates(docs, primes=primes).collect()
    expected = [(r.doc_id, largest[_lower(r.text)], groups[_lower(r.text)], largest[_lower(r.text)] == r.doc_id) for r in rows]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_near_duplicates(docs):
    def fingerprint(text):
        words = _lower(text).split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in enumerate(TEXTS)}
    lowest = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    lowest[a] = min(lowest[a], lowest[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", lowest[i]) for i in prints}


def test_anchors_bring_all_near_fingerprints_together(monkeypatch, spark):
    # Made-up fingerprints within four bits of each other, with anchors small enough to be dealt out.
    monkeypatch.setattr(simhash, "HOMES_PER_TASK", 3)
    base = RANDOM.integers(0, 2**63, 40, dtype=np.uint64)
    prints = {int(b) for b in base}
    for b in base:
        prints |= {int(b) ^ sum(1 << int(i) for i in RANDOM.choice(63, k, replace=False)) for k in (1, 2, 3, 4, 4, 5)}
    found = simhash.links(spark.createDataFrame([(p,) for p in prints], "print long"), 4).collect()
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in found:
        root[top(a)] = top(b)
    groups = {}
    for p in prints:
        groups.setdefault(top(p), set()).add(p)
    for p in prints:
        for q in prints:
            if (p ^ q).bit_count() <= 4:
                assert top(p) == top(q)
    for group in groups.values():  # nothing is joined that no chain of links joins
        reached, fresh = set(), {min(group)}
        while fresh:
            reached |= fresh
            fresh = {q for q in group - reached if any((p ^ q).bit_count() <= 4 for p in fresh)}
        assert reached == group


def test_benchmark_hits(spark, docs):
    items = [("a", PASSAGE), ("b", "one text"), ("c", None), (None, " ".join(LONG.split()[50:65])), ("a", "no such words"), ("d", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        words = WORD.findall(_lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    for windows_per_pass in (50_000, 40):  # with 40, long items are spread over several passes
        found = decontamination.benchmark_hits(docs, benchmark, windows_per_pass=windows_per_pass)
        got = {r.doc_id: r for r in found.select("*", decontamination.covered_words(found.spans).alias("n")).collect()}
        for i, text in enumerate(TEXTS):
            words, hit, names = WORD.findall(_lower(text)), set(), set()
            for window, items_of in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k:k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        names |= items_of
            assert (got[i].n_words, got[i].n, got[i]["items"]) == (len(words), len(hit), sorted(names - {None})), i


def test_license_detections(spark):
    texts = ["Licensed under the GNU General Public License, version 3.", "CC-BY 4.0, all rights  reserved", None, "licensed to drive"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [(d.start, d.end, d.label) for d in r.detections] for r in license_scan.license_detections(docs).collect()}
    assert got == {0: [(0, 9, "gpl-3.0"), (4, 7, "gpl")], 1: [(0, 2, "cc-by"), (0, 4, "cc-by-4.0"), (4, 7, "reserved")], 2: [], 3: []}
    assert len(license_scan.signature_rules()) > 300


@pytest.mark.parametrize("text, label", [
    ("License: MIT", "mit"), ('license = "Apache-2.0"', "apache-2.0"), ("Released under GPL v3", "gpl-3.0"), ("Licence: BSD-3-Clause", "bsd-3-clause"),
    ('"license": "LGPL-2.1-or-later"', "lgpl-2.1"), ("License :: Public Domain", "public-domain"), ("the Sleepycat License", "sleepycat"),
    ("This is mit den Kindern gpl", None), ("a driving license", None)])
def test_short_forms_of_licenses(spark, text, label):
    found = license_scan.license_detections(spark.createDataFrame([(1, text)], "doc_id int, text string")).first().detections
    assert [d.label for d in found] == ([label] if label else [])


def test_base_phrases_are_found_wherever_they_stand(spark):
    random = np.random.default_rng(4)
    parts = ["CC", "by", "general", "public", "license", "all", "rights", "reserved", "gnu", "mit", "4", "0", "x"]
    texts = [" ".join(random.choice(parts, 60)) for _ in range(30)] + ["cc-by " * 30_000]
    expected = {i: sorted((at, label) for label, phrase in license_scan.BASE_PHRASES.items() for at in range(len(w))
                          if w[at:at + phrase.count(" ") + 1] == phrase.split())
                for i, w in enumerate(WORD.findall(_lower(t)) for t in texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: sorted((d.start, d.label) for d in r.detections if d.kind == "base") for r in license_scan.license_detections(docs).collect()}
    assert got == expected


def test_many_languages_are_fitted_apart(spark):
    # 300 made-up languages, each with its own few letters.
    random = np.random.default_rng(1)
    rows = []
    for k in range(300):
        letters = [chr(0x4E00 + 20 * k + i) for i in range(6)]
        rows += [(i, " ".join("".join(random.choice(letters, 4)) for _ in range(20)), f"l{k}") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language.fit_languages(docs)
    assert len(model.limits) == 300 and len(model.languages) == len(model.centroids) >= 300
    found, _ = model.predict(np.array([language.trigram_counts(r[1]) for r in rows]))
    assert np.mean([f == r[2] for f, r in zip(found, rows)]) > 0.95


def test_url_filter(spark):
    # Made-up pages: a rule blocks one section, and the same template without its rule's slash is judged by what was learned.
    urls = [f"http://shop.example.com/de/{i}" for i in range(60)] + [f"http://shop.example.com/en/{i}" for i in range(60)]
    urls += ["http://A.NET/x?y", "https://b.example.net/en/1#t", "no url", None, "http://net", "ftp://x.org/fr/?q"]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).collect()}
    assert {got[i].verdict for i in range(60)} == {"block"} and {got[i].verdict for i in range(60, 120)} == {"allow"}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(120, 126)] == [
        ("a.net", "/x", "net/"), ("b.example.net", "/en/1", "example.net/en/"), ("", "", None), ("", "", None),
        ("net", "", None), ("x.org", "/fr/", "org/fr/")]


@pytest.mark.parametrize("sections", [10, 49, 120])
def test_blocked_sections_say_nothing_about_others_however_many(spark, sections):
    # Made-up pages: two sections are blocked by rule, and no rule decides the others.
    rules = [("block", "example.com", "/de/"), ("block", "example.com", "/at/")]
    names = [f"{a}{b}x" for a in "abcdefghijkl" for b in "abcdefghij"][:sections]
    for blocked in (15, 40):
        urls = [f"http://example.com/{name}/{i}" for name in ("de", "at") for i in range(blocked)]
        urls += [f"http://example.com/{name}/1" for name in names]
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
        got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
        assert [got[i] for i in range(len(urls))] == ["block"] * 2 * blocked + ["allow"] * sections


def test_a_section_like_most_others_is_blocked_with_them(spark):
    # Made-up pages: a rule blocks 100 sections by the start of their names, and one more looks the same.
    urls = [f"http://example.com/u{a}{b}/1" for a in "abcdefghij" for b in "abcdefghij"] + ["http://example.com/vaa/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    assert {r.verdict for r in url_filter.judge_urls(pages, [("block", "example.com", "/u")]).collect()} == {"block"}


@pytest.mark.parametrize("blocked, verdict", [(2, "allow"), (30, "block"), (50, "block"), (51, "block"), (80, "block")])
def test_no_number_of_sections_turns_a_verdict(spark, blocked, verdict):
    # Made-up pages: all sections but one are blocked by rule.  What counts is how sure their share is.
    names = [f"u{a}{b}" for a in "abcdefghij" for b in "abcdefghij"][:blocked]
    urls = [f"http://example.com/{name}/{i}" for name in names for i in range(40)] + ["http://example.com/vaa/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [("block", "example.com", "/u")]).collect()}
    assert got[len(urls) - 1] == verdict


ODD = ["<|endoftext|>a<|endoftext|>", "  a  b\n\n c\t", "aaaaaaaaaaa", "É́ ½ 漢字 😀", "I'll 's'S 12345", "\x1c a\xa0b"]


def test_bpe_matches_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = TEXTS + ODD
    encoded = bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), path)
    reference = Tokenizer.from_file(path)
    for r in bpe.decode(encoded, path).collect():
        assert r.ids == reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.text == (texts[r.doc_id] or "")


def test_token_file_round_trip(spark, monkeypatch):
    from tokenizers import Tokenizer

    path, texts = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), TEXTS + ODD
    folder = run_folder(spark, "token-test")
    token_file.write_token_file(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5), folder, path, 2)
    reference, start = Tokenizer.from_file(path), 0
    for r in sorted(token_file.read_token_file(spark, folder).collect()):
        ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_plain_words_match_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = [f"a{chr(c)}B1" for c in range(0x21, 0x400)] + ["Don'T", "'study", "a<|endoftext|>b", "<|ENDOFTEXT|>", "12ab34"]
    with open(path, encoding="utf-8") as file:
        found = token_file.WordEncoder(file.read()).encode(words)
    expected = Tokenizer.from_file(path).encode_batch(words, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [e.ids for e in expected]


def test_suffix_array():
    for size in range(60):
        for letters in (1, 2, 3, 50):
            text = RANDOM.integers(0, letters, size).tolist()
            for symbols in (text, text[:5] * 6):
                assert suffix_array(np.array(symbols, np.int64)) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def _without_repeats(raw, length=400):
    """The length of each text and what is left of it, by brute force."""
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    expected = []
    for text in raw:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        expected.append((len(text), np.frombuffer(text, np.uint8)[~gone].tobytes()))
    return sorted(expected)


def test_remove_repeats(docs):
    got = [(r.n_bytes, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got) == _without_repeats([(r.text or "").encode() for r in docs.collect()])


def test_remove_repeats_in_blocks_and_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 1000)  # all longer texts are worked through in several blocks
    texts = [PASSAGE[:401] + _words(30), _words(30) + PASSAGE[:401], _words(9) + PASSAGE[:409] + _words(9), PASSAGE[1:412], LONG, "x" + LONG[500:]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(2)
    for length in (400, 403, 407):
        got = [(r.n_bytes, bytes(r.kept)) for r in repeats.remove_repeats(rows, length).collect()]
        assert sorted(got) == _without_repeats([t.encode() for t in texts], length)


def test_a_widely_quoted_passage_does_not_meet_in_one_task(spark, monkeypatch):
    match = repeats._match

    def guarded(length):
        run = match(length)

        def checked(batches):
            batches = list(batches)
            cores = Counter(core for batch in batches for core in batch.column(0).to_pylist())
            assert max(cores.values(), default=0) <= 10
            yield from run(iter(batches))
        return checked

    monkeypatch.setattr(repeats, "_match", guarded)
    monkeypatch.setattr(repeats, "MOST_ALIKE", 10, raising=False)
    texts = [_words(20) + " " + PASSAGE + " " + _words(20) for _ in range(40)] + [LONG, LONG + " end", _words(9) + LONG]
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert sorted((r.n_bytes, bytes(r.kept)) for r in found) == _without_repeats([t.encode() for t in texts])


def test_languages_and_quality_on_held_out_rows(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    model = language.fit_languages(docs.where("doc_id % 3 != 1").select("doc_id", "text", "lang"))
    found = language.identify_languages(docs.where("doc_id % 3 = 1"), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("language = lang").count() >= 0.97 * found.count()
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    judge = quality.fit_quality(docs, labels.where("doc_id % 5 != 0"))
    held_out = quality.score_quality(docs, judge).join(labels.where("doc_id % 5 = 0"), "doc_id").where("quality is not null")
    assert held_out.where("(score >= 0.3) = (quality = 1)").count() >= 0.9 * held_out.count()


@pytest.mark.parametrize("unknown", ["de", "en"])
def test_most_texts_of_a_language_never_learned_are_rejected(spark, sf_mid, unknown):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").where("length(text) >= 1000")
    model = language.fit_languages(docs.where(f"doc_id % 3 != 1 and lang != '{unknown}'").select("doc_id", "text", "lang"))
    found = language.identify_languages(docs.where("doc_id % 3 = 1"), model).join(docs.select("doc_id", "lang"), "doc_id")
    other, own = found.where(f"lang = '{unknown}'"), found.where(f"lang != '{unknown}'")
    assert other.where("rejected").count() >= 0.5 * other.count() > 0
    assert own.where("rejected").count() <= 0.03 * own.count()


def test_classifiers_without_letters_labels_or_rows(spark, docs):
    nothing = docs.where("false")
    model = language.fit_languages(nothing.select("doc_id", "text", "word"), label_col="word")
    got = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert all(got[i].language == "und" and got[i].rejected for i in (0, 1, 2, 14))
    judge = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score_quality(docs, judge).collect()} == {0.5}


def test_empty_tables(spark, docs):
    nothing, benchmark = docs.where("false"), spark.createDataFrame([], "item_id long, text string")
    for found in (exact_dedup.exact_duplicates(nothing), simhash.near_duplicates(nothing), repeats.remove_repeats(nothing),
                  license_scan.license_detections(nothing), decontamination.benchmark_hits(nothing, benchmark),
                  url_filter.judge_urls(nothing, id_col="doc_id", url_col="text")):
        assert found.count() == 0
    assert {r.n_words for r in decontamination.benchmark_hits(docs, benchmark).where("size(spans) = 0").collect()} >= {0, 3000}
