"""Benchmark decontamination as a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words.  A document is
contaminated where it holds a whole window.  Since all words of a window must
be there, one of them is enough to find it: the window's rarest word over all
documents.  Only documents' occurrences of those words are joined with windows.
The word's place in the window then fixes where the window would start, which
must lie inside the document, and the words there must equal the window's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.llm.text import keyed_texts, words
from ledgerlight.operators.components import cut_lineage

WINDOWS_PER_PASS = 50_000


def item_windows(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> DataFrame:
    """``(item, window)`` for every run of ``window`` words of an item, or all its words if fewer."""
    items = benchmark.select(F.col(f"`{item_col}`").cast("string").alias("item"), words(F.col(f"`{text_col}`")).alias("w"))
    last = F.greatest(F.size("w") - window, F.lit(0))
    return items.where(F.size("w") > 0).select(
        "item", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("w", i + 1, window))).alias("window"))


def _among(word: Column, known: list[str]) -> Column:
    return word.isin(known)


def _word_counts(texts: DataFrame, known: list[str]) -> DataFrame:
    """How often each of the words ``known`` occurs in all documents."""
    found = texts.select(F.explode_outer(F.filter(words(F.col("text")), lambda w: _among(w, known))).alias("word"))
    return found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _occurrences(texts: DataFrame, known: list[str], window: int) -> DataFrame:
    """One row per occurrence of a word in ``known`` with the words around it; one without any for other rows."""
    lists = texts.select("id", words(F.col("text")).alias("w"))
    around = F.array_compact(F.transform("w", lambda word, i: F.when(_among(word, known), F.struct(
        word.alias("word"), i.alias("at"), F.greatest(i - window + 1, F.lit(0)).alias("from"),
        F.slice("w", F.greatest(i - window + 2, F.lit(1)), 2 * window - 1).alias("near")))))
    return lists.select("id", F.size("w").cast("long").alias("n_words"), F.explode_outer(around).alias("o")).select(
        "id", "n_words", "o.*")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                   windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """``(id_col, n_words, spans, items)`` for every row of ``docs``.

    ``spans`` lists the places ``(start, end)`` of benchmark windows, counted in
    words and sorted; ``items`` the keys of their items as text, sorted.  Both
    are empty for clean documents, NULL and empty texts.  An item with no words
    matches nothing.  An item without a key marks words but isn't listed.  Items
    that repeat a key count as one.  Rows that repeat a document's key are
    reported together.

    The benchmark is worked through ``windows_per_pass`` windows at a time, so
    what is sent to every task stays bounded whatever the number of items and
    their length.
    """
    texts = keyed_texts(docs, id_col, text_col)
    windows = cut_lineage(item_windows(benchmark, window, item_col, item_text_col).groupBy("window").agg(
        F.array_compact(F.collect_set("item")).alias("items")))
    passes = max(1, -(-windows.count() // windows_per_pass))
    share = F.pmod(F.xxhash64("window"), F.lit(passes))
    hits = None
    for number in range(passes):
        found = _hits_of(texts, windows.where(share == number), window)
        hits = found if hits is None else hits.unionByName(found)
    return hits.groupBy("id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")).withColumnRenamed("id", id_col)


def _hits_of(texts: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    vocabulary = [r[0] for r in windows.select(F.explode("window")).distinct().collect()]
    counts = _word_counts(texts, vocabulary)
    placed = windows.select("window", "items", F.posexplode("window").alias("offset", "word")).join(counts, "word", "left")
    rarest = Window.partitionBy("window").orderBy(F.coalesce("n", F.lit(0)), "word", "offset")
    keyed = cut_lineage(placed.withColumn("rank", F.row_number().over(rarest)).where("rank = 1").drop("rank", "n"))
    known = [r[0] for r in keyed.select("word").distinct().collect()]
    seen = _occurrences(texts, known, window).alias("o")
    # At most the windows of one pass, each as long as ``window`` words.
    start = F.col("at") - F.col("offset")
    size = F.size("window")
    fits = (start >= 0) & (start + size <= F.col("n_words")) & (
        F.slice("near", start - F.col("from") + 1, size) == F.col("window"))
    return seen.join(F.broadcast(keyed).alias("k"), (F.col("o.word") == F.col("k.word")) & (start >= 0) & fits, "left").select(
        "id", "n_words", F.when(F.col("items").isNotNull(), F.struct(start.alias("start"), (start + size).alias("end"))).alias("span"),
        "items")


def covered_words(spans: Column) -> Column:
    """The number of words inside any of the sorted ``spans``."""
    step = lambda done, s: F.struct(
        (done["n"] + F.greatest(s["end"] - F.greatest(s["start"], done["upto"]), F.lit(0))).alias("n"),
        F.greatest(done["upto"], s["end"]).alias("upto"))
    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), step, lambda done: done["n"].cast("long"))
