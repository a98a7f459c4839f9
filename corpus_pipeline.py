"""A text corpus made ready for training: filtered, deduplicated, decontaminated and tokenised.

``run`` applies ``STAGES`` in order to the ``documents`` table of a folder.
Every stage is written to the session's checkpoint folder and read back as the
next one's input, so a stage that fails is all that is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm import bpe, decontamination, exact_dedup, language, simhash
from ledgerlight.llm.queries import tokenizer_file
from ledgerlight.operators.components import cut_lineage
from ledgerlight.session import run_folder

BROADCAST_KEYS = 1_000_000


def _row() -> Column:
    """What tells documents apart: keys may be NULL or repeat, so the text counts too."""
    return F.struct("doc_id", F.xxhash64("text").alias("print"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_row().alias("row"), "text")


def _split(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` with (``left_semi``) or without (``left_anti``) ``rows``; these go to every task only if they are few."""
    rows = cut_lineage(rows.select("row").distinct())
    return docs.join(F.broadcast(rows) if rows.count() <= BROADCAST_KEYS else rows, _row() == rows["row"], how)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are in none of the corpus's languages, empty and NULL ones included."""
    model = language.fit_languages(docs.select("doc_id", "text", "lang"))
    return _split(docs, language.identify_languages(_keyed(docs), model, id_col="row").where("rejected"), "left_anti")


def one_of_each_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text: that with the largest key, and one row of it if it is repeated."""
    found = cut_lineage(exact_dedup.exact_duplicates(_keyed(docs), id_col="row").where("group_size > 1"))
    repeated = cut_lineage(found.where("kept").groupBy("row").count().where("count > 1"))
    if repeated.isEmpty():
        return _split(docs, found.where("not kept"), "left_anti")
    single = _split(docs, found.where("not kept").select("row").unionByName(repeated.select("row")), "left_anti")
    return single.unionByName(_split(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest key of each group of near copies."""
    found = simhash.near_duplicates(_keyed(docs), shingle=4, max_distance=4, id_col="row")
    return _split(docs, found.where("row != component_id"), "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.benchmark_hits(_keyed(docs), benchmark, window=10, id_col="row")
    return _split(docs, found.where(F.size("spans") > 0), "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact_dedup", one_of_each_text),
    ("near_dedup", one_of_near_copies),
    ("decontamination", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, ids)`` of the documents that pass every stage."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
