"""The corpus operators applied to the tables of a folder, one function per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm import (bpe, centroids, decontamination, exact_dedup, filter_audit, language, license_scan, quality, recompression,
                             repeats, simhash, token_file, url_filter)
from ledgerlight.llm.text import ascii_lower
from ledgerlight.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined_sha256(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(_table(spark, data_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _joined_sha256(F.col("ids").cast("array<string>")).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def _remainder(divisor: int) -> Column:
    """The fold of a document: the CRC-32 of its key as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw a fifth of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels.where(_remainder(5) != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model that never saw a third of them."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(_remainder(3) != 1).select("doc_id", "text", "lang"))
    return language.identify_languages(docs, model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License detections per document: base phrases, all labels, and how sure the surest is."""
    found = license_scan.license_detections(_table(spark, data_dir, "documents"))
    base = F.filter("detections", lambda d: d["kind"] == "base")
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda d: d["label"]))), ",")
    starts = F.transform(base, lambda d: d["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["weight"])), F.lit(0.0)).alias("score"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word windows of benchmark items, and the items."""
    found = decontamination.benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", decontamination.covered_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), _joined_sha256(F.col("items")).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats strings of 400 bytes found elsewhere, and a digest of what is left."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"), length=400)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints over four words and groups linked at four or fewer differing bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, max_distance=4)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of texts that are equal but for the case of A-Z, with the row that stays."""
    # Equal texts share a digest, so it can travel in the key, and repeated or missing keys need no join.
    digest = F.unhex(F.sha2(ascii_lower(F.col("text")), 256)).alias("digest")
    docs = _table(spark, data_dir, "documents").select(F.struct("doc_id", digest).alias("row"), "text")
    return exact_dedup.exact_duplicates(docs, id_col="row").select(
        "row.doc_id", F.col("keep_id.doc_id").alias("keep_id"), "group_size", "kept",
        F.lower(F.hex("row.digest")).alias("text_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum as read back from the token files written for the corpus."""
    path = run_folder(spark, "token-ids")
    token_file.write_token_file(_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_file.read_token_file(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / token_file.ID_BYTES).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, for every order of them."""
    return filter_audit.filter_interactions(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster and its squared distance from the centroid."""
    return centroids.cluster_vectors(_table(spark, data_dir, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        _joined_sha256(F.col("centroid").cast("array<string>")).alias("centroid_sha256"))


def repeated_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of 35 words found elsewhere, and a digest of the others."""
    found = recompression.remove_passages(_table(spark, data_dir, "documents"), length=35)
    return found.select("doc_id", "n_words", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
                        F.sha2("kept", 256).alias("kept_sha256"))
