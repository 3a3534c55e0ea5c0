"""Corpus jobs: each takes a folder with the tables (documents, benchmark, ...) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.llm import class_lm, decontaminate, exact_dedup, inner_product_search, language_id, licenses, line_dedup
from fabyield.llm import personal_data as pii
from fabyield.llm import phrases, sentencepiece_codec, simhash_dedup
from fabyield.llm.rows import ROW


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate component of every document."""
    found = simhash_dedup.near_duplicates(_table(spark, source_dir, "documents"))
    return found.select("doc_id", simhash_dedup.hex_digits("fingerprint").alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays for every exact text, ignoring the case of A-Z."""
    found = exact_dedup.exact_duplicates(_table(spark, source_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _held_out(remainder: int) -> Column:
    """Whether a document's number, by checksum, leaves this remainder."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(5)) == remainder


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _table(spark, source_dir, "documents")
    profiles = language_id.learn_profiles(docs.where(~_held_out(0)))
    found = docs.select("doc_id", _held_out(0).alias("held_out"), language_id.identify(profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probabilities of every document under a single-word and a class-based model, to rank text quality."""
    docs = _table(spark, source_dir, "documents")
    scored = class_lm.score(docs, docs.where(~_held_out(1)))
    return scored.select("doc_id", _held_out(1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every place where a document repeats a benchmark item, to keep evaluation data out of training."""
    found = decontaminate.contaminated(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.drop(*ROW)


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every license notice in the documents, to decide what may be used."""
    return licenses.license_notices(_table(spark, source_dir, "documents")).drop(*ROW)


def sentencepiece_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SentencePiece tokens of every document, under the model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.encode(_table(spark, source_dir, "documents"), model).drop(*ROW)


def near_duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which line stays for every group of similar lines in the documents."""
    return line_dedup.near_duplicate_lines(_table(spark, source_dir, "documents")).drop(*ROW)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds personal data, to mask it before training."""
    found = pii.personal_data(_table(spark, source_dir, "documents"))
    counts = [pii.count("formats", kind).alias(f"n_{kind}") for kind in pii.KINDS[:pii.IDENTIFIER]]
    return found.select("doc_id", *counts, F.sha2(pii.listed("formats"), 256).alias("base_sha256"),
                        pii.listed("spans").alias("spans"))


def highest_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 embeddings with the highest inner product for every hundredth one, in steps of 1/1024 a component."""
    finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    steps = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)))
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", steps.alias("vector"))
    return inner_product_search.highest_products(vectors, vectors.where("vec_id % 100 = 0"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents, to find terms and boilerplate."""
    return phrases.collocations(_table(spark, source_dir, "documents"))
