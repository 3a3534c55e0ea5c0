"""From raw documents to training tokens.

Drops documents without a recognisable language, exact and near copies, and
documents that repeat benchmark items, and encodes the rest. Each stage is
written before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.llm import decontaminate, exact_dedup, language_id, sentencepiece_codec, simhash_dedup
from fabyield.llm.rows import ROW, saved, without


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in some language; those without a letter go."""
    profiles = language_id.learn_profiles(docs)
    if not profiles:  # without labelled text to learn from, only texts without a letter can be told
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.identify(profiles)["lang_pred"] != language_id.UNDETERMINED)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text, the one with the largest id."""
    return without(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    rows = saved(simhash_dedup.near_duplicates(docs), "near-copies")
    keep = rows.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *ROW)).alias("keep"))
    other = F.expr(" or ".join(f"{c} <> keep.{c}" for c in ROW))
    return without(docs, rows.join(keep, "component").where(other))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return without(docs, decontaminate.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece tokens of every document, under the model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.encode(docs, model).drop(*ROW)


STAGES = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("without_near_copies", without_near_copies),
    ("without_benchmarks", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
