"""Corpus jobs as functions of (spark, folder of tables), with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import (
    bpe,
    license_notices,
    mixing,
    nearest,
    phrases,
    quality,
    repeats,
    shingle_join,
    token_counts,
    toxicity,
    url_rules,
)

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each crawled page by the rule that fits its URL best."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), url_rules.rule_table(spark, URL_RULES))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    return mixing.mix_sources(_table(spark, folder, "documents")).drop("row")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document by the lower-casing word vocabulary, and whether it exceeds one context."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's BPE codes and of the text decoded from them."""
    return bpe.round_trip_digests(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, with its offending words; a fifth of the labels is held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", toxicity.is_held_out().alias("held_out"), "score", "predicted", "spans")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, by its content and its metadata."""
    docs = _table(spark, folder, "documents")
    return quality.score_quality(docs, quality.train(docs, _table(spark, folder, "labels")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's component of near-duplicates, by word shingles."""
    return shingle_join.link_documents(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that stand earlier in the corpus."""
    return repeats.removal_digests(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest.nearest_neighbours(_table(spark, folder, "embeddings"))


def fixed_expressions(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best."""
    return phrases.collocations(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names, in set phrases or notices with typing errors."""
    return license_notices.license_labels(_table(spark, folder, "documents"))
