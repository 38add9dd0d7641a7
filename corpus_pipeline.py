"""From raw documents to token ids for training a language model.

Poor documents go, one of each group of near-duplicates stays, passages that stood earlier
go, sources are mixed to their weights, and the texts are encoded. Each stage takes the
session, the documents that its predecessor kept, as read from their files, and the folder
of all tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import bpe, mixing, quality, repeats, shingle_join
from basketry.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model keeps; it learns from the folder's labels."""
    return quality.keep_good(docs, quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return shingle_join.keep_one_of_each(docs, in_files=True)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus."""
    return repeats.remove_repeats(docs, in_files=True)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs, in_files=True)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", without_repeats),
    ("source mix", mixed_sources),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
