"""From raw documents to training tokens, in stages that are each written and read again."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adpulse.llm import byte_bpe, language_id, mixing, quality, simhash
from adpulse.session import new_work_dir


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is identified with an accepted score; null texts and those without letters go.

    An empty table stays empty in this and all other stages."""
    return language_id.keep_identified(docs)


def good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source, where null is a value like others."""
    return quality.keep_good(docs)


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; null and empty texts are one group."""
    return simhash.keep_one_of_each(docs, shingle=3, radius=3)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose sources, languages and topics are mixed to their target weights."""
    return mixing.mixed(docs).where("sampled").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the checksum of the text decoded from them."""
    return byte_bpe.encode_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), with_ids=True)


STAGES = [("language", identified), ("quality", good), ("near-duplicates", distinct), ("mixture", mixture),
          ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written beside the checkpoints."""
    folder, docs = new_work_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
