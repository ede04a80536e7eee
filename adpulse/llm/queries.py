"""The text operators applied to whole tables, one function of (spark, sf_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (byte_bpe, collocations, language_id, license_scan, mixing, ppm, quality, simhash,
                         token_counts, token_files, warc, winnowing)
from adpulse.session import checkpoint_root, new_work_dir

#: Id that ends each document in token files.
END_ID = 2
ARCHIVE_DATE = "2026-01-01T00:00:00Z"
#: Tokens that a document may have to fit a training sequence.
SEQUENCE_TOKENS = 2048


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _fold(n: int) -> Column:
    """Stable fold of a document, 0 to n - 1, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two of three folds."""
    docs = _documents(spark, sf_dir).select("doc_id", "text", "lang")
    model = language_id.train(docs, usable=_fold(3) != 1)
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Winnowed fingerprints of all documents and of their edited texts."""
    return winnowing.fingerprint_edits(_documents(spark, sf_dir))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of all documents written to block files and read back."""
    folder = new_work_dir(spark, "tokens")
    files = token_files.write_token_files(
        _documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder, END_ID)
    return token_files.read_token_files(spark, files, folder)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in all documents."""
    return license_scan.scan_licenses(_documents(spark, sf_dir))


def document_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model scores of all documents, learned from nine of ten folds."""
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    return ppm.score_texts(_documents(spark, sf_dir), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampling probability and draw of all documents under tempered source, language and topic shares."""
    return mixing.mixed(_documents(spark, sf_dir)).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of all documents."""
    return simhash.near_duplicates(_documents(spark, sf_dir), shingle=3, radius=3)


def document_byte_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level token ids of all documents, encoded and decoded."""
    return byte_bpe.encode_documents(
        _documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of all documents."""
    checkpoint_root(spark)
    rows = quality.measured(_documents(spark, sf_dir)).select("doc_id", "lang", "source", "_counts", "_measures").checkpoint()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.judged(rows, quality.thresholds(rows)).select(
        "doc_id", *[f"_counts.{c}" for c in counts], F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    folder = new_work_dir(spark, "warc")
    files = warc.write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder, ARCHIVE_DATE)
    return warc.read_archives(files, folder)


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_documents(spark, sf_dir))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of all documents in bytes and tokens, and whether they exceed a training sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(_documents(spark, sf_dir), tokenizer, SEQUENCE_TOKENS)
