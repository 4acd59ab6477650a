"""The operators of this package applied to a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.contamination import contaminated
from tallyloom.llm.fingerprints import fingerprint_groups
from tallyloom.llm.language_model import language_scores
from tallyloom.llm.license_scan import license_notices
from tallyloom.llm.mixing import mix_plan
from tallyloom.llm.near_duplicates import near_duplicates
from tallyloom.llm.quality_rules import quality_verdicts
from tallyloom.llm.repeated_passages import repeated_passages
from tallyloom.llm.secret_scan import secret_spans
from tallyloom.llm.token_alignment import alignment_scores
from tallyloom.llm.toxicity import toxicity
from tallyloom.llm.vector_codes import vector_codes, with_group_error
from tallyloom.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.85 on three-word shingles."""
    return near_duplicates(_table(spark, root, "documents"), shingle_words=3, percent=85)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measurements, failed rules and verdict of every document."""
    return quality_verdicts(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all documents takes from each of them."""
    return mix_plan(_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document, by pattern and by the trained network."""
    return secret_spans(_table(spark, root, "documents"))


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a language model of most of them."""
    return language_scores(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(_table(spark, root, "documents"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that repeat across documents."""
    return repeated_passages(_table(spark, root, "documents"))


def fingerprint_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of three-word shingles that differ in few bits."""
    groups = fingerprint_groups(_table(spark, root, "documents"), shingle_words=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def tokenizer_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document.

    ``tokenizers`` is the folder of the vocabulary files, by default that in TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    scores = alignment_scores(_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json",
                              f"{folder}/piece_bpe_32k.model")
    return scores.withColumnRenamed("groups", "groups_sha256")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Product-quantization codes of all embeddings, with their errors and those of their label."""
    coded, codebooks = vector_codes(_table(spark, root, "embeddings"), "vec_id", "embedding")
    numbers = ",".join(str(int(x)) for book in codebooks for x in book.ravel())
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return with_group_error(coded, "label").select(
        "vec_id", F.array_join(digits, "").alias("code"), "error",
        F.col("group_error").alias("label_error"),
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
