"""Prepare a corpus for training: filter, deduplicate, decontaminate, mask secrets and mix sources.

Each stage takes ``(spark, docs, sf_dir)``, with the documents kept so far and the folder of the
other tables, and returns the documents that go on, with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.contamination import clean_documents
from tallyloom.llm.mixing import mixed_documents
from tallyloom.llm.near_duplicates import one_of_each_group
from tallyloom.llm.quality_rules import passing_documents
from tallyloom.llm.secret_scan import mask_secrets
from tallyloom.session import stored
from tallyloom.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return passing_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return clean_documents(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return mask_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row for every time that a document is taken."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("decontamination", decontamination),
    ("secret scans", secret_scans),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
