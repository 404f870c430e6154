"""Corpus preparation: drop toxic documents, near duplicates and repeated passages, then pack.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)`` and returns a
DataFrame; all but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentio.llm.packing import pack
from sentio.llm.simhash import drop_near_duplicates
from sentio.llm.substrings import remove_repeats
from sentio.llm.toxicity import drop_toxic
from sentio.session import job_dir
from sentio.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't score as toxic."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most 4 bits."""
    return drop_near_duplicates(docs, width=4, max_bits=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those that consist of them alone go."""
    cleaned = remove_repeats(docs).filter("text IS NULL OR text != '' OR original_chars = 0")
    return cleaned.select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token windows of 2048, each filled with related documents."""
    return pack(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = job_dir(spark, f"corpus_pipeline/{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
