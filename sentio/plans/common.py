"""Inputs shared by the jobs: raw tables, lookups and the cleaned document set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import clean_table
from ..sources.tables import label_list, read_examples, read_label_names, read_lexicon, read_table

__all__ = ["read_table", "examples", "lexicon", "label_names", "valid_labels", "distinct_examples",
           "with_valid_label", "documents"]


def examples(spark: SparkSession, folder: str) -> DataFrame:
    return read_examples(spark, folder)


def lexicon(spark: SparkSession, folder: str) -> dict[str, str]:
    return read_lexicon(spark, folder)


def label_names(spark: SparkSession, folder: str) -> DataFrame:
    return read_label_names(spark, folder)


def valid_labels(spark: SparkSession, folder: str) -> list[int]:
    """The label ids of the vocabulary, ascending."""
    return [i for i, _ in label_list(read_label_names(spark, folder))]


def distinct_examples(df: DataFrame) -> DataFrame:
    """One row per example_id.

    Rows sharing an example_id are promised to be identical in every column,
    so a distinct over the whole row keeps exactly one per key. It runs as a
    hash aggregate with a map-side partial step (a key-only ``dropDuplicates``
    would need a sort-based ``first`` over the text), so even a key repeated
    across a third of the table is collapsed before the shuffle.
    """
    return df.distinct()


def with_valid_label(df: DataFrame, labels: list[int], label_col: str = "label") -> DataFrame:
    """Rows whose label is one of the vocabulary's ids (a filter Parquet can push down)."""
    return df.filter(F.col(label_col).isin(labels))


def documents(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The modelling documents: rows kept by the cleaning job, one per example_id.

    ``columns`` (the key among them) are the ones to keep; the others then aren't shuffled.

    Copies of an example_id are identical, so cleaning before the
    de-duplication gives the same rows; it keeps the regex work on the scan's
    own partitions instead of after the shuffle.
    """
    cleaned = clean_table(examples(spark, folder), lexicon(spark, folder))
    return distinct_examples(cleaned.select(*columns) if columns else cleaned)
