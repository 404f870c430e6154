"""Exploration reports over the raw examples: shapes, missing cells, classes, lengths."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.lexicon import EXAMPLES_SCHEMA
from ..functions.text import text_length
from ..operators import clean as C
from ..operators import profile as P
from ..operators.agreement import agreement
from ..operators.labels import decode_labels as decode, filter_label as keep_label
from ..sources.tables import label_list, read_table
from .common import distinct_examples, examples, label_names, lexicon, valid_labels, with_valid_label

LOG = logging.getLogger("sentio")


def split_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of each split."""
    return P.split_shapes(examples(spark, folder))


def schema_report(spark: SparkSession, folder: str, fail: bool = False) -> DataFrame:
    """Column names and types of the raw examples against the expected schema.

    With ``fail=True`` a mismatch raises, stopping the calling job before it
    reads any data.
    """
    rows = P.schema_report(read_table(spark, folder, "examples"), EXAMPLES_SCHEMA)
    if fail and not all(r[4] for r in rows):
        bad = [r for r in rows if not r[4]]
        raise ValueError(f"examples schema does not match: {bad}")
    return spark.createDataFrame(
        rows, "position int, name string, type string, expected_type string, ok boolean")


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per split, in total and for text and label."""
    return P.missing_counts(examples(spark, folder))


def split_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploration report per split in one aggregate."""
    df = examples(spark, folder)
    n_text, *stats = P.length_summary(text_length("text"))
    return (df.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        P.missing_cells(df).alias("missing_cells"),
        F.countDistinct("label").alias("n_classes"),
        *stats)
        .withColumn("n_columns", F.lit(len(df.columns)).cast("int"))
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .select("split", "n_rows", "n_columns", "missing_cells", "n_classes", "mean_len",
                "q1", "median", "q3", "iqr"))


def distinct_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The class names present in each split, ranked in ascending order."""
    named = decode(examples(spark, folder).select("split", "label"), label_names(spark, folder))
    names = named.filter(F.col("emotion").isNotNull()).select("split", "emotion").distinct()
    return names.withColumn(
        "position", F.row_number().over(Window.partitionBy("split").orderBy("emotion")).cast("int"))


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per class per split, with the class's share of the split."""
    return P.class_counts(examples(spark, folder), label_names(spark, folder))


def length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and quartiles of raw text length per split and class."""
    return P.length_stats(examples(spark, folder))


def length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty equal-width length bins per split, empty bins included."""
    return P.length_histogram(examples(spark, folder), bins=30)


def length_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of raw length per split on 200 points."""
    return P.length_density(examples(spark, folder), points=200, bins=30)


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of raw length per split."""
    return P.approx_length_quantiles(examples(spark, folder))


def compare_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Class shares and raw length mean and median per split and class, side by side."""
    df = with_valid_label(examples(spark, folder), valid_labels(spark, folder))
    length = text_length("text")
    g = (df.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(length).alias("mean_len"),
                                          F.percentile(length, 0.5).alias("median_len")))
    by_split = Window.partitionBy("split")
    by_label = Window.partitionBy("label")
    everything = Window.partitionBy()
    # The windows run on the aggregated (split, label) rows, a handful per split.
    share_all = F.sum("n_rows").over(by_label) / F.sum("n_rows").over(everything)
    return (g.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(by_split))
            .withColumn("share_all", share_all)
            .withColumn("share_gap", F.col("share") - F.col("share_all"))
            .select("split", "label", "n_rows", "share", "share_all", "share_gap", "mean_len", "median_len"))


def _status_rows(spark: SparkSession, folder: str) -> DataFrame:
    return C.validate_text(examples(spark, folder), lexicon(spark, folder))


def clean_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """How cleaning shifts class balance and text length, per split and class."""
    ok = F.col("status") == C.STATUS_OK
    g = _status_rows(spark, folder).groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n_before"),
        F.count_if(ok).cast("bigint").alias("n_after"),
        F.avg(text_length("text")).alias("mean_len_before"),
        F.avg(F.when(ok, F.col("clean_len"))).alias("mean_len_after"))
    w = Window.partitionBy("split")
    return (g.withColumn("share_before", F.col("n_before") / F.sum("n_before").over(w))
            .withColumn("share_after", F.try_divide(F.col("n_after"), F.sum("n_after").over(w)))
            .select("split", "label", "n_before", "n_after", "share_before", "share_after",
                    "mean_len_before", "mean_len_after"))


def cleaned_class_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Usable texts per split and class after cleaning, and their length quartiles."""
    cleaned = C.clean_table(examples(spark, folder), lexicon(spark, folder))
    n_text, *stats = P.length_summary(text_length("text"))
    return (cleaned.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_rows"), *stats)
            .select("split", "label", "n_rows", "mean_len", "q1", "median", "q3"))


def cleaning_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept and rejected by reason, per split and class."""
    s = F.col("status")
    g = _status_rows(spark, folder).groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n_in"),
        *[F.count_if(s == st).cast("bigint").alias(f"n_{st}")
          for st in (C.STATUS_EMPTY, C.STATUS_TOO_SHORT, C.STATUS_TOO_LONG, C.STATUS_OK)])
    return g.withColumn("kept_share", F.col("n_ok") / F.col("n_in"))


def decode_labels(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Every post's class name; unknown or null ids give null and their number is logged.

    With ``strict=True`` the job fails on the first such row instead.
    """
    named = decode(examples(spark, folder).select("example_id", "label"), label_names(spark, folder),
                   strict=strict).select("example_id", "label", "emotion")
    if not strict:
        unknown = read_table(spark, folder, "examples").select("label").join(
            label_names(spark, folder).select("label"), on="label", how="left_anti").count()
        LOG.warning("decode_labels: %d rows with a null or unknown label", unknown)
    return named


def filter_label(spark: SparkSession, folder: str, value: str = "surprise") -> DataFrame:
    """The posts of one class, chosen by name."""
    return keep_label(examples(spark, folder), label_list(label_names(spark, folder)), value)


def split_agreement_tests(spark: SparkSession, folder: str) -> DataFrame:
    """For each two splits, whether class shares and text lengths differ by more than chance."""
    posts = distinct_examples(examples(spark, folder).select("example_id", "split", "label", F.length("text").alias("size")))
    known = F.when(F.col("label").isin(valid_labels(spark, folder)), F.col("label"))
    found = agreement(posts.withColumn("label", known), "split", "label", "size")
    return found.withColumnsRenamed({"a": "split_a", "b": "split_b"})
