"""Reproducible sampling, split assignment and class rebalancing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sampling as S
from ..operators.components import components
from ..operators.labels import decode_labels
from ..operators.synthesis import splice_minority
from ..session import job_dir
from ..sources.store import write_parquet
from .common import distinct_examples, documents, examples, label_names, valid_labels, with_valid_label

SEED = 42
FRACTIONS = [("train", 0.8), ("validation", 0.1), ("test", 0.1)]


def train_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Train-split posts with a label of the vocabulary, one per example_id."""
    ex = examples(spark, folder).filter(F.col("split") == "train")
    return distinct_examples(with_valid_label(ex, valid_labels(spark, folder)))


def sample_per_class(spark: SparkSession, folder: str, n: int = 3, seed: int = SEED) -> DataFrame:
    """Exactly n train posts per class, chosen by seeded hash."""
    picked = S.sample_per_class(train_rows(spark, folder), n, seed)
    named = decode_labels(picked, label_names(spark, folder))
    return named.select("label", "emotion", F.col("rank").cast("int").alias("rank"), "example_id", "text")


def assign_splits(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """New train/validation/test split per post; identical texts share a split."""
    df = distinct_examples(examples(spark, folder).select("example_id", "text"))
    return df.select("example_id",
                     S.assign_splits(df, seed, FRACTIONS, F.coalesce(F.col("text"), F.lit(""))).alias("new_split"))


def assign_splits_stratified(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """New split per post with exact class proportions in each split."""
    df = distinct_examples(examples(spark, folder).select("example_id", "label"))
    return S.assign_splits_stratified(df, seed, FRACTIONS).select("example_id", "label", "new_split")


def oversample(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Train copies so that every class matches the largest one."""
    df = train_rows(spark, folder).select("example_id", "label")
    return S.oversample(df, seed).select("example_id", "label", "copy")


def undersample(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Train posts cut down so every class matches the smallest one."""
    df = train_rows(spark, folder).select("example_id", "label")
    return S.undersample(df, seed).select("example_id", "label")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights of the train split."""
    return S.class_weights(train_rows(spark, folder).select("label"))


def synthesize_minority_examples(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """New train posts for every class smaller than the largest, spliced from two of its cleaned posts.

    The result, appended to the cleaned train posts, gives every class as many rows as the largest.
    """
    # The documents feed both sides of the partner join: write them once so the cleaning runs once.
    out = job_dir(spark, "synthesize_minority_examples")
    docs = documents(spark, folder).filter(F.col("split") == "train")
    docs = with_valid_label(docs, valid_labels(spark, folder)).select("example_id", "label", "text")
    docs = spark.read.parquet(write_parquet(docs, f"{out}/train_documents"))
    return spark.read.parquet(write_parquet(splice_minority(docs, seed), f"{out}/synthetic"))


def leak_free_splits(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """New splits of the cleaned posts in which no author and no text lies in two splits.

    Posts that share an author or a cleaned text, directly or through others, form a group, and
    groups are dealt whole. The posts are written as one table for each new split.
    """
    out = job_dir(spark, "leak_free_splits")
    docs = spark.read.parquet(write_parquet(documents(spark, folder), f"{out}/documents"))
    # An author or a text stands for its first post, so the graph has one edge for each author and text that meet.
    texts = docs.groupBy("text").agg(F.min("example_id").alias("by_text"))
    authors = docs.filter("author_id IS NOT NULL").groupBy("author_id").agg(F.min("example_id").alias("by_author"))
    linked = docs.select("example_id", "author_id", "text").join(texts, "text").join(authors, "author_id", "left").drop("text")
    linked = spark.read.parquet(write_parquet(linked, f"{out}/links"))
    roots = components(linked.filter("by_author IS NOT NULL").select("by_author", "by_text"))
    grouped = linked.join(roots.withColumnRenamed("node", "by_text"), "by_text", "left").select(
        "example_id", F.coalesce("root", "by_text").alias("group_id"))
    grouped = spark.read.parquet(write_parquet(grouped, f"{out}/groups"))
    splits = S.assign_groups(grouped.groupBy("group_id").agg(F.count("*").alias("n")), seed)
    found = spark.read.parquet(write_parquet(grouped.join(splits, "group_id"), f"{out}/assigned"))
    write_parquet(docs.drop("split").join(found, "example_id"), f"{out}/splits", partition_by=["new_split"])
    return found.select("example_id", "group_id", "new_split")
