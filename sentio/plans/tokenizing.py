"""Subword tokenization jobs for transformer fine-tuning."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import subword as SW
from ..session import job_dir
from ..sources.store import write_parquet
from .common import documents, read_table, valid_labels

MAX_LEN = 64


def _tokenized(spark: SparkSession, folder: str, max_len: int) -> DataFrame:
    vocab = SW.read_vocabulary(read_table(spark, folder, "wordpiece_vocab"))
    docs = documents(spark, folder).select("example_id", "split", "label", "text")
    return SW.tokenize(docs, vocab, max_len)


def subword_tokenize(spark: SparkSession, folder: str, max_len: int = MAX_LEN) -> DataFrame:
    """Fixed-length subword ids, attention mask and truncation flag of every cleaned document."""
    return _tokenized(spark, folder, max_len).select(
        "example_id", "split", "input_ids", "attention_mask", "n_tokens", "truncated")


def token_length_profile(spark: SparkSession, folder: str, max_len: int = MAX_LEN) -> DataFrame:
    """Per split: document lengths in subword tokens and how many ``max_len`` would truncate."""
    t = _tokenized(spark, folder, max_len)
    q = F.percentile(F.col("n_tokens"), [0.5, 0.95])
    return t.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.avg("n_tokens").alias("mean_tokens"),
        q.getItem(0).alias("median_tokens"),
        q.getItem(1).alias("p95_tokens"),
        F.max("n_tokens").cast("int").alias("max_tokens"),
        (F.count_if("truncated") / F.count(F.lit(1))).alias("truncated_share"),
        F.try_divide(F.sum("n_unk"), F.sum("n_pieces")).cast("double").alias("unk_share"))


def tokenize_for_transformer(spark: SparkSession, folder: str, max_len: int = MAX_LEN) -> DataFrame:
    """Write model-ready tables per split (ids, mask, label) with max_len and vocabulary beside them."""
    labels = valid_labels(spark, folder)
    out = job_dir(spark, "tokenize_for_transformer")
    t = _tokenized(spark, folder, max_len).withColumn("labelled", F.coalesce(F.col("label").isin(labels), F.lit(False)))
    t = spark.read.parquet(write_parquet(t.drop("text"), f"{out}/staged"))
    written = t.filter("labelled").select("split", "example_id", "input_ids", "attention_mask", "label")
    write_parquet(written, f"{out}/tables", partition_by=["split"])
    write_parquet(read_table(spark, folder, "wordpiece_vocab"), f"{out}/vocabulary")
    meta = json.dumps({"max_len": max_len, "vocabulary": "vocabulary", "columns":
                       ["example_id", "input_ids", "attention_mask", "label"]})
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.text(f"{out}/metadata")
    return t.groupBy("split").agg(
        F.count_if("labelled").cast("bigint").alias("n_written"),
        F.count_if(F.col("labelled") & F.col("truncated")).cast("bigint").alias("n_truncated"),
        F.count_if(~F.col("labelled")).cast("bigint").alias("n_unlabelled"))
