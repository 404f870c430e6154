"""Evaluation of stored model runs: reports, confusion matrices, run comparison, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..operators.labels import decode_labels
from .common import distinct_examples, examples, label_names, read_table, valid_labels


def scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """``(run_id, example_id, truth, predicted)``: each run's distinct scored examples
    joined to their true label, keeping pairs whose label is in the vocabulary."""
    preds = (read_table(spark, folder, "predictions").select("run_id", "example_id", "predicted")
             .dropDuplicates(["run_id", "example_id"]))
    truth = (distinct_examples(examples(spark, folder).select("example_id", "label"))
             .filter(F.col("label").isin(valid_labels(spark, folder)))
             .withColumnRenamed("label", "truth"))
    return preds.join(truth, on="example_id", how="inner")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, per-class precision, recall and F1, and macro-F1 of every run."""
    return M.classification_report(scored_pairs(spark, folder), ["run_id"])


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every true and predicted class pair for each run, zeros included."""
    runs = read_table(spark, folder, "predictions").select("run_id").distinct()
    return M.confusion_matrix(scored_pairs(spark, folder), runs, valid_labels(spark, folder), ["run_id"])


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """One row per training run: model, training time, memory, accuracy and macro-F1."""
    runs = read_table(spark, folder, "model_runs")
    scores = M.overall_scores(M.classification_report(scored_pairs(spark, folder), ["run_id"]), ["run_id"])
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return (runs.join(scores, on="run_id", how="left")
            .select("run_id", "model", "status", seconds.alias("train_seconds"), "peak_memory_mb",
                    F.coalesce(F.col("n_scored"), F.lit(0)).cast("bigint").alias("n_scored"),
                    "accuracy", "macro_f1"))


def prediction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: test examples scored, abstained and missing, extra ids and repeated rows."""
    test_ids = (examples(spark, folder).filter(F.col("split") == "test")
                .select("example_id").distinct().withColumn("is_test", F.lit(True)))
    n_test = test_ids.count()
    per_example = (read_table(spark, folder, "predictions")
                   .groupBy("run_id", "example_id")
                   .agg(F.count(F.lit(1)).alias("n_rows"),
                        F.max(F.col("predicted").isNotNull()).alias("scored")))
    flagged = per_example.join(test_ids, on="example_id", how="left")
    is_test = F.coalesce(F.col("is_test"), F.lit(False))
    per_run = flagged.groupBy("run_id").agg(
        F.count_if(is_test & F.col("scored")).alias("n_scored"),
        F.count_if(is_test & ~F.col("scored")).alias("n_abstained"),
        F.count_if(~is_test).alias("n_extra"),
        (F.sum("n_rows") - F.count(F.lit(1))).alias("n_repeated"))
    runs = read_table(spark, folder, "model_runs").select("run_id")
    filled = runs.join(per_run, on="run_id", how="left").fillna(0)
    return filled.select(
        "run_id", F.lit(n_test).cast("bigint").alias("n_test"),
        F.col("n_scored").cast("bigint").alias("n_scored"),
        F.col("n_abstained").cast("bigint").alias("n_abstained"),
        (F.lit(n_test) - F.col("n_scored") - F.col("n_abstained")).cast("bigint").alias("n_missing"),
        F.col("n_extra").cast("bigint").alias("n_extra"),
        F.col("n_repeated").cast("bigint").alias("n_repeated"))


def misclassified_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that at least one run misclassifies, with how many runs fail and what most of them say instead."""
    pairs = scored_pairs(spark, folder).filter(F.col("predicted").isNotNull())
    said = pairs.groupBy("example_id", "truth", "predicted").agg(F.count("*").alias("n"))
    wrong = F.col("predicted") != F.col("truth")
    found = said.groupBy("example_id", F.col("truth").alias("label")).agg(
        F.sum("n").alias("n_runs"), F.sum(F.when(wrong, F.col("n"))).alias("n_wrong"),
        F.max_by(F.when(wrong, F.col("predicted")), F.when(wrong, F.struct("n", -F.col("predicted")))).alias("wrong_label"))
    posts = distinct_examples(examples(spark, folder).select("example_id", "text"))
    named = decode_labels(found.filter("n_wrong > 0").join(posts, "example_id"), label_names(spark, folder))
    return named.select("example_id", "text", "label", "emotion", "n_runs", "n_wrong", "wrong_label")


def model_score_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """For each two runs, macro-F1 on the posts both scored and a 95% interval of the difference."""
    return M.score_intervals(scored_pairs(spark, folder))
