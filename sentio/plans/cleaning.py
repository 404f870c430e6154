"""Cleaning jobs over the raw examples table.

Each job takes ``(spark, folder)``, where ``folder`` holds the tables as
Parquet, and returns a DataFrame. Jobs that must leave a table behind write it
under the session's shared folder (``spark.checkpoint.dir``) and return the
written table read back, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.lexicon import EXAMPLES_SCHEMA, REPAIR_RULES, SPLITS
from ..operators import clean as C
from ..operators.profile import require_schema
from ..operators.rules import apply_rule_sets, rule_hit_counts as hit_counts, rule_sets_from_table
from ..operators.spelling import correct_words
from ..session import job_dir
from ..sources.store import merge_by_key, read_keyed, write_parquet
from ..sources.tables import read_splits as load_splits
from .common import distinct_examples, documents, examples, lexicon, read_table

EXAMPLE_COLUMNS = ["example_id", "split", "text", "label", "author_id", "posted_at"]


def _per_row(spark: SparkSession, folder: str, name: str, expr) -> DataFrame:
    return examples(spark, folder).select("example_id", expr(F.col("text")).alias(name))


def repair_contractions(spark: SparkSession, folder: str) -> DataFrame:
    """Restore apostrophes in informal contractions with the twelve fixed rules."""
    return _per_row(spark, folder, "repaired", T.repair_contractions)


def expand_contractions(spark: SparkSession, folder: str) -> DataFrame:
    """Write contractions in full from the contraction lexicon table."""
    lex = lexicon(spark, folder)
    return _per_row(spark, folder, "expanded", lambda c: T.expand_contractions(c, lex))


def lowercase_text(spark: SparkSession, folder: str) -> DataFrame:
    """Unicode lower-casing of every post."""
    return _per_row(spark, folder, "lowered", T.lowercase)


def normalize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse whitespace runs to one space and strip the ends."""
    return _per_row(spark, folder, "squeezed", T.normalize_whitespace)


def normalize_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse punctuation runs to their last mark and space out glued marks."""
    return _per_row(spark, folder, "punctuated", T.normalize_punctuation)


def text_length(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every post in code points."""
    return _per_row(spark, folder, "n_chars", T.text_length)


def strip_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    """The optional step that replaces punctuation by spaces."""
    return _per_row(spark, folder, "stripped", T.strip_punctuation)


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """The full per-row normalisation, dropping nothing."""
    df = C.with_normalized(examples(spark, folder), "normalized", lexicon(spark, folder))
    return df.select("example_id", "normalized")


def apply_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite every post with each rule set of the rewrite_rules table."""
    sets = rule_sets_from_table(read_table(spark, folder, "rewrite_rules"))
    return apply_rule_sets(examples(spark, folder), sets)


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each contraction repair rule fires, one row per rule."""
    return hit_counts(examples(spark, folder), REPAIR_RULES, key="example_id")


def drop_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose raw text has content; the text itself is not trimmed."""
    return C.drop_blank(examples(spark, folder))


def filter_length(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose raw length lies within 15..300 code points."""
    return C.filter_length(examples(spark, folder), min_len=15, max_len=300)


def validate_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every post with its cleaned text, cleaned length and status."""
    df = C.validate_text(examples(spark, folder), lexicon(spark, folder))
    return df.select("example_id", "split", "clean_text", "clean_len", "status")


def clean_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship cleaning job: check the schema, clean, filter, write partitioned by split."""
    require_schema(read_table(spark, folder, "examples"), EXAMPLES_SCHEMA)
    cleaned = C.clean_table(examples(spark, folder), lexicon(spark, folder))
    out = job_dir(spark, "clean_examples")
    cleaned.write.partitionBy("split").parquet(out)
    return spark.read.parquet(out).select(*EXAMPLE_COLUMNS)


def dedupe_examples(spark: SparkSession, folder: str) -> DataFrame:
    """One row per example_id, written as a table."""
    out = write_parquet(distinct_examples(examples(spark, folder)), job_dir(spark, "dedupe_examples"))
    return spark.read.parquet(out).select(*EXAMPLE_COLUMNS)


def upsert_clean_examples(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the cleaned examples into the keyed table at ``target`` by example_id.

    Without ``target`` a new table is made. Only the table's hash buckets with new or changed posts
    are rewritten, so merging the same examples again changes nothing.
    """
    batch = C.clean_table(examples(spark, folder), lexicon(spark, folder))
    target = target or job_dir(spark, "upsert_clean_examples")
    merge_by_key(spark, target, batch, "example_id")
    return read_keyed(spark, target).select(*EXAMPLE_COLUMNS)


def unstable_cleaning_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose cleaned text changes when cleaned a second time."""
    lex = lexicon(spark, folder)
    once = C.with_normalized(examples(spark, folder).select("example_id", "text"), "once", lex)
    twice = C.with_normalized(once, "twice", lex, text_col="once")
    changed = twice.filter(F.col("once") != F.col("twice")).select("example_id", "once", "twice")
    return distinct_examples(changed)


def read_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Store the examples as one table per named split, then load the splits into one table."""
    out = job_dir(spark, "read_splits")
    posts = read_table(spark, folder, "examples")
    paths = {split: write_parquet(posts.filter(F.col("split") == split).drop("split"), f"{out}/{split}") for split in SPLITS}
    return load_splits(spark, paths).select(*EXAMPLE_COLUMNS)


def correct_typos(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned posts with common typos corrected, by the words that the posts themselves use often."""
    path = write_parquet(documents(spark, folder).select("example_id", "text"), f"{job_dir(spark, 'correct_typos')}/documents")
    known = {form.replace("'", "") for form in lexicon(spark, folder)}
    return correct_words(spark.read.parquet(path), "example_id", "text", known)
