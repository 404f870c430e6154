"""Correction of rare words that are one edit away from a far more frequent word.

Two words can only be one edit apart if they become equal when at most one letter is deleted from
each. Words therefore meet in an equi-join on these shortened forms; all pairs are never compared.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import small_side

WORD_OR_GAP = r"\p{L}++|\P{L}++"


def _shortened(words: DataFrame) -> DataFrame:
    """Each word with its shortened forms: ``form``, the place ``at`` of the deleted letter (0: none) and the ``letter``."""
    at = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")
    return words.select("*", at).withColumns({
        "form": F.when(F.col("at") == 0, F.col("word")).otherwise(F.concat(
            F.substring("word", F.lit(1), F.col("at") - 1), F.substring("word", F.col("at") + 1, F.length("word")))),
        "letter": F.when(F.col("at") > 0, F.substring("word", F.col("at"), F.lit(1)))})


def corrections(words: DataFrame, known: Collection[str] = (), min_letters: int = 4, ratio: int = 100) -> DataFrame:
    """``(word, correction)`` of the misspelt ones among ``words`` (word, n).

    A word is misspelt if it has ``min_letters`` letters, isn't ``known``, and a word one edit away is
    at least ``ratio`` times as frequent. The most frequent of these corrects it, ties to the first in
    code-point order. An edit inserts, deletes or replaces a letter, or swaps two neighbours.
    """
    rare = words.filter((F.length("word") >= min_letters) & ~F.col("word").isin(list(known)))
    often = _shortened(words.filter(F.col("n") >= ratio)).select(
        "form", *(F.col(c).alias(f"other_{c}") for c in ("word", "n", "at", "letter")))
    pairs = _shortened(rare).join(often, "form").filter(F.col("other_n") >= ratio * F.col("n"))
    gap = F.abs(F.col("at") - F.col("other_at"))
    inserted = (F.col("at") == 0) != (F.col("other_at") == 0)
    swapped = (gap == 1) & F.col("letter").eqNullSafe(F.col("other_letter"))
    found = pairs.filter((F.col("word") != F.col("other_word")) & (inserted | (gap == 0) | swapped))
    return found.groupBy("word").agg(F.min(F.struct(-F.col("other_n"), "other_word")).alias("best")).select(
        "word", F.col("best.other_word").alias("correction"))


def correct_words(docs: DataFrame, key: str, text: str, known: Collection[str] = ()) -> DataFrame:
    """``(key, corrected, n_corrected)``: each text with its misspelt words replaced.

    The right spellings are learned from how many of the texts hold each word. Corrections aren't
    corrected again; all else stays as it is. ``key`` is unique.
    """
    pieces = docs.select(key, F.regexp_extract_all(text, F.lit(WORD_OR_GAP), 0).alias("pieces"))
    held = pieces.select(key, F.explode(F.array_distinct("pieces")).alias("word")).filter(F.col("word").rlike(r"^\p{L}"))
    wrong = small_side(corrections(held.groupBy("word").agg(F.count("*").alias("n")), known))
    fixes = held.join(wrong, "word").groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("word", "correction"))).alias("fixes"))
    fixed = pieces.join(fixes, key, "left").withColumn("fixes", F.coalesce("fixes", F.create_map().cast("map<string,string>")))
    return fixed.select(
        key, F.array_join(F.transform("pieces", lambda p: F.coalesce(F.try_element_at("fixes", p), p)), "").alias("corrected"),
        F.size(F.filter("pieces", lambda p: F.map_contains_key("fixes", p))).cast("bigint").alias("n_corrected"))
