"""Row filters and the cleaning pipelines (DataFrame -> DataFrame, no shuffle)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import (coerce_text, expand_contractions, has_content, lowercase,
                              normalize_punctuation, normalize_whitespace, repair_contractions,
                              text_length)
from ..session import materialize

# Lower-case contraction forms and their expansions.
Lexicon = Mapping[str, str]

MIN_LEN = 15
MAX_LEN = 300

STATUS_EMPTY = "empty"
STATUS_TOO_SHORT = "too_short"
STATUS_TOO_LONG = "too_long"
STATUS_OK = "ok"


def with_normalized(df: DataFrame, name: str, lexicon: Lexicon,
                    text_col: str = "text") -> DataFrame:
    """Add column ``name`` holding the full normalisation of ``text_col``.

    Same result as
    :func:`sentio.functions.text.normalize_text`, staged so that
    every step runs once per row: the repaired and expanded texts are separate
    projections (the optimizer will not merge a projection whose value is
    used more than once), and the last step goes through :func:`materialize`.
    """
    repaired, expanded = "__repaired", "__expanded"
    staged = df.withColumn(repaired, repair_contractions(coerce_text(text_col)))
    staged = staged.withColumn(expanded, expand_contractions(repaired, lexicon))
    out = materialize(staged, name,
                      normalize_punctuation(normalize_whitespace(lowercase(expanded))))
    return out.drop(repaired, expanded)


def drop_blank(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop rows whose text is null, empty or whitespace only; kept text is untouched."""
    return df.filter(has_content(text_col))


def filter_length(df: DataFrame, text_col: str = "text", min_len: int = MIN_LEN,
                  max_len: int = MAX_LEN) -> DataFrame:
    """Keep rows whose raw text length in code points lies in [min_len, max_len]; null is dropped."""
    return df.filter(text_length(text_col).between(min_len, max_len))


def clean_table(df: DataFrame, lexicon: Lexicon, text_col: str = "text",
                min_len: int = MIN_LEN, max_len: int = MAX_LEN) -> DataFrame:
    """Normalise the text column and keep rows whose cleaned text is usable.

    A row is kept when its cleaned text holds a non-whitespace character and
    its cleaned length lies in [min_len, max_len]. The text column is replaced
    in place; other columns and their order are unchanged; nothing is
    de-duplicated.
    """
    tmp = "__clean_text"
    staged = with_normalized(df, tmp, lexicon, text_col)
    kept = staged.filter(has_content(tmp) & text_length(tmp).between(min_len, max_len))
    return kept.select(*[F.col(tmp).alias(text_col) if c == text_col else F.col(c)
                         for c in df.columns])


def status_of(clean: Column, min_len: int = MIN_LEN, max_len: int = MAX_LEN) -> Column:
    """Why a cleaned text would be rejected, or ``ok``; emptiness is tested first."""
    n = text_length(clean)
    return (F.when(~has_content(clean), F.lit(STATUS_EMPTY))
            .when(n < min_len, F.lit(STATUS_TOO_SHORT))
            .when(n > max_len, F.lit(STATUS_TOO_LONG))
            .otherwise(F.lit(STATUS_OK)))


def validate_text(df: DataFrame, lexicon: Lexicon, text_col: str = "text",
                  min_len: int = MIN_LEN, max_len: int = MAX_LEN) -> DataFrame:
    """Keep every row and add ``clean_text``, ``clean_len`` and ``status``.

    The ``ok`` rows are exactly the rows :func:`clean_table` keeps.
    """
    staged = with_normalized(df, "clean_text", lexicon, text_col)
    return (staged
            .withColumn("clean_len", text_length("clean_text"))
            .withColumn("status", status_of(F.col("clean_text"), min_len, max_len)))


def require_valid(df: DataFrame, status_col: str = "status") -> DataFrame:
    """Strict mode: fail the job on the first row whose status is not ``ok``."""
    return df.withColumn(
        status_col,
        F.when(F.col(status_col) == STATUS_OK, F.col(status_col))
        .otherwise(F.raise_error(F.concat(F.lit("rejected text: "), F.col(status_col)))),
    )
