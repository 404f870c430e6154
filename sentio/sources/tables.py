"""Readers for the stored tables and the small lookup tables."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import bounded_rows, spread


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The raw labelled posts, spread over all cores when the scan is small."""
    return spread(read_table(spark, folder, "examples"))


def read_lexicon(spark: SparkSession, folder: str) -> dict[str, str]:
    """The contraction lexicon from lower-case form to expansion; the cleaning steps compile it into their plans."""
    table = read_table(spark, folder, "contraction_lexicon").select("form", "expansion")
    return {r["form"]: r["expansion"] for r in table.filter(F.col("form").isNotNull()).collect()}


def read_label_names(spark: SparkSession, folder: str) -> DataFrame:
    """The label vocabulary ``(label, name)``."""
    return read_table(spark, folder, "label_names").select("label", "name")


def label_list(label_names: DataFrame) -> list[tuple[int, str]]:
    """The label vocabulary on the driver, sorted by id (it is small by construction)."""
    rows = bounded_rows(label_names.select("label", "name"), limit=10_000, what="label vocabulary")
    return sorted((int(r["label"]), r["name"]) for r in rows if r["label"] is not None)


def read_splits(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One table with a ``split`` column from ``{split: Parquet path}``.

    Each split is scanned on its own and tagged; the union adds no shuffle,
    and a filter on ``split`` prunes whole scans. A split that isn't stored fails by name.
    """
    parts = []
    for split, path in paths.items():
        try:
            parts.append(spark.read.parquet(path).withColumn("split", F.lit(split)))
        except AnalysisException as e:
            raise FileNotFoundError(f"split {split} can't be read from {path}") from e
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
