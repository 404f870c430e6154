"""Tests of whether groups of rows were drawn alike, from aggregated counts only."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..session import small_side


@F.pandas_udf(DoubleType())
def chi_square_tail(chi2: pd.Series, df: pd.Series) -> pd.Series:
    """The chance that a chi-square variable with ``df`` degrees of freedom exceeds ``chi2``; null stays null."""
    def tail(x: float, k: int) -> float:
        if x <= 0:
            return 1.0
        half, odd = x / 2, k % 2 / 2
        terms = (math.exp((i + odd) * math.log(half) - half - math.lgamma(i + odd + 1)) for i in range(int(k / 2 - odd)))
        return math.fsum([math.erfc(math.sqrt(half)) if odd else 0.0, *terms])

    return pd.Series([None if pd.isna(x) or pd.isna(k) else tail(x, int(k)) for x, k in zip(chi2, df)], dtype=float)


def _paired(counts: DataFrame, sides: DataFrame, value: str) -> DataFrame:
    """``(a, b, value, n_a, n_b)``: the counts of both groups of each pair, side by side."""
    joined = counts.join(sides, "group")
    return joined.groupBy("a", "b", value).agg(
        F.sum(F.when(F.col("first"), F.col("n")).otherwise(0)).alias("n_a"),
        F.sum(F.when(F.col("first"), 0).otherwise(F.col("n"))).alias("n_b"))


def agreement(rows: DataFrame, group: str, label: str, size: str) -> DataFrame:
    """For each two groups, whether their labels and their sizes differ by more than chance.

    Returns ``a``, ``b`` (a before b), Pearson's ``chi2`` of the label counts with ``df`` and ``class_p``,
    and the Kolmogorov-Smirnov distance ``ks`` of the sizes with ``length_p``. Rows with a null label or
    size don't count for the test of that column; a test that lacks data is null. Everything beyond two
    counts, by label and by size, runs on tables as small as the numbers of labels and of different sizes.
    """
    named = rows.withColumn("group", F.col(group))
    groups = small_side(named.select("group").distinct())
    pairs = groups.select(F.col("group").alias("a")).join(groups.select(F.col("group").alias("b")), F.col("a") < F.col("b"))
    sides = small_side(pairs.select("a", "b", F.inline(F.array(
        F.struct(F.col("a").alias("group"), F.lit(True).alias("first")), F.struct(F.col("b").alias("group"), F.lit(False).alias("first"))))))
    pair = Window.partitionBy("a", "b")

    labels = _paired(named.filter(F.col(label).isNotNull()).groupBy("group", F.col(label).alias("label"))
                     .agg(F.count("*").alias("n")), sides, "label")
    both = F.col("n_a") + F.col("n_b")
    all_a, all_b = F.sum("n_a").over(pair), F.sum("n_b").over(pair)
    labels = labels.withColumns({"want_a": both * all_a / (all_a + all_b), "want_b": both * all_b / (all_a + all_b)})
    off = sum(F.try_divide((F.col(f"n_{s}") - F.col(f"want_{s}")) ** 2, F.col(f"want_{s}")) for s in "ab")
    classes = (labels.groupBy("a", "b").agg(F.sum(off).alias("chi2"), (F.count("*") - 1).cast("int").alias("df"),
                                            F.sum("n_a").alias("all_a"), F.sum("n_b").alias("all_b"))
               .filter("df > 0 AND all_a > 0 AND all_b > 0").select("a", "b", "chi2", "df"))

    sizes = _paired(named.filter(F.col(size).isNotNull()).groupBy("group", F.col(size).alias("size"))
                    .agg(F.count("*").alias("n")), sides, "size")
    up_to = pair.orderBy("size")
    sizes = sizes.withColumns({"all_a": F.sum("n_a").over(pair), "all_b": F.sum("n_b").over(pair)}).withColumn(
        "gap", F.abs(F.try_divide(F.sum("n_a").over(up_to), "all_a") - F.try_divide(F.sum("n_b").over(up_to), "all_b")))
    lengths = sizes.groupBy("a", "b", "all_a", "all_b").agg(F.max("gap").alias("ks"))
    z = F.col("ks") ** 2 * F.col("all_a") * F.col("all_b") / (F.col("all_a") + F.col("all_b"))
    series = F.aggregate(F.sequence(F.lit(1), F.lit(30)), F.lit(0.0),
                         lambda s, j: s + F.when(j % 2 == 1, 1).otherwise(-1) * F.exp(-2 * j * j * z))
    # Under 0.04 the sum is 1 to twelve digits, but its terms fall too slowly to be added up.
    lengths = lengths.withColumn("length_p", F.when(z < 0.04, 1.0).otherwise(F.least(2 * series, F.lit(1.0))))
    return (pairs.join(classes, ["a", "b"], "left").join(lengths, ["a", "b"], "left")
            .select("a", "b", "chi2", "df", chi_square_tail("chi2", "df").alias("class_p"), "ks",
                    F.when(F.col("ks").isNotNull(), F.col("length_p")).alias("length_p")))
