"""Embedding whitening by eigenvectors that are refined from single to double precision.

The covariance is summed over the table in blocks, centred first. Its eigenvectors come from a
fast single-precision solve and are then corrected by the iterations of Ogita and Aishima,
which consist of matrix products in extended precision. Eigenvalues too close together to be
told apart by an iteration are a cluster: a small solve within their subspace separates them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import slices, staged

# A covariance matrix of so many dimensions still fits the driver and each task.
MAX_DIMENSIONS = 4096
BLOCK_ROWS = 4096
# Components whose share of the largest eigenvalue is lower are rounding errors, not directions.
LEAST_SHARE = 1e-12
# Eigenvalues closer than this share of the matrix are always a cluster: rounding errors over their gap would be too large.
CLOSE = 1e-10


def refine(matrix: np.ndarray, vectors: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix from approximate ones.

    Each round multiplies matrices in extended precision and about doubles the correct digits.
    """
    a, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    one, size = np.eye(len(a), dtype=np.longdouble), np.linalg.norm(matrix)
    values, done = np.diag(a), size == 0
    for _ in range(rounds):
        r, s = one - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2  # else a small gap turns its rounding errors into skew vectors
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-values, kind="stable")
        x, values, r, s = x[:, order], values[order], r[np.ix_(order, order)], s[np.ix_(order, order)]
        if done:
            break
        close = max(2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + size * np.linalg.norm(r.astype(float))),
                    CLOSE * size)
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        step = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ step
        for some in np.split(np.arange(len(values)), np.flatnonzero(-np.diff(values) > close) + 1):
            if len(some) > 1:  # a cluster: solve within its subspace, shifted so that differences keep their digits
                part = x[:, some]
                inner = part.T @ (a @ part - values[some].mean() * part)
                scale = np.abs(inner).max() or 1
                x[:, some] = part @ np.linalg.eigh(((inner + inner.T) / 2 / scale).astype(float))[1][:, ::-1]
        done = np.abs(step).max() < 1e-16
    return values.astype(float), x.astype(float)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    values, vectors = refine(matrix / scale, np.linalg.eigh((matrix / scale).astype(np.float32))[1])
    return values * scale, vectors


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def covariance(rows: DataFrame, mean: np.ndarray, project: np.ndarray | None = None) -> np.ndarray:
    """The covariance of the column ``vector``, with the row count as divisor.

    ``mean`` is subtracted before anything is multiplied; what it lacks to the true mean is
    corrected afterwards. With ``project``, the covariance is that of the centred vectors times
    this matrix. Each task sends one matrix, and these are summed by Spark.
    """
    width = len(mean) if project is None else project.shape[1]

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, products = 0, np.zeros(width), np.zeros((width, width))
        for b in slices(it, BLOCK_ROWS):
            centred = _matrix(b[0]) - mean
            centred = centred if project is None else centred @ project
            n, total, products = n + len(centred), total + centred.sum(axis=0), products + centred.T @ centred
        if n:
            whole = np.block([[products, total[:, None]], [total[None, :], np.array([[float(n)]])]])
            at = np.arange(whole.size)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(whole.ravel())], ["at", "value"])

    parts = rows.select("vector").mapInArrow(batches, "at bigint, value double")
    cells = parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toPandas()["value"].to_numpy()
    whole = cells.reshape(width + 1, width + 1)
    off = whole[:-1, -1] / whole[-1, -1]
    return whole[:-1, :-1] / whole[-1, -1] - np.outer(off, off)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``(x - sums / n) @ matrix`` has the identity as covariance over the fitted rows."""

    n: int
    sums: list
    matrix: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vector: str) -> Column:
        """The whitened components of a vector column, an array of doubles; null where the vector is."""
        mean, matrix = np.array(self.sums, float) / max(self.n, 1), self.matrix

        @F.pandas_udf("array<double>")
        def whitened(vectors: pd.Series) -> pd.Series:
            known = vectors.dropna()
            found = list((np.stack(known.to_numpy()) - mean) @ matrix) if len(known) else []
            return pd.Series(found, known.index, dtype=object).reindex(vectors.index)

        return whitened(vector)


def fit_whitening(rows: DataFrame, components: int) -> Whitening:
    """Fit a whitening onto the strongest ``components`` directions of the column ``vector``.

    Vectors are arrays of one length (at most MAX_DIMENSIONS) without nulls; equal ones count
    once. Directions in which the vectors don't vary are left out, so there may be fewer
    components; an empty table has none.
    """
    fit = staged(rows.select("vector").distinct(), "whitening")
    width = len((fit.first() or [[]])[0])
    if width > MAX_DIMENSIONS:
        raise ValueError(f"vectors of {width} dimensions; at most {MAX_DIMENSIONS} can be whitened")
    n, *sums = fit.agg(F.count("*"), *(F.sum(F.get("vector", F.lit(i))) for i in range(width))).first()
    if not n or not width:
        return Whitening(0, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    mean = np.array(sums, float) / n
    spread = covariance(fit, mean)
    values, vectors = eigenvectors(spread)
    kept = min(components, int((values > LEAST_SHARE * values[0]).sum()))
    matrix = vectors[:, :kept] / np.sqrt(values[:kept])
    error = np.abs(covariance(fit, mean, matrix) - np.eye(kept)).max(initial=0.0) if kept else 0.0
    return Whitening(n, sums, matrix, values[:kept] / (np.trace(spread) or 1.0), float(error))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 16) -> DataFrame:
    """The stored embeddings, as whole numbers, whitened onto their 16 strongest directions.

    One row per embedding and component, with the squared distance of the embedding from the
    mean (times n squared, so that it is a whole number) and the quality of the whitening.
    Embeddings that are null or hold null or non-finite entries are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = staged(read_table(spark, folder, "embeddings").filter(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000).alias("vector")), "whitening")
    fitted = fit_whitening(rows, components)
    sums = F.array(*(F.lit(int(s)).cast("bigint") for s in fitted.sums))
    away = F.zip_with("vector", sums, lambda x, s: x * F.lit(fitted.n) - s)
    found = rows.select("vec_id", F.aggregate(away, F.lit(0).cast("bigint"), lambda d, x: d + x * x).alias("deviation"),
                        F.posexplode(fitted.apply("vector")).alias("at", "whitened"))
    explained = F.array(*(F.lit(float(e)) for e in fitted.explained)).cast("array<double>")
    return found.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("bigint").alias("n"), "deviation",
                        "whitened", F.get(explained, F.col("at")).alias("explained"),
                        F.lit(fitted.identity_error).alias("identity_error"))
