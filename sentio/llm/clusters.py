"""Centroid clustering of whole-number vectors through a vantage-point tree over the centroids.

In every round the centroids are put into a vantage-point tree, which is sent to all tasks. Each
vector searches it best-first: it opens the node with the lowest possible distance next and
stops when no node can hold a centroid as near as the best one found. The search radius is
inclusive and distances are exact whole numbers, so a tie always goes to the lower number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import slices, staged

LEAF_CENTROIDS = 4
# Search radii are widened by this share, so that rounding never hides a tie.
SLACK = 1e-9
# Bounds (vectors x nodes) that a task holds at once.
_BOUNDS_AT_ONCE = 1 << 20
_FAR = np.iinfo(np.int64).max


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of two whole-number arrays, row by row."""
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


class VantageTree:
    """Centroids in nested balls.

    An inner node splits its centroids by their distance from a vantage point, one of them, and
    keeps for both halves the least and greatest of these distances. A leaf holds a few centroids.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.vantage, self.children, self.ranges, self.leaves = [], [], [], []
        self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        node = len(self.vantage)
        self.vantage.append(-1)
        self.children.append((-1, -1))
        self.ranges.append(((0.0, 0.0), (0.0, 0.0)))
        self.leaves.append(members)
        if len(members) > LEAF_CENTROIDS:
            away = np.sqrt(squared_distances(self.centroids[members], self.centroids[members[:1]]).astype(float))
            order = np.argsort(away, kind="stable")
            halves = order[:len(order) // 2], order[len(order) // 2:]
            self.vantage[node], self.leaves[node] = int(members[0]), members[:0]
            self.ranges[node] = tuple((float(away[h[0]]), float(away[h[-1]])) for h in halves)
            self.children[node] = tuple(self._grow(members[h]) for h in halves)
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector and its squared distance, ties to the lower number."""
        step = max(1, _BOUNDS_AT_ONCE // len(self.vantage))
        found = [self._nearest(vectors[i:i + step]) for i in range(0, len(vectors), step)]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, np.int64))

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(vectors)
        best, score = np.zeros(n, int), np.full(n, _FAR)
        bounds = np.full((n, len(self.vantage)), np.inf)  # lowest possible distance in each node that may be opened
        bounds[:, 0] = 0
        active = np.arange(n)
        while len(active):
            nodes = np.argmin(bounds[active], axis=1)  # every vector opens its own most promising node
            low = bounds[active, nodes]
            going = low <= np.sqrt(score[active].astype(float)) * (1 + SLACK) + SLACK
            active, nodes, low = active[going & np.isfinite(low)], nodes[going & np.isfinite(low)], low[going & np.isfinite(low)]
            bounds[active, nodes] = np.inf
            for node in np.unique(nodes):
                here, below = active[nodes == node], low[nodes == node]
                for c in self.leaves[node]:
                    away = squared_distances(vectors[here], self.centroids[c])
                    nearer = (away < score[here]) | ((away == score[here]) & (c < best[here]))
                    best[here[nearer]], score[here[nearer]] = c, away[nearer]
                if self.vantage[node] >= 0:
                    away = np.sqrt(squared_distances(vectors[here], self.centroids[self.vantage[node]]).astype(float))
                    for child, (least, greatest) in zip(self.children[node], self.ranges[node]):
                        bounds[here, child] = np.maximum(below, np.maximum(away - greatest, least - away))
        return best, score


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floored mean of their vectors; one without vectors stays."""
    tree = rows.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)  # the last column counts
        for b in slices(it, 4096):
            vectors = _matrix(b[0])
            np.add.at(sums, tree.value.nearest(vectors)[0], np.pad(vectors, ((0, 0), (0, 1)), constant_values=1))
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["at", "total"])

    parts = rows.select("vector").mapInArrow(batches, "at bigint, total bigint")
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for r in parts.groupBy("at").agg(F.sum("total").alias("total")).toLocalIterator():
        totals.ravel()[r["at"]] = r["total"]
    tree.destroy()
    held = totals[:, -1:] > 0
    return np.where(held, totals[:, :-1] // np.maximum(totals[:, -1:], 1), centroids)


def cluster(rows: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``rows`` around ``centroids``, moved ``rounds`` times; returns the rows and the last centroids.

    ``rows`` has a column ``vector``, an array of whole numbers (bigint) as long as a centroid;
    all other columns are kept. ``cluster`` (the nearest centroid's number) and ``distance``
    (squared) are added. Squared distances and sums have to fit a bigint. Without centroids the
    result is empty.
    """
    if not len(centroids):
        return rows.limit(0).withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("bigint")}), centroids
    for _ in range(rounds):
        centroids = _moved(rows, centroids)
    tree = rows.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    @F.pandas_udf("cluster int, distance bigint")
    def nearest(vectors):
        import pandas as pd

        found, away = tree.value.nearest(np.stack(vectors.to_numpy())) if len(vectors) else ([], [])
        return pd.DataFrame({"cluster": found, "distance": away})

    found = rows.withColumn("__nearest", nearest("vector"))
    return found.withColumns({"cluster": F.col("__nearest.cluster"), "distance": F.col("__nearest.distance")}).drop(
        "__nearest"), centroids


def clustered_embeddings(spark: SparkSession, folder: str, k: int = 16, rounds: int = 3, dimensions: int = 64) -> DataFrame:
    """The stored embeddings, as whole numbers, in 16 clusters, with each cluster's inertia and centroid.

    The first centroids are the vectors whose hashed ids come first. Embeddings of another length,
    or with null or non-finite entries, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = staged(read_table(spark, folder, "embeddings").filter((F.size("embedding") == dimensions) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector")), "clusters")
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order, "vector").limit(k).collect()
    found, centroids = cluster(rows, np.array([r["vector"] for r in first], np.int64).reshape(len(first), dimensions), rounds)
    found = staged(found.select("vec_id", "cluster", "distance"), "clusters")
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(c, int(s), int(sum(sums.values())), digests[c]) for c, s in sums.items()],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(  # one row for each of the k clusters
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
