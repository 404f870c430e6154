"""Exact top-k search by inner product over buckets of vectors of similar length.

Rows are sorted by vector length and cut into buckets. The longest bucket is searched first
and gives each query a score that its k-th best row must reach. In every other bucket this
score, over the lengths of the query and of the bucket's longest row, is a local threshold on
the cosine. Above 1 the bucket is skipped. Otherwise the query either scans the rows that are
long enough (length pruning), or only those whose coordinate along the query's largest
component lies in the range that the threshold allows (coordinate pruning), whichever leaves
fewer rows. The products of the rows that are left are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import staged
from .vectors import BLOCK_ROWS, QUERY_ROWS, Block, best, block_count, blocks, query_set, search, top, valid_vectors

# Pruning limits are loosened by this share, so that rounding never loses a row.
SLACK = 1e-9
_QUERIES_AT_ONCE = 128


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact as long as they fit a long."""
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    if largest < 2.0 ** 53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def search_bucket(bucket: Block, queries: Block, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The rows of a bucket that can be among the best ``k`` of each query, with their scores."""
    lengths = np.linalg.norm(bucket.vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, rows, lengths = bucket.ids[order], bucket.vectors[order], lengths[order]
    units = rows / np.maximum(lengths, 1e-300)[:, None]
    query_lengths = np.linalg.norm(queries.vectors, axis=1)
    sorted_by: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    scans: list[tuple[int, int]] = []
    for q, (length, floor) in enumerate(zip(query_lengths, queries.floor)):
        enough = len(ids)
        if floor > 0:
            cosine = floor * (1 - SLACK) / max(length * lengths[0], 1e-300)
            if cosine > 1:
                continue
            enough = int(np.searchsorted(-lengths, -floor * (1 - SLACK) / length, "right"))
            unit = queries.vectors[q] / length
            axis = int(np.argmax(np.abs(unit)))
            if axis not in sorted_by:
                by = np.argsort(units[:, axis], kind="stable")
                sorted_by[axis] = by, units[by, axis]
            by, places = sorted_by[axis]
            reach = np.sqrt(max(0.0, (1 - cosine ** 2) * (1 - unit[axis] ** 2))) + SLACK
            low = np.searchsorted(places, unit[axis] * cosine - reach, "left") if unit[axis] * cosine > reach - 1 else 0
            high = len(places)
            if unit[axis] < 0:  # the allowed range mirrors that of a positive component
                low, high = 0, np.searchsorted(places, unit[axis] * cosine + reach, "right")
            if high - low < enough:
                near = by[low:high]
                scores = _products(queries.vectors[q:q + 1], rows[near])[0]
                yield q, *best(ids[near], scores, queries.ids[q], k)
                continue
        scans.append((enough, q))
    scans.sort()  # queries that scan about as many rows are multiplied together
    for at in range(0, len(scans), _QUERIES_AT_ONCE):
        some = scans[at:at + _QUERIES_AT_ONCE]
        scores = _products(queries.vectors[[q for _, q in some]], rows[:some[-1][0]])
        for (enough, q), found in zip(some, scores):
            yield q, *best(ids[:enough], found[:enough], queries.ids[q], k)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have a bigint ``id`` and a ``vector`` of whole numbers as doubles. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and the whole ``score``, ties to the smaller
    vec_id. A query doesn't find rows with its own id; vectors of different lengths of array
    don't meet. Rows that repeat an id are candidates of their own.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    sized = vectors.withColumn("size", -length)
    dealt = (sized.repartitionByRange(block_count(vectors), "size", "id").sortWithinPartitions("size", "id")
             .withColumns({"bucket": F.spark_partition_id(), "floor": F.lit(0.0)}))
    buckets = staged(dealt, "inner_products")
    longest = buckets.agg(F.min("bucket")).first()[0] or 0

    def found(part: DataFrame, asked: DataFrame) -> DataFrame:
        return search(blocks(part, BLOCK_ROWS, "row"), blocks(asked, QUERY_ROWS, "query"), k,
                      lambda bucket, some: search_bucket(bucket, some, k), "bigint")

    first = staged(found(buckets.filter(F.col("bucket") == longest), queries.withColumn("floor", F.lit(0.0))),
                   "inner_products")
    reached = top(first, k).filter(F.col("rank") == k).select(F.col("query_id").alias("id"),
                                                             F.col("score").cast("double").alias("floor"))
    informed = queries.join(reached, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(0.0)))
    rest = found(buckets.filter(F.col("bucket") != longest), staged(informed, "inner_products"))
    return top(first.union(rest), k)


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest integer inner products of every fiftieth stored embedding with all others."""
    vectors = valid_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    whole = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * 256).cast("double")))
    return largest_products(whole, query_set(whole, 50), 5)
