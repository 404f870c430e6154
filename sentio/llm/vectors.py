"""Vector tables in blocks, and nearest-row searches of a set of queries over all blocks.

A search is a function of one block of rows and one block of queries. Spark pairs every block
of rows with every block of queries, so neither side has to fit one task, and the best rows of
each pair are merged by query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 1024


@dataclass(frozen=True)
class Block:
    """Vectors of one length with their ids; ``floor`` holds a lower score limit for each query."""

    ids: np.ndarray
    vectors: np.ndarray
    floor: np.ndarray


def valid_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` of the rows with an id and a vector of finite numbers."""
    rows = rows.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)


def query_set(vectors: DataFrame, every: int) -> DataFrame:
    """The vectors whose id is divisible by ``every``; of several with one id the smallest."""
    return vectors.filter(F.col("id") % every == 0).groupBy("id").agg(F.min("vector").alias("vector"))


def blocks(vectors: DataFrame, rows: int, prefix: str) -> DataFrame:
    """Pack the rows of each partition, in order, into blocks of at most ``rows`` vectors of one length.

    ``vectors`` has the columns id, vector and floor.
    """
    names = [f"{prefix}_{c}" for c in ("ids", "vectors", "floor")]

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple]] = {}

        def out(some: list[tuple]) -> pa.RecordBatch:
            ids, found, floor = zip(*some)
            packed = np.array(ids, "<i8"), np.array(found, "<f8"), np.array(floor, "<f8")
            return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in packed], names)

        for b in it:
            for row in zip(b[0].to_pylist(), b[1].to_numpy(zero_copy_only=False), b[2].to_pylist()):
                some = held.setdefault(len(row[1]), [])
                some.append(row)
                if len(some) == rows:
                    yield out(held.pop(len(row[1])))
        for some in held.values():
            yield out(some)

    return vectors.select("id", "vector", "floor").mapInArrow(batches, ", ".join(f"{n} binary" for n in names))


def search(rows: DataFrame, queries: DataFrame, k: int,
           found: Callable[[Block, Block], Iterator[tuple[int, np.ndarray, np.ndarray]]], score: str) -> DataFrame:
    """``(query_id, vec_id, score)`` of the best ``k`` rows of each pair of blocks.

    ``found(rows, queries)`` yields the number of a query with ids and scores of its rows.
    """
    def unpack(ids: bytes, vectors: bytes, floor: bytes) -> Block:
        numbers = np.frombuffer(ids, "<i8")
        return Block(numbers, np.frombuffer(vectors, "<f8").reshape(len(numbers), -1), np.frombuffer(floor, "<f8"))

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[bytes, Block] | None = None
        for b in it:
            for i in range(b.num_rows):
                row = [c[i].as_py() for c in b.columns]
                if held is None or held[0] != row[0]:
                    held = row[0], unpack(*row[:3])  # the same block often meets several query blocks in turn
                queries = unpack(*row[3:])
                if held[1].vectors.shape[1] != queries.vectors.shape[1]:
                    continue
                hits = [(np.full(len(ids), queries.ids[q]), ids, scores) for q, ids, scores in found(held[1], queries)]
                if hits:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*hits)],
                                                     ["query_id", "vec_id", "score"])

    pairs = rows.crossJoin(queries)  # blocks of up to thousands of rows, not single rows
    return pairs.mapInArrow(batches, f"query_id bigint, vec_id bigint, score {score}")


def best(ids: np.ndarray, scores: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores without the query's own id, ties to the smaller id."""
    other = ids != own
    ids, scores = ids[other], scores[other]
    if len(ids) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[scores >= least], scores[scores >= least]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def top(hits: DataFrame, k: int) -> DataFrame:
    """The best ``k`` hits of each query with their ``rank`` from 1, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def block_count(vectors: DataFrame, rows: int = BLOCK_ROWS) -> int:
    """How many blocks of ``rows`` the table fills."""
    return max(1, math.ceil(vectors.count() / rows))
