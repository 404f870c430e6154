"""Approximate nearest neighbours by forests of random-projection trees.

The rows are dealt into blocks, and each block is indexed by a forest of its own: every tree
splits the rows between two random ones, again and again, until leaves are small. A query
walks all trees of a forest through one priority queue, always going on where it lies deepest
on its side of the splits so far. It stops when the next leaf lies too far off to hold a nearer row than
those found, or after a fixed share of the block's rows. The rows met are ranked by their exact cosine, and
the best of all blocks are merged. So clustered vectors cost a few leaves a query, vectors without any structure most of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import staged
from .vectors import BLOCK_ROWS, QUERY_ROWS, Block, best, block_count, blocks, query_set, search, top, valid_vectors

TREES = 16
LEAF_ROWS = 32
# A query stops before a cell that lies farther off than its k-th neighbour so far is likely to reach
# across a split: its distance, spread evenly over all dimensions, times this.
REACH = 0.5
# The share of a block's different vectors after which a query stops in any case. Embeddings without
# cluster structure, the hardest case, need more than half for a recall well over 0.9.
SEARCH_SHARE = 0.65


class Forest:
    """Random-projection trees over the different vectors of a block."""

    def __init__(self, block: Block, k: int, seed: int = 0):
        order = np.lexsort((block.ids, *block.vectors.T))
        vectors, self.ids = block.vectors[order], block.ids[order]
        new = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        self.first = np.flatnonzero(new)  # copies follow each other in the order of their ids
        self.copies = np.minimum(np.diff(np.append(self.first, len(order))), k + 1)  # more can't rank
        self.vectors = vectors[self.first]
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.units = self.vectors / self.lengths[:, None]
        self.normals: list[np.ndarray] = []
        self.offsets: list[float] = []
        self.children: list[tuple] = []  # a child is the number of a split, or an array of rows
        rng = np.random.default_rng(seed)
        self.roots = [self._grow(np.arange(len(self.units)), rng) for _ in range(TREES)]

    def _grow(self, rows: np.ndarray, rng: np.random.Generator):
        if len(rows) <= LEAF_ROWS:
            return rows
        a, b = self.units[rng.choice(rows, 2, replace=False)]
        for _ in range(3):  # move both ends to the middle of the rows on their side
            nearer = self.units[rows] @ (a - b) > 0
            if nearer.all() or not nearer.any():
                break
            a, b = self.units[rows[nearer]].mean(axis=0), self.units[rows[~nearer]].mean(axis=0)
        normal = (a - b) / max(np.linalg.norm(a - b), 1e-300)
        places = self.units[rows] @ normal
        offset = float(np.median(places))
        side = places > offset
        if not side.any():  # nothing to tell these rows apart by: halve them
            side = rng.permutation(len(rows)) * 2 < len(rows)
        at = len(self.normals)
        self.normals.append(normal)
        self.offsets.append(offset)
        self.children.append(())
        self.children[at] = self._grow(rows[~side], rng), self._grow(rows[side], rng)
        return at

    def candidates(self, unit: np.ndarray, margins: list[float], least: int) -> np.ndarray:
        """The vectors that a query meets, ``least`` or all, given how far it lies beyond each split."""
        met = np.zeros(len(self.units), bool)
        wanted, count = max(SEARCH_SHARE * len(met), least), 0
        limit, check = np.inf, max(least, 4 * LEAF_ROWS)
        queue = [(-np.inf, i, root) for i, root in enumerate(self.roots)]
        made = len(queue)
        while queue and count < wanted:
            depth, _, node = heapq.heappop(queue)
            if depth > limit:
                break
            if isinstance(node, np.ndarray):
                count += len(node) - int(np.count_nonzero(met[node]))
                met[node] = True
                if count >= check:
                    near = np.partition(self.units[met] @ unit, count - least)[count - least]
                    limit, check = REACH * np.sqrt(max(2 - 2 * near, 0) / len(unit)), 2 * count
                continue
            margin = margins[node]
            for side, child in zip((-margin, margin), self.children[node]):
                heapq.heappush(queue, (max(depth, -side), made, child))
                made += 1
        return np.flatnonzero(met)

    def nearest(self, queries: Block, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query the ids and exact cosines of its ``k`` nearest candidates."""
        lengths = np.linalg.norm(queries.vectors, axis=1)
        normals = np.array(self.normals).reshape(-1, self.units.shape[1])
        units = queries.vectors / lengths[:, None]
        margins = units @ normals.T - np.array(self.offsets)
        for q, vector in enumerate(queries.vectors):
            met = self.candidates(units[q], margins[q].tolist(), k + 1)  # one may be the query itself
            scores = (self.vectors[met] @ vector) / (self.lengths[met] * lengths[q])
            if len(met) > k + 1:
                near = scores >= np.partition(scores, len(scores) - k - 1)[len(scores) - k - 1]
                met, scores = met[near], scores[near]
            n = self.copies[met]
            rows = np.arange(n.sum()) + np.repeat(self.first[met] - (np.cumsum(n) - n), n)
            yield q, *best(self.ids[rows], np.repeat(scores, n), queries.ids[q], k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """About the ``k`` nearest rows of ``vectors`` by cosine for each row of ``queries``.

    Both have a bigint ``id`` and a ``vector`` that isn't zero. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and the exact cosine ``score``, nearest first, ties to the smaller
    vec_id. Every row is indexed. A query doesn't find rows with its own id; vectors of
    different lengths of array don't meet. Rows that repeat an id are candidates of their own.
    """
    dealt = vectors.repartition(block_count(vectors), F.xxhash64("id", "vector")).sortWithinPartitions("id", "vector")
    last: list = [None, None]

    def found(block: Block, some: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if last[0] is not block:
            last[:] = block, Forest(block, k)
        return last[1].nearest(some, k)

    flat = F.lit(0.0)
    hits = search(blocks(dealt.withColumn("floor", flat), BLOCK_ROWS, "row"),
                  blocks(queries.withColumn("floor", flat), QUERY_ROWS, "query"), k, found, "double")
    return top(hits, k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth stored embedding among all others."""
    vectors = valid_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    vectors = staged(vectors.filter(F.exists("vector", lambda x: x != 0)), "neighbours")
    return nearest(vectors, query_set(vectors, 50), 5)
