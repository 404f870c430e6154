"""Packing of documents into training windows beside their lexical neighbours.

Documents longer than a window are cut into full windows of their own; what is left of them,
and every shorter document, is packed with related text. These rests are laid out by their
most characteristic token, so that related ones meet, and cut into shards of bounded size.
Each shard has a BM25 inverted index over token ids, with frequencies taken from all
documents. A seed document opens a window, the index returns its nearest unused neighbours,
and they fill the window greedily. The neighbour that no longer fits is cut there, and its
other half opens the next window as the new seed, so only the last window of a partition can
need padding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import slices, staged
from .tokens import token_counts, token_table

WINDOW = 2048
# Tokens indexed together, and tokens dealt to one partition.
SHARD_TOKENS = 1 << 18
PARTITION_TOKENS = 1 << 22
# The usual saturation and length parameters of BM25.
K1, B = 1.2, 0.75

_PIECE = "sequence_id bigint, offset bigint, start bigint, doc_tokens bigint, ids binary"


class Neighbours:
    """BM25 inverted index over the documents of one shard, each an array of token ids."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, average: float):
        found = [np.unique(d, return_counts=True) for d in docs]
        self.terms = [t for t, _ in found]
        owner = np.repeat(np.arange(len(docs)), [len(t) for t in self.terms])
        term = np.concatenate(self.terms)
        times = np.concatenate([n for _, n in found]).astype(float)
        length = np.array([len(d) for d in docs], float)[owner]
        weight = idf[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * length / average))
        order = np.argsort(term, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.listed, self.first = np.unique(term[order], return_index=True)
        self.last = np.append(self.first[1:], len(term))
        self.size = len(docs)

    def ranked(self, seed: int) -> np.ndarray:
        """All documents of the shard, the most similar to ``seed`` first."""
        at = np.searchsorted(self.listed, self.terms[seed])
        low, n = self.first[at], self.last[at] - self.first[at]
        postings = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)
        scores = np.bincount(self.owner[postings], self.weight[postings], self.size)
        return np.argsort(-scores, kind="stable")


class Windows:
    """Fills windows piece by piece; pieces are (window, offset, document, start in it, length)."""

    def __init__(self, window: int):
        self.window, self.number, self.used = window, 0, 0

    def add(self, doc: int, length: int) -> Iterator[tuple[int, int, int, int, int]]:
        start = 0
        while start < length:
            n = min(length - start, self.window - self.used)
            yield self.number, self.used, doc, start, n
            start, self.used = start + n, self.used + n
            if self.used == self.window:
                self.number, self.used = self.number + 1, 0


def fill(docs: list[np.ndarray], windows: Windows, idf: np.ndarray, average: float) -> Iterator[tuple]:
    """Pack the documents of one shard, seed by seed; goes on in a window that is partly full."""
    index = Neighbours(docs, idf, average)
    unused = np.ones(len(docs), bool)
    seed = 0
    while seed is not None:
        if unused[seed]:
            unused[seed] = False
            yield from windows.add(seed, len(docs[seed]))
        opened, last = windows.number, seed
        for other in index.ranked(seed):
            if unused[other]:
                unused[other] = False
                yield from windows.add(other, len(docs[other]))
                last = other
                if windows.number > opened:
                    break
        # The document that crossed into the new window is its seed; after an exact fit, any unused one.
        left = np.flatnonzero(unused)
        seed = None if not len(left) else int(last) if windows.used else int(left[0])


def pack(docs: DataFrame, end_id: int = 1, window: int = WINDOW, definition: str | None = None) -> DataFrame:
    """Pack every row of ``docs`` into sequences of at most ``window`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``sequence_id`` and ``offset`` (its
    place, without gaps from 0), ``start`` (its first token's place in the document),
    ``doc_tokens`` (the document's tokens with ``end_id``) and ``ids`` (little-endian unsigned
    32-bit token ids). Every token lies in exactly one piece. A null or empty text is its
    end_id alone. Rows that repeat an id, or have none, are packed one by one. Other columns
    are ignored.
    """
    tokens = token_table(docs, end_id, definition)
    n_docs, size = tokens.agg(F.count("*"), F.sum(F.octet_length("ids"))).first()
    total = (size or 0) // 4
    counts = token_counts(tokens, once=True)
    idf = np.zeros(max(counts, default=0) + 1)
    for token, held in counts.items():
        idf[token] = math.log1p((n_docs - held + 0.5) / (held + 0.5))
    average = min(window, total / max(1, n_docs))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def full(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The full windows of long documents. Odd sequence ids are theirs."""
        number = TaskContext.get().partitionId() << 33 | 1
        for b in slices(it):
            rows = []
            for doc, ids in zip(b[0].to_pylist(), b[1].to_pylist()):
                for at in range(0, len(ids) // 4 // window * window, window):
                    rows.append((doc, number, 0, at, len(ids) // 4, ids[4 * at:4 * (at + window)]))
                    number += 2
            yield _batch(rows, b.schema.field(0).type)

    def rests(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What full windows leave of each document, with its most characteristic token."""
        for b in slices(it):
            rows = []
            for doc, packed in zip(b[0].to_pylist(), b[1].to_pylist()):
                ids = np.frombuffer(packed, "<u4")
                at = len(ids) // window * window
                if at < len(ids):
                    terms, times = np.unique(ids[at:], return_counts=True)
                    topic = terms[np.argmax(idf[terms] * times / (times + K1))]
                    rows.append((doc, int(topic), at, len(ids), packed[4 * at:]))
            columns = list(zip(*rows)) or [()] * 5
            types = [b.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "topic", "start", "doc_tokens", "ids"])

    def packed(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack shard after shard of a partition. Even sequence ids are theirs."""
        first = TaskContext.get().partitionId() << 33
        windows, held, size = Windows(window), [], 0

        def shard() -> pa.RecordBatch:
            ids = [np.frombuffer(r[3], "<u4") for r in held]
            rows = [(held[d][0], first + 2 * number, offset, held[d][1] + start, held[d][2],
                     held[d][3][4 * start:4 * (start + n)])
                    for number, offset, d, start, n in fill(ids, windows, idf, average)]
            return _batch(rows, id_type)

        for b in slices(it):
            id_type = b.schema.field(0).type
            for row in zip(*(b[c].to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids"))):
                held.append(row)
                size += len(row[3]) // 4
                if size >= SHARD_TOKENS:
                    yield shard()
                    held, size = [], 0
        if held:
            yield shard()

    rest = tokens.mapInArrow(rests, f"doc_id {kind}, topic bigint, start bigint, doc_tokens bigint, ids binary")
    rest = staged(rest, "packing")  # read twice: for the bounds of the ranges, and to deal the rows
    dealt = (rest.withColumn("mixed", F.xxhash64("doc_id", "ids"))
             .repartitionByRange(math.ceil((total + 1) / PARTITION_TOKENS), "topic", "mixed")
             .sortWithinPartitions("topic", "mixed", "doc_id", "start"))
    schema = f"doc_id {kind}, {_PIECE}"
    return tokens.mapInArrow(full, schema).union(dealt.mapInArrow(packed, schema))


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 6
    types = [id_type, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "sequence_id", "offset", "start", "doc_tokens", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the stored documents went, with a checksum of its tokens."""
    pieces = pack(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
