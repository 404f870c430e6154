"""Token files: frequency-ranked ids in a byte-aligned variable-length code.

Every token id is replaced by its rank of frequency over all documents, so that common tokens
have small numbers. A number takes 1 to 4 bytes. Its length, in 2 bits, goes to a separate
stream of control bytes (four numbers to a byte, the first in the lowest bits), so a reader
looks up lengths in a table and gathers all numbers of a document at once.

A dataset is a folder with two Parquet tables: ``files`` (``part``, ``doc_id``, ``mixed``,
``n_tokens``, ``control``, ``data``), whose files hold ascending ranges of doc_id in order, and
``ranks`` (``rank``, ``id``). Parquet is the container, so that Spark commits the files as a
whole and reads them from any store.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import job_dir
from ..sources.tables import read_table
from .common import slices
from .tokens import token_counts, token_table

FILE_TOKENS = 1 << 23

# The four lengths that each control byte stands for.
LENGTHS = np.array([[1 + (c >> s & 3) for s in (0, 2, 4, 6)] for c in range(256)], np.int64)


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    longer = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= longer[:, None]]
    fours = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    fours[:len(numbers)] = longer
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), data.tobytes()


def decode_numbers(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``encode_numbers`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths) - lengths
    padded = np.frombuffer(data + b"\0\0\0", np.uint8).astype(np.uint32)
    numbers = padded[starts]
    for k in (1, 2, 3):
        wide = np.flatnonzero(lengths > k)
        numbers[wide] |= padded[starts[wide] + k] << np.uint32(8 * k)
    return numbers


def write_tokens(docs: DataFrame, path: str, end_id: int = 2, definition: str | None = None) -> None:
    """Tokenize every row of ``docs`` and write a token dataset at ``path``, in ascending doc_id order.

    Each document ends with ``end_id``; a null text is that id alone. Rows without a doc_id
    come first; rows that repeat an id follow each other in an order fixed by their tokens.
    """
    spark = docs.sparkSession
    tokens = token_table(docs, end_id, definition)
    counts = token_counts(tokens)
    by_rank = np.array(sorted(counts, key=lambda t: (-counts[t], t)), np.int64)
    rank = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank[by_rank] = np.arange(len(by_rank))

    def coded(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(it):
            ids = [np.frombuffer(x, "<u4") for x in b[1].to_pylist()]
            streams = [encode_numbers(rank[x]) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [b[0], pa.array([len(x) for x in ids], pa.int64()), pa.array([c for c, _ in streams], pa.binary()),
                 pa.array([d for _, d in streams], pa.binary())], ["doc_id", "n_tokens", "control", "data"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    total = sum(counts.values())
    (tokens.mapInArrow(coded, f"doc_id {kind}, n_tokens bigint, control binary, data binary")
     .withColumn("mixed", F.xxhash64("control", "data"))
     .repartitionByRange(math.ceil((total + 1) / FILE_TOKENS), "doc_id", "mixed")
     .sortWithinPartitions("doc_id", "mixed")
     .select(F.spark_partition_id().alias("part"), "*")
     .write.parquet(f"{path}/files"))
    ranks = spark.createDataFrame([(i, int(t)) for i, t in enumerate(by_rank)], "rank int, id bigint")
    ranks.coalesce(1).write.parquet(f"{path}/ranks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token dataset back: ``part``, ``doc_id``, ``mixed``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit token ids. The ranks are as many as the
    vocabulary has ids and are sent to every task.
    """
    ids = np.array([r["id"] for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")
    files = spark.read.parquet(f"{path}/files")

    def decoded(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(it):
            found = [ids[decode_numbers(c, d, n)].tobytes() for n, c, d in
                     zip(*(b[x].to_pylist() for x in ("n_tokens", "control", "data")))]
            yield pa.RecordBatch.from_arrays([*(b[x] for x in ("part", "doc_id", "mixed", "n_tokens")),
                                              pa.array(found, pa.binary())],
                                             ["part", "doc_id", "mixed", "n_tokens", "ids"])

    kind = files.schema["doc_id"].dataType.simpleString()
    return files.mapInArrow(decoded, f"part int, doc_id {kind}, mixed bigint, n_tokens bigint, ids binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored documents as token files, read them back, and tell where each one lies.

    ``start`` counts the tokens of all documents before it, ``ids_crc32`` is the checksum of
    the ids read back.
    """
    path = job_dir(spark, "token_files")
    write_tokens(read_table(spark, folder, "documents"), path)
    found = read_tokens(spark, path).select("part", "doc_id", "mixed", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    sizes = spark.read.parquet(f"{path}/files").groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    parts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("part").orderBy("doc_id", "mixed").rowsBetween(Window.unboundedPreceding, 0)
    placed = found.withColumn("end", F.sum("n_tokens").over(inside)).join(parts, "part")
    return placed.select("doc_id", (F.col("before") + F.col("end") - F.col("n_tokens")).alias("start"),
                         "n_tokens", "ids_crc32")
