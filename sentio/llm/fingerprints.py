"""Document fingerprints: invertible Bloom lookup sketches of a text's paragraphs.

Every paragraph is cut from its start into short pieces, and each different piece's digest is
added to one cell in each of three tables. A cell keeps the number, the sum and the checksum of
its digests, so the sketches of two versions can be subtracted cell by cell: what they share
cancels out, and peeling cells that hold a single digest recovers what differs. When too much
differs for the sketch's size, peeling gets stuck and is tried again with larger sketches.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import bound_batches

# A piece ends with the word that its 20th character lies in, or after 40; it never leaves its paragraph.
_PIECE = re.compile(r"\S.{0,19}\S{0,20}")

TABLES = 3
# Cells of a stored fingerprint, and how much larger each new attempt at a difference is.
CELLS = 24
GROWTH = 4
# Cells held at once while versions are compared.
_CELLS_AT_ONCE = 1 << 19

# Odd multipliers: one for the place in each table, one for the checksum.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_CHECK = np.uint64(0xD6E8FEB86659FD93)

# Text kept together while documents are put in order.
BUCKET_BYTES = 1 << 24
_LAST = (1 << 63) - 1


def digests(text: str | None) -> np.ndarray:
    """The different 64-bit digests of a text's pieces; none for a null text or one without words."""
    from xxhash import xxh3_64_intdigest

    found = set(map(xxh3_64_intdigest, set(_PIECE.findall(text or ""))))
    return np.fromiter(found, np.uint64, len(found))


def _checksum(keys: np.ndarray) -> np.ndarray:
    return (keys ^ (keys >> np.uint64(31))) * _CHECK


class Sketches:
    """One sketch of ``cells`` cells for each of ``n`` owners; sums wrap around at 64 bits."""

    def __init__(self, n: int, cells: int):
        self.n, self.cells = n, cells
        self.counts = np.zeros(n * cells, np.int64)
        self.keys, self.checks = np.zeros(n * cells, np.uint64), np.zeros(n * cells, np.uint64)

    def add(self, owners: np.ndarray, keys: np.ndarray, signs: np.ndarray | int = 1) -> np.ndarray:
        """Add digests to the sketches of their owners, or take them out where the sign is -1; the cells changed."""
        signs = np.full(len(keys), signs, np.int64)
        wrapped = signs.view(np.uint64)
        width, checks, changed = self.cells // TABLES, _checksum(keys) * wrapped, []
        for table, factor in enumerate(_PLACES):
            place = ((keys * factor) >> np.uint64(32)).astype(np.int64) % width
            at = owners * self.cells + table * width + place
            np.add.at(self.counts, at, signs)
            np.add.at(self.keys, at, keys * wrapped)
            np.add.at(self.checks, at, checks)
            changed.append(at)
        return np.concatenate(changed)

    def packed(self) -> list[bytes]:
        """Each owner's cells as little-endian bytes: all counts, all sums, all checksums."""
        parts = [x.reshape(self.n, self.cells) for x in (self.counts.astype("<i4"), self.keys, self.checks)]
        return [b"".join(p[i].tobytes() for p in parts) for i in range(self.n)]

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recover the digests: their owners, themselves, their signs, and whether each owner's are complete."""
        found, changed = [], np.flatnonzero(self.counts)
        while True:
            single = changed[np.abs(self.counts[changed]) == 1]
            signs = self.counts[single]
            keys = self.keys[single] * signs.view(np.uint64)
            real = _checksum(keys) == self.checks[single] * signs.view(np.uint64)
            owners, keys, signs = single[real] // self.cells, keys[real], signs[real]
            if not len(keys):
                break
            order = np.lexsort((keys, owners))  # a digest may stand alone in several tables
            owners, keys, signs = owners[order], keys[order], signs[order]
            new = np.append(True, (np.diff(owners) != 0) | (keys[1:] != keys[:-1]))
            found.append((owners[new], keys[new], signs[new]))
            changed = self.add(owners[new], keys[new], -signs[new])
        empty = (self.counts == 0) & (self.keys == 0) & (self.checks == 0)
        parts = [np.concatenate(x) for x in zip(*found)] if found else [
            np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)]
        return *parts, empty.reshape(self.n, self.cells).all(axis=1)


def _sketches(texts: list[np.ndarray], cells: int) -> Sketches:
    made = Sketches(len(texts), cells)
    if texts:
        made.add(np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts))
    return made


def fingerprints(texts: list[np.ndarray]) -> list[bytes]:
    """The stored fingerprint of each text, from its digests; equal texts have equal ones."""
    return _sketches(texts, CELLS).packed()


def differences(old: list[np.ndarray], new: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of versions the digests that only the old one has, and those that only the new one has."""
    found: list[tuple[np.ndarray, np.ndarray] | None] = [None] * len(old)
    left, cells = list(range(len(old))), CELLS
    while left:
        stuck = []
        step = max(1, _CELLS_AT_ONCE // cells)
        for some in (left[i:i + step] for i in range(0, len(left), step)):
            a, b = _sketches([old[i] for i in some], cells), _sketches([new[i] for i in some], cells)
            a.counts, a.keys, a.checks = a.counts - b.counts, a.keys - b.keys, a.checks - b.checks
            owners, keys, signs, complete = a.peel()
            order = np.argsort(owners, kind="stable")
            bounds = np.searchsorted(owners[order], np.arange(len(some) + 1))
            for n, i in enumerate(some):
                if complete[n]:
                    own = order[bounds[n]:bounds[n + 1]]
                    found[i] = keys[own][signs[own] > 0], keys[own][signs[own] < 0]
                else:
                    stuck.append(i)
        left, cells = stuck, cells * GROWTH
    return found


def likeness(old: list[np.ndarray], new: list[np.ndarray]) -> list[float]:
    """The share of pieces that two versions have in common, from 0 to 1; 1 if both have none."""
    apart = [len(gone) + len(come) for gone, come in differences(old, new)]
    return [(len(a) + len(b) - d) / (len(a) + len(b) + d) if d else 1.0 for a, b, d in zip(old, new, apart)]


def compare(text: str, *others: str) -> Column:
    """Fingerprints and likeness of text columns, as a struct column.

    ``fingerprints`` holds that of ``text`` and then those of ``others`` (binary);
    ``likeness`` that of ``text`` to each of the others. A null text counts as empty.
    """
    @F.pandas_udf("fingerprints array<binary>, likeness array<double>")
    def compared(first: pd.Series, *rest: pd.Series) -> pd.DataFrame:
        versions = [[digests(t) for t in column] for column in (first, *rest)]
        return pd.DataFrame({"fingerprints": list(map(list, zip(*map(fingerprints, versions)))),
                             "likeness": list(map(list, zip(*(likeness(versions[0], v) for v in versions[1:]))))})

    return compared(text, *others)


def with_next(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, next_text)``: every row of ``docs`` with the text of the next higher doc_id.

    The row after the last is the first; rows without an id come last, and rows that share an id
    are ordered by text. Texts are shuffled once, in buckets of neighbouring ids; the first
    row of a bucket is also sent to the bucket before. The driver holds one id for each bucket.
    """
    ranked = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("rank"))
    size = ranked.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0] or 0
    ids = ranked.select("rank").repartitionByRange(math.ceil((size + 1) / BUCKET_BYTES), "rank")
    firsts = ids.groupBy(F.spark_partition_id().alias("part")).agg(F.min("rank").alias("first")).collect()
    starts = np.array(sorted({r["first"] for r in firsts}), np.int64)

    @F.pandas_udf("array<int>")
    def buckets(ranks: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, ranks.to_numpy(), "right") - 1
        first = starts[own] == ranks.to_numpy()
        return pd.Series([[b, (b - 1) % len(starts)] if f else [b] for b, f in zip(own.tolist(), first)])

    dealt = ranked.select("*", F.posexplode(buckets("rank")).alias("copy", "bucket"))
    order = Window.partitionBy("bucket").orderBy("copy", "rank", "text")
    return dealt.withColumn("next_text", F.lead("text").over(order)).filter("copy = 0").select("doc_id", "text", "next_text")


def edited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every stored document and of an edited version that ends like the next one begins.

    The last quarter of a text's characters is replaced by as many from the start of the next
    document. ``near_edited`` and ``near_next`` say how alike the document's fingerprint is to
    that of the edited text and of the next document.
    """
    bound_batches(spark)
    docs = with_next(read_table(spark, folder, "documents")).withColumns(
        {"text": F.coalesce("text", F.lit("")), "next_text": F.coalesce("next_text", F.lit(""))})
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = docs.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - cut),
                                                F.substring("next_text", F.lit(1), cut)))
    return edited.withColumn("found", compare("text", "edited", "next_text")).select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.col("found.fingerprints")[0].alias("fingerprint"), F.col("found.fingerprints")[1].alias("edited_fingerprint"),
        F.col("found.likeness")[0].alias("near_edited"), F.col("found.likeness")[1].alias("near_next"))
