"""Near-duplicate documents by SimHash fingerprints and pigeonring candidate search.

A fingerprint holds, for each of 64 bits, whether most word shingles of the text set it.
Two fingerprints link when they differ in at most ``max_bits`` bits. To find links without
comparing all pairs, the 64 bits are cut into ``max_bits + 1`` segments on a ring. If two
fingerprints differ in at most ``max_bits`` bits, some segment starts a chain in which the
differences of its first n segments stay within n / (max_bits + 1) of the total budget, for
every n. The first segment of that chain is thus equal and the second differs in one bit at
most, which an ordered lookup finds; each longer chain prefix then prunes further, and the
last one is the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import components
from ..sources.tables import read_table
from .common import slices, staged

SEED = 42
_HASHES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: bytes | None, width: int) -> int:
    """SimHash of a UTF-8 text over shingles of ``width`` words; 0 if it has no words.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words is one
    shingle. A bit is set if more than half of the shingles, repeats included, set it.
    """
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    flat = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    width = min(width, len(words))
    spans = list(zip(ends, ends[width:]))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(spans), _HASHES_AT_ONCE):
        some = spans[at:at + _HASHES_AT_ONCE]
        hashes = np.array([xxhash.xxh64_intdigest(flat[a:b - 1], SEED) for a, b in some], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(spans), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """``(doc_id, fingerprint bigint)`` for every row of ``docs``, whole texts."""
    rows = docs.select("doc_id", "text")

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(it):
            found = [fingerprint(t, width) for t in b[1].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([b[0], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return rows.mapInArrow(batches, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, bits) of ``max_bits + 1`` nearly equal segments of a 64-bit number."""
    n = max_bits + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of the nodes ``a`` and ``b``, pair by pair; ``root`` names each node's set."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root = up


def link_buckets(segment: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints that share a segment, reduced to a spanning forest.

    ``prints`` are uint64; row i stands in the bucket of its segment number ``segment[i]``.
    Returns the two ends of each link. Pairs are formed in blocks of bounded size.
    """
    if not len(prints):
        return prints, prints
    ring = _segments(max_bits)
    first, size = (np.array(x, np.uint64)[segment] for x in zip(*ring))
    after, next_size = (np.array(x, np.uint64)[(segment + 1) % len(ring)] for x in zip(*ring))
    one = np.uint64(1)
    own = (prints >> first) & ((one << size) - one)
    following = (prints >> after) & ((one << next_size) - one)
    wide = np.uint64(max(n for _, n in ring))
    key = (((segment.astype(np.uint64) << wide) | own) << wide) | following
    order = np.argsort(key, kind="stable")
    key, prints, segment, next_size = key[order], prints[order], segment[order], next_size[order]
    root = np.arange(len(key))

    def pairs(left: np.ndarray, low: np.ndarray, high: np.ndarray, root: np.ndarray) -> np.ndarray:
        """Check each row of ``left`` against the rows from ``low`` to ``high``."""
        total = np.cumsum(high - low)
        at = 0
        while at < len(left):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + _PAIRS_AT_ONCE, "right")))
            n = high[at:to] - low[at:to]
            a = np.repeat(left[at:to], n)
            b = np.arange(len(a)) + np.repeat(low[at:to] - (np.cumsum(n) - n), n)
            differ, kind, spent = prints[a] ^ prints[b], segment[a], np.zeros(len(a), np.uint8)
            for step in range(len(ring)):
                lowest, bits = (np.array(x, np.uint64)[(kind + step) % len(ring)] for x in zip(*ring))
                spent = spent + np.bitwise_count((differ >> lowest) & ((one << bits) - one))
                within = spent <= (step + 1) * max_bits // len(ring)
                a, b, differ, kind, spent = a[within], b[within], differ[within], kind[within], spent[within]
            root = _merge(root, a, b)
            at = to
        return root

    here = np.arange(len(key))
    root = pairs(here, here + 1, np.searchsorted(key, key, "right"), root)
    if max_bits:
        for bit in range(int(wide)):
            flip = one << np.uint64(bit)
            left = np.flatnonzero((key & flip == 0) & (next_size > bit))
            partner = key[left] | flip
            low, high = np.searchsorted(key, partner, "left"), np.searchsorted(key, partner, "right")
            some = high > low
            root = pairs(left[some], low[some], high[some], root)
    linked = root != here
    return prints[linked], prints[root[linked]]


def similar_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` holds distinct values in the column ``fingerprint``. Any two fingerprints
    within the distance are connected by a path of returned links, each within the distance.
    """
    ring = _segments(max_bits)
    value = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << n) - 1)) for a, n in ring]
    buckets = (prints.select("fingerprint", F.posexplode(F.array(*value)).alias("segment", "value"))
               .repartition("segment", "value").sortWithinPartitions("segment", "value"))

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def links(seg: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            a, b = link_buckets(seg, prints.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in it:
            if not batch.num_rows:
                continue
            now = tuple(batch[c].to_numpy(zero_copy_only=False) for c in ("segment", "value", "fingerprint"))
            inside = np.flatnonzero((now[0] != now[0][-1]) | (now[1] != now[1][-1]))
            cut = inside[-1] + 1 if len(inside) else 0  # the last bucket may go on in the next batch
            if cut or (held and (held[-1][0][-1], held[-1][1][-1]) != (now[0][0], now[1][0])):
                held.append(tuple(x[:cut] for x in now))
                yield links(np.concatenate([h[0] for h in held]), np.concatenate([h[2] for h in held]))
                held = []
            held.append(tuple(x[cut:] for x in now))
        if held:
            yield links(np.concatenate([h[0] for h in held]), np.concatenate([h[2] for h in held]))

    return buckets.mapInArrow(batches, "a bigint, b bigint")


def _components(docs: DataFrame, width: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of each row of ``docs``, and ``(fingerprint, first_id, root)`` of each different one.

    ``first_id`` is the smallest doc_id with the fingerprint, ``root`` names its component.
    """
    marked = staged(fingerprints(docs, width), "simhash")
    groups = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    linked = components(similar_fingerprints(groups.select("fingerprint"), max_bits))
    rooted = groups.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return marked, rooted.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of near-duplicate documents.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (bigint) and
    ``component_id``, the smallest doc_id that can be reached over links between
    fingerprints at most ``max_bits`` bits apart. Texts without words, null ones included,
    have fingerprint 0 and link like any other. Rows with a null doc_id are grouped too, but
    never name a group; a group of such rows alone has a null component_id. Other columns of
    ``docs`` are ignored. Equal fingerprints count once in the search, so thousands of copies
    cost no more than one text.
    """
    marked, rooted = _components(docs, width, max_bits)
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Rows that repeat an id are told apart by their fingerprints, so each group keeps a row of
    its own. Rows with a null id can't be told apart and all stay.
    """
    marked, rooted = _components(docs, width, max_bits)
    kept = (rooted.filter("first_id IS NOT NULL").groupBy("root")
            .agg(F.min(F.struct("first_id", "fingerprint")).alias("kept"))
            .select(F.col("kept.first_id").alias("doc_id"), F.col("kept.fingerprint").alias("__fingerprint")))
    shared = (marked.groupBy("doc_id").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .filter("low != high").select("doc_id", F.lit(True).alias("__shared")))

    @F.pandas_udf("bigint")
    def again(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    # Only texts that share their id with others are fingerprinted once more.
    own = again(F.when(F.col("__shared"), F.col("text").cast("binary")))
    named = (docs.filter("doc_id IS NOT NULL").join(kept.join(shared, "doc_id", "left"), "doc_id")
             .filter(F.col("__shared").isNull() | (own == F.col("__fingerprint")))
             .dropDuplicates(["doc_id", "__fingerprint"]))
    return named.select(docs.columns).union(docs.filter("doc_id IS NULL"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the stored documents, with fingerprints as 16 hex digits."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
