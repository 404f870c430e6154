"""K-d tree partitioning of documents into shards of nearly equal bytes.

All documents start in one node. Each node is split along the metadata dimension in which its
documents spread widest, at the median by bytes, until a node holds no more than the target or
the tree has its depth. All nodes of a level are split together from small aggregates: the
median is found by counting bytes in ever finer bins. Copies of a text share one place in every
dimension, the lowest of theirs, and are ordered by a hash of the text, so a cut passes between
groups of copies unless a group alone is too heavy for that.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import staged

# A cut may leave a node's halves unequal by this share of its bytes.
TOLERANCE = 0.002
# And by this share where a closer cut would part copies of a text.
GROUP_TOLERANCE = 0.01
# Bits of a sort key: place in the dimension, hash of the text, hash of the document.
PLACE_BITS, TEXT_BITS, ROW_BITS = 24, 20, 18
KEY_BITS = PLACE_BITS + TEXT_BITS + ROW_BITS
# Key bits left open after each step of a median search; the fifth step ends at whole groups of copies.
STEPS = (52, 42, 32, 22, ROW_BITS, 8, 0)
# Parts that the copies of a text are dealt to while they are given one place.
SALTS = 16
# Documents numbered together when slots are dealt.
SLOT_ROWS = 10_000


def _place(docs: DataFrame, column: str) -> Column:
    """Where a row stands in a dimension, from 0 to 1; nulls stand at 0.

    Numbers stand by their logarithm within the table's range, strings by a hash, so that
    equal ones stay together.
    """
    if docs.schema[column].dataType.simpleString() == "string":
        return F.coalesce(F.crc32(column) / F.lit(2.0 ** 32), F.lit(0.0))
    level = F.signum(column) * F.log1p(F.abs(F.col(column).cast("double")))
    low, high = docs.agg(F.min(level), F.max(level)).first()
    if low is None or high <= low:
        return F.lit(0.0)
    return F.coalesce((level - low) / F.lit(high - low), F.lit(0.0))


def _medians(rows: DataFrame, weights: dict[int, int]) -> dict[int, int]:
    """For each node the key below which half of its bytes lie, from ``(node, key, size)``."""
    half = {n: w / 2 for n, w in weights.items()}
    low, below, cut = {n: 0 for n in weights}, {n: 0 for n in weights}, {}
    for before, bits in zip((KEY_BITS, *STEPS), STEPS):
        near = GROUP_TOLERANCE if bits == ROW_BITS else TOLERANCE
        open_nodes = [n for n in weights if n not in cut]
        if not open_nodes:
            break
        within = None
        for n in open_nodes:
            end = low[n] + (1 << before)
            here = (F.col("node") == n) & (F.col("key") >= low[n]) & (F.col("key") < end)
            within = here if within is None else within | here
        bins = rows.filter(within).groupBy("node", F.shiftright("key", bits).alias("bin")).agg(
            F.sum("size").alias("size")).orderBy("node", "bin").collect()
        for n in open_nodes:
            for r in (r for r in bins if r["node"] == n):
                if below[n] + r["size"] >= half[n]:  # the median lies in this bin
                    low[n] = r["bin"] << bits
                    under, over = half[n] - below[n], below[n] + r["size"] - half[n]
                    if min(under, over) <= near * weights[n] or not bits:
                        cut[n] = low[n] if under < over else low[n] + (1 << bits)
                    break
                below[n] += r["size"]
    return cut


def shard(docs: DataFrame, dimensions: list[str], depth: int, target_bytes: int = 1) -> DataFrame:
    """Assign every row of ``docs`` to a leaf of a k-d tree of at most ``2 ** depth`` leaves.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 1 more), ``text_crc32``,
    ``shard`` (leaves numbered from 0) and ``slot`` (the row's place in its shard, from 0
    without gaps). Nodes of at most ``target_bytes`` are not split. A null text counts as
    empty; rows that repeat an id, or have none, are placed one by one. Only the named
    dimensions, ``doc_id`` and ``text`` are read. Equal rows may swap slots.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.withColumns({"size": F.octet_length(text).cast("bigint") + 1, "text_crc32": F.crc32(text)})
    places = [f"place{i}" for i in range(len(dimensions))]
    placed = staged(sized.select(
        "doc_id", "size", "text_crc32", F.xxhash64(text).alias("copies"),
        *((_place(sized, d) * ((1 << PLACE_BITS) - 1)).cast("bigint").alias(p) for d, p in zip(dimensions, places))), "shards")
    apart = (placed.groupBy("copies").agg(*(F.min(p).alias(f"low_{p}") for p in places), *(F.max(p).alias(p) for p in places))
             .filter(" OR ".join(f"low_{p} < {p}" for p in places)).drop(*places))
    ties = (F.col("copies").bitwiseAND(F.lit((1 << TEXT_BITS) - 1)) * (1 << ROW_BITS)
            + F.xxhash64("doc_id").bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
    # A text may fill a third of the table, so its copies meet their place in several tasks.
    placed = placed.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    apart = apart.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))))
    rows = staged(placed.join(apart, ["copies", "salt"], "left").select(
        "doc_id", "size", "text_crc32", F.lit(0).alias("node"),
        *((F.coalesce(f"low_{p}", p) * (1 << (TEXT_BITS + ROW_BITS)) + ties).alias(f"key{i}")
          for i, p in enumerate(places))), "shards")
    for _ in range(depth):
        spread = rows.groupBy("node").agg(F.sum("size").alias("size"), *(
            (F.max(f"key{i}") - F.min(f"key{i}")).alias(f"width{i}") for i in range(len(dimensions)))).collect()
        split = [r for r in spread if r["size"] > target_bytes]
        if not split:
            break
        widest = {r["node"]: max(range(len(dimensions)), key=lambda i: r[f"width{i}"]) for r in split}
        key = F.coalesce(*(F.when(F.col("node").isin([n for n, w in widest.items() if w == i]), F.col(f"key{i}"))
                           for i in range(len(dimensions))))
        cuts = _medians(rows.select("node", "size", key.alias("key")), {r["node"]: r["size"] for r in split})
        side = F.coalesce(*(F.when((F.col("node") == n) & (F.col(f"key{widest[n]}") >= c), 1) for n, c in cuts.items()), F.lit(0))
        rows = staged(rows.withColumn("node", F.col("node") * 2 + side), "shards")
    return _with_slots(rows.select("doc_id", "size", "text_crc32", F.col("node").alias("shard")))


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, in blocks so that no task sorts a whole shard."""
    blocks = math.ceil((rows.count() + 1) / SLOT_ROWS)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("shard", "block").agg(F.count("*").alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    numbered = dealt.withColumn("at", F.row_number().over(inside) - 1)
    return numbered.join(first, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("at")).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents in 16 shards of nearly equal bytes, by language and length."""
    found = shard(read_table(spark, folder, "documents"), ["lang", "size"], depth=4)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                        "slot", F.lit(None).cast("int").alias("grown_shard"))
