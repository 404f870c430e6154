"""URL filter: rules on hosts and paths, found through a blocked Bloom filter and an exact join.

A rule is listed under a canonical key, its host and its path's beginning written together. A
URL can only meet rules whose keys consist of its host, or a parent domain, and a beginning of
its path; these candidate keys are looked up in a blocked Bloom filter of all listed keys,
where every key sets its bits within one small block. The filter lets no listed key slip and
turns most others away, so few candidates reach the hash join that decides.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import staged

BLOCK_WORDS = 8  # 64-bit words in a block; a key sets one bit in each
BITS_PER_KEY = 16
# The filter is sent to every task and never exceeds this; longer lists only make it less selective.
MAX_FILTER_BYTES = 1 << 26

# Odd multipliers that choose a bit in each word from the same hash.
_SALTS = np.arange(1, 2 * BLOCK_WORDS, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

PAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def url_host(url: str) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each 64-bit hash, and the bit it sets in each word of that block."""
    hashes = hashes.astype(np.int64).view(np.uint64)
    bit = (hashes[:, None] * _SALTS) >> np.uint64(58)
    return ((hashes >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64), np.uint64(1) << bit


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """A blocked Bloom filter over the column ``key``: one row of words for each block."""
    n = keys.count()
    blocks = min(max(1, math.ceil(n * BITS_PER_KEY / 64 / BLOCK_WORDS)), MAX_FILTER_BYTES // 8 // BLOCK_WORDS)

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in it:
            block, bits = _places(b[0].to_numpy(), blocks)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block), *(pa.array(w.view(np.int64)) for w in np.ascontiguousarray(bits.T))],
                ["block", *(f"w{i}" for i in range(BLOCK_WORDS))])

    words = [f"w{i}" for i in range(BLOCK_WORDS)]
    rows = (keys.select(F.xxhash64("key")).mapInArrow(batches, "block bigint, " + ", ".join(f"{w} bigint" for w in words))
            .groupBy("block").agg(*(F.bit_or(w).alias(w) for w in words)).toArrow())
    found = np.zeros((blocks, BLOCK_WORDS), np.uint64)
    if rows.num_rows:
        found[rows["block"].to_numpy()] = np.stack([rows[w].to_numpy().view(np.uint64) for w in words], axis=1)
    return found


def may_hold(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be one of the listed keys; never false for a listed one."""
    block, bits = _places(hashes, len(bloom))
    return ((bloom[block] & bits) == bits).all(axis=1)


def lengths_of(listed: DataFrame, column: str) -> list[int]:
    """The different lengths in ``column``: only parts of a URL that are as long as a listed one can match.

    They are few beside the list itself, since n different lengths need a list of n * n / 2 characters.
    """
    return sorted(r[0] for r in listed.select(column).distinct().collect())


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge the column ``url`` of every row of ``pages`` by ``rules`` (host, path, verdict).

    Adds ``host``, ``path``, ``rule`` (the rule that decided, as written, or null) and
    ``verdict``, replacing columns of these names. A rule fits its host and every subdomain if
    the path starts with the rule's. The longest fitting one wins; of equally long or repeated
    ones, that with the longer host, then the smaller verdict. A URL that is not listed gets
    ``default``. A null URL, or one without ``://``, has an empty host and path. Rules with a
    null part are ignored.
    """
    spark = pages.sparkSession
    listed = (rules.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
              .select(F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_length"),
                      F.length("path").alias("path_length"),
                      F.size(F.split("host", r"\.")).alias("host_labels"), F.concat_ws("\n", "host", "path").alias("key")))
    listed = staged(listed, "url_filter")
    bloom = spark.sparkContext.broadcast(bloom_filter(listed))
    # One literal each, since a column for each length would make the plan grow with the list.
    lengths, levels = (F.from_json(F.lit(json.dumps(lengths_of(listed, c))), "array<int>")
                       for c in ("path_length", "host_labels"))

    @F.pandas_udf("boolean")
    def possible(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(bloom.value, hashes.to_numpy()))

    found = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    labels = F.length("host") - F.length(F.replace("host", F.lit("."))) + 1
    parents = F.transform(F.filter(levels, lambda n: n <= labels),
                          lambda n: F.call_function("substring_index", "host", F.lit("."), -n))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")),
                         lambda n: F.substring("path", F.lit(1), n))
    keys = (found.select("host", "path").distinct()
            .withColumn("parent", F.explode(parents)).withColumn("start", F.explode(starts))
            .select("host", "path", F.concat_ws("\n", "parent", "start").alias("key")))
    hits = keys.filter(possible(F.xxhash64("key"))).join(listed, "key")
    best = hits.groupBy("host", "path").agg(F.max_by(
        F.struct("rule", "verdict"),
        F.struct(F.col("host_length") + F.col("path_length"), "host_length")).alias("__best"))
    judged = found.join(best, ["host", "path"], "left").withColumns(
        {"rule": F.col("__best.rule"), "verdict": F.coalesce("__best.verdict", F.lit(default))})
    return judged.drop("__best")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every stored page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
