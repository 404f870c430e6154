"""Exact counts of the most frequent terms, without shuffling the rare ones.

Most terms of a large collection are rare: nearly every document brings word pairs that no other has.
Each task counts its terms and hands on only its most frequent ones, with the count that none of the
others exceeds. The sums of these bounds tell which terms may be among the most frequent of all
documents, and a second pass counts just these in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import DRIVER_MAX_ROWS, job_dir
from .features import tokens

# A task hands its counts on when it holds this many different terms, so its memory is bounded.
TERMS_HELD = 1_000_000


# Stands for every word that no wanted term has.
OTHER = 2 ** 31 - 1


def _sums(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different keys in order, and the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[starts], *(np.add.reduceat(c[order], starts) if len(keys) else c for c in counts)


def _terms_of(words: np.ndarray, row: np.ndarray, pairs: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(term, total, df)`` of numbered words and the rows they stand in; a term is its first word's number, then its second's or 0."""
    keys = words << 32
    if pairs:
        together = row[1:] == row[:-1]
        keys = np.append(keys, (keys[:-1] | words[1:])[together])
        row = np.append(row, row[1:][together])
    order = np.lexsort((row, keys))
    keys, row = keys[order], row[order]
    first = np.append(True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]))[:len(keys)]
    return _sums(keys, np.ones(len(keys), np.int64), first.astype(np.int64))


def _counter(pairs: bool, keep: int | None, known: frozenset[str] | None,
             held: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the words of (group, words) rows, and their pairs too, as partial (group, term, total, df) rows.

    Only ``known`` terms are counted, if given. With ``keep``, a group's most frequent terms are handed on,
    that many at most, and the largest count of the others stands in a row without a term.
    """
    def added(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        return _sums(*map(np.concatenate, zip(*parts))) if len(parts) > 1 else parts[0]

    def handed_on(found: dict[int, list[tuple[np.ndarray, ...]]], numbers: dict[str, int]) -> Iterator[pa.RecordBatch]:
        names = pa.array(["", *numbers], pa.string())
        for group, parts in found.items():
            (keys, totals, docs), rest = added(parts), 0
            if keep and len(totals) > keep:
                rest = int(np.partition(totals, -keep - 1)[-keep - 1])
                most = totals > rest
                keys, totals, docs = keys[most], totals[most], docs[most]
            terms = pc.binary_join_element_wise(names.take(pa.array(keys >> 32)), names.take(pa.array(keys & OTHER)), " ")
            terms = pc.if_else(pa.array(keys & OTHER == 0), names.take(pa.array(keys >> 32)), terms)
            yield pa.RecordBatch.from_arrays(
                [pa.array([group] * (len(keys) + 1), pa.int64()), pa.array([*terms.to_pylist(), None], pa.string()),
                 pa.array(np.append(totals, rest)), pa.array(np.append(docs, 0))], ["group", "term", "total", "df"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, numbers, wanted, waiting = {}, {}, None, 0
        if known is not None:
            parts = [[numbers.setdefault(w, len(numbers) + 1) for w in t.split(" ")] for t in known]
            wanted = np.array([(p[0] << 32) + sum(p[1:]) for p in parts], np.int64)
        for b in batches:
            b = b.filter(pc.greater(pc.binary_length(b[1]), 0))
            lists = pc.split_pattern(b[1], " ")
            words = lists.flatten().dictionary_encode()
            own = [numbers.get(w, OTHER) if known is not None else numbers.setdefault(w, len(numbers) + 1)
                   for w in words.dictionary.to_pylist()]
            words = np.array(own, np.int64)[words.indices.to_numpy()]
            row = np.repeat(np.arange(b.num_rows), pc.list_value_length(lists).to_numpy())
            groups = b[0].dictionary_encode("encode")
            place = groups.indices.to_numpy()[row]
            for i, group in enumerate(groups.dictionary.to_pylist()):
                new = _terms_of(words[place == i], row[place == i], pairs)
                if wanted is not None:
                    new = tuple(c[np.isin(new[0], wanted)] for c in new)
                found.setdefault(group, []).append(new)
                waiting += len(new[0])
            if waiting >= 2 * held:  # counts of several batches are added up at once
                found = {g: [added(parts)] for g, parts in found.items()}
                waiting = sum(len(f[0][0]) for f in found.values())
                if waiting >= held:
                    yield from handed_on(found, numbers)
                    found, numbers, waiting = {}, numbers if known is not None else {}, 0
        yield from handed_on(found, numbers)

    return counted


def frequent_terms(docs: DataFrame, k: int, by: str | None = None, pairs: bool = True, text_col: str = "text",
                   keep: int | None = None, held: int = TERMS_HELD) -> DataFrame:
    """``(group, term, total, df)``: exact counts of terms, the ``k`` most frequent of each group among them.

    Terms that tie for the last place are all there, and others may be. ``by`` is an integer column (without
    it, all documents are one group); ``pairs`` counts pairs of consecutive words too. A task hands on ``keep``
    terms of each group, by default four times ``k`` and 10,000 at least.
    """
    group = F.col(by).cast("bigint") if by else F.lit(0).cast("bigint")
    words = docs.select(group.alias("group"), F.concat_ws(" ", tokens(text_col)).alias("words"))

    def counts(keep: int | None = None, known: frozenset[str] | None = None) -> DataFrame:
        parts = words.mapInArrow(_counter(pairs, keep, known, held), "group bigint, term string, total bigint, df bigint")
        return parts.groupBy("group", "term").agg(F.sum("total").alias("total"), F.sum("df").alias("df"))

    path = job_dir(docs.sparkSession, "term_counts")
    counts(keep or max(4 * k, 10_000)).write.parquet(path)
    first = docs.sparkSession.read.parquet(path)
    # What a term that some tasks kept back can lack at most.
    lacking = first.filter("term IS NULL").select("group", F.col("total").alias("lacking"))
    first = first.filter("term IS NOT NULL")
    if lacking.filter("lacking > 0").isEmpty():
        return first
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("total")))
    last = first.select("group", "total", rank.alias("rank")).filter(F.col("rank") <= k).groupBy("group").agg(
        F.min("total").alias("last"), F.count("*").alias("n"))
    bounds = lacking.join(last, "group", "left").withColumn("last", F.when(F.col("n") == k, F.col("last")).otherwise(0))
    if bounds.filter("lacking > 0 AND last <= lacking").isEmpty():
        able = first.join(F.broadcast(bounds), "group").filter(F.col("total") + F.col("lacking") >= F.col("last"))
        known = able.select("term").distinct().limit(DRIVER_MAX_ROWS + 1).collect()
        if len(known) <= DRIVER_MAX_ROWS:
            return counts(known=frozenset(r["term"] for r in known)).filter("term IS NOT NULL")
    return counts().filter("term IS NOT NULL")  # the counts lie too close together to tell
