"""Removal of lines and passages that repeat across documents, by hashing lines and small text units.

Texts are cut into units at line breaks and sentence ends, and also at the last capitalised
word of a sentence, so that a passage pasted into the middle of a line still begins a unit of
its own. Each line and each unit is normalised and hashed; the digests are grouped over all
documents, and what an earlier document holds too is a repeat. Repeated lines are cut out
whatever their length, pieces of lines if their run of repeated units is long enough. Their
places in the original text are kept beside it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import slices, staged

_CAPITALS = "".join(chr(c) for c in range(0x180) if chr(c).isupper())
# A match only begins where a run of marks or spaces does, so that long runs take linear time.
_UNIT_END = re.compile(
    rf"(?<![.!?])[.!?]++\s+|\n\s*|(?<![^\S\n])[^\S\n]++(?=[{_CAPITALS}][^{_CAPITALS}.!?\n]*(?:[.!?\n]|\Z))")

# Units of fewer words say too little by themselves: they go or stay with their neighbours.
UNIT_WORDS = 4
# Repeated units that don't fill a repeated line are cut out if their run has at least so many words.
RUN_WORDS = 10

_LAST = (1 << 63) - 1


def _digest(words: list[str], seed: int = 0) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(" ".join(words).encode("utf-8", "surrogatepass"), seed) - (1 << 63)


def lines(text: str) -> list[tuple[int | None, list[tuple[int, int, int, int | None]]]]:
    """(digest, units) of each line of ``text``, its units as (start, end, words, digest).

    The units cover the text without gaps. Digests are signed 64-bit hashes of the words in
    lower case with single spaces; those of lines never equal those of units. A line without
    words has None, and so has a unit of fewer than UNIT_WORDS words.
    """
    found, at, line, inside = [], 0, [], []
    for end in [m.end() for m in _UNIT_END.finditer(text)] + [len(text)]:
        if end == at:
            continue
        words = text[at:end].lower().split()
        inside.append((at, end, len(words), _digest(words) if len(words) >= UNIT_WORDS else None))
        line += words
        if end == len(text) or "\n" in text[at:end]:  # a line break always ends a unit
            found.append((_digest(line, 1) if line else None, inside))
            line, inside = [], []
        at = end
    return found


def cut_repeats(text: str, repeated: set[int], run_words: int = RUN_WORDS) -> tuple[str, list[tuple[int, int]]]:
    """``text`` without its repeated lines and runs of repeated units, and the (start, end) spans cut out.

    A line or unit is repeated if its digest is in ``repeated`` or came before in the same
    text. Repeated lines always go; other repeated units go if their run has ``run_words``
    words. Short units between repeated ones belong to their run, but a short line that is
    new stays.
    """
    known = set(repeated)
    spans: list[tuple[int, int]] = []
    # Units as (start, end, words, words their run needs for them to go); loose ones may still join the run.
    run: list[tuple[int, int, int, float]] = []
    loose: list[tuple[int, int, int, float]] = []

    def close() -> None:
        words = sum(n for _, _, n, _ in run)
        for a, b, _, least in run:
            if words >= least:
                if spans and spans[-1][1] == a:
                    a = spans.pop()[0]
                spans.append((a, b))
        run.clear()
        loose.clear()

    for line, inside in lines(text):
        again = line in known
        short = all(digest is None for *_, digest in inside)
        for a, b, n, digest in inside:
            if again or digest in known:
                run += [*loose, (a, b, n, 0 if again else run_words)]
                loose.clear()
            elif digest is not None:
                close()
            elif run:
                loose.append((a, b, n, math.inf if short else run_words))
            if digest is not None:
                known.add(digest)
        if line is not None:
            known.add(line)
    close()
    kept, at = [], 0
    for a, b in spans:
        kept.append(text[at:a])
        at = b
    return "".join([*kept, text[at:]]) if spans else text, spans


def _unit_digests(docs: DataFrame) -> DataFrame:
    """``(rank, digest)`` once for each different line and unit of each document."""
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(it):
            ranks, digests = [], []
            for rank, text in zip(b[0].to_pylist(), b[1].to_pylist()):
                own = {d for line, inside in lines(text or "") for d in (line, *(u[3] for u in inside))} - {None}
                digests += own
                ranks += [rank] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(ranks, pa.int64()), pa.array(digests, pa.int64())],
                                             ["rank", "digest"])

    return docs.select(_rank(), "text").mapInArrow(batches, "rank bigint, digest bigint")


def _rank():
    """Documents rank by their id; those without one come last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("rank")


def remove_repeats(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with repeated lines and passages cut from ``text``.

    The occurrence in the document with the smallest doc_id stays, and within a document the
    first. Two columns are added (replacing any of the same names): ``original_chars``, the
    length of the text before, and ``removed``, an array of (start, end) character offsets
    into that original text. A null text stays null with nothing removed; a text that
    consists of repeats alone becomes empty. Rows that share an id count as one document
    against the others, so neither loses text to the other; rows with a null id rank last and
    share that place.
    """
    found = staged(_unit_digests(docs), "passages")
    shared = found.groupBy("digest").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).filter(
        "first < last").select("digest", "first")
    repeated = (found.join(shared, "digest").filter("rank > first")
                .groupBy(F.col("rank").alias("__rank")).agg(F.collect_list("digest").alias("__repeated")))

    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def cut(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        rows = [(None, []) if t is None else cut_repeats(t, set() if d is None else set(d), run_words)
                for t, d in zip(texts, digests)]
        return pd.DataFrame({"text": [t for t, _ in rows],
                             "removed": [[{"start": a, "end": b} for a, b in s] for _, s in rows]})

    ranked = docs.withColumn("__rank", _rank())
    done = ranked.join(repeated, "__rank", "left").withColumn("__cut", cut("text", "__repeated"))
    return done.withColumns({"original_chars": F.length("text"), "removed": F.col("__cut.removed"),
                             "text": F.col("__cut.text")}).drop("__rank", "__repeated", "__cut")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents with passages that earlier documents hold cut out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs)
