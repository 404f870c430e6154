"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters and digits in words back to plain
letters, everything else a space. The lexicon is learned from labelled documents: words and
word beginnings that toxic documents hold far more often than clean ones, weighted by a
cautious estimate of the log of that ratio. Phrases around a term that are at home in clean documents are exceptions: the
term doesn't count there. A text's weight is normalised by its length and turned into a score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import slices, staged

# Letters that look like Latin ones, and digits and signs that stand in for letters inside words.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
}
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}

_LOOKALIKE = str.maketrans(LOOKALIKES)
_STAND_IN = str.maketrans(STAND_INS)
# A match only begins where a run of stand-ins does, so that long runs take linear time.
_HIDDEN = re.compile(r"(?<=[^\W\d_])[0-9@$!]++(?=[^\W\d_])|(?<![\w@$])[0-9@$]++(?=[^\W\d_]{2})")
_WORD = re.compile(r"[^\W\d_]+")

# A lexicon entry is a whole word, or a word's first letters, so many of them.
BEGINNINGS = (4, 5, 6)
# An entry needs so many toxic documents, and a weight of at least this.
MIN_DOCS = 5
MIN_WEIGHT = 2.5
# The lexicon holds at most so many entries, the most telling first; it is sent to every task.
MAX_TERMS = 20_000
# Labelled documents that the lexicon is learned from, at most.
TRAINING_ROWS = 50_000
_COUNTS_AT_ONCE = 200_000


def fold(text: str | None) -> str:
    """``text`` as plain lower-case words, with one space around each."""
    text = (text or "").lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text).translate(_LOOKALIKE)
    text = _HIDDEN.sub(lambda m: m[0].translate(_STAND_IN), text)
    return f" {' '.join(_WORD.findall(text))} "


@dataclass
class Lexicon:
    """Terms with weights, exception phrases, and the weight per length at which a text counts as toxic.

    A term starts with a space (it begins a word) and may end with one (it is the whole word).
    """

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    threshold: float = 1.0

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        if self.weights:
            found.make_automaton()
        return found


def matches(folded: str, automaton) -> dict[int, float]:
    """The heaviest weight of each matched word of a folded text, by the place before the word."""
    best: dict[int, float] = {}
    if len(automaton):
        for end, (length, weight) in automaton.iter(folded):
            at = end + 1 - length
            if weight > best.get(at, 0.0):
                best[at] = weight
    return best


def phrases(folded: str, at: int) -> list[str]:
    """The matched word with the word before it, and with the word after it."""
    end = folded.index(" ", at + 1)
    found = []
    if at:
        found.append(folded[folded.rindex(" ", 0, at) + 1:end])
    if end + 1 < len(folded):
        found.append(folded[at + 1:folded.index(" ", end + 1)])
    return found


def weigh(text: str | None, lexicon: Lexicon, automaton) -> float:
    """The summed weights of a text's terms over a length factor that grows with the log of its words."""
    folded = fold(text)
    total = 0.0
    for at, weight in matches(folded, automaton).items():
        if not lexicon.exceptions or lexicon.exceptions.isdisjoint(phrases(folded, at)):
            total += weight
    return total / (1 + math.log1p(folded.count(" ") / 100)) if total else 0.0


def _counted(labelled: DataFrame, terms) -> DataFrame:
    """``(term, toxic, clean)``: how many toxic and clean documents hold each of ``terms(text)``."""
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(counts: tuple[Counter, Counter]) -> pa.RecordBatch:
            names = list(counts[0].keys() | counts[1].keys())
            return pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([c[x] for x in names], pa.int64()) for c in counts[::-1])],
                ["term", "toxic", "clean"])

        counts = Counter(), Counter()
        for b in slices(it):
            for text, toxic in zip(b[0].to_pylist(), b[1].to_pylist()):
                counts[toxic].update(terms(text))
                if len(counts[0]) + len(counts[1]) > _COUNTS_AT_ONCE:
                    yield out(counts)
                    counts = Counter(), Counter()
        yield out(counts)

    found = labelled.mapInArrow(batches, "term string, toxic bigint, clean bigint")
    return found.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _candidates(text: str | None) -> set[str]:
    found = {""}  # counts the documents
    for word in set(fold(text).split()):
        found.update(f" {word[:n]}" for n in BEGINNINGS if len(word) >= n)
        found.add(f" {word} ")
    return found


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Learn terms, weights and exception phrases from ``(text, toxic)`` rows, toxic being 0 or 1.

    Without toxic or without clean rows the lexicon is empty.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).filter("toxic IN (0, 1)")
    counts = staged(_counted(labelled, _candidates).filter(f"toxic >= {MIN_DOCS} OR term = ''"), "toxicity")
    total = counts.filter("term = ''").first()
    if not total or not total["toxic"] or not total["clean"]:
        return Lexicon({})
    weight = _log_ratio(total["toxic"], total["clean"])
    rows = (counts.filter("term != ''").withColumn("weight", weight).filter(F.col("weight") >= MIN_WEIGHT)
            .orderBy(F.desc(F.col("weight") * F.col("toxic")), "term").limit(MAX_TERMS).collect())
    lexicon = Lexicon({r["term"]: r["weight"] for r in rows})
    holder = _Matcher(lexicon)

    def around(text: str | None) -> set[str]:
        folded = fold(text)
        return {p for at in matches(folded, holder.automaton) for p in phrases(folded, at)}

    known = _counted(labelled, around).filter(F.col("clean") >= MIN_DOCS).withColumn("weight", weight)
    rows = known.filter("weight <= 0").orderBy(F.desc("clean"), "term").limit(MAX_TERMS).collect()
    lexicon.exceptions = {r["term"] for r in rows}
    return lexicon


def _log_ratio(toxic: int, clean: int) -> Column:
    """Log ratio of a term's frequency in toxic and in clean documents, less its standard error."""
    a, b = F.col("toxic") + 0.5, F.col("clean") + 0.5
    return F.log(a / F.lit(toxic + 1.0)) - F.log(b / F.lit(clean + 1.0)) - F.sqrt(1 / a + 1 / b)


class _Matcher:
    """A lexicon whose automaton is built once in each Python worker that uses it."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self._automaton = lexicon, None

    def __getstate__(self):
        return {"lexicon": self.lexicon, "_automaton": None}

    @property
    def automaton(self):
        self._automaton = self._automaton or self.lexicon.automaton()
        return self._automaton


def _weight(lexicon: Lexicon):
    """The weight of a text column as a vectorised function."""
    holder = _Matcher(lexicon)

    @F.pandas_udf("double")
    def weight(texts: pd.Series) -> pd.Series:
        return pd.Series([weigh(t, lexicon, holder.automaton) for t in texts], dtype=float)

    return weight


def _best_threshold(weighted: DataFrame) -> float:
    """The weight that best separates toxic from clean rows of ``(weight, toxic)``.

    Weights are counted in steps of a tenth, so that the driver gets a short histogram.
    """
    steps = weighted.groupBy(F.ceil(F.col("weight") * 10).alias("step")).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).orderBy("step").limit(100_000).collect()
    caught, flagged = sum(r["toxic"] for r in steps), sum(r["n"] for r in steps)
    toxic, best, at = caught, 0.0, 1.0
    for r in steps:  # flag all rows above this step
        caught, flagged = caught - r["toxic"], flagged - r["n"]
        f1 = 2 * caught / (toxic + flagged) if toxic + flagged else 0.0
        if f1 > best:
            best, at = f1, (r["step"] + 0.5) / 10
    return max(at, 0.05)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of learning: a fifth of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_score(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Column:
    """The score of the column ``text``, learned from ``labels`` (doc_id, toxic) of ``docs``.

    At most ``training_rows`` labelled documents teach the lexicon, chosen by a hash of their
    ids; the held-out fifth of the ids never does. Labels that are null, or repeated with
    different values, don't count. Without usable labels every score is 0.
    """
    known = (labels.filter("doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("__most"))
             .filter("toxic = __most AND toxic IN (0, 1)").filter(~held_out())
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
             .select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # bounded by training_rows
    train = staged(texts.select("text", "toxic"), "toxicity")
    lexicon = learn_lexicon(train)
    threshold = _best_threshold(train.select("toxic", _weight(lexicon)("text").alias("weight")))
    weight = _weight(lexicon)(F.col("text"))
    return 1 - threshold / (weight + threshold)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A toxicity score for every row of ``docs``, learned from ``labels`` (doc_id, toxic).

    Returns ``doc_id``, ``held_out`` (the fifth of the ids whose labels are never used),
    ``score`` from 0 to 1 and ``predicted``, 1 if the score reaches 0.5. Null and empty texts,
    and texts without any term, score 0. Rows that repeat an id are scored one by one. Other
    columns are ignored.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(docs, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores as toxic; columns stay as they are."""
    return docs.filter(toxicity_score(docs, labels) < 0.5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every stored document, learned from the stored labels."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
