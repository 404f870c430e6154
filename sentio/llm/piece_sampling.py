"""Sampled SentencePiece segmentations, reproducible by row, and their lossless decoding.

All ways to write a word with the model's pieces form a lattice. A forward pass sums the
probability of reaching each place in a word; a backward pass then draws pieces from the end of
the word to its start, each in proportion to the probability of the paths through it, so that
whole segmentations are drawn from their exact distribution. Both passes run over all different
words of a batch at once. The random numbers depend only on the seed, the row's key and the
place in the text, never on how Spark deals out the rows.

Characters outside the vocabulary are written as bytes. So is a literal U+2581, which otherwise
stands for a space, and decoding therefore gives back every text exactly.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import bound_batches, slices

SPACE = "▁"
_LITERAL = "\ud800"  # stands for a U+2581 of the text; it can't occur in one itself
# A word begins with its space. Longer runs of characters are cut, which bounds the lattice.
_WORD = re.compile(f"{SPACE}?[^{SPACE}\n]{{1,200}}|{SPACE}|\n")


def model_file(path: str | None = None) -> bytes:
    """The model as bytes, to be sent to the tasks; by default ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class Pieces:
    """The pieces of a model as a trie, with their log probabilities.

    A unigram model scores its pieces by log probability. A BPE model scores them by the
    negative rank of their merge, a whole number; by Zipf's law that stands for a probability
    in proportion to 1 / rank.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        known = SentencePieceProcessor(model_proto=model)
        self.size = known.get_piece_size()
        self.spelling = [b""] * self.size
        self.bytes = np.zeros(256, np.int64)
        scores = np.array([known.get_score(i) for i in range(self.size)])
        usual = scores[scores > -1e8]
        ranked = len(usual) > 0 and usual.min() < -100 and (usual == np.rint(usual)).all()
        self.log_probability = -np.log1p(np.maximum(-scores, 0)) if ranked else scores
        trie: dict[tuple[int, int], int] = {}
        ends: dict[int, int] = {}
        for i in range(self.size):
            piece = known.id_to_piece(i)
            if known.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value], self.spelling[i] = i, bytes([value])
            elif not (known.is_control(i) or known.is_unknown(i) or known.is_unused(i)):
                self.spelling[i] = piece.replace(SPACE, " ").encode()
                if SPACE not in piece[1:]:
                    node = 0
                    for c in piece:
                        node = trie.setdefault((node, ord(c)), len(trie) + 1)
                    ends[node] = i
        steps = sorted((node << 21 | c, to) for (node, c), to in trie.items())
        self.steps, self.after = (np.array(x, np.int64) for x in zip(*steps))
        # The node that each character leads to from the root; most steps are these.
        self.first = np.zeros(0x110000, np.int32)
        from_root = self.steps < 1 << 21
        self.first[self.steps[from_root]] = self.after[from_root]
        self.piece_at = np.full(len(trie) + 1, -1)
        self.piece_at[list(ends)] = list(ends.values())

    def decode(self, ids: list[int]) -> str:
        """The text that a segmentation stands for."""
        return b"".join([self.spelling[i] for i in ids])[1:].decode()


class Lattice:
    """The lattices of many words. An edge is a piece between two places, sorted by where it ends."""

    def __init__(self, words: list[str], pieces: Pieces, sharpness: float):
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        sizes = np.array([len(w) for w in words])
        # A word of n characters has n + 1 places; the first of word w is starts[w].
        starts = np.cumsum(sizes + 1) - (sizes + 1)
        place = np.arange(len(codes)) + np.repeat(np.arange(len(words)), sizes)
        stop = np.repeat(np.cumsum(sizes), sizes)
        node = pieces.first[codes].astype(np.int64)
        # Single characters outside the vocabulary have edges with ids past it. No piece ends at the root.
        odd = np.flatnonzero(pieces.piece_at[node] < 0)
        found = [(place[odd], place[odd] + 1, pieces.size + codes[odd])]
        begun = np.flatnonzero(node)
        node, length = node[begun], 1
        while len(begun):
            piece = pieces.piece_at[node]
            full = piece >= 0
            found.append((place[begun[full]], place[begun[full]] + length, piece[full]))
            more = begun + length < stop[begun]
            begun, node = begun[more], node[more]
            key = node << 21 | codes[begun + length]
            at = np.minimum(np.searchsorted(pieces.steps, key), len(pieces.steps) - 1)
            known = pieces.steps[at] == key
            begun, node, length = begun[known], pieces.after[at[known]], length + 1
        start, end, self.piece = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(end, kind="stable")
        start, end, self.piece = start[order], end[order], self.piece[order]
        weight = np.full(len(start), -20.0)
        inside = self.piece < pieces.size
        weight[inside] = sharpness * pieces.log_probability[self.piece[inside]]
        depth = (end - np.repeat(starts, sizes + 1)[end]).astype(np.uint16)
        by_depth = np.argsort(depth, kind="stable")
        levels = np.cumsum(np.bincount(depth, minlength=1))
        reach = np.zeros(len(codes) + len(words))
        for low, high in zip(levels, levels[1:]):
            edges = by_depth[low:high]
            ends = end[edges]
            first = np.flatnonzero(np.append(True, ends[1:] != ends[:-1]))
            reach[ends[first]] = np.logaddexp.reduceat(reach[start[edges]] + weight[edges], first)
        share = np.exp(reach[start] + weight - reach[end])
        self.start = start
        # Cumulative shares of the edges into a place, raised by the place's number: one sorted list for all.
        new = np.flatnonzero(np.append(True, end[1:] != end[:-1])) if len(end) else np.zeros(0, int)
        total = np.cumsum(share)
        before = np.repeat(total[new] - share[new], np.diff(np.append(new, len(end))))
        self.drawn = end + np.minimum(total - before, 1.0)
        if len(end):
            self.drawn[np.append(new[1:], len(end)) - 1] = end[np.append(new[1:], len(end)) - 1] + 1.0
        self.starts, self.ends = starts, starts + sizes

    def sample(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a segmentation for each word (a number); ``keys`` seed them one by one.

        Returns the pieces of all words in reading order, and the position in ``words`` of each.
        """
        which, at, drawn, step = np.arange(len(words)), self.ends[words], [], 0
        while len(which):
            edge = np.searchsorted(self.drawn, at + _uniform(keys[which], step), "right")
            drawn.append((which, self.piece[edge]))
            at = self.start[edge]
            more = at > self.starts[words[which]]
            which, at, step = which[more], at[more], step + 1
        if not drawn:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        which, piece = (np.concatenate(x) for x in zip(*drawn[::-1]))
        order = np.argsort(which, kind="stable")
        return piece[order], which[order]


def _uniform(keys: np.ndarray, step: int) -> np.ndarray:
    """Numbers from 0 to 1 that depend on key and step alone (the SplitMix64 finaliser)."""
    x = keys + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(24)).astype(float) / 2.0 ** 40


def segment(texts: list[str | None], keys: list[int], pieces: Pieces, sharpness: float) -> tuple[np.ndarray, np.ndarray]:
    """Sampled piece ids of all texts in a row, and where each text begins (one more place at the end)."""
    split = [_WORD.findall(SPACE + t.replace(SPACE, _LITERAL).replace(" ", SPACE)) if t else [] for t in texts]
    number: defaultdict[str, int] = defaultdict(count().__next__)  # words by their first occurrence
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64)
    counts = np.array([len(ws) for ws in split], np.int64)
    if not len(words):
        return words, np.zeros(len(texts) + 1, np.int64)
    owner = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    seeds = np.array(keys, np.int64).view(np.uint64)[owner] + nth.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    drawn, which = Lattice(list(number), pieces, sharpness).sample(words, seeds)
    owner = owner[which]
    odd = drawn >= pieces.size
    if odd.any():
        codes, at = np.unique(drawn[odd] - pieces.size, return_inverse=True)
        spelled = [(SPACE if chr(c) == _LITERAL else chr(c)).encode() for c in codes]
        table = np.zeros((len(codes), 4), np.int64)
        for row, s in zip(table, spelled):
            row[:len(s)] = pieces.bytes[list(s)]
        length = np.ones(len(drawn), np.int64)
        length[odd] = np.array([len(s) for s in spelled])[at]
        code = np.zeros(len(drawn), np.int64)
        code[odd] = at
        nth = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        owner, code, is_odd = (np.repeat(x, length) for x in (owner, code, odd))
        drawn = np.where(is_odd, table[code, nth], np.repeat(drawn, length))
    return drawn, np.searchsorted(owner, np.arange(len(texts) + 1))


_LOADED: dict[bytes, Pieces] = {}


def _pieces(model: bytes) -> Pieces:
    """The worker's table of a model, kept between tasks."""
    if model not in _LOADED:
        _LOADED.clear()
        _LOADED[model] = Pieces(model)
    return _LOADED[model]


def sample_pieces(docs: DataFrame, seed: int = 0, sharpness: float = 1.0, model: bytes | None = None) -> DataFrame:
    """A sampled segmentation of the whole text of every row of ``docs``.

    Returns ``doc_id``, ``text`` and ``pieces`` (an array of piece ids). The row's key is its
    doc_id: the same seed, id and text always give the same pieces, and so do repeated rows.
    ``sharpness`` weighs log probabilities; 0 makes all segmentations equally likely, a large
    one leaves the likeliest. A null or empty text has no pieces. Other columns are ignored.
    """
    model = model or model_file()
    bound_batches(docs.sparkSession)

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for b in slices(it):
            ids, starts = segment(b[1].to_pylist(), b[2].to_pylist(), pieces, sharpness)
            found = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([b[0], b[1], found], ["doc_id", "text", "pieces"])

    keyed = docs.select("doc_id", "text", F.xxhash64(F.lit(seed), "doc_id").alias("key"))
    return keyed.mapInArrow(batches, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, pieces array<int>")


def decode_pieces(rows: DataFrame, model: bytes | None = None) -> DataFrame:
    """``rows`` with the column ``decoded``: the text that the ids in ``pieces`` stand for."""
    model = model or model_file()

    @F.pandas_udf("string")
    def decoded(ids):
        decode = _pieces(model).decode
        return ids.map(lambda x: None if x is None else decode(x.tolist()))

    return rows.withColumn("decoded", decoded("pieces"))


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled pieces of every stored document, and whether they decode to its text (null: empty)."""
    found = decode_pieces(sample_pieces(read_table(spark, folder, "documents")))
    return found.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))
