"""Byte-level BPE ids of whole texts, with a cache of the words already encoded.

A byte-level BPE tokenizer starts a new unit at the space before a word, after the word's last
letter, and around a single line break. A text may be cut there into units whose ids do not
depend on their neighbours. Arrow cuts a batch of texts, each different unit of it is looked up
once in the worker's cache, and the tokenizer sees only new ones. The ids are exactly those of
encoding the whole text at once.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices, staged

# Unicode White_Space, the definition that the tokenizer's own splitting pattern uses.
_SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                           0x202F, 0x205F, 0x3000]))
_LETTERS = "".join(chr(c) for c in range(0x100) if chr(c).isalpha() and c not in (0xAA, 0xBA))
_MARKS = r"!-/:-@\[-`{-~"
# Where texts are cut, beside spaces: around a single line break and between a word and a mark.
_CUT = "\0"
_LINE_BREAK = rf"([^{_SPACE}])\n([{_LETTERS}])"
_WORD_END = f"([{_LETTERS}])([{_MARKS}])"
# Words, and runs of marks, are one unit each for the BPE model.
_PLAIN = f"^ ?(?:[{_LETTERS}]+|[{_MARKS}]+)$"
# A space inside a longer run of white space belongs to that run. Texts with one are not cut.
_WHOLE = f"[{_SPACE}] (?:[{_SPACE}]|$)|{_CUT}"

# Units kept per Python worker with their ids. When there are more, those of the last batch stay.
CACHE_UNITS = 100_000
# Longer units (unbroken runs of characters) are encoded but not kept.
CACHE_UNIT_CHARS = 64
# Texts encoded together.
_TEXTS_AT_ONCE = 1000


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer definition as text, to be sent to the tasks.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, packed as bytes."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        # A marker such as <|endoftext|> has an id of its own wherever it stands, so texts with one aren't cut.
        markers = (t.content for t in self._tokenizer.get_added_tokens_decoder().values())
        self._whole = "|".join([_WHOLE, *(rf"\Q{m}\E" for m in markers)])
        spell = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {ord(c): "".join(part for part, _ in spell(c)) for c in _LETTERS + " "}
        self._known, self._ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def _encode_each(self, texts: pa.StringArray) -> list[bytes]:
        """Packed ids of each text, by the whole tokenizer."""
        found = self._tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _encode_new(self, units: pa.StringArray) -> pa.LargeBinaryArray:
        """Packed ids of units that are not in the cache."""
        plain = pc.match_substring_regex(units, _PLAIN)
        tokenize, spelling = self._tokenizer.model.tokenize, self._spelling
        words = units.filter(plain).to_numpy(zero_copy_only=False)
        found = [array("I", [t.id for t in tokenize(w.translate(spelling))]).tobytes() for w in words]
        found += self._encode_each(units.filter(pc.invert(plain)))
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        return pa.array(found, pa.large_binary()).take(pa.array(np.argsort(order)))

    def _lookup(self, units: pa.StringArray) -> pa.LargeBinaryArray:
        """Packed ids of different units, from the cache where they are known."""
        at = pc.index_in(units, value_set=self._known)
        new = units.filter(at.is_null())
        new_ids = self._encode_new(new)
        at = at.fill_null(-1).to_numpy().copy()
        at[at < 0] = len(self._known) + np.arange(len(new))
        ids = pa.concat_arrays([self._ids, new_ids]).take(pa.array(at))
        if len(self._known) + len(new) > CACHE_UNITS:
            self._known, self._ids, new, new_ids = self._known[:0], self._ids[:0], units, ids
        short = pc.less_equal(pc.utf8_length(new), CACHE_UNIT_CHARS)
        self._known = pa.concat_arrays([self._known, new.filter(short)])
        self._ids = pa.concat_arrays([self._ids, new_ids.filter(short)])
        return ids

    def encode(self, texts: pa.StringArray, end_id: int) -> pa.BinaryArray:
        """Packed ids of each text, then ``end_id``; a null text counts as empty."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, self._whole)
        marked = pc.replace_substring_regex(pc.if_else(whole, "", texts), _LINE_BREAK, f"\\1{_CUT}\n{_CUT}\\2")
        marked = pc.replace_substring_regex(marked, _WORD_END, rf"\1{_CUT}\2")
        cut = pc.split_pattern(pc.replace_substring(marked, " ", f"{_CUT} "), _CUT)
        starts, units = cut.offsets.to_numpy(), cut.values.dictionary_encode()
        uncut = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        table = pa.concat_arrays([
            self._lookup(units.dictionary),
            pa.array([*self._encode_each(texts.filter(whole)), np.array([end_id], "<u4").tobytes()], pa.large_binary())])
        at = units.indices.to_numpy().copy()
        at[starts[uncut]] = len(units.dictionary) + np.arange(len(uncut))
        ids = table.take(pa.array(np.insert(at, starts[1:], len(table) - 1)))
        bounds = np.frombuffer(ids.buffers()[1], np.int64)[starts + np.arange(len(starts))]
        joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts),
                                                  [None, pa.py_buffer(bounds), ids.buffers()[2]])
        return joined.cast(pa.binary())


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition, kept between tasks."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = WordEncoder(definition)
    return _ENCODERS[definition]


def token_table(docs: DataFrame, end_id: int, definition: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` of every row of ``docs``, written once to the shared folder.

    ``ids`` holds little-endian unsigned 32-bit token ids of the whole text, then ``end_id``.
    A null text counts as empty.
    """
    definition = definition or tokenizer_json()

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for b in slices(it, _TEXTS_AT_ONCE):
            yield pa.RecordBatch.from_arrays([b[0], encode(b[1], end_id)], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return staged(docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, ids binary"), "tokens")


def token_counts(tokens: DataFrame, once: bool = False) -> dict[int, int]:
    """``{id: occurrences}`` over a token table; its size is that of the vocabulary.

    With ``once``, an id counts once in each document that holds it.
    """
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for b in slices(it):
            ids = [np.frombuffer(x, "<u4") for x in b[0].to_numpy(zero_copy_only=False)]
            more = np.bincount(np.concatenate([np.unique(x) for x in ids] if once else ids), minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(batches, "id bigint, n bigint")
    return dict(counts.groupBy("id").agg(F.sum("n")).collect())
