"""Fixed-length subword ids for transformer fine-tuning (greedy longest-match WordPiece).

Words are found with a Spark regex: the text is split on whitespace, and
every punctuation character (Unicode category P) and every other ASCII
character that is not a letter or digit becomes a word of its own. Each word
is then cut greedily from its start into the longest vocabulary piece, later
pieces carrying the ``##`` prefix; a word with an unmatched position, or
longer than 100 code points, is the single token ``[UNK]``. Only that lookup
runs in Python, as an Arrow-batched pandas UDF with a per-batch word cache;
special tokens, truncation, padding and masks are Spark array expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..session import bounded_rows

# Characters that stand alone as words: punctuation and ASCII non-alphanumerics.
SPLIT_CHAR = r"[\p{P}\x00-\x08\x0E-\x1B\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
# A run of characters that are neither whitespace nor such a character.
WORD_RUN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F\x85\p{Z}\p{P}]+"
WORDS = f"{SPLIT_CHAR}|{WORD_RUN}"

MAX_WORD_CHARS = 100
CONTINUATION = "##"


def read_vocabulary(vocab: DataFrame) -> dict[str, int]:
    """``{token: token_id}`` from a ``(token_id, token)`` table (a model artifact, size-checked)."""
    rows = bounded_rows(vocab.select("token", "token_id"), limit=1_000_000, what="subword vocabulary")
    return {r["token"]: int(r["token_id"]) for r in rows}


def wordpiece_splitter(vocab: Mapping[str, int], unk: int, max_chars: int = MAX_WORD_CHARS,
                       prefix: str = CONTINUATION):
    """A function cutting one word into greedy longest-match-first piece ids.

    It closes over plain values only, so Spark ships it to Python workers by value.
    """
    table = dict(vocab)

    def split(word: str) -> list[int]:
        if len(word) > max_chars:
            return [unk]
        ids, start, n = [], 0, len(word)
        while start < n:
            end, found = n, None
            while start < end:
                piece = word[start:end] if start == 0 else prefix + word[start:end]
                found = table.get(piece)
                if found is not None:
                    break
                end -= 1
            if found is None:
                return [unk]
            ids.append(found)
            start = end
        return ids

    return split


def wordpiece(word: str, vocab: Mapping[str, int], unk: int) -> list[int]:
    """Greedy longest-match-first piece ids of one word."""
    return wordpiece_splitter(vocab, unk)(word)


def words(text: Column | str) -> Column:
    """The words of a text, as defined for subword tokenization."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(t, F.lit(WORDS), 0)


def subword_ids_udf(vocab: Mapping[str, int], unk_token: str = "[UNK]"):
    """A pandas UDF mapping an array of words to the concatenated piece ids."""
    split = wordpiece_splitter(vocab, vocab[unk_token])

    @pandas_udf("array<bigint>")
    def to_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ws in batches:
            cache: dict[str, list[int]] = {}
            out = []
            for seq in ws:
                ids: list[int] = []
                if seq is not None:
                    for w in seq:
                        got = cache.get(w)
                        if got is None:
                            got = cache[w] = split(w)
                        ids.extend(got)
                out.append(ids)
            yield pd.Series(out)

    return to_ids


def tokenize(df: DataFrame, vocab: Mapping[str, int], max_len: int, text_col: str = "text") -> DataFrame:
    """Add ``input_ids``, ``attention_mask``, ``n_tokens``, ``truncated`` and the unknown-token counts.

    The sequence is ``[CLS] pieces [SEP]``; past ``max_len`` it keeps the first
    ``max_len - 2`` pieces and still ends with ``[SEP]``; ``[PAD]`` fills it up.
    """
    cls, sep, pad, unk = (vocab[t] for t in ("[CLS]", "[SEP]", "[PAD]", "[UNK]"))

    def lit(v: int) -> Column:
        return F.lit(v).cast("bigint")

    pieces = subword_ids_udf(vocab)(words(text_col))
    staged = df.withColumn("__ids", pieces)
    seq = F.concat(F.array(lit(cls)), F.col("__ids"), F.array(lit(sep)))
    staged = staged.withColumn("__seq", seq).withColumn("n_tokens", F.size("__seq").cast("int"))
    staged = staged.withColumn("truncated", F.col("n_tokens") > max_len)
    cut = F.when(F.col("truncated"), F.concat(F.slice("__seq", 1, max_len - 1), F.array(lit(sep)))) \
        .otherwise(F.col("__seq"))
    staged = staged.withColumn("__cut", cut).withColumn("__real", F.size("__cut"))
    padded = F.concat(F.col("__cut"), F.array_repeat(lit(pad), F.lit(max_len) - F.col("__real")))
    return (staged
            .withColumn("input_ids", padded)
            .withColumn("attention_mask",
                        F.transform("input_ids", lambda x, i: F.when(i < F.col("__real"), 1).otherwise(0)))
            .withColumn("n_unk", F.size(F.filter("__ids", lambda x: x == lit(unk))))
            .withColumn("n_pieces", F.size("__ids"))
            .drop("__ids", "__seq", "__cut", "__real"))
