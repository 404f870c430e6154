"""Text functions against hand-worked cases and a plain-Python restatement of the rules."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sentio.functions import text as T
from sentio.functions.lexicon import REPAIR_RULES_SPEC

REPAIR_CASES = [
    ("im, i m, Im, I m", "I'm, I'm, I'm, I'm"),
    ("ive wasnt doesnt shouldnt", "I've wasn't doesn't shouldn't"),
    ("wont couldnt wouldnt", "won't couldn't wouldn't"),
    ("Dont Cant", "don't can't"),
    ("IM DONT", "IM DONT"),
    ("don t, did nt, didn t", "don't, didn't, didn t"),
    ("youve, You ve, Y ve", "You've, You ve, You've"),
    ("i miss him", "i miss him"),
    ("i\nm", "I'm"),
    ("i  m", "i  m"),
    ("we can t-shirt", "we can't-shirt"),
    ("éim im²", "éim im²"),
    ("im im im", "I'm I'm I'm"),
]

EXPAND_CASES = [
    ("don't", "do not"), ("Don't", "do not"), ("I'm sure we can't", "I am sure we cannot"),
    ("won’t", "will not"), ("it's Sam's", "it is Sam's"), ("'don't'", "'do not'"),
]

LOWER_CASES = [("Hello World!", "hello world!"), ("ÉTÉ 42 😊", "été 42 😊"), ("ΟΔΟΣ", "οδος"), ("İ", "i̇")]

WS_CASES = [("  leading\nand trailing\t  ", "leading and trailing"), ("a\xa0\x1fb", "a b"),
            ("a​b", "a​b"), (" \t\n", "")]

PUNCT_CASES = [
    ("Wait,what?No way...", "Wait, what? No way."), ("what?!", "what!"), ("no!?ok", "no? ok"),
    ("3.14 or 1,000", "3. 14 or 1, 000"), ("a.b.c", "a. b. c"), ("(hi.)", "(hi. )"),
    ("a . . b::c", "a . . b::c"),
]


def _apply(spark, fn, cases):
    df = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(cases)], "i int, a string")
    got = {r.i: r.out for r in df.select("i", fn(F.col("a")).alias("out")).collect()}
    return [(a, want, got[i]) for i, (a, want) in enumerate(cases)]


@pytest.mark.parametrize("fn,cases", [
    (T.repair_contractions, REPAIR_CASES),
    (T.lowercase, LOWER_CASES),
    (T.normalize_whitespace, WS_CASES),
    (T.normalize_punctuation, PUNCT_CASES),
])
def test_golden_cases(spark, fn, cases):
    for a, want, got in _apply(spark, fn, cases):
        assert got == want, (a, got)


def test_expand_contractions(spark, lexicon):
    for a, want, got in _apply(spark, lambda c: T.expand_contractions(c, lexicon), EXPAND_CASES):
        assert got == want, (a, got)


def test_nulls_stay_null(spark, lexicon):
    df = spark.createDataFrame([(None,)], "a string")
    row = df.select(T.repair_contractions("a"), T.expand_contractions("a", lexicon), T.lowercase("a"),
                    T.normalize_whitespace("a"), T.normalize_punctuation("a"), T.text_length("a"),
                    T.strip_punctuation("a"), T.normalize_text("a", lexicon)).first()
    assert list(row)[:7] == [None] * 7
    assert row[7] == ""


def test_length_and_strip(spark):
    df = spark.createDataFrame([("a😊", "don't stop!!")], "a string, b string")
    row = df.select(T.text_length("a"), T.strip_punctuation("b")).first()
    assert row[0] == 2 and row[1] == "don t stop"


# A plain-Python statement of the repair rules, with the same explicit classes.
PY_WS = "[\\x09-\\x0D\\x1C-\\x20\\x85\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"


def _py_repair(text: str) -> str:
    word = r"[^\W]"
    for spec, repl in REPAIR_RULES_SPEC:
        body = spec.replace("~", PY_WS + "?")
        text = re.sub(f"(?<!{word})(?:{body})(?!{word})", repl.replace("\\", "\\\\"), text)
    return text


def test_repair_matches_python_statement_on_odd_rows(spark, odd):
    from sentio.sources.tables import read_table
    rows = (read_table(spark, odd, "examples").select("text", T.repair_contractions("text").alias("r"))
            .filter(F.col("text").isNotNull()).collect())
    bad = [(r.text, r.r) for r in rows if _py_repair(r.text) != r.r]
    assert len(rows) > 1000
    assert not bad[:5]


texts = st.text(alphabet=st.sampled_from(list("ab .,!?;:\t\n\xa0ÉéΣς😊'’-")), max_size=40)


@settings(max_examples=30, deadline=None)
@given(texts)
def test_steps_are_idempotent(spark, s):
    df = spark.createDataFrame([(s,)], "a string")
    once = df.select(T.lowercase("a").alias("l"), T.normalize_whitespace("a").alias("w"),
                     T.normalize_punctuation("a").alias("p"))
    twice = once.select(T.lowercase("l"), T.normalize_whitespace("w"), T.normalize_punctuation("p")).first()
    first = once.first()
    assert tuple(twice) == tuple(first)
    assert "  " not in first.w and first.w == first.w.strip(" ")
