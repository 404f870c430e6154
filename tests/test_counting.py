"""The most frequent terms are counted in full while rare ones stay in their tasks."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from sentio.operators import features as FT
from sentio.operators.counting import frequent_terms


@pytest.mark.parametrize("by", [None, "label"])
@pytest.mark.parametrize("keep, held", [(None, 1_000_000), (40, 300), (40, 1_000_000), (12, 60)])
def test_frequent_terms_are_counted_in_full(spark, by, keep, held):
    # Made-up texts: frequent words, and in each text a word of its own.
    rng = np.random.default_rng(3)
    rows = [(i, i % 2, " ".join([*(f"w{int(j)}" for j in rng.geometric(0.2, 9)), f"own{i}"])) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, 0, "")], "example_id bigint, label bigint, text string").repartition(5)
    want, df = Counter(), Counter()
    for _, label, text in rows:
        words = text.split()
        terms = [(label if by else 0, t) for t in [*words, *map(" ".join, zip(words, words[1:]))]]
        want.update(terms)
        df.update(set(terms))
    found = {(r.group, r.term): (r.total, r.df) for r in frequent_terms(docs, 10, by, keep=keep, held=held).collect()}
    assert all(found[t] == (want[t], df[t]) for t in found)
    for group in {g for g, _ in want}:
        last = sorted((n for (g, _), n in want.items() if g == group), reverse=True)[9]
        assert {t for t, n in want.items() if t[0] == group and n >= last} <= set(found)
    if (keep, held) == (40, 1_000_000):
        assert len(found) < 300 < len(want)  # the rare terms weren't handed on


def test_vocabulary_equals_that_of_all_counts(spark):
    docs = spark.createDataFrame([(i, f"aa bb{i % 3} cc{i} aa") for i in range(40)], "example_id bigint, text string")
    want = FT.fit_vocabulary(FT.term_counts(docs), 40, 6).collect()
    assert FT.top_terms(frequent_terms(docs, 6, keep=8).drop("group"), 40, 6).collect() == want


def test_wanted_terms_are_counted_among_other_words(spark):
    # Made-up texts whose frequent pair stands among words that are no wanted terms themselves.
    rows = [(i, 7 + i % 2, f"x{i} y{i} aa bb aa bb z{i}") for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, 7, None)], "example_id bigint, label bigint, text string").repartition(3)
    found = {(r.group, r.term): (r.total, r.df) for r in frequent_terms(docs, 3, "label", keep=4).collect()}
    assert found == {(g, t): (60, 30) for g in (7, 8) for t in ("aa", "bb", "aa bb")}
