"""Typo correction, leak-free splits, agreement tests and score intervals against plain versions on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sentio.operators.agreement import agreement, chi_square_tail
from sentio.operators.components import components
from sentio.operators.spelling import correct_words
from sentio.plans.sampling import leak_free_splits


def _edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
            | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}) - {word}


def test_typos_are_corrected_like_a_plain_search(spark):
    rng = random.Random(3)
    often = ["feel", "feet", "sad", "today", "wonderful", "größe", "abab"]
    rare = ["feela", "fele", "feeel", "fel", "saad", "tdoay", "wonderfull", "größen", "grösse", "wont", "baba", "abba", "unrelated", "fees"]
    texts = [" ".join(w for w in often if rng.random() < 0.9 or i % 2) for i in range(400)]
    texts += [f"i {w}, {w}; a bit-{rng.choice(often)}!" for w in rare] + ["", "1 2"]
    held = Counter(w for t in texts for w in set(re.findall(r"[^\W\d_]+", t)))
    letters = set("".join(held))

    def fixed(word: str) -> str:
        near = [w for w in _edits(word, letters) if held[w] >= 100 * held[word]]
        known = len(word) < 4 or word == "wont" or not near
        return word if known else min(near, key=lambda w: (-held[w], w))

    docs = spark.createDataFrame(list(enumerate(texts)), "example_id bigint, text string")
    found = {r["example_id"]: r for r in correct_words(docs, "example_id", "text", {"wont"}).collect()}
    assert len(found) == len(texts) and sum(r["n_corrected"] for r in found.values()) > 10
    for i, t in enumerate(texts):
        words = re.findall(r"[^\W\d_]+", t)
        assert found[i]["corrected"] == re.sub(r"[^\W\d_]+", lambda m: fixed(m[0]), t)
        assert found[i]["n_corrected"] == sum(fixed(w) != w for w in words)


def test_no_author_and_no_text_lies_in_two_splits(spark, odd):
    found = leak_free_splits(spark, odd)
    rows = found.join(_documents(spark, odd), "example_id").collect()
    assert len(rows) == found.count() == _documents(spark, odd).count() > 0
    for column in ("author_id", "text"):
        seen: dict = {}
        for r in rows:
            if r[column] is not None:
                assert seen.setdefault(r[column], r["group_id"]) == r["group_id"]
    groups, splits = Counter(r["group_id"] for r in rows), Counter(r["new_split"] for r in rows)
    assert len({(r["group_id"], r["new_split"]) for r in rows}) == len(groups)
    assert all(min(r["example_id"] for r in rows if r["group_id"] == g) == g for g in list(groups)[:20])
    largest, second = [n / len(rows) for _, n in groups.most_common(2)]
    shares = {s: splits[s] / len(rows) for s in ("train", "validation", "test")}
    if largest > 0.8:
        assert shares["train"] == pytest.approx(largest)
        assert abs(shares["validation"] - shares["test"]) <= max(0.01, second)
    else:
        assert all(abs(shares[s] - t) <= max(0.01, second) for s, t in (("train", 0.8), ("validation", 0.1), ("test", 0.1)))


def _documents(spark, folder):
    from sentio.plans.common import documents
    return documents(spark, folder).select("example_id", "author_id", "text")


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5), (3, 1), (1, 3)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in (7, *range(200, 230))}, 1: 1, 3: 1}


def test_agreement_matches_hand_worked_values(spark):
    # Labels x, y: 10, 20 in a and 20, 10 in b: every expected count is 15, so chi2 = 4 * 25 / 15.
    rows = [("a", "x", 1)] * 10 + [("a", "y", 2)] * 20 + [("b", "x", 2)] * 20 + [("b", "y", 3)] * 10 + [("c", None, None)] * 3
    found = {(r["a"], r["b"]): r for r in agreement(spark.createDataFrame(rows, "s string, l string, n int"), "s", "l", "n").collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("b", "c")}
    r = found["a", "b"]
    assert (r["chi2"], r["df"]) == (pytest.approx(20 / 3), 1) and r["class_p"] == pytest.approx(math.erfc(math.sqrt(10 / 3)))
    assert r["ks"] == pytest.approx(1 / 3)
    assert r["length_p"] == pytest.approx(2 * sum((-1) ** (j - 1) * math.exp(-2 * j * j * 15 / 9) for j in range(1, 9)))
    assert found["a", "c"]["chi2"] is found["a", "c"]["class_p"] is found["a", "c"]["ks"] is found["a", "c"]["length_p"] is None
    tails = spark.createDataFrame([(11.0705, 5), (9.4877, 4), (0.0, 3), (3.8415, 1)], "x double, k int")
    assert [round(r[0], 4) for r in tails.select(chi_square_tail("x", "k")).collect()] == [0.05, 0.05, 1.0, 0.05]
