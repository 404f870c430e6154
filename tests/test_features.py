"""TF-IDF, naive Bayes, subwords and metrics against hand-worked values and plain-Python versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentio.operators import features as FT
from sentio.operators import subword as SW


def test_tfidf_hand_worked(spark):
    docs = spark.createDataFrame([(1, "aa bb"), (2, "aa cc")], "example_id bigint, text string")
    tf = FT.term_counts(docs)
    vocab = FT.fit_vocabulary(tf, 2)
    idf = {r.term: r.idf for r in vocab.collect()}
    assert sorted(idf) == ["aa", "aa bb", "aa cc", "bb", "cc"]
    assert idf["aa"] == pytest.approx(1.0) and idf["bb"] == pytest.approx(1.405465, abs=1e-6)
    w = {(r.example_id, r.term): r.weight for r in FT.tfidf_weights(tf, vocab).collect()}
    assert w[(1, "aa")] == pytest.approx(0.449436, abs=1e-6)
    assert w[(1, "bb")] == pytest.approx(0.631667, abs=1e-6) == pytest.approx(w[(1, "aa bb")])


def test_vectors_equal_relational_weights(spark):
    docs = spark.createDataFrame([(1, "aa bb aa"), (2, "aa cc dd"), (3, "zz")], "example_id bigint, text string")
    tf = FT.term_counts(docs)
    vocab = FT.fit_vocabulary(tf, 3, max_features=4)
    terms = [(r.term, r.idf) for r in vocab.orderBy(F.desc("total"), "term").collect()]
    rel = {(r.example_id, r.term): r.weight for r in FT.tfidf_weights(tf, vocab).collect()}
    for r in FT.vectorize(docs, terms).collect():
        arr = r.features.toArray()
        for j, (t, _) in enumerate(terms):
            assert arr[j] == pytest.approx(rel.get((r.example_id, t), 0.0))


def test_documents_are_weighed_without_a_shuffle(spark):
    rows = [(1, "aa bb aa bb aa"), (2, "aa cc dd"), (3, "zz"), (4, "")]
    docs = spark.createDataFrame(rows, "example_id bigint, text string")
    tf = FT.term_counts(docs)
    assert {(r.example_id, r.term): r.tf for r in tf.collect()} == {
        (1, "aa"): 3, (1, "bb"): 2, (1, "aa bb"): 2, (1, "bb aa"): 2, (2, "aa"): 1, (2, "cc"): 1, (2, "dd"): 1,
        (2, "aa cc"): 1, (2, "cc dd"): 1, (3, "zz"): 1}
    vocab = FT.fit_vocabulary(tf, 4, max_features=5)
    terms = [(r.term, r.idf) for r in vocab.orderBy(F.desc("total"), "term").collect()]
    weights = FT.document_weights(docs, terms)
    want = {(r.example_id, r.term): r.weight for r in FT.tfidf_weights(tf, vocab).collect()}
    assert {(r.example_id, r.term): r.weight for r in weights.collect()} == pytest.approx(want)
    for df in (tf, weights):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan and "Window" not in plan


def test_wordpiece_greedy(spark):
    vocab = {"[PAD]": 0, "[UNK]": 1, "[CLS]": 2, "[SEP]": 3, "un": 4, "##aff": 5, "##able": 6, "!": 7, "a": 8}
    assert SW.wordpiece("unaffable", vocab, 1) == [4, 5, 6]
    assert SW.wordpiece("unx", vocab, 1) == [1]
    assert SW.wordpiece("a" * 101, vocab, 1) == [1]
    df = spark.createDataFrame([(1, "unaffable!"), (2, " ".join(["a"] * 10))], "id int, text string")
    rows = {r.id: r for r in SW.tokenize(df, vocab, 6).collect()}
    assert rows[1].input_ids == [2, 4, 5, 6, 7, 3] and rows[1].attention_mask == [1] * 6
    assert rows[2].truncated and rows[2].n_tokens == 12 and rows[2].input_ids == [2, 8, 8, 8, 8, 3]
    short = spark.createDataFrame([(3, "a")], "id int, text string")
    r = SW.tokenize(short, vocab, 6).first()
    assert r.input_ids == [2, 8, 3, 0, 0, 0] and r.attention_mask == [1, 1, 1, 0, 0, 0]
