"""Sketches recover what differs between versions; neighbouring documents meet. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from sentio.llm import fingerprints


def text(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(["word ", "wort ", "mot ", "é中 ", "x", "\n", ". "]) for _ in range(n))


def test_differences_are_recovered_at_any_size():
    rng = random.Random(4)
    keys = [np.array([rng.getrandbits(64) for _ in range(n)], np.uint64) for n in (0, 1, 5, 40, 700, 20_000)]
    old = [*keys, keys[4], keys[5]]
    new = [*keys[::-1], keys[4], keys[5][9:]]
    for (gone, come), a, b in zip(fingerprints.differences(old, new), old, new):
        assert set(gone.tolist()) == set(a.tolist()) - set(b.tolist())
        assert set(come.tolist()) == set(b.tolist()) - set(a.tolist())


def test_equal_texts_have_equal_fingerprints_and_likeness_falls_with_changes():
    rng = random.Random(1)
    base = "\n".join(text(rng, 40) for _ in range(20))
    versions = [base, base, base + "\nA new last line.", base[:len(base) // 2] + text(rng, 400), text(rng, 800), "", " \n"]
    found = [fingerprints.digests(t) for t in versions]
    packed = fingerprints.fingerprints(found)
    assert packed[0] == packed[1] != packed[2] and packed[5] == packed[6]
    near = fingerprints.likeness([found[0]] * 5, found[:5])
    assert near[0] == near[1] == 1 > near[2] > near[3] > near[4] >= 0
    assert fingerprints.likeness([found[5]], [found[6]]) == [1.0]


def test_every_document_meets_the_next(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fingerprints, "BUCKET_BYTES", 3000)  # many buckets, some of a single document
    rng = random.Random(6)
    texts = [None, "", "a", text(rng, 9000), *(text(rng, rng.randint(1, 200)) for _ in range(150))]
    ids = rng.sample(range(-500, 10 ** 12), len(texts))
    rows = [(i, t, "x") for i, t in zip(ids, texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, bucket string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in fingerprints.edited_documents(spark, str(tmp_path)).collect()}
    rows = [(i, t or "") for i, t, _ in sorted(rows)]
    assert len(found) == len(rows)
    for (i, own), (_, after) in zip(rows, rows[1:] + rows[:1]):
        cut = len(own) // 4
        edited = own[:len(own) - cut] + after[:cut]
        assert (found[i]["n_chars"], found[i]["edited_sha256"]) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        a, e, n = (set(fingerprints.digests(t).tolist()) for t in (own, edited, after))
        assert found[i]["near_edited"] == (len(a & e) / len(a | e) if a | e else 1)
        assert found[i]["near_next"] == (len(a & n) / len(a | n) if a | n else 1)
        assert (found[i]["fingerprint"] == found[i]["edited_fingerprint"]) == (a == e)


def test_rows_without_or_with_a_shared_id_all_stay(spark):
    rows = [(None, "b"), (None, "a"), (3, "x"), (3, "x"), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = [tuple(r) for r in fingerprints.with_next(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, None, "x"), (3, "x", "x"), (3, "x", "a"), (None, "a", "b"), (None, "b", None)], key=str)
    assert fingerprints.with_next(docs.limit(0)).count() == 0
    assert fingerprints.with_next(docs.filter(F.col("doc_id") == 1)).collect()[0]["next_text"] is None
