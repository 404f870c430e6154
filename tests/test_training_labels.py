"""Growing the training split from uploads and auditing its labels, against plain Python versions."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sentio.operators.clean import validate_text
from sentio.plans import common, modeling

LABELS = [(0, "sadness"), (1, "joy"), (4, "Joy")]  # made up: one name stands twice


@pytest.fixture(scope="module")
def made_up(spark, odd, tmp_path_factory) -> str:
    """A small folder of made-up posts and uploads, with the stored lexicon."""
    folder = str(tmp_path_factory.mktemp("tables"))
    posts = [(1, "train", "I feel so empty this evening", 0, None, None), (2, "test", "what a lovely long day it was", 1, None, None),
             (3, "train", "short", 0, None, None), (1, "train", "I feel so empty this evening", 0, None, None)]
    bodies = [
        ("a/one.csv", "text,emotion\nbrand new text about my day, JOY\t\n"
         "Brand new text about my day,joy\ni feel so empty this evening,sadness\nwhat a lovely long day it was,joy\n"
           "nobody agrees about this text,joy\ntiny,joy\nan emotion nobody has heard of,boredom\n"),
        ("a/two.csv", "emotion,text\nsadness,nobody agrees about this text\nsadness,this one is kept for validation\n,there is no emotion given here\n"),
        ("b/validation.csv", "text,emotion\nthis one is kept for validation,joy\nonly the validation file has this,joy\n"),
        ("b/train.csv", "text,emotion\nfrom the file named after train,sadness\n"),
        ("b/bad.csv", "body,emotion\nthis upload has no text column,joy\n")]
    spark.createDataFrame(posts, "example_id bigint, split string, text string, label bigint, author_id bigint, posted_at timestamp"
                          ).write.parquet(f"{folder}/examples.parquet")
    spark.createDataFrame([(i, p, None, b) for i, (p, b) in enumerate(bodies)],
                          "file_id bigint, path string, uploaded_at timestamp, body string").write.parquet(f"{folder}/csv_files.parquet")
    spark.createDataFrame(LABELS, "label bigint, name string").write.parquet(f"{folder}/label_names.parquet")
    common.read_table(spark, odd, "contraction_lexicon").write.parquet(f"{folder}/contraction_lexicon.parquet")
    return folder


def test_folds_keep_equal_texts_together_and_none_is_empty(spark):
    # Made-up posts; one text is repeated by most of them.
    docs = spark.createDataFrame([(i, "same" if i > 4 else f"text {i}") for i in range(60)], "example_id bigint, text string")
    fold_of = defaultdict(set)
    for r in modeling.text_folds(docs, 5).collect():
        fold_of[r.text].add(r.fold)
    assert all(len(f) == 1 for f in fold_of.values()) and set.union(*fold_of.values()) == {1, 2, 3, 4, 5}


def test_wrong_labels_are_found_by_models_that_never_saw_the_text(spark, data_root, tmp_path):
    stored, folder = str(data_root / "sf0.001"), str(tmp_path)
    for name in ("label_names", "contraction_lexicon"):
        common.read_table(spark, stored, name).write.parquet(f"{folder}/{name}.parquet")
    # Made-up posts of two emotions; every fortieth has the other one's label.
    words = {0: ["gloomy", "tearful", "lonely", "hopeless"], 1: ["cheerful", "delighted", "sunny", "laughing"]}
    rows = [(i, "train", f"i felt {words[i % 2][i // 2 % 4]} and {words[i % 2][i // 8 % 4]} on day {i}", (i % 2) ^ (i % 40 == 7),
             None, None) for i in range(400)] + [(999, "train", "i felt gloomy and surprised", 5, None, None)]
    spark.createDataFrame([(*r[:3], int(r[3]), *r[4:]) for r in rows],
                          "example_id bigint, split string, text string, label bigint, author_id bigint, posted_at timestamp"
                          ).write.parquet(f"{folder}/examples.parquet")
    got = {r.example_id: r for r in modeling.audit_training_labels(spark, folder).collect()}
    assert len(got) == len(rows)
    assert {i for i, r in got.items() if r.suspect} == {i for i in range(400) if i % 40 == 7} | {999}
    assert got[999].label_probability == 0  # no other post has this label
    for r in got.values():
        assert r.suspect == (r.suggested != r.label) and 0 <= r.label_probability <= r.suggested_probability <= 1
    assert {r.fold for r in got.values()} == {1, 2, 3, 4, 5}
