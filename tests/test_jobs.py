"""Job-level checks: reruns, totals, held-out quality, recomputation from persisted artifacts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentio.plans import cleaning, modeling, sampling
from sentio.sources.store import merge_by_key, read_keyed
from sentio.sources.tables import read_table


def _table_files(target) -> dict:
    """The data files of a keyed table with their times of change."""
    return {p: p.stat().st_mtime_ns for p in Path(target).glob("key_bucket=*/*.parquet")}


def test_upsert_rewrites_only_changed_buckets(spark, odd, lexicon, tmp_path):
    from sentio.operators.clean import clean_table
    batch = clean_table(read_table(spark, odd, "examples"), lexicon)
    target = str(tmp_path / "target")
    assert len(merge_by_key(spark, target, batch, "example_id")) == 64
    first = {r.example_id: r for r in read_keyed(spark, target).select(batch.columns).collect()}
    assert read_keyed(spark, target).count() == len(first) == batch.select("example_id").distinct().count()
    files = _table_files(target)
    assert merge_by_key(spark, target, batch, "example_id") == [] and _table_files(target) == files
    ids = sorted(first)[:5]
    changed = batch.filter(F.col("example_id").isin(ids)).withColumn("text", F.concat(F.col("text"), F.lit(" again")))
    touched = merge_by_key(spark, target, changed, "example_id")
    kept = {p for p, t in _table_files(target).items() if files.get(p) == t}
    assert 1 <= len(touched) <= 5
    assert {p for p in files if int(p.parent.name.split("=")[1]) not in touched} == kept
    second = {r.example_id: r for r in read_keyed(spark, target).select(batch.columns).collect()}
    assert read_keyed(spark, target).count() == len(second) and second.keys() == first.keys()
    assert {i for i in first if first[i] != second[i]} == set(ids)
    assert all(second[i].text == first[i].text + " again" for i in ids)


def test_a_merge_that_stopped_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    # Made-up rows; one has no key.
    from sentio.sources import store
    target, rows = str(tmp_path / "t"), [(i, "old") for i in range(50)] + [(None, "old")]
    merge_by_key(spark, target, spark.createDataFrame(rows, "id bigint, text string"), "id", buckets=4)
    with monkeypatch.context() as m:
        m.setattr(store, "_swap_buckets", lambda *_: None)  # the job dies before it swaps the partitions
        merge_by_key(spark, target, spark.createDataFrame([(7, "new"), (None, "new"), (99, "new")], "id bigint, text string"), "id")
    assert {r.text for r in read_keyed(spark, target).collect()} == {"old"}
    assert merge_by_key(spark, target, spark.createDataFrame([(8, "old")], "id bigint, text string"), "id") == []
    got = [(r.id, r.text) for r in read_keyed(spark, target).collect()]
    assert len(got) == 52 and {i for i, text in got if text == "new"} == {7, 99, None}


def test_synthesis_fills_every_class_to_the_largest(spark, sf001):
    syn = sampling.synthesize_minority_examples(spark, sf001)
    from sentio.plans.common import documents, valid_labels
    train = documents(spark, sf001).filter((F.col("split") == "train") & F.col("label").isin(valid_labels(spark, sf001)))
    sizes = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    made = {r.label: r["count"] for r in syn.groupBy("label").count().collect()}
    top = max(sizes.values())
    for label, n in sizes.items():
        assert n + made.get(label, 0) == top
    assert syn.select("synthetic_id").distinct().count() == syn.count()


@pytest.fixture(scope="module")
def lr_run(spark, sf001):
    c = modeling.corpus(spark, sf001, "lr_test")
    model, vocab, preds = modeling._fit_and_predict(c)
    return c, model, vocab, preds


def test_unstable_rows_change_on_second_pass(spark, odd):
    rows = cleaning.unstable_cleaning_rows(spark, odd).collect()
    assert rows and all(r.once != r.twice for r in rows)
    assert len({r.example_id for r in rows}) == len(rows)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_class_sample_limits_before_shuffle(spark, odd):
    plan = _plan(sampling.sample_per_class(spark, odd))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_class_sizes_are_broadcast(spark, sf001):
    plan = sampling.oversample(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [coalesce(label" in plan


def test_documents_without_a_known_label_are_counted(spark, odd):
    from sentio.operators.clean import clean_table
    from sentio.plans import tokenizing
    from sentio.plans.common import examples, lexicon, valid_labels
    got = {r.split: r for r in tokenizing.tokenize_for_transformer(spark, odd).collect()}
    known = set(valid_labels(spark, odd))
    docs = clean_table(examples(spark, odd), lexicon(spark, odd)).select("example_id", "split", "label").distinct().collect()
    for split, row in got.items():
        labels = [r.label for r in docs if r.split == split]
        assert row.n_written == sum(x in known for x in labels)
        assert row.n_unlabelled == sum(x not in known for x in labels) > 0


def test_upsert_resumes_in_its_table(spark, odd, tmp_path):
    first = cleaning.upsert_clean_examples(spark, odd, str(tmp_path / "t")).count()
    files = _table_files(tmp_path / "t")
    assert cleaning.upsert_clean_examples(spark, odd, str(tmp_path / "t")).count() == first
    assert files and _table_files(tmp_path / "t") == files


def test_splits_are_stored_and_loaded(spark, odd, tmp_path):
    from sentio.sources.tables import read_splits
    posts = read_table(spark, odd, "examples").filter("split IN ('train', 'validation', 'test')")
    got = cleaning.read_splits(spark, odd).select(posts.columns)
    assert got.exceptAll(posts).count() == 0 and got.count() == posts.count()
    with pytest.raises(FileNotFoundError, match="test"):
        read_splits(spark, {"test": str(tmp_path / "none")})


def test_misclassified_examples_match_a_plain_count(spark, odd):
    from collections import Counter
    from sentio.plans import evaluation
    said: dict = {}
    for r in evaluation.scored_pairs(spark, odd).filter("predicted IS NOT NULL").collect():
        said.setdefault((r.example_id, r.truth), []).append(r.predicted)
    want = set()
    for (i, truth), found in said.items():
        wrong = Counter(p for p in found if p != truth)
        if wrong:
            want.add((i, truth, len(found), sum(wrong.values()), min(wrong, key=lambda p: (-wrong[p], p))))
    got = evaluation.misclassified_examples(spark, odd).collect()
    assert {(r.example_id, r.label, r.n_runs, r.n_wrong, r.wrong_label) for r in got} == want and len(got) == len(want)
