"""Comparisons of models and balancing strategies follow from the predictions that they write."""

from __future__ import annotations

from collections import Counter
from glob import glob
from os.path import getmtime
from time import sleep
from urllib.parse import urlparse

import pytest
from sentio.plans import common, modeling
from sentio.session import shared_root


def _written(spark, job: str, by: str) -> dict:
    """``{value of by: {example_id: predicted}}`` of a job's last run."""
    folder = max(glob(f"{urlparse(shared_root(spark)).path}/sentio/{job}/*/predictions"), key=getmtime)
    found: dict = {}
    for r in spark.read.parquet(folder).collect():
        found.setdefault(r[by], {})[r["example_id"]] = r["predicted"]
    return found


def _truth(spark, folder: str, split: str) -> dict[int, int]:
    rows = common.documents(spark, folder).filter(f"split = '{split}' AND label BETWEEN 0 AND 5").collect()
    return {r["example_id"]: r["label"] for r in rows}


def _f1(truth: dict, said: dict) -> dict[int, float]:
    hits = Counter(t for i, t in truth.items() if said[i] == t)
    total = Counter(truth.values()) + Counter(said.values())
    return {label: 2 * hits[label] / n for label, n in total.items()}


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


def test_model_scores_follow_from_their_predictions(spark, small):
    rows = modeling.compare_shallow_models(spark, small).collect()
    truth, said = _truth(spark, small, "test"), _written(spark, "compare_shallow_models", "model")
    assert len(rows) == 18 and set(said) == {"logistic_regression", "linear_svm", "naive_bayes"}
    for r in rows:
        scores, own = _f1(truth, said[r["model"]]), said[r["model"]]
        assert set(own) == set(truth) and r["support"] == sum(t == r["label"] for t in truth.values())
        assert r["f1"] == pytest.approx(scores.get(r["label"], 0))
        assert r["macro_f1"] == pytest.approx(sum(scores.values()) / len(scores))
        assert r["accuracy"] == pytest.approx(sum(own[i] == t for i, t in truth.items()) / len(truth))
        assert r["train_seconds"] > 0 and r["model_bytes"] > 0


def test_strategy_scores_follow_from_their_predictions(spark, small):
    rows = {r["strategy"]: r for r in modeling.compare_imbalance_strategies(spark, small).collect()}
    truth, said = _truth(spark, small, "validation"), _written(spark, "compare_imbalance_strategies", "strategy")
    sizes = Counter(_truth(spark, small, "train").values())
    n, most, least, k = sizes.total(), max(sizes.values()), min(sizes.values()), len(sizes)
    assert {s: r["n_train"] for s, r in rows.items()} == {
        "none": n, "class_weights": n, "oversample": k * most, "undersample": k * least, "synthesize": k * most}
    for s, r in rows.items():
        scores = _f1(truth, said[s])
        assert set(said[s]) == set(truth) and r["macro_f1"] == pytest.approx(sum(scores.values()) / len(scores))
    best = max(r["macro_f1"] for r in rows.values())
    assert [s for s in modeling.STRATEGIES if rows[s]["chosen"]] == [next(s for s in modeling.STRATEGIES if rows[s]["macro_f1"] == best)]


def test_repeated_posts_are_weighed_and_not_copied(spark, small):
    c = modeling.corpus(spark, small, "weighed_posts")
    sizes = Counter(r["label"] for r in c.split("train").select("label").collect())
    rows = modeling.training_rows(c, "oversample").collect()
    assert len(rows) == sizes.total() and all(r["weight"] == r["copies"] for r in rows)
    copies = Counter()
    for r in rows:
        copies[r["label"]] += r["copies"]
    assert set(copies.values()) == {max(sizes.values())}


def test_large_fits_take_turns():
    running, most = set(), []

    def fit(setting: int) -> int:
        running.add(setting)
        sleep(0.05)
        most.append(len(running))
        running.discard(setting)
        return setting

    assert modeling._fit_all(fit, [1, 2, 3], 10_000_000) == [1, 2, 3] and max(most) == 1
    assert modeling._fit_all(fit, [1, 2, 3], 1000) == [1, 2, 3] and max(most) > 1
