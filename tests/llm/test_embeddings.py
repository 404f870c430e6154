"""Whitening and clustering of embeddings against plain numpy versions. All vectors are made up for these tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from sentio.llm import clusters, whitening
from sentio.llm.neighbours import Forest
from sentio.llm.vectors import Block


def rotation(n: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(n, n)))[0]


@pytest.mark.parametrize("values", [
    np.linspace(1, 50, 30), [5.0] * 4 + [5 + 1e-9, 5 - 1e-9, 3, 2, 1e-7, 0], [1.0] * 8, [0.0] * 5,
    1 + np.arange(20) * 1e-12, [1e6, 1.0, 1 + 1e-8, 1e-6]])
def test_refined_eigenvectors_have_double_precision(values):
    values = np.sort(np.asarray(values, float))[::-1]
    turn = rotation(len(values), 3)
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    size = max(values[0], 1e-300)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 5e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 5e-15 * size
    assert np.abs(found - values).max() < 1e-14 * size and (np.diff(found) <= 0).all()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Embeddings with repeated vectors, an unrelated column, and rows that have to be left out."""
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(300, 64)) * np.linspace(0.1, 3, 64)
    vectors[200:280] = vectors[7]
    rows = [(i, [float(np.float32(x)) for x in v], "x") for i, v in enumerate(vectors)]
    bad = [(900, None, None), (901, [None] * 64, None), (902, [math.nan] * 64, None), (903, [math.inf] + [0.0] * 63, "x")]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<float>, cluster string").write.parquet(
        f"{path}/embeddings.parquet")
    return path, np.array([r[1] for r in rows])


def test_whitened_embeddings_match_numpy(spark, folder):
    path, vectors = folder
    found = whitening.whitened_embeddings(spark, path).toPandas()
    assert len(found) == 300 * 16 and set(found["component"]) == set(range(1, 17))
    x = np.floor(vectors * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - fit.mean(axis=0)) @ axes[:, :16] / np.sqrt(values[:16])
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-8
    one = found[found["component"] == 1].sort_values("vec_id")
    assert (one["n"] == len(fit)).all()
    assert one["deviation"].tolist() == ((x * len(fit) - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(found.groupby("component")["explained"].first(), values[:16] / values.sum(), rtol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9


def test_flat_tables_have_fewer_components(spark):
    rows = spark.createDataFrame([([1, 2, i % 3],) for i in range(9)], "vector array<bigint>")
    fitted = whitening.fit_whitening(rows, 5)
    assert fitted.n == 3 and fitted.matrix.shape == (3, 1) and fitted.identity_error < 1e-12
    assert whitening.fit_whitening(rows.limit(1), 5).matrix.shape[1] == 0
    none = whitening.fit_whitening(rows.limit(0), 5)
    assert none.n == 0 and rows.select(none.apply("vector")).limit(0).count() == 0


def test_tree_search_is_exact_with_ties():
    rng = np.random.default_rng(2)
    for k, width in ((1, 3), (16, 4), (300, 2), (50, 64)):
        centroids, vectors = rng.integers(-6, 6, (k, width)), rng.integers(-8, 8, (500, width))
        away = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        found, score = clusters.VantageTree(centroids).nearest(vectors)
        assert (found == away.argmin(axis=1)).all() and (score == away.min(axis=1)).all()


def test_clustered_embeddings_match_plain_rounds(spark, folder):
    path, vectors = folder
    x = np.floor(vectors * 64).astype(np.int64)
    first = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    centroids = x[first]
    for _ in range(3):
        own = ((x[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([x[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centroids[c]
                              for c in range(16)])
    away = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
    found = clusters.clustered_embeddings(spark, path).toPandas().sort_values("vec_id")
    assert found["vec_id"].tolist() == list(range(300))
    assert found["cluster"].tolist() == away.argmin(axis=1).tolist()
    assert found["distance"].tolist() == away.min(axis=1).tolist()
    assert set(found["inertia"]) == {away.min(axis=1).sum()}
    for c, part in found.groupby("cluster"):
        assert set(part["cluster_inertia"]) == {part["distance"].sum()}
        assert set(part["centroid_sha256"]) == {hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()}


def test_empty_embeddings_give_empty_results(spark, tmp_path):
    spark.createDataFrame([], "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0
    assert clusters.clustered_embeddings(spark, str(tmp_path)).count() == 0


def test_a_query_meets_few_rows_of_clustered_vectors():
    """Made-up vectors around 40 centres: the five nearest are found among a small share of the rows."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(40, 32))[rng.integers(0, 40, 4000)] + 0.3 * rng.normal(size=(4000, 32))
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    forest = Forest(Block(np.arange(4000), vectors, np.zeros(4000)), 5)
    found = met = 0
    for unit in units[::100]:
        margins = np.array(forest.normals) @ unit - np.array(forest.offsets)
        some = forest.candidates(unit, margins.tolist(), 6)
        nearest = np.sort(units @ unit)[-6:]
        found += np.count_nonzero(forest.units[some] @ unit >= nearest[0] - 1e-12)
        met += len(some)
    assert found >= 0.95 * 6 * 40 and met <= 0.15 * 4000 * 40
