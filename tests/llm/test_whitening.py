import os

import numpy as np
import pytest

from reviewlens.llm import whitening as wh

RNG = np.random.default_rng(5)
SCHEMA = "vec_id long, embedding array<float>, label int, vector string, i int, total double"


def clustered():
    """Few distinct singular values, each of them many times."""
    return np.diag([5.0] * 10 + [2.0] * 15 + [1e-6] * 5) @ np.linalg.qr(RNG.normal(size=(30, 30)))[0]


@pytest.mark.parametrize("R", [
    RNG.normal(size=(1, 1)), np.triu(RNG.normal(size=(64, 64))), np.eye(9), np.diag([3.0, 3, 1, 1, 0]), clustered(),
    np.triu(RNG.normal(size=(12, 12))) * np.geomspace(1, 1e-9, 12)], ids=["single", "random", "identity", "repeated", "clustered", "graded"])
def test_solver_finds_singular_values_and_directions(R):
    a, b, V = wh.bidiagonal(R)
    squares = wh.squared_singular_values(a, b)
    sizes = np.linalg.svd(R, compute_uv=False)
    assert np.allclose(np.sqrt(squares), sizes, rtol=1e-9, atol=1e-14 * sizes[0])
    held = squares[squares > 1e-24 * squares[0]]
    W = V @ wh.right_vectors(a, b, held)
    assert np.abs(W.T @ W - np.eye(len(held))).max() < 1e-11
    assert np.abs(R.T @ (R @ W) - W * held).max() < 1e-12 * squares[0]


def test_whitened_embeddings_have_unit_covariance(spark, data_folder):
    vectors = spark.read.parquet(os.path.join(data_folder, "sf0.01", "embeddings.parquet")).repartition(7)
    model = wh.fit(vectors)
    white = wh.whiten(vectors, model)
    assert wh.identity_error(white) < 1e-12
    rows = white.where("whitened is not null").collect()
    data = np.array([r.embedding for r in rows], float)
    values, directions = np.linalg.eigh(np.cov(data.T, bias=True))
    want = (data - data.mean(axis=0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = np.array([r.whitened for r in rows])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-8)
    (fitted,) = model.values()
    assert np.allclose(fitted.explained, values[::-1] / values.sum(), rtol=1e-9) and fitted.count == len(rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.0], [0.0, 0.0], [1.0, 0.0], [3.0, 4.0, 5.0], None, [], [nan, 1.0], [inf, 1.0], [None, 1.0], [2.0, 0.0], [7.0]]
    df = spark.createDataFrame([(i, v, 1, "v", 2, 3.0) for i, v in enumerate(vectors)], SCHEMA)
    model = wh.fit(df)
    assert {length: m.count for length, m in model.items()} == {1: 1, 2: 4, 3: 1}
    got = {r.vec_id: r.whitened for r in wh.whiten(df, model).collect()}
    assert [i for i, w in got.items() if w is None] == [4, 6, 7, 8] or [i for i, w in got.items() if w is None] == [4, 5, 6, 7, 8]
    assert got[3] == [] == got[10], "a single vector varies along no direction"
    along = np.array([got[i][0] for i in (0, 1, 2, 9)])
    assert np.allclose(np.abs(along), np.abs(np.array([0, -1, 0, 1]) / np.sqrt(0.5))) and wh.identity_error(wh.whiten(df.where("size(embedding) = 2"), model)) < 1e-12
    assert wh.fit(df.where("false")) == {} and wh.whiten(df.where("false"), {}).count() == 0
