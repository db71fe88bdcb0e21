"""Properties of the classifiers, neighbour search, trees and evaluation."""

import random
import math
import os

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from sql_results import assert_same, duck
from reviewlens.ml import models as md
from reviewlens.ml import trees as tr
from reviewlens.plans import models as M


def _frame(spark, X, y, prefix="p"):
    rows = [(f"{prefix}{i:04d}", *map(float, x), float(t)) for i, (x, t) in enumerate(zip(X, y))]
    cols = [f"f{j}" for j in range(X.shape[1])]
    df = spark.createDataFrame(rows, ["asin", *cols, "label"])
    return VectorAssembler(inputCols=cols, outputCol="features").transform(df)


@pytest.fixture(scope="module")
def separable(spark):
    rng = np.random.default_rng(0)
    n = 200
    y = np.array([0, 1] * (n // 2))
    informative = np.stack([y * 4.0 + rng.normal(0, 0.5, n), y * -3.0 + rng.normal(0, 0.5, n)], 1)
    noise = rng.normal(0, 1, (n, 3))
    X = np.hstack([informative, noise, np.ones((n, 1))])
    return _frame(spark, X, y).cache()


@pytest.fixture(scope="module")
def rings(spark):
    rng = np.random.default_rng(1)
    n = 200
    y = np.array([0, 1] * (n // 2))
    angle = rng.uniform(0, 2 * math.pi, n)
    radius = np.where(y == 1, 3.0, 1.0) + rng.normal(0, 0.1, n)
    X = np.stack([radius * np.cos(angle), radius * np.sin(angle)], 1)
    return _frame(spark, X, y).cache()


def _accuracy(pred, truth):
    j = pred.join(truth.select("asin", "label"), "asin")
    return j.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


@pytest.mark.parametrize("make", [
    lambda n: md.linear_svc(0.5, n), lambda n: md.logistic(0.35, n), lambda n: md.gaussian_nb(),
    lambda n: md.decision_tree(n), lambda n: md.random_forest(20)])
def test_models_learn_separable(spark, separable, make):
    model = make(separable.count()).fit(separable)
    pred = model.transform(separable).select("asin", F.col("prediction").cast("int"))
    assert _accuracy(pred, separable) > 0.95


def test_tree_node_laws(spark, separable):
    n = separable.count()
    model = md.decision_tree(n).fit(separable)
    nodes = tr.tree_nodes(model, [f"f{j}" for j in range(6)], tr.min_split_rows(0.05, n))
    by = {x["node_id"]: x for x in nodes}
    assert by[0]["rows"] == n
    for x in nodes:
        kids = [k for k in nodes if k["parent_id"] == x["node_id"]]
        assert len(kids) in (0, 2)
        if kids:
            assert sum(k["rows"] for k in kids) == x["rows"]
            assert x["rows"] >= tr.min_split_rows(0.05, n)


def test_gaussian_nb_matches_sql(spark, sf001):
    assert_same(M.gaussian_nb_model(spark, sf001), duck(sf001), M.GAUSSIAN_NB_MODEL_SQL)


def test_saved_model_round_trip(spark, sf0001):
    rows = M.saved_model_round_trip(spark, sf0001).collect()
    assert rows and all(r["prediction_before"] == r["prediction_after"] for r in rows)


def test_random_fourier_kernel_error(spark, sf001):
    z = M.random_fourier_features(spark, sf001).orderBy("asin").collect()
    from reviewlens.functions import aggregates as ag
    from reviewlens.operators import stats as st
    from reviewlens.sources import tables as tb
    m = st.training_matrix(tb.reviews(spark, sf001), tb.products(spark, sf001), ag.SEVEN)
    m = m.select("asin", *[F.col(c).cast("double").alias(c) for c in ag.SEVEN])
    x = st.standardize(m, st.fit_standardizer(m, ag.SEVEN)).orderBy("asin").collect()
    Z = np.array([r["features"] for r in z])
    X = np.array([[r[c] for c in ag.SEVEN] for r in x])
    approx = Z @ Z.T
    exact = np.exp(-((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    err = np.abs(approx - exact)
    assert err.mean() <= 0.15 and (err > 0.5).mean() <= 0.01


def test_score_test_products_is_stable(spark, sf0001, tmp_path):
    path = str(tmp_path / "model")
    a = sorted(M.score_test_products(spark, sf0001, path, str(tmp_path / "a")).collect())
    b = sorted(M.score_test_products(spark, sf0001, path, str(tmp_path / "b")).collect())
    assert a == b
    n = spark.read.parquet(os.path.join(sf0001, "products.parquet")).where("awesomeness IS NULL").count()
    assert len(a) == n


def test_nested_samples_stay_in_their_partitions(spark):
    from reviewlens.operators.ordering import with_position
    from reviewlens.plans.models import _first_rows
    rows = spark.range(0, 5000, 1, 4).select(F.col("id").cast("string").alias("asin"), (F.xxhash64("id") % 1000).alias("u"))
    order = with_position(rows, ["u", "asin"]).cache()
    for n in (1, 700, 2100, 5000):
        sample = _first_rows(rows, order, n)
        assert {r.asin for r in sample.collect()} == {r.asin for r in rows.orderBy("u", "asin").limit(n).collect()}
    assert _first_rows(rows, order, 700).select(F.spark_partition_id()).distinct().count() == 4


def test_positions_are_distinct(spark):
    from reviewlens.operators.ordering import with_position
    rows = spark.range(60_000).select(F.xxhash64("id").alias("key"), F.col("id").alias("extra"))
    got = with_position(rows, ["key"]).agg(F.countDistinct("position").alias("n"), F.max("position").alias("last")).first()
    assert (got["n"], got["last"]) == (60_000, 59_999)
