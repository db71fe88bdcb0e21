"""Modelling jobs: fit, validate, tune, save and apply product classifiers.

Every job builds the product matrices from one aggregation over the reviews
(see ``reviewlens.ml.features.Matrices``), so features are always computed by
the same definitions for training and scoring. Labelled products with reviews
train; unlabelled products with reviews are scored.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import aggregates as ag
from reviewlens.ml import ensembles as en
from reviewlens.ml import evaluation as ev
from reviewlens.ml import features as fe
from reviewlens.ml import models as md
from reviewlens.ml import neighbors as nb
from reviewlens.ml import selection as se
from reviewlens.ml import trees as tr
from reviewlens.ml import tuning as tu
from reviewlens.ml import validation as va
from reviewlens.ml.forest import ForestClassifier
from reviewlens.operators import stats as st
from reviewlens.operators.ordering import with_position
from reviewlens.session import learnt_once, path_exists, work_path, write_text
from reviewlens.sources import tables as tb


def _matrices(spark: SparkSession, folder: str, shift: float | None = 1.0) -> fe.Matrices:
    return fe.Matrices(tb.reviews(spark, folder), tb.products(spark, folder), ag.SEVEN, shift)


def linear_svm_model(spark: SparkSession, folder: str, C: float = 0.5) -> DataFrame:
    """Linear SVC (hinge loss, L2 penalty) on sqrt-shifted statistics; the fitted
    model is saved to the shared folder."""
    m = _matrices(spark, folder)
    model = md.linear_svc(C, m.train.count()).fit(m.train)
    md.save(model, work_path(spark, "models", "linear_svc"))
    return md.margins(model, m.score)


def kernel_svm_model(spark: SparkSession, folder: str, C: float = 0.75, degree: int = 4) -> DataFrame:
    m = _matrices(spark, folder)
    model = md.poly_svc(C, m.train.count(), degree).fit(m.train)
    return model.transform(m.score).select("asin", F.col("prediction").cast("int").alias("prediction"))


def logistic_model(spark: SparkSession, folder: str, C: float = 0.35) -> DataFrame:
    m = _matrices(spark, folder)
    model = md.logistic(C, m.train.count()).fit(m.train)
    return md.scored(model, m.score)


def gaussian_nb_model(spark: SparkSession, folder: str) -> DataFrame:
    m = _matrices(spark, folder)
    model = md.gaussian_nb().fit(m.train)
    out = model.transform(m.score)
    p = vector_to_array(F.col("probability"))[1]
    return out.select("asin", p.alias("probability"), F.col("prediction").cast("int").alias("prediction"))


_MATRIX_SQL = ("(SELECT asin, " + ", ".join(f"sqrt({c} + 1) AS {c}" for c in ag.SEVEN) +
               ", awesomeness FROM ({stats}))")


def _gnb_sql() -> str:
    from reviewlens.plans.statistics import _stats_sql
    stats = _stats_sql(ag.SEVEN, label_join="JOIN products p ON p.asin = r.asin",
                       label_cols=",\n  p.awesomeness AS awesomeness")
    m = _MATRIX_SQL.format(stats=stats)
    means = ", ".join(f"avg({c}) AS m_{c}, var_pop({c}) AS v_{c}" for c in ag.SEVEN)
    gvar = "greatest(" + ", ".join(f"(SELECT var_pop({c}) FROM t)" for c in ag.SEVEN) + ")"
    ll = " + ".join(f"(-0.5 * ln(2 * pi() * (v_{c} + e.eps)) - ({c} - m_{c}) ^ 2 / (2 * (v_{c} + e.eps)))"
                    for c in ag.SEVEN)
    return f"""
WITH a AS {m}, t AS (SELECT * FROM a WHERE awesomeness IS NOT NULL),
s AS (SELECT * FROM a WHERE awesomeness IS NULL),
c AS (SELECT awesomeness AS k, ln(count(*) / (SELECT count(*) FROM t)) AS prior, {means}
      FROM t GROUP BY awesomeness),
e AS (SELECT 1e-9 * {gvar} AS eps),
j AS (SELECT s.asin, c.k, c.prior + {ll} AS ll FROM s, c, e),
p AS (SELECT asin, max(CASE WHEN k = 1 THEN ll END) AS l1, max(CASE WHEN k = 0 THEN ll END) AS l0
      FROM j GROUP BY asin)
SELECT asin, (1 / (1 + exp(l0 - l1)))::DOUBLE AS probability, (l1 > l0)::INTEGER AS prediction FROM p"""


GAUSSIAN_NB_MODEL_SQL = _gnb_sql()


def _pruned_tree(spark: SparkSession, folder: str):
    m = _matrices(spark, folder)
    n = m.train.count()
    model = md.decision_tree(n, depth=5, min_leaf_share=0.01).fit(m.train)
    nodes = tr.tree_nodes(model, ag.SEVEN, tr.min_split_rows(0.05, n))
    return m, nodes


def decision_tree_model(spark: SparkSession, folder: str) -> DataFrame:
    """Gini tree, depth <= 5, leaves >= 1% and splits >= 5% of the training rows."""
    m, nodes = _pruned_tree(spark, folder)
    return m.score.select("asin", tr.tree_expression(nodes).alias("prediction"))


def tree_node_table(spark: SparkSession, folder: str) -> DataFrame:
    _, nodes = _pruned_tree(spark, folder)
    return tr.node_table(spark, nodes)


def gradient_boosting_model(spark: SparkSession, folder: str) -> DataFrame:
    m = _matrices(spark, folder)
    return md.scored(md.gradient_boosting().fit(m.train), m.score)


def random_forest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Forest of 100 entropy trees on the raw statistics; class-1 probability."""
    m = _matrices(spark, folder, shift=None)
    return md.scored(ForestClassifier().fit(m.train), m.score)


def knn_predictions(spark: SparkSession, folder: str, k: int = 7) -> DataFrame:
    m = _matrices(spark, folder)
    return nb.knn_predict(m.train, m.score, k)


def approx_knn_predictions(spark: SparkSession, folder: str, k: int = 7) -> DataFrame:
    m = _matrices(spark, folder)
    return nb.approx_knn_predict(m.train, m.score, k)


def random_fourier_features(spark: SparkSession, folder: str, d: int = 100, gamma: float = 1.0,
                            seed: int = 5) -> DataFrame:
    """z = sqrt(2/d) cos(W x + b) of standardized statistics (Rahimi and Recht 2007);
    W and b are drawn once from the seed and inlined."""
    m = _matrices(spark, folder, shift=None)
    train = m.train.select("asin", *ag.SEVEN)
    scaling = st.fit_standardizer(train, ag.SEVEN)
    x = st.standardize(train, scaling)
    rng = np.random.default_rng(seed)
    W = rng.normal(0.0, math.sqrt(2 * gamma), size=(d, len(ag.SEVEN)))
    b = rng.uniform(0.0, 2 * math.pi, size=d)
    scale = math.sqrt(2.0 / d)
    comps = []
    for j in range(d):
        dot = sum((F.col(c) * F.lit(float(W[j, i])) for i, c in enumerate(ag.SEVEN)), F.lit(float(b[j])))
        comps.append(F.lit(scale) * F.cos(dot))
    return x.select("asin", F.array(*comps).alias("features"))


# Saved product classifier: assembler and forest in one pipeline over product statistics.

def product_classifier() -> Pipeline:
    return Pipeline(stages=[
        fe.assembler(ag.SEVEN),
        ForestClassifier(labelCol="awesomeness"),
    ])


def _scoring_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return st.scoring_matrix(tb.reviews(spark, folder), tb.products(spark, folder))


def fit_product_classifier(spark: SparkSession, folder: str, path: str) -> PipelineModel:
    model = product_classifier().fit(_matrices(spark, folder, shift=None).train.drop("features", "label"))
    model.write().overwrite().save(path)
    write_text(spark, f"{path}/features.json", json.dumps({"statistics": ag.SEVEN, "label": "awesomeness"}))
    return model


def train_product_classifier(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit and save the final classifier; return its feature importances."""
    model = fit_product_classifier(spark, folder, path or work_path(spark, "models", "product_forest"))
    imp = model.stages[-1].forest.importances(len(ag.SEVEN))
    return spark.createDataFrame([(n, float(v)) for n, v in zip(ag.SEVEN, imp)],
                                 "feature string, importance double")


def _predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("asin", F.col("prediction").cast("int").alias("prediction"))


def score_test_products(spark: SparkSession, folder: str, model_path: str | None = None,
                        out: str | None = None) -> DataFrame:
    """Load the saved classifier, score every unlabelled product and write
    asin and predictions as JSON (null for products without reviews). Without
    ``model_path``, a classifier that was fitted on the same rows before is used again."""
    def learn(path: str) -> None:
        fit_product_classifier(spark, folder, path)

    path = model_path or learnt_once(spark, "product_forest", [tb.reviews(spark, folder), tb.products(spark, folder)], learn)
    if not path_exists(spark, f"{path}/metadata"):
        learn(path)
    model = PipelineModel.load(path)
    pred = _predictions(model, _scoring_matrix(spark, folder))
    result = st.unlabelled_products(tb.products(spark, folder)).join(pred, "asin", "left").select(
        "asin", F.col("prediction").alias("predictions"))
    target = out or work_path(spark, "predictions")
    result.write.mode("overwrite").json(target)
    return spark.read.schema("asin string, predictions int").json(target)


def saved_model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    path = work_path(spark, "models", "round_trip")
    model = fit_product_classifier(spark, folder, path)
    rows = _scoring_matrix(spark, folder)
    before = _predictions(model, rows).withColumnRenamed("prediction", "prediction_before")
    reloaded = PipelineModel.load(path)
    after = _predictions(reloaded, rows).withColumnRenamed("prediction", "prediction_after")
    return before.join(after, "asin")


def _folded_train(m: fe.Matrices, k: int = 10) -> DataFrame:
    return m.together(ev.stratified_folds(m.train, k))


def cross_validate_classifier(spark: SparkSession, folder: str, k: int = 10,
                              out: str | None = None) -> DataFrame:
    """Stratified k-fold validation of the product classifier, fitted on raw statistics.
    Per-fold metrics are written; the result is their mean and population
    deviation, rounded to 4 places."""
    m = _matrices(spark, folder, shift=None)
    data = _folded_train(m, k).cache()

    def fold_metrics(f):
        model = ForestClassifier().fit(data.where(F.col("fold") != f))
        pred = model.transform(data.where(F.col("fold") == f)).select("label", "prediction")
        return [(f, r["metric"], r["value"]) for r in ev.metrics_long(pred, "label").collect()]

    with ThreadPoolExecutor(8) as pool:
        rows = [r for part in pool.map(fold_metrics, range(k)) for r in part]
    per_fold = spark.createDataFrame(rows, "fold int, metric string, value double")
    target = out or work_path(spark, "cv_metrics")
    per_fold.write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target)
    return written.groupBy("metric").agg(F.bround(F.avg("value"), 4).alias("mean"),
                                         F.bround(F.stddev_pop("value"), 4).alias("std"))


def _halves(spark: SparkSession, folder: str):
    m = _matrices(spark, folder)
    split = ev.holdout_split(m.train, 2, 0.5).cache()
    return m, split.where(F.col("side") == "train"), split.where(F.col("side") == "test")


def _compare(m: fe.Matrices, candidates: list[va.Candidate], model_path: str, out: str) -> list[tuple]:
    """Validate candidates on ten folds of the training half and refit them on all of it; save the best by mean F1.

    Returns model, setting, the mean metrics, F1 on the other half, and whether it is the best."""
    split = ev.holdout_split(m.train, 2, 0.5).cache()
    train, test = (split.where(F.col("side") == side).drop("side") for side in ("train", "test"))
    folds, n = m.together(ev.stratified_folds(train, 10)).cache(), train.count()

    def whole(candidate):
        fitted = candidate.fit(train, n)
        return fitted, va.metrics(fitted, test)["f1"]

    spark = train.sparkSession
    with ThreadPoolExecutor(4) as pool:  # beside the fits in folds
        refits = pool.map(whole, candidates)
        spark.createDataFrame(va.validate(folds, candidates)).write.mode("overwrite").parquet(out)
        fitted = dict(zip([(c.model, c.setting) for c in candidates], refits))
    means = spark.read.parquet(out).groupBy("model", "setting").agg(*[F.avg(c).alias(c) for c in va.METRICS]).collect()
    best = min(means, key=lambda r: (-r["f1"], r["model"], r["setting"]))
    md.save(fitted[best["model"], best["setting"]][0], model_path)
    return [(r["model"], r["setting"], *[r[c] for c in va.METRICS], fitted[r["model"], r["setting"]][1], r is best) for r in means]


def select_product_model(spark: SparkSession, folder: str, model_path: str | None = None,
                         out: str | None = None) -> DataFrame:
    """Compare all product classifiers on the same ten folds, each with its own scaling. The
    best one is saved, scaling included. Per-fold metrics are written."""
    rows = _compare(_matrices(spark, folder, shift=None), va.product_candidates(),
                    model_path or work_path(spark, "models", "selected"), out or work_path(spark, "model_comparison"))
    return spark.createDataFrame(rows, "model string, setting double, f1 double, accuracy double, precision double, "
                                       "recall double, test_f1 double, chosen boolean")


def tune_kernel_svm(spark: SparkSession, folder: str, model_path: str | None = None, out: str | None = None) -> DataFrame:
    """Choose kernel and penalty of the margin classifier by ten-fold F1; the best one is saved."""
    rows = _compare(_matrices(spark, folder), va.kernel_candidates(),
                    model_path or work_path(spark, "models", "kernel_svm"), out or work_path(spark, "kernel_comparison"))
    return spark.createDataFrame([(r[0], r[1], r[2], r[-2], r[-1]) for r in rows],
                                 "kernel string, C double, f1 double, test_f1 double, chosen boolean")


def grid_search_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ten-fold grid search of the forest on the training half; the best setting
    is refitted on the half and scored on the other half."""
    m, train, test = _halves(spark, folder)
    folds = m.together(ev.stratified_folds(train.drop("side"), 10)).cache()
    scores = tu.score_settings(folds, tu.grid_settings())
    spark.createDataFrame(scores).write.mode("overwrite").parquet(out or work_path(spark, "grid_scores"))
    best = tu.best_setting(scores)
    test_f1 = tu.holdout_f1(train, test, best)
    return spark.createDataFrame(
        [(best["trees"], best["depth"], best["min_split"], best["min_leaf"], best["cv_f1"], test_f1)],
        "trees int, depth int, min_split double, min_leaf int, cv_f1 double, test_f1 double")


def _first_rows(rows: DataFrame, order: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows that come first by ``u`` and ``asin``, left in their partitions; ``order`` has every row's position."""
    last = order.where(F.col("position") == n - 1).first()
    if last is None:
        return rows
    return rows.where((F.col("u") < last["u"]) | (F.col("u") == last["u"]) & (F.col("asin") <= last["asin"]))


def halving_search_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Successive halving: all settings on a small nested sample, then the best
    third on three times the rows, until one setting remains or rows run out."""
    m, train, test = _halves(spark, folder)
    n = train.count()
    ranked = train.drop("side").withColumn("u", F.xxhash64(F.lit("halving"), "asin"))
    order = with_position(ranked.select("u", "asin"), ["u", "asin"]).cache()
    settings = tu.grid_settings()
    log = []
    for rnd, (cand, rows) in enumerate(tu.halving_rounds(n, len(settings))):
        subset = _first_rows(ranked, order, rows)
        folds = m.together(ev.stratified_folds(subset, 10)).cache()
        scores = tu.score_settings(folds, settings[:cand] if rnd == 0 else settings)
        scores.sort(key=lambda s: (-s["cv_f1"], s["min_split"], s["trees"], s["depth"], s["min_leaf"]))
        for s in scores:
            log.append({**s, "round": rnd, "rows": rows})
        keep = max(1, math.ceil(len(scores) / 3))
        settings = [{k: s[k] for k in ("trees", "depth", "min_split", "min_leaf")} for s in scores[:keep]]
        folds.unpersist()
        if len(settings) == 1:
            break
    spark.createDataFrame(log).write.mode("overwrite").parquet(out or work_path(spark, "halving_rounds"))
    best = settings[0]
    test_f1 = tu.holdout_f1(train, test, best)
    return spark.createDataFrame(
        [(best["trees"], best["depth"], best["min_split"], best["min_leaf"], test_f1)],
        "trees int, depth int, min_split double, min_leaf int, test_f1 double")


def adaboost_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    m = _matrices(spark, folder)
    pred, log = en.adaboost(m.train, m.score, C=0.5, rounds=20)
    rows = [(r["round"], r["error"], r["alpha"]) for r in log]
    spark.createDataFrame(rows, "round int, error double, alpha double").write.mode("overwrite") \
        .parquet(out or work_path(spark, "adaboost_rounds"))
    return pred


def bagging_model(spark: SparkSession, folder: str) -> DataFrame:
    m = _matrices(spark, folder)
    return en.bagging(m.train, m.score, members=10, max_features=0.1, C=0.2)


def stacking_model(spark: SparkSession, folder: str) -> DataFrame:
    m = _matrices(spark, folder)
    return en.stacking(_folded_train(m, 10).cache(), m.score)


def rfe_feature_ranking(spark: SparkSession, folder: str) -> DataFrame:
    m = _matrices(spark, folder)
    return se.rfe_cv(_folded_train(m, 10).cache(), ag.SEVEN, C=0.5)
