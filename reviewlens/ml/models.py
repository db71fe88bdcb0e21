"""Binary product classifiers on MLlib.

Margin-based models are stated as ``0.5 |w|^2 + C * sum(loss)``; MLlib
minimises ``mean(loss) + regParam / 2 |w|^2``, so ``regParam = 1 / (C * n)``
with standardization off gives the same optimum (the intercept is not
penalised). Class-1 probabilities and margins are read from the model's
output vectors with ``vector_to_array``.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression, NaiveBayes,
    RandomForestClassifier)
from pyspark.ml.feature import PolynomialExpansion, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42


def reg_param(C: float, n: float) -> float:
    """regParam for a penalty C on a loss summed over rows of total weight n."""
    return 1.0 / (C * n) if n > 0 else 1.0 / C


def linear_svc(C: float, n: float, tol: float = 1e-4, max_iter: int = 2000,
               weight_col: str | None = None, features: str = "features") -> LinearSVC:
    svc = LinearSVC(featuresCol=features, labelCol="label", regParam=reg_param(C, n), tol=tol,
                    maxIter=max_iter, standardization=False, fitIntercept=True)
    if weight_col:
        svc.setWeightCol(weight_col)
    return svc


def logistic(C: float, n: float, max_iter: int = 500, elastic_net: float = 0.0) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param(C, n),
                              elasticNetParam=elastic_net, maxIter=max_iter, standardization=False,
                              family="binomial")


def gaussian_nb() -> NaiveBayes:
    return NaiveBayes(featuresCol="features", labelCol="label", modelType="gaussian")


def decision_tree(n: int, depth: int = 5, min_leaf_share: float = 0.01, impurity: str = "gini",
                  max_bins: int = 256) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="features", labelCol="label", impurity=impurity,
                                  maxDepth=depth, minInstancesPerNode=max(1, math.ceil(min_leaf_share * n)),
                                  maxBins=max_bins, seed=SEED)


def random_forest(trees: int = 100, depth: int | None = None, min_leaf: int = 2,
                  impurity: str = "entropy", max_bins: int = 64, seed: int = SEED,
                  features: str = "features") -> RandomForestClassifier:
    """Unlimited depth maps to MLlib's largest allowed depth (30)."""
    return RandomForestClassifier(featuresCol=features, labelCol="label", numTrees=trees,
                                  maxDepth=30 if depth is None else min(depth, 30),
                                  minInstancesPerNode=min_leaf, impurity=impurity,
                                  featureSubsetStrategy="sqrt", bootstrap=True,
                                  maxBins=max_bins, seed=seed)


def gradient_boosting(rounds: int = 100, rate: float = 0.1, depth: int = 4,
                      min_leaf: int = 20) -> GBTClassifier:
    """Depth 4 keeps every tree within 16 leaves (MLlib has no leaf cap)."""
    return GBTClassifier(featuresCol="features", labelCol="label", maxIter=rounds, stepSize=rate,
                         maxDepth=depth, minInstancesPerNode=min_leaf, lossType="logistic",
                         maxBins=64, seed=SEED)


def poly_svc(C: float, n: float, degree: int = 4) -> Pipeline:
    """Polynomial-kernel margin classifier as an explicit feature map: scale the
    features, expand to all monomials up to ``degree``, fit a linear SVC."""
    return Pipeline(stages=[
        StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
        PolynomialExpansion(inputCol="scaled", outputCol="expanded", degree=degree),
        linear_svc(C, n, features="expanded"),
    ])


def class1(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


def scored(model, df: DataFrame, probability: bool = True) -> DataFrame:
    """asin, probability (class 1), prediction (1 when probability > 0.5)."""
    out = model.transform(df)
    if probability:
        p = class1("probability")
        return out.select("asin", p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))
    return out.select("asin", F.col("prediction").cast("int").alias("prediction"))


def margins(model, df: DataFrame) -> DataFrame:
    out = model.transform(df)
    m = class1("rawPrediction")
    return out.select("asin", m.alias("margin"), (m > 0).cast("int").alias("prediction"))


def save(model, path: str) -> str:
    model.write().overwrite().save(path)
    return path
