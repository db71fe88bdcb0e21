"""How far the products to be scored differ from those that a model learns from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.ordering import with_position


def feature_drift(products: DataFrame, features: Sequence[str], labelled: str = "labelled") -> DataFrame:
    """Compare each feature's distribution between products with and without a label.

    ``distance`` is the largest gap between the two cumulative distributions (0: alike, 1: apart).
    It is null, like the mean of the missing side, if either side has no products.

    Equal values are counted together first. All features then share one distributed order;
    as each product has one value of each feature, the running totals start
    at a known number for every feature.
    """
    spark = products.sparkSession
    names = spark.createDataFrame(list(enumerate(features)), "i int, feature string")
    stack = ", ".join(f"{i}, cast(`{name}` as double)" for i, name in enumerate(features))
    values = products.select(F.col(labelled).alias("known"), F.expr(f"stack({len(features)}, {stack}) as (i, value)"))
    counts = values.groupBy("i", "value").agg(F.count_if("known").alias("a"), F.count_if(~F.col("known")).alias("b"))
    running = with_position(counts, ["i", "value"], sums=("a", "b"))
    sizes = running.groupBy("i").agg(
        F.sum("a").alias("labelled"), F.sum("b").alias("unlabelled"),
        F.try_divide(F.sum(F.col("a") * F.col("value")), F.sum("a")).alias("labelled_mean"),
        F.try_divide(F.sum(F.col("b") * F.col("value")), F.sum("b")).alias("unlabelled_mean"))

    def reached(side: str, size: str):
        return F.try_divide((F.col(f"{side}_running") - F.col("i") * F.col(size)).cast("double"), F.col(size))

    gaps = running.join(F.broadcast(sizes), "i").groupBy("i").agg(
        F.max(F.abs(reached("a", "labelled") - reached("b", "unlabelled"))).alias("distance"))
    return names.join(sizes, "i", "left").join(gaps, "i", "left").select(
        "feature", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("labelled", "unlabelled")],
        "labelled_mean", "unlabelled_mean", "distance")
