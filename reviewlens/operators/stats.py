"""Per-product statistics and the matrices the classifiers read.

Reviews are aggregated to one row per product *before* any join: the partial
aggregate collapses even a product holding a large share of all reviews on the
map side, and the join that follows only moves one row per product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import aggregates as ag
from reviewlens.functions import resources as rs
from reviewlens.functions import text as tx

LABEL = "awesomeness"


def product_statistics(reviews: DataFrame, names: Sequence[str] = ag.NINE,
                       extra: Sequence[Column] = ()) -> DataFrame:
    """One row per product key in ``reviews`` with the named statistics.

    ``extra`` accepts further named aggregate Columns, computed in the same pass.
    """
    return reviews.groupBy("asin").agg(*ag.statistic_columns(names), *extra)


def labelled_products(products: DataFrame, label: str = LABEL) -> DataFrame:
    return products.where(F.col(label).isNotNull()).select("asin", label)


def unlabelled_products(products: DataFrame, label: str = LABEL) -> DataFrame:
    return products.where(F.col(label).isNull()).select("asin")


def training_matrix(reviews: DataFrame, products: DataFrame, names: Sequence[str] = ag.SEVEN,
                    label: str = LABEL, extra: Sequence[Column] = ()) -> DataFrame:
    """Statistics plus label for labelled products that have reviews."""
    stats = product_statistics(reviews, names, extra)
    return stats.join(labelled_products(products, label), "asin", "inner")


def scoring_matrix(reviews: DataFrame, products: DataFrame, names: Sequence[str] = ag.SEVEN,
                   label: str = LABEL, extra: Sequence[Column] = ()) -> DataFrame:
    """Statistics for unlabelled products that have reviews."""
    stats = product_statistics(reviews, names, extra)
    return stats.join(unlabelled_products(products, label), "asin", "inner")


def verified_mean_time(reviews: DataFrame) -> DataFrame:
    return (reviews.where(F.col("verified") & F.col("unixReviewTime").isNotNull())
            .groupBy("asin").agg(F.avg("unixReviewTime").alias("mean_time")))


def review_weights(reviews: DataFrame) -> DataFrame:
    votes = tx.parse_votes("vote")
    return reviews.select("row_id", votes.alias("votes"),
                          tx.vote_weight(votes).alias("vote_weight"),
                          tx.image_weight("image").alias("image_weight"))


def review_text_measures(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "row_id",
        tx.word_count("reviewText").alias("text_words"),
        tx.word_count("summary").alias("summary_words"),
        tx.uppercase_ratio("reviewText").alias("text_upper"),
        tx.uppercase_ratio("summary").alias("summary_upper"),
        tx.awesome_count("reviewText").alias("awesome_count"))


def shifted(df: DataFrame, columns: Sequence[str], shift: float = 1.0, fn: str = "sqrt",
            check: bool = True) -> DataFrame:
    """Replace each column by f(x + shift); raise if a value leaves f's domain."""
    if check and fn in ("sqrt", "log") and columns:
        low = df.agg(F.min(F.least(*[F.col(c).cast("double") for c in columns]))
                     if len(columns) > 1 else F.min(F.col(columns[0]).cast("double"))).first()[0]
        if low is not None and low + shift < (0 if fn == "sqrt" else 1e-300):
            raise ValueError(f"{fn} shift by {shift} needs values >= {-shift}, found {low}")
    return df.select(*[tx.shift_transform(c, shift, fn).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def fit_standardizer(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column (deviation 0 becomes 1)."""
    row = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        mean = row[f"m_{i}"] or 0.0
        sd = row[f"s_{i}"]
        out[c] = (float(mean), float(sd) if sd else 1.0)
    return out


def standardize(df: DataFrame, scaling: dict[str, tuple[float, float]]) -> DataFrame:
    return df.select(*[((F.col(c) - F.lit(scaling[c][0])) / F.lit(scaling[c][1])).alias(c)
                       if c in scaling else F.col(c) for c in df.columns])


def class_counts(df: DataFrame, label: str = LABEL, limit: int = 1000) -> dict:
    """Rows per label value; the label set is small by nature and checked."""
    return dict(rs.fetch_bounded(df.groupBy(label).count(), [label, "count"], limit))


def balanced_class_weights(matrix: DataFrame, label: str = LABEL) -> DataFrame:
    """weight = n / (2 * n_c) for each row's label c, also with one label alone."""
    counts = class_counts(matrix, label)
    n = sum(counts.values())
    expr = None
    for c, nc in sorted(counts.items()):
        w = F.lit(n / (2 * nc))
        expr = F.when(F.col(label) == c, w) if expr is None else expr.when(F.col(label) == c, w)
    weight = expr if expr is not None else F.lit(None).cast("double")
    return matrix.select("asin", label, weight.cast("double").alias("weight"))


def chi2_scores(matrix: DataFrame, features: Sequence[str], label: str = LABEL,
                shift: float = 1.0) -> DataFrame:
    """Chi-squared score of each non-negative feature against the class.

    Observed is the sum of (value + shift) per class; expected is the class's
    share of rows times the feature's total. Only one small row per
    (feature, class) leaves the map side.
    """
    stack = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE) + {shift}" for f in features)
    long = matrix.select(label, F.expr(f"stack({len(features)}, {stack}) AS (feature, f)"))
    per = long.groupBy("feature", label).agg(F.sum("f").alias("o"), F.count(F.lit(1)).alias("rows"))
    tot = per.groupBy("feature").agg(F.sum("o").alias("total"), F.sum("rows").alias("n"))
    joined = per.join(tot, "feature")
    term = joined.select("feature", (F.col("rows") / F.col("n") * F.col("total")).alias("e"), "o")
    scores = term.groupBy("feature").agg(
        F.sum(F.try_divide((F.col("o") - F.col("e")) ** 2, F.col("e"))).alias("score"))
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("score"), F.asc("feature"))
    return scores.select("feature", "score", F.row_number().over(w).cast("int").alias("rank"))
