"""Jobs over review and product tables: statistics, matrices and hygiene.

Each job takes a session and the folder holding the tables and returns a
DataFrame. ``*_SQL`` constants state the same result in portable SQL (DuckDB
dialect, tables registered as views under their names) and serve as reference
answers in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions import aggregates as ag
from reviewlens.ml import evaluation as ev
from reviewlens.operators import partial_stats as ps
from reviewlens.operators import quality as qa
from reviewlens.operators import stats as st
from reviewlens.operators.drift import feature_drift
from reviewlens.session import work_path
from reviewlens.sources import tables as tb

LARGEST_PRODUCT = "5e0c7a91d4b2f6380a1c9e7d2b4f6a83"

# Shared SQL pieces: word count, capital ratio, votes.
_WORDS = r"len(regexp_extract_all({c}, '[^\t-\r\x1c-\x1f\x85\p{{Z}}]+'))"
_UPPER = "len(regexp_extract_all({c}, '[A-Z]')) / nullif(length({c}), 0)"
_VOTES = "coalesce(TRY_CAST(replace(vote, ',', '') AS DOUBLE), 0)"


def _stats_sql(names, where="", label_join="", label_cols="", label_group="p.awesomeness"):
    exprs = {
        "review_count": "CAST(count(r.reviewerID) AS BIGINT)",
        "verified_share": "coalesce(count(CASE WHEN r.verified AND r.reviewerID IS NOT NULL THEN 1 END)"
                          " / nullif(count(r.reviewerID), 0), 0)::DOUBLE",
        "total_votes": f"sum({_VOTES})::DOUBLE",
        "image_share": "coalesce(count(r.image) / nullif(count(r.reviewerID), 0), 0)::DOUBLE",
        "review_length": "coalesce(avg(" + _WORDS.format(c="r.reviewText") + "), 0)::DOUBLE",
        "summary_length": "coalesce(avg(" + _WORDS.format(c="r.summary") + "), 0)::DOUBLE",
        "review_upper": "coalesce(avg(" + _UPPER.format(c="r.reviewText") + "), 0)::DOUBLE",
        "summary_upper": "coalesce(avg(" + _UPPER.format(c="r.summary") + "), 0)::DOUBLE",
        "awesome_mentions": "coalesce(avg(len(regexp_extract_all(r.reviewText, '[Aa]wesome'))), 0)::DOUBLE",
    }
    cols = ",\n  ".join(f"{exprs[n]} AS {n}" for n in names)
    return (f"SELECT r.asin AS asin,\n  {cols}{label_cols}\nFROM reviews r {label_join}\n{where}"
            f"GROUP BY r.asin{', ' + label_group if label_cols else ''}")


PRODUCT_REVIEW_STATS_SQL = _stats_sql(ag.NINE)
LABELLED_PRODUCT_STATS_SQL = _stats_sql(
    ag.SEVEN, label_join="JOIN products p ON p.asin = r.asin AND p.awesomeness IS NOT NULL",
    label_cols=",\n  p.awesomeness AS awesomeness")
UNLABELLED_PRODUCT_STATS_SQL = _stats_sql(
    ag.SEVEN, label_join="JOIN products p ON p.asin = r.asin AND p.awesomeness IS NULL")


def product_review_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Nine review statistics for every product that has reviews."""
    return st.product_statistics(tb.reviews(spark, folder), ag.NINE)


def labelled_product_stats(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The training matrix (seven statistics and the label), written as Parquet."""
    matrix = st.training_matrix(tb.reviews(spark, folder), tb.products(spark, folder), ag.SEVEN)
    path = out or work_path(spark, "training_matrix")
    matrix.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unlabelled_product_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring matrix: seven statistics for unlabelled products with reviews."""
    return st.scoring_matrix(tb.reviews(spark, folder), tb.products(spark, folder), ag.SEVEN)


VERIFIED_MEAN_TIME_SQL = """
SELECT asin, avg(unixReviewTime)::DOUBLE AS mean_time FROM reviews
WHERE verified AND unixReviewTime IS NOT NULL GROUP BY asin"""


def verified_mean_time(spark: SparkSession, folder: str) -> DataFrame:
    return st.verified_mean_time(tb.reviews(spark, folder))


REVIEW_WEIGHTS_SQL = f"""
SELECT row_id, v AS votes,
  CAST(CASE WHEN v > 5 AND v < 20 THEN 2 WHEN v > 20 THEN 3 ELSE 1 END AS INTEGER) AS vote_weight,
  CAST(CASE WHEN image IS NULL THEN 1 ELSE 2 END AS INTEGER) AS image_weight
FROM (SELECT row_id, image, {_VOTES}::DOUBLE AS v FROM reviews)"""


def review_weights(spark: SparkSession, folder: str) -> DataFrame:
    return st.review_weights(tb.reviews(spark, folder))


REVIEW_TEXT_MEASURES_SQL = f"""
SELECT row_id,
  CAST({_WORDS.format(c='reviewText')} AS INTEGER) AS text_words,
  CAST({_WORDS.format(c='summary')} AS INTEGER) AS summary_words,
  ({_UPPER.format(c='reviewText')})::DOUBLE AS text_upper,
  ({_UPPER.format(c='summary')})::DOUBLE AS summary_upper,
  CAST(len(regexp_extract_all(reviewText, '[Aa]wesome')) AS INTEGER) AS awesome_count
FROM reviews"""


def review_text_measures(spark: SparkSession, folder: str) -> DataFrame:
    return st.review_text_measures(tb.reviews(spark, folder))


OFFGRID_TIME_REVIEWS_SQL = """
SELECT row_id, asin, unixReviewTime FROM reviews
WHERE unixReviewTime IS NOT NULL AND unixReviewTime % 100 <> 0"""


def offgrid_time_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews whose time is off the whole-day grid (an abandoned bot check)."""
    return qa.offgrid_time(tb.reviews(spark, folder))


HEAD_SAMPLE_SQL = "SELECT row_id, asin, reviewText FROM reviews ORDER BY row_id LIMIT 2000"


def head_sample(spark: SparkSession, folder: str, n: int = 2000) -> DataFrame:
    return qa.head_sample(tb.reviews(spark, folder), n, ["row_id", "asin", "reviewText"])


COMPLETE_REVIEW_ROWS_SQL = """
SELECT row_id, asin, reviewerID, verified, unixReviewTime, reviewText, summary FROM reviews
WHERE row_id IS NOT NULL AND asin IS NOT NULL AND reviewerID IS NOT NULL AND verified IS NOT NULL
  AND unixReviewTime IS NOT NULL AND reviewText IS NOT NULL AND summary IS NOT NULL"""


def complete_review_rows(spark: SparkSession, folder: str) -> DataFrame:
    return qa.complete_rows(tb.reviews(spark, folder), [
        "row_id", "asin", "reviewerID", "verified", "unixReviewTime", "reviewText", "summary"])


LABELLED_REVIEWS_SQL = """
SELECT r.row_id, r.asin, p.awesomeness FROM reviews r
JOIN products p ON p.asin = r.asin WHERE p.awesomeness IS NOT NULL"""


def labelled_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return qa.label_reviews(tb.reviews(spark, folder).select("row_id", "asin"),
                            tb.products(spark, folder)).select("row_id", "asin", "awesomeness")


REVIEWS_OF_PRODUCT_SQL = f"""
SELECT row_id, reviewerID, unixReviewTime, reviewText, summary FROM reviews
WHERE asin = '{LARGEST_PRODUCT}'"""


def reviews_of_product(spark: SparkSession, folder: str, asin: str = LARGEST_PRODUCT) -> DataFrame:
    return qa.reviews_of_product(tb.reviews(spark, folder), asin).select(
        "row_id", "reviewerID", "unixReviewTime", "reviewText", "summary")


TRAINING_MATRIX_BY_LABEL_SQL = """
SELECT r.asin AS asin, p.awesomeness AS awesomeness, CAST(count(r.reviewerID) AS BIGINT) AS review_count,
  coalesce(count(CASE WHEN r.verified AND r.reviewerID IS NOT NULL THEN 1 END)
    / nullif(count(r.reviewerID), 0), 0)::DOUBLE AS verified_share,
  sum(coalesce(TRY_CAST(replace(r.vote, ',', '') AS DOUBLE), 0))::DOUBLE AS total_votes
FROM reviews r JOIN products p ON p.asin = r.asin AND p.awesomeness IS NOT NULL
GROUP BY r.asin, p.awesomeness ORDER BY awesomeness, asin"""


def training_matrix_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """The training matrix delivered in ascending label, then product key."""
    m = st.training_matrix(tb.reviews(spark, folder), tb.products(spark, folder),
                           ["review_count", "verified_share", "total_votes"])
    return m.select("asin", "awesomeness", "review_count", "verified_share", "total_votes") \
        .orderBy("awesomeness", "asin")


BALANCED_CLASS_WEIGHTS_SQL = """
WITH t AS (SELECT DISTINCT p.asin, p.awesomeness FROM products p
           JOIN reviews r ON r.asin = p.asin WHERE p.awesomeness IS NOT NULL),
c AS (SELECT awesomeness, count(*) AS nc FROM t GROUP BY awesomeness)
SELECT t.asin, t.awesomeness,
  ((SELECT count(*) FROM t) / (2.0 * c.nc))::DOUBLE AS weight
FROM t JOIN c USING (awesomeness)"""


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    m = st.training_matrix(tb.reviews(spark, folder), tb.products(spark, folder), ["review_count"])
    return st.balanced_class_weights(m)


def _seven_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return st.training_matrix(tb.reviews(spark, folder), tb.products(spark, folder), ag.SEVEN)


def standardized_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The seven statistics centred and scaled to unit population deviation."""
    m = _seven_matrix(spark, folder).select(
        "asin", *[F.col(c).cast("double").alias(c) for c in ag.SEVEN])
    m = m.cache()
    return st.standardize(m, st.fit_standardizer(m, ag.SEVEN))


def sqrt_shifted_stats(spark: SparkSession, folder: str) -> DataFrame:
    m = _seven_matrix(spark, folder).select(
        "asin", *[F.col(c).cast("double").alias(c) for c in ag.SEVEN], "awesomeness")
    return st.shifted(m, ag.SEVEN, 1.0, "sqrt", check=False)


SQRT_SHIFTED_STATS_SQL = ("SELECT asin, " + ", ".join(
    f"sqrt({c} + 1)::DOUBLE AS {c}" for c in ag.SEVEN) + ", awesomeness FROM ("
    + LABELLED_PRODUCT_STATS_SQL + ")")

STANDARDIZED_STATS_SQL = ("SELECT asin, " + ", ".join(
    f"(({c} - avg({c}) OVER ()) / coalesce(nullif(stddev_pop({c}) OVER (), 0), 1))::DOUBLE AS {c}"
    for c in ag.SEVEN) + " FROM (" + LABELLED_PRODUCT_STATS_SQL + ")")


def chi2_feature_scores(spark: SparkSession, folder: str) -> DataFrame:
    m = st.training_matrix(tb.reviews(spark, folder), tb.products(spark, folder), ag.NINE)
    return st.chi2_scores(m, ag.NINE)


REVIEW_DATASET_PROFILE_SQL = """
SELECT
  (SELECT count(*) FROM reviews)::BIGINT AS review_rows,
  (SELECT count(*) FROM products)::BIGINT AS products,
  (SELECT count(awesomeness) FROM products)::BIGINT AS labelled,
  (SELECT count(*) FROM products WHERE awesomeness = 1)::BIGINT AS positive,
  (SELECT count(DISTINCT r.asin) FROM reviews r WHERE r.asin IN (SELECT asin FROM products))::BIGINT
    AS reviewed_products,
  (SELECT count(DISTINCT asin) FROM reviews WHERE verified AND reviewerID IS NOT NULL)::BIGINT
    AS verified_products,
  (SELECT count(DISTINCT reviewerID) FROM reviews)::BIGINT AS reviewers,
  (SELECT count(*) FROM reviews WHERE asin NOT IN (SELECT asin FROM products))::BIGINT AS orphan_rows"""


def review_dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return qa.dataset_profile(tb.reviews(spark, folder), tb.products(spark, folder))


DEDUP_REVIEWS_SQL = """
SELECT min(row_id) AS row_id, asin, reviewerID, verified, unixReviewTime, vote, image,
  reviewText, summary, count(*)::BIGINT AS copies
FROM reviews GROUP BY asin, reviewerID, verified, unixReviewTime, vote, image, reviewText, summary"""


def dedup_reviews(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Drop stored copies of reviews, keep the first; written as Parquet."""
    path = out or work_path(spark, "dedup_reviews")
    qa.dedup_reviews(tb.reviews(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


REVIEW_VALIDATION_REPORT_SQL = r"""
SELECT row_id, 'unknown_product' AS "check" FROM reviews WHERE asin NOT IN (SELECT asin FROM products)
UNION ALL SELECT row_id, 'bad_vote' FROM reviews
  WHERE vote IS NOT NULL AND NOT regexp_full_match(replace(vote, ',', ''), '[0-9]+')
UNION ALL SELECT row_id, 'no_text' FROM reviews
  WHERE reviewText IS NULL OR regexp_full_match(reviewText, '[\t-\r\x1c-\x1f\x85\p{Z}]*')
UNION ALL SELECT row_id, 'no_reviewer' FROM reviews WHERE reviewerID IS NULL
UNION ALL SELECT row_id, 'repeated' FROM (
  SELECT row_id, row_number() OVER (PARTITION BY asin, reviewerID, verified, unixReviewTime, vote,
    image, reviewText, summary ORDER BY row_id) AS rn FROM reviews) WHERE rn > 1"""


def review_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return qa.validation_report(tb.reviews(spark, folder), tb.products(spark, folder))


EXPORT_REVIEWS_PARTITIONED_SQL = """
SELECT r.*, p.category, p.split FROM reviews r LEFT JOIN products p ON p.asin = r.asin"""


def export_reviews_partitioned(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write reviews as Parquet folders by category and split; return the read-back."""
    path = out or work_path(spark, "reviews_by_category")
    rows = qa.with_category(tb.reviews(spark, folder), tb.products(spark, folder))
    rows.write.mode("overwrite").partitionBy("category", "split").parquet(path)
    schema = T.StructType([*tb.REVIEW_SCHEMA.fields, T.StructField("category", T.StringType()),
                           T.StructField("split", T.StringType())])
    back = spark.read.schema(schema).parquet(path)
    return back.select(*tb.REVIEW_COLUMNS, "category", "split")


# Evaluation jobs on a stand-in score: a product with at least five stored
# review rows is predicted positive.
STAND_IN_MIN_REVIEWS = 5


def _stand_in_scores(spark: SparkSession, folder: str) -> DataFrame:
    reviews = tb.reviews(spark, folder)
    rows = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("rows"))
    m = rows.join(st.labelled_products(tb.products(spark, folder)), "asin")
    return m.select("asin", "awesomeness",
                    (F.col("rows") >= STAND_IN_MIN_REVIEWS).cast("int").alias("prediction"))


_STAND_IN_SQL = """(SELECT r.asin, p.awesomeness, (count(*) >= 5)::INTEGER AS prediction
  FROM reviews r JOIN products p ON p.asin = r.asin WHERE p.awesomeness IS NOT NULL
  GROUP BY r.asin, p.awesomeness)"""

BINARY_METRICS_SQL = f"""
WITH s AS {_STAND_IN_SQL},
c AS (SELECT count(*) FILTER (WHERE awesomeness = 1 AND prediction = 1)::BIGINT AS tp,
             count(*) FILTER (WHERE awesomeness <> 1 AND prediction = 1)::BIGINT AS fp,
             count(*) FILTER (WHERE awesomeness = 1 AND prediction <> 1)::BIGINT AS fn,
             count(*) FILTER (WHERE awesomeness <> 1 AND prediction <> 1)::BIGINT AS tn FROM s)
SELECT tp, fp, fn, tn,
  coalesce(tp / nullif(tp + fp, 0), 0)::DOUBLE AS precision,
  coalesce(tp / nullif(tp + fn, 0), 0)::DOUBLE AS recall,
  coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)::DOUBLE AS f1,
  coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0)::DOUBLE AS accuracy FROM c"""


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ev.binary_metrics(_stand_in_scores(spark, folder))


ROC_AUC_SQL = f"""
WITH s AS {_STAND_IN_SQL},
t AS (SELECT count(*) FILTER (WHERE awesomeness = 1) AS P, count(*) FILTER (WHERE awesomeness <> 1) AS N FROM s),
r AS (SELECT count(*) FILTER (WHERE awesomeness = 1 AND prediction = 1) / nullif(P, 0) AS tpr,
             count(*) FILTER (WHERE awesomeness <> 1 AND prediction = 0) / nullif(N, 0) AS tnr
      FROM s, t GROUP BY P, N)
SELECT ((tpr + tnr) / 2)::DOUBLE AS auc FROM r"""


def roc_curve_points(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_points(_stand_in_scores(spark, folder), score="prediction")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_auc(_stand_in_scores(spark, folder), score="prediction")


def holdout_split(spark: SparkSession, folder: str, seed: int = 2, test_share: float = 0.5) -> DataFrame:
    m = st.training_matrix(tb.reviews(spark, folder), tb.products(spark, folder), ["review_count"])
    return ev.holdout_split(m, seed, test_share).select("asin", "side")


STRATIFIED_FOLDS_SQL = """
WITH t AS (SELECT DISTINCT p.asin, p.awesomeness FROM products p JOIN reviews r ON r.asin = p.asin
           WHERE p.awesomeness IS NOT NULL),
L AS (SELECT awesomeness AS c, (row_number() OVER (ORDER BY awesomeness) - 1) % 10 AS f FROM t),
q AS (SELECT c, f, count(*) AS a FROM L GROUP BY c, f),
cum AS (SELECT c, f, sum(a) OVER (PARTITION BY c ORDER BY f) AS hi FROM q),
rk AS (SELECT asin, awesomeness, row_number() OVER (PARTITION BY awesomeness ORDER BY asin) - 1 AS r FROM t)
SELECT rk.asin, rk.awesomeness, CAST(min(cum.f) AS INTEGER) AS fold
FROM rk JOIN cum ON cum.c = rk.awesomeness AND rk.r < cum.hi GROUP BY rk.asin, rk.awesomeness"""


def stratified_folds(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    m = st.training_matrix(tb.reviews(spark, folder), tb.products(spark, folder), ["review_count"])
    return ev.stratified_folds(m.select("asin", "awesomeness"), k)


_MONTH = "date_trunc('month', make_timestamp({t}.unixReviewTime * 1000000))::DATE"
_STATS_BY_MONTH = _stats_sql(
    ag.SEVEN, label_join=f"JOIN (SELECT DISTINCT asin, {_MONTH.format(t='reviews')} AS month FROM reviews WHERE unixReviewTime IS NOT NULL) m "
    f"ON m.asin = r.asin AND {_MONTH.format(t='r')} <= m.month",
    label_cols=f",\n  m.month AS month, count(*) FILTER (WHERE {_MONTH.format(t='r')} = m.month)::BIGINT AS new_reviews", label_group="m.month")
PRODUCT_STATS_HISTORY_SQL = f"SELECT asin, month, new_reviews, {', '.join(ag.SEVEN)} FROM ({_STATS_BY_MONTH})"


def product_stats_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every product's statistics as they stood at each month's end, written as a table.

    Models can be trained and tested on it without hindsight: later reviews never change an earlier month.
    """
    path = out or work_path(spark, "product_stats_history")
    ps.statistics_history(tb.reviews(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_ROUNDED = ", ".join(f"round({name}, 6)::DOUBLE AS {name}" for name in ag.SEVEN)
FEATURE_DRIFT_REPORT_SQL = f"""
WITH s AS (SELECT p.awesomeness IS NOT NULL AS known, {_ROUNDED}
           FROM ({_stats_sql(ag.SEVEN)}) x JOIN products p ON p.asin = x.asin),
v AS (""" + " UNION ALL ".join(f"SELECT '{name}' AS feature, known, {name} AS value FROM s" for name in ag.SEVEN) + """),
c AS (SELECT a.feature, a.value, count(*) FILTER (WHERE b.known) AS k, count(*) FILTER (WHERE NOT b.known) AS u
      FROM (SELECT DISTINCT feature, value FROM v) a JOIN v b ON b.feature = a.feature AND b.value <= a.value
      GROUP BY a.feature, a.value)
SELECT feature, max(k)::BIGINT AS labelled, max(u)::BIGINT AS unlabelled,
  (SELECT avg(value) FROM v WHERE v.feature = c.feature AND known) AS labelled_mean,
  (SELECT avg(value) FROM v WHERE v.feature = c.feature AND NOT known) AS unlabelled_mean,
  max(abs(k / (SELECT nullif(count(*), 0) FROM s WHERE known) - u / (SELECT nullif(count(*), 0) FROM s WHERE NOT known))) AS distance
FROM c GROUP BY feature"""


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How each review statistic is distributed among labelled products and among those to be scored.

    Statistics are rounded to six places, so that equal products count as equal.
    """
    stats = st.product_statistics(tb.reviews(spark, folder), ag.SEVEN)
    rounded = stats.select("asin", *[F.round(F.col(name).cast("double"), 6).alias(name) for name in ag.SEVEN])
    known = tb.products(spark, folder).select("asin", F.col(st.LABEL).isNotNull().alias("labelled"))
    return feature_drift(rounded.join(known, "asin"), ag.SEVEN)
