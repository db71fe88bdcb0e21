"""Statistics, matrices and hygiene jobs against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from sql_results import assert_same, duck
from reviewlens.plans import statistics as S

CASES = [
    ("product_review_stats", S.PRODUCT_REVIEW_STATS_SQL),
    ("labelled_product_stats", S.LABELLED_PRODUCT_STATS_SQL),
    ("unlabelled_product_stats", S.UNLABELLED_PRODUCT_STATS_SQL),
    ("verified_mean_time", S.VERIFIED_MEAN_TIME_SQL),
    ("review_weights", S.REVIEW_WEIGHTS_SQL),
    ("review_text_measures", S.REVIEW_TEXT_MEASURES_SQL),
    ("offgrid_time_reviews", S.OFFGRID_TIME_REVIEWS_SQL),
    ("head_sample", S.HEAD_SAMPLE_SQL),
    ("complete_review_rows", S.COMPLETE_REVIEW_ROWS_SQL),
    ("labelled_reviews", S.LABELLED_REVIEWS_SQL),
    ("reviews_of_product", S.REVIEWS_OF_PRODUCT_SQL),
    ("training_matrix_by_label", S.TRAINING_MATRIX_BY_LABEL_SQL),
    ("balanced_class_weights", S.BALANCED_CLASS_WEIGHTS_SQL),
    ("sqrt_shifted_stats", S.SQRT_SHIFTED_STATS_SQL),
    ("standardized_stats", S.STANDARDIZED_STATS_SQL),
    ("review_dataset_profile", S.REVIEW_DATASET_PROFILE_SQL),
    ("dedup_reviews", S.DEDUP_REVIEWS_SQL),
    ("review_validation_report", S.REVIEW_VALIDATION_REPORT_SQL),
    ("export_reviews_partitioned", S.EXPORT_REVIEWS_PARTITIONED_SQL),
    ("binary_metrics", S.BINARY_METRICS_SQL),
    ("roc_auc", S.ROC_AUC_SQL),
    ("stratified_folds", S.STRATIFIED_FOLDS_SQL),
    ("product_stats_history", S.PRODUCT_STATS_HISTORY_SQL),
    ("feature_drift_report", S.FEATURE_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, sf):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf) if sf != "odd" else \
        os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")) else \
        os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables")
    df = getattr(S, name)(spark, folder)
    assert_same(df, duck(folder), sql)


def test_training_matrix_order(spark, sf001):
    rows = S.training_matrix_by_label(spark, sf001).collect()
    keys = [(r["awesomeness"], r["asin"]) for r in rows]
    assert keys == sorted(keys)


def test_export_rerun_replaces(spark, sf0001, tmp_path):
    out = str(tmp_path / "export")
    a = S.export_reviews_partitioned(spark, sf0001, out).count()
    b = S.export_reviews_partitioned(spark, sf0001, out).count()
    assert a == b == spark.read.parquet(f"{sf0001}/reviews.parquet").count()


def test_stratified_fold_sizes(spark, sf001):
    folds = S.stratified_folds(spark, sf001)
    n = folds.count()
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 10
    assert all(abs(s - n / 10) < 1 + 2 for s in sizes)


def test_roc_points_for_hard_labels(spark, sf001):
    pts = S.roc_curve_points(spark, sf001).orderBy("point").collect()
    assert pts[0]["fpr"] == 0.0 and pts[0]["tpr"] == 0.0
    assert pts[-1]["fpr"] == 1.0 and pts[-1]["tpr"] == 1.0
    assert 2 <= len(pts) <= 3


def test_chi2_ranks(spark, sf001):
    rows = S.chi2_feature_scores(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 10))
    scores = [r["score"] for r in rows]
    assert scores == sorted(scores, reverse=True)


def test_later_reviews_leave_earlier_months_alone(spark, sf001):
    from reviewlens.operators.partial_stats import statistics_history
    from reviewlens.sources import tables as tb
    reviews = tb.reviews(spark, sf001)
    cut = "2016-01-01"
    whole = statistics_history(reviews).where(F.col("month") < cut).collect()
    early = statistics_history(reviews.where(F.timestamp_seconds("unixReviewTime") < cut).repartition(7)).collect()
    assert early and sorted(whole) == sorted(early)


def test_drift_of_shifted_equal_and_missing_groups(spark):
    from reviewlens.operators.drift import feature_drift
    rows = spark.createDataFrame([(i % 2 == 0, float(i % 2), 5) for i in range(40)], "labelled boolean, moved double, same int")
    got = {r["feature"]: r for r in feature_drift(rows, ["same", "moved"]).collect()}
    assert (got["moved"]["distance"], got["same"]["distance"]) == (1.0, 0.0)
    assert tuple(got["moved"])[1:5] == (20, 20, 0.0, 1.0)
    alone = feature_drift(rows.where("labelled"), ["moved"]).first()
    assert tuple(alone) == ("moved", 20, 0, 0.0, None, None)
    assert tuple(feature_drift(rows.where("false"), ["moved"]).first()) == ("moved", 0, 0, None, None, None)
