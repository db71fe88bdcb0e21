"""Text jobs against reference SQL, plus properties of the sentiment jobs."""

import os
import random

import pytest
from pyspark.sql import functions as F

from sql_results import assert_same, duck
from reviewlens.functions import text as tx
from reviewlens.plans import text as X

NAMES = ["fold_texts", "sentence_split", "star_hint_summaries", "replace_polar_terms",
         "review_tokens_folded", "text_cache_folded", "product_corpus", "term_counts",
         "top_ngrams_by_label", "top_terms_by_label", "class_exclusive_terms", "idf_weights",
         "review_tfidf", "product_tfidf"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    if not os.path.isdir(folder):
        pytest.skip("table copy not present")
    assert_same(getattr(X, name)(spark, folder), duck(folder), getattr(X, name.upper() + "_SQL"))


def test_scalar_cases(spark):
    df = spark.createDataFrame([("Don't re-buy!", "good goods bad", "a good", "a. b! ")],
                               "a string, b string, c string, d string")
    r = df.select(tx.fold_text("a").alias("f"),
                  tx.replace_polar_terms("b", ["good"], ["bad"]).alias("p"),
                  tx.replace_polar_terms("c", ["good", "best"], []).alias("q"),
                  tx.split_sentences("d").alias("s"),
                  tx.split_sentences(F.lit("")).alias("e"),
                  tx.vote_weight(F.lit(20.0)).alias("w20"),
                  tx.vote_weight(F.lit(19.0)).alias("w19"),
                  tx.vote_weight(F.lit(21.0)).alias("w21")).first()
    assert r["f"] == "dont rebuy"
    assert r["p"] == "good love best awesomes terrible disgusting awful"
    assert r["q"] == "a love love best awesome awesome"
    assert r["s"] == ["a", "b", ""] and r["e"] == [""]
    assert (r["w20"], r["w19"], r["w21"]) == (1, 2, 3)


def test_cased_tokens_part_clitics(spark):
    df = spark.createDataFrame([("It's fine, I'm sure they'll say don't. O'Neill's rock-n-roll...",)], "t string")
    assert df.select(tx.cased_tokens("t")).first()[0] == [
        "It", "'s", "fine", ",", "I", "'m", "sure", "they", "'ll", "say", "do", "n't", ".", "O'Neill", "'s", "rock-n-roll", "..."]


def test_sentence_sentiment_job(spark, sf001):
    s = X.sentence_sentiment(spark, sf001)
    assert s.where((F.col("compound") < -1) | (F.col("compound") > 1)).count() == 0
    pieces = X.sentence_split(spark, sf001).count()
    nulls = spark.read.parquet(f"{sf001}/reviews.parquet").where("reviewText IS NULL").count()
    assert s.count() == pieces + nulls


def test_product_sentiment_jobs(spark, sf001):
    n = spark.read.parquet(f"{sf001}/reviews.parquet").select("asin").distinct().count()
    for job in (X.product_mean_sentiment, X.product_weighted_sentiment, X.product_corpus_sentiment):
        assert job(spark, sf001).count() == n
    bins = X.sentiment_scatter_bins(spark, sf001)
    assert bins.where((F.col("review_bin") < 0) | (F.col("review_bin") > 9)).count() == 0
