"""Feed jobs: parse, quarantine, de-duplicate, merge and stream the review feed.

Batch jobs read the whole feed table; streaming jobs read it as a stream and
leave their tables and checkpoints below one folder per job, so a rerun with
the same folder resumes instead of starting over.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.quality import content_key
from reviewlens.plans import models as pm
from reviewlens.session import path_exists, work_path
from reviewlens.sources import feed as fd
from reviewlens.sources import tables as tb
from reviewlens.streaming import feed as sf

MERGE_KEY = ["asin", "reviewerID", "unixReviewTime", "reviewText"]
MERGED_COLUMNS = ["origin", "source_id", "asin", "reviewerID", "verified", "unixReviewTime", "vote",
                  "reviewText", "summary"]


def parsed_feed(spark: SparkSession, folder: str) -> DataFrame:
    return fd.with_parsed(tb.review_feed(spark, folder))


def feed_rejects(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Every delivered line that cannot become a review, with the first failing
    reason (empty, malformed, missing_asin), written to a quarantine table."""
    path = quarantine or work_path(spark, "feed_quarantine")
    fd.rejects(parsed_feed(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_review_feed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed review rows from the feed: one per distinct valid line, smallest seq.

    Rejected lines go to quarantine; rows are appended to the ingested table only
    when their seq is not there yet, so a rerun adds nothing.
    """
    root = root or work_path(spark, "feed_ingest")
    parsed = parsed_feed(spark, folder).cache()
    fd.rejects(parsed).write.mode("overwrite").parquet(f"{root}/quarantine")
    rows = fd.feed_reviews(fd.first_deliveries(parsed))
    table = f"{root}/reviews"
    if path_exists(spark, table):  # also after a stop, when only some files are there
        rows = rows.join(spark.read.schema("seq long").parquet(table), "seq", "left_anti")
    rows.write.mode("append").parquet(table)
    parsed.unpersist()
    return spark.read.parquet(table).select(*fd.FEED_REVIEW_COLUMNS)


def merge_into_store(store_path: str, reviews: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Insert feed reviews not stored yet into a review store.

    A feed review matches a stored row or an earlier feed review with equal
    asin, reviewerID, unixReviewTime and reviewText (nulls equal). The store is
    created from ``reviews`` on first use; merging the same feed again inserts
    nothing because its rows then match themselves in the store.
    """
    spark = reviews.sparkSession
    if not path_exists(spark, f"{store_path}/_SUCCESS"):
        reviews.select(F.lit("reviews").alias("origin"), F.col("row_id").alias("source_id"),
                       *MERGED_COLUMNS[2:]).write.mode("overwrite").parquet(store_path)
    store = spark.read.parquet(store_path)
    keyed = feed_rows.withColumn("k", content_key(MERGE_KEY))
    first = keyed.groupBy("k").agg(F.min("seq").alias("seq"))
    candidates = keyed.join(first, ["k", "seq"])
    stored_keys = store.select(content_key(MERGE_KEY).alias("k"))
    fresh = candidates.join(stored_keys, "k", "left_anti")
    fresh.select(F.lit("feed").alias("origin"), F.col("seq").alias("source_id"),
                 *MERGED_COLUMNS[2:]).write.mode("append").parquet(store_path)
    return spark.read.parquet(store_path).select(*MERGED_COLUMNS)


def merge_feed_into_reviews(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    feed_rows = fd.feed_reviews(fd.first_deliveries(parsed_feed(spark, folder)))
    return merge_into_store(store or work_path(spark, "review_store"), tb.reviews(spark, folder),
                            feed_rows)


#: Bytes of feed files in one batch. Every batch has fixed costs, so their number must not follow the number of files.
BATCH_BYTES = 256 << 20


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return sf.feed_stream(spark, tb.table_path(folder, "review_feed"), bytes_per_trigger=BATCH_BYTES)


def stream_ingest_review_feed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    rows = sf.ingest_stream(_stream(spark, folder), root or work_path(spark, "stream_ingest"))
    return rows.select(*fd.FEED_REVIEW_COLUMNS)


def stream_daily_product_reviews(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return sf.daily_product_reviews(_stream(spark, folder), root or work_path(spark, "stream_daily"))


def stream_feed_arrival_lag(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return sf.arrival_lag(_stream(spark, folder), root or work_path(spark, "stream_lag"))


def upsert_product_stats(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return sf.upsert_stats(tb.reviews(spark, folder), _stream(spark, folder),
                           root or work_path(spark, "product_stats_table"))


def stream_score_feed(spark: SparkSession, folder: str, root: str | None = None,
                      model_path: str | None = None) -> DataFrame:
    """Rescore unlabelled products as their feed reviews arrive, with the saved
    classifier loaded once."""
    root = root or work_path(spark, "stream_score")
    path = model_path or f"{root}/model"
    if not path_exists(spark, f"{path}/metadata"):
        pm.fit_product_classifier(spark, folder, path)
    model = PipelineModel.load(path)
    return sf.score_stream(tb.reviews(spark, folder), tb.products(spark, folder),
                           _stream(spark, folder), root, model)
