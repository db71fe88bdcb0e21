"""Typed readers for the review tables.

Every table is one Parquet dataset below a folder: ``<folder>/<name>.parquet``.
Readers pass the explicit schema so nothing is inferred at scale, and callers
select only the columns they need so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("asin", T.StringType(), False),
    T.StructField("reviewerID", T.StringType(), True),
    T.StructField("verified", T.BooleanType(), True),
    T.StructField("unixReviewTime", T.LongType(), True),
    T.StructField("vote", T.StringType(), True),
    T.StructField("image", T.ArrayType(T.StringType()), True),
    T.StructField("reviewText", T.StringType(), True),
    T.StructField("summary", T.StringType(), True),
])

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]

PRODUCT_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("split", T.StringType(), False),
    T.StructField("awesomeness", T.IntegerType(), True),
])

FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("line", T.StringType(), False),
])

VALENCE_SCHEMA = T.StructType([
    T.StructField("term", T.StringType(), False),
    T.StructField("valence", T.DoubleType(), False),
])

MODIFIER_SCHEMA = T.StructType([
    T.StructField("term", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
])

STOP_SCHEMA = T.StructType([T.StructField("word", T.StringType(), False)])

LEMMA_SCHEMA = T.StructType([
    T.StructField("form", T.StringType(), False),
    T.StructField("lemma", T.StringType(), False),
])

SCHEMAS = {
    "reviews": REVIEW_SCHEMA,
    "products": PRODUCT_SCHEMA,
    "review_feed": FEED_SCHEMA,
    "valence_terms": VALENCE_SCHEMA,
    "valence_modifiers": MODIFIER_SCHEMA,
    "stop_words": STOP_SCHEMA,
    "lemma_forms": LEMMA_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of the review dataset with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews")


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products")


def review_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_feed")


class Resources:
    """The language resources the text jobs read, loaded lazily from a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def stop_words(self) -> DataFrame:
        return read_table(self.spark, self.folder, "stop_words")

    @property
    def lemma_forms(self) -> DataFrame:
        return read_table(self.spark, self.folder, "lemma_forms")

    @property
    def valence_terms(self) -> DataFrame:
        return read_table(self.spark, self.folder, "valence_terms")

    @property
    def valence_modifiers(self) -> DataFrame:
        return read_table(self.spark, self.folder, "valence_modifiers")
