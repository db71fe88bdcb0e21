"""Review-table hygiene: copies, validation flags, profiles and simple views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.operators.stats import LABEL, labelled_products
from reviewlens.sources.tables import REVIEW_COLUMNS

CONTENT_COLUMNS = [c for c in REVIEW_COLUMNS if c != "row_id"]


def content_key(columns: Sequence[str] = CONTENT_COLUMNS):
    """A 128-bit fingerprint of a review's content (every column but row_id).

    Null flags are hashed too, so a null list and an empty list differ.
    """
    parts = []
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
        if c == "image":  # hashes skip nulls inside lists
            parts.append(F.transform(c, lambda x: x.isNull()))
    return F.struct(F.xxhash64(*parts).alias("h1"),
                    F.xxhash64(F.lit("copy-key"), *parts).alias("h2"))


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """One row per group of exact copies: the first stored copy plus ``copies``.

    Grouping on the content itself is exact; the partial aggregate collapses a
    hot group of copies on the map side.
    """
    return (reviews.groupBy(*CONTENT_COLUMNS)
            .agg(F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("copies"))
            .select(*REVIEW_COLUMNS, "copies"))


def repeated_rows(reviews: DataFrame) -> DataFrame:
    """row_id of every copy that has an earlier stored copy."""
    keyed = reviews.select("row_id", content_key().alias("k"))
    first = keyed.groupBy("k").agg(F.min("row_id").alias("first_id"))
    return keyed.join(first, "k").where(F.col("row_id") != F.col("first_id")).select("row_id")


def validation_report(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row per review and failed check: unknown_product, bad_vote, no_text,
    repeated, no_reviewer."""
    known = products.select("asin").distinct()
    unknown = (reviews.select("row_id", "asin").join(known, "asin", "left_anti")
               .select("row_id", F.lit("unknown_product").alias("check")))
    digits = F.regexp_replace(F.col("vote"), ",", "").rlike(r"^[0-9]+\z")
    blank = F.col("reviewText").isNull() | F.col("reviewText").rlike(rf"^[{tx.WHITESPACE_CLASS}]*$")
    flags = reviews.select("row_id", F.explode(F.array_compact(F.array(
        F.when(F.col("vote").isNotNull() & ~digits, F.lit("bad_vote")),
        F.when(blank, F.lit("no_text")),
        F.when(F.col("reviewerID").isNull(), F.lit("no_reviewer"))))).alias("check"))
    repeated = repeated_rows(reviews).select("row_id", F.lit("repeated").alias("check"))
    return unknown.unionByName(flags).unionByName(repeated)


def dataset_profile(reviews: DataFrame, products: DataFrame, label: str = LABEL) -> DataFrame:
    """One row of dataset counts, assembled from partial aggregates by union."""
    cols = ["review_rows", "products", "labelled", "positive", "reviewed_products",
            "verified_products", "reviewers", "orphan_rows"]

    def part(df: DataFrame, **values) -> DataFrame:
        return df.select(*[(values[c] if c in values else F.lit(None)).cast("long").alias(c)
                           for c in cols])

    per_product = reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.when(F.col("verified") & F.col("reviewerID").isNotNull(), 1).otherwise(0)).alias("ver"))
    known = products.select("asin", F.lit(1).alias("known"))
    reviewed = per_product.join(known, "asin", "left")
    p1 = part(reviewed.agg(
        F.sum("rows").alias("a"),
        F.count(F.col("known")).alias("b"),
        F.sum("ver").alias("c"),
        F.sum(F.when(F.col("known").isNull(), F.col("rows")).otherwise(0)).alias("d")),
        review_rows=F.coalesce(F.col("a"), F.lit(0)), reviewed_products=F.col("b"),
        verified_products=F.coalesce(F.col("c"), F.lit(0)),
        orphan_rows=F.coalesce(F.col("d"), F.lit(0)))
    p2 = part(products.agg(F.count(F.lit(1)).alias("a"), F.count(label).alias("b"),
                           F.count(F.when(F.col(label) == 1, 1)).alias("c")),
              products=F.col("a"), labelled=F.col("b"), positive=F.col("c"))
    reviewers = reviews.where(F.col("reviewerID").isNotNull()).select("reviewerID").distinct()
    p3 = part(reviewers.agg(F.count(F.lit(1)).alias("a")), reviewers=F.col("a"))
    stacked = p1.unionByName(p2).unionByName(p3)
    return stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in cols])


def complete_rows(reviews: DataFrame, columns: Sequence[str]) -> DataFrame:
    return reviews.select(*columns).na.drop(how="any")


def head_sample(reviews: DataFrame, n: int = 2000, columns: Sequence[str] = REVIEW_COLUMNS) -> DataFrame:
    """The ``n`` reviews with the smallest row_id (a per-task top-n, then a merge)."""
    return reviews.select(*columns).orderBy("row_id").limit(n)


def reviews_of_product(reviews: DataFrame, asin: str) -> DataFrame:
    return reviews.where(F.col("asin") == F.lit(asin))


def offgrid_time(reviews: DataFrame, modulus: int = 100) -> DataFrame:
    t = F.col("unixReviewTime")
    return reviews.where(t.isNotNull() & (F.pmod(t, F.lit(modulus)) != 0)).select(
        "row_id", "asin", "unixReviewTime")


def label_reviews(reviews: DataFrame, products: DataFrame, label: str = LABEL) -> DataFrame:
    return reviews.join(labelled_products(products, label), "asin", "inner")


def with_category(reviews: DataFrame, products: DataFrame) -> DataFrame:
    return reviews.join(products.select("asin", "category", "split"), "asin", "left").select(
        *REVIEW_COLUMNS, "category", "split")
