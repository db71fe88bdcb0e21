"""Product statistics as sums and counts, to which later reviews can be added.

A mean can't be updated, but the sum and the count behind it can. Every part is a
whole number or a decimal, so the order in which reviews are added changes no digit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import text as tx

_LENGTHS = {"review_length": "reviewText", "summary_length": "summary"}
_RATIOS = {"review_upper": "reviewText", "summary_upper": "summary"}

#: What is kept per product: all rows, the counted ones, votes, and a sum and a count for each text measure.
PARTS = {"rows": "bigint", "review_count": "bigint", "verified_count": "bigint", "total_votes": "double",
         **{f"{name}_sum": "bigint" for name in _LENGTHS}, **{f"{name}_sum": "decimal(38,16)" for name in _RATIOS},
         **{f"{name}_n": "bigint" for name in [*_LENGTHS, *_RATIOS]}}
SCHEMA = ", ".join(["asin string", *(f"{name} {kind}" for name, kind in PARTS.items())])


def _sums(parts: dict[str, Column]) -> list[Column]:
    return [F.coalesce(parts[name], F.lit(0)).cast(kind).alias(name) for name, kind in PARTS.items()]


def partial_statistics(reviews: DataFrame, votes: Column, keys: Sequence[str] = ("asin",)) -> DataFrame:
    """The parts of each group of reviews; ``votes`` holds a review's votes as a number."""
    measures = {**{name: tx.word_count(c) for name, c in _LENGTHS.items()},
                **{name: tx.uppercase_ratio(c).cast("decimal(17,16)") for name, c in _RATIOS.items()}}
    return reviews.groupBy(*keys).agg(*_sums({
        "rows": F.count(F.lit(1)), "review_count": F.count("reviewerID"),
        "verified_count": F.count_if(F.col("verified") & F.col("reviewerID").isNotNull()), "total_votes": F.sum(votes),
        **{f"{name}_sum": F.sum(m) for name, m in measures.items()},
        **{f"{name}_n": F.count(m) for name, m in measures.items()}}))


def merged(parts: DataFrame) -> DataFrame:
    """One row per product: its parts from all batches added up."""
    return parts.groupBy("asin").agg(*_sums({name: F.sum(name) for name in PARTS}))


def statistics() -> list[Column]:
    """The seven product statistics, as columns over the parts."""
    def share(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(0.0))

    return [F.col("review_count"), share("verified_count", "review_count").alias("verified_share"), F.col("total_votes"),
            *[share(f"{name}_sum", f"{name}_n").alias(name) for name in [*_LENGTHS, *_RATIOS]]]


def statistics_history(reviews: DataFrame) -> DataFrame:
    """Each product's statistics as they stood at the end of every month in which it was reviewed.

    Reviews are first added up by month, so the running totals only pass over a product's
    months, however many reviews it has. Reviews without a time are left out.
    """
    day = F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int"))
    months = partial_statistics(reviews.where("unixReviewTime is not null").withColumn("month", F.trunc(day, "month")),
                                tx.parse_votes("vote"), ["asin", "month"])
    so_far = Window.partitionBy("asin").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = months.select("asin", "month", F.col("rows").alias("new_reviews"), *_sums({name: F.sum(name).over(so_far) for name in PARTS}))
    return totals.select("asin", "month", "new_reviews", *statistics())
