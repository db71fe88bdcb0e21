"""Per-product aggregate expressions.

All statistics are plain aggregate Columns so any subset shares one
``groupBy("asin").agg(...)``: one shuffle with map-side partial aggregation,
which also absorbs a product holding a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions import text as tx


def review_count() -> Column:
    """Rows with a non-null reviewer (not rows, not distinct reviewers)."""
    return F.count("reviewerID")


def _share(numerator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator.cast("double"), review_count()), F.lit(0.0))


def verified_share() -> Column:
    return _share(F.count(F.when(F.col("verified") & F.col("reviewerID").isNotNull(), 1)))


def total_votes() -> Column:
    return F.sum(tx.parse_votes("vote"))


def image_share() -> Column:
    """Rows with an image over the review count; may exceed 1."""
    return _share(F.count(F.when(tx.has_image("image"), 1)))


def mean_word_count(col: str) -> Column:
    return F.coalesce(F.avg(tx.word_count(col)), F.lit(0.0))


def mean_uppercase_ratio(col: str) -> Column:
    return F.coalesce(F.avg(tx.uppercase_ratio(col)), F.lit(0.0))


def mean_awesome_mentions() -> Column:
    return F.coalesce(F.avg(tx.awesome_count("reviewText")), F.lit(0.0))


STATISTICS = {
    "review_count": review_count,
    "verified_share": verified_share,
    "total_votes": total_votes,
    "image_share": image_share,
    "review_length": lambda: mean_word_count("reviewText"),
    "summary_length": lambda: mean_word_count("summary"),
    "review_upper": lambda: mean_uppercase_ratio("reviewText"),
    "summary_upper": lambda: mean_uppercase_ratio("summary"),
    "awesome_mentions": mean_awesome_mentions,
}

# The seven statistics the product classifiers train on, in matrix order.
SEVEN = ["review_count", "verified_share", "total_votes", "review_length",
         "summary_length", "review_upper", "summary_upper"]

# Every statistic, in the order of the full product profile.
NINE = ["review_count", "verified_share", "total_votes", "image_share", "review_length",
        "summary_length", "review_upper", "summary_upper", "awesome_mentions"]


def statistic_columns(names: Sequence[str]) -> list[Column]:
    out = []
    for name in names:
        if name not in STATISTICS:
            raise ValueError(f"unknown statistic {name!r}")
        out.append(STATISTICS[name]().alias(name))
    return out
