"""Parsing and validating delivered review-feed lines.

A line is trimmed of white space (carriage returns included) and parsed with
Spark's VARIANT JSON parser, which keeps each value's JSON type, so a number
in a string field, an ``"None"`` image or a digit-string time can each be
handled as the review schema requires. Everything stays a Column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import text as tx

FEED_REVIEW_COLUMNS = ["seq", "arrived_at", "asin", "reviewerID", "verified", "unixReviewTime",
                       "vote", "image", "reviewText", "summary"]

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def trimmed(line: Column | str = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, rf"^[{tx.WHITESPACE_CLASS}]+|[{tx.WHITESPACE_CLASS}]+$", "")


def _single_value(t: Column) -> Column:
    """True when the text holds exactly one JSON value and nothing after it.

    The parser ignores what follows a value. Inside a list, text that goes on is
    an error or a second element; inside an object, one that closes the list is an error.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    return listed.isNotNull() & named.isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull()


def _type(v: Column, path: str) -> Column:
    """JSON type name of the value at ``path`` (null when absent)."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _get(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


def with_parsed(feed: DataFrame) -> DataFrame:
    """Add trimmed text ``t``, its content key, a reject ``reason`` (null when
    valid) and the typed review fields."""
    out = feed.withColumn("t", trimmed("line"))
    out = out.withColumn("key", F.struct(F.xxhash64("t").alias("h1"),
                                         F.xxhash64(F.lit("feed-line"), "t").alias("h2")))
    out = out.withColumn("__v", F.try_parse_json("t"))
    v = F.col("__v")
    is_object = F.schema_of_variant(v).startswith("OBJECT") & _single_value(F.col("t"))
    asin_type = _type(v, "$.asin")
    asin = F.lower(trimmed(_get(v, "$.asin", "string")))
    reason = (F.when(F.col("t") == "", F.lit("empty"))
              .when(v.isNull() | ~F.coalesce(is_object, F.lit(False)), F.lit("malformed"))
              .when(F.coalesce(asin_type != "STRING", F.lit(True)) | (asin == ""), F.lit("missing_asin")))
    out = out.withColumn("reason", reason)

    def string_field(path):
        return F.when(_type(v, path) == "STRING", _get(v, path, "string"))

    time_type = _type(v, "$.unixReviewTime")
    time_text = _get(v, "$.unixReviewTime", "string")
    unix_time = (F.when(time_type.isin(*_INTEGER_TYPES), _get(v, "$.unixReviewTime", "bigint"))
                 .when((time_type == "STRING") & time_text.rlike("^[0-9]+$"), time_text.try_cast("bigint")))
    vote_type = _type(v, "$.vote")
    vote = (F.when(vote_type == "STRING", _get(v, "$.vote", "string"))
            .when(vote_type.isin(*_INTEGER_TYPES) | vote_type.startswith("DECIMAL")
                  | vote_type.isin("DOUBLE", "FLOAT"),
                  _get(v, "$.vote", "bigint").cast("string")))
    out = out.select(
        *[c for c in feed.columns], "t", "key", "reason",
        F.when(F.col("reason").isNull(), asin).alias("asin"),
        string_field("$.reviewerID").alias("reviewerID"),
        F.when(_type(v, "$.verified") == "BOOLEAN", _get(v, "$.verified", "boolean")).alias("verified"),
        unix_time.alias("unixReviewTime"),
        vote.alias("vote"),
        F.when(_type(v, "$.image").startswith("ARRAY"), _get(v, "$.image", "array<string>")).alias("image"),
        string_field("$.reviewText").alias("reviewText"),
        string_field("$.summary").alias("summary"),
        F.when(vote_type == "STRING", tx.parse_votes(_get(v, "$.vote", "string")))
        .when(vote_type.isNotNull() & (vote_type != "VOID"), F.coalesce(_get(v, "$.vote", "double"),
                                                                         F.lit(0.0)))
        .otherwise(F.lit(0.0)).alias("votes"))
    return out


def rejects(parsed: DataFrame) -> DataFrame:
    """Every delivered line (redeliveries included) that cannot become a review."""
    return parsed.where(F.col("reason").isNotNull()).select("seq", "source", "reason")


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """Valid lines, one per distinct trimmed text: the copy with the smallest seq.

    The minimum is a partial aggregate on a 128-bit content key, so a line
    redelivered many times is collapsed on the map side.
    """
    valid = parsed.where(F.col("reason").isNull())
    keep = [c for c in valid.columns if c not in ("key",)]
    first = valid.groupBy("key").agg(F.min(F.struct(*keep)).alias("r"))
    return first.select("key", "r.*")


def feed_reviews(parsed_first: DataFrame) -> DataFrame:
    return parsed_first.select(*FEED_REVIEW_COLUMNS)
