"""Resolution of "not modified" captures in web archives.

A crawler that asks for a page again may get a 304 answer without a body. Such a
revisit stands for the latest earlier full response of the same canonical
address, if its validators agree. The resolved capture has that response's body
and its headers, updated by those of the revisit that a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Query parameters that only track visits.
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid|msclkid|phpsessid|jsessionid|sid)"
#: Headers that describe the connection or the stored body; a 304 answer doesn't change them.
FIXED_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                 "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-connection", "te",
                 "trailer", "transfer-encoding", "upgrade")
#: Seconds of capture time that are ordered together; an address with many captures is split by it.
PERIOD = 86_400


def canonical_url(url: Column | str) -> Column:
    """An address without scheme, default port, fragment and tracking, with a small-letter host and sorted query."""
    url = F.trim(F.col(url) if isinstance(url, str) else url)
    bare = F.regexp_replace(F.regexp_replace(url, "#.*$", ""), r"^(?i:https?)://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(?:80|443)$", "")
    path = F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1)
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    fields = F.array_sort(F.filter(F.split(query, "&"), lambda x: (x != "") & ~F.lower(x).rlike(f"^{TRACKING}(=|$)")))
    return F.concat(host, F.when(path == "", "/").otherwise(path),
                    F.when(F.size(fields) > 0, F.concat(F.lit("?"), F.array_join(fields, "&"))).otherwise(""))


def _small_names(headers: Column) -> Column:
    """Headers with small-letter names; of names that differ only in case the last one counts."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.aggregate(entries, F.create_map().cast("map<string,string>"), lambda done, e: F.map_concat(
        F.map_filter(done, lambda k, _: k != e["key"]), F.create_map(e["key"], e["value"])))


def latest_before(events: DataFrame, period: int = PERIOD) -> DataFrame:
    """For every revisit in ``events`` (``id``, ``address``, ``at``, ``full``) the ``source`` it stands for, or null.

    An address is ordered in periods. What the periods before had last is carried
    over from one row for each of them, so no address is ordered as a whole.
    """
    events = events.withColumn("period", F.floor(F.unix_seconds("at") / period))
    place = F.struct("at", F.col("id").alias("source"))
    per_period = events.where("full").groupBy("address", "period").agg(F.max(place).alias("last"))
    # Periods with revisits alone need a row, too.
    periods = events.select("address", "period").distinct().join(per_period, ["address", "period"], "left")
    earlier = Window.partitionBy("address").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select("address", "period", F.max("last").over(earlier).alias("carried"))
    # Only responses before a revisit's own time count, so equal times are left out.
    inside = Window.partitionBy("address", "period").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    near = events.withColumn("near", F.max(F.when(F.col("full"), place)).over(inside)).where(~F.col("full"))
    return near.join(carried, ["address", "period"], "left").select(
        "id", F.coalesce("near.source", "carried.source").alias("source"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve every revisit in ``captures``.

    ``captures`` has ``record_id`` (one per capture), ``url``, ``captured_at`` (timestamp),
    ``status`` (200 for a full response, 304 for a revisit; others are no source and
    aren't resolved), ``headers`` (map) and ``payload``. Returns a row per revisit:
    ``record_id``, ``url``, ``captured_at``, ``source_id``, ``outcome``, ``headers``
    and ``payload``. The outcome is

    * ``resolved``: the ETag agrees (a weak one, too), or without ETags the Last-Modified time,
    * ``unvalidated``: there is nothing to compare, the response is taken,
    * ``changed``: the validators differ,
    * ``missing``: there is no earlier full response, or address or time is null.

    Without a source taken, ``payload`` is null and ``headers`` are the revisit's own.
    A response of the revisit's very time isn't earlier; of responses of one time the largest
    ``record_id`` counts. A capture that is stored repeatedly counts once.
    """
    known = captures.where(F.col("url").isNotNull() & F.col("captured_at").isNotNull() & F.col("status").isin(200, 304))
    events = known.select(F.col("record_id").alias("id"), canonical_url("url").alias("address"),
                          F.col("captured_at").alias("at"), (F.col("status") == 200).alias("full"))
    sources = latest_before(events).groupBy(F.col("id").alias("record_id")).agg(F.max("source").alias("source_id"))
    revisits = captures.where("status = 304").select(
        "record_id", "url", "captured_at", _small_names(F.col("headers")).alias("own")).dropDuplicates(
        ["record_id", "url", "captured_at"])
    responses = captures.where("status = 200").select(
        F.col("record_id").alias("source_id"), _small_names(F.col("headers")).alias("stored"), "payload").dropDuplicates(["source_id"])
    joined = revisits.join(sources, "record_id", "left").join(responses, "source_id", "left")
    tag, stored_tag = (F.regexp_replace(F.col(c)["etag"], "^W/", "") for c in ("own", "stored"))
    time, stored_time = F.col("own")["last-modified"], F.col("stored")["last-modified"]
    outcome = (F.when(F.col("source_id").isNull(), "missing")
               .when(tag.isNotNull() & stored_tag.isNotNull(), F.when(tag == stored_tag, "resolved").otherwise("changed"))
               .when(time.isNotNull() & stored_time.isNotNull(), F.when(time == stored_time, "resolved").otherwise("changed"))
               .otherwise("unvalidated"))
    taken = F.col("outcome").isin("resolved", "unvalidated")
    updates = F.map_filter("own", lambda k, _: ~k.isin(*FIXED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda k, _: ~F.array_contains(F.map_keys(updates), k)), updates)
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "source_id", "outcome",
        F.when(taken, merged).otherwise(F.col("own")).alias("headers"), F.when(taken, F.col("payload")).alias("payload"))
