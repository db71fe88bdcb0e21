"""Structured Streaming jobs over the incoming review feed.

Every job reads the feed as a stream and handles each micro-batch in
``foreachBatch``. Outputs are written to folders named by the batch id, so a
batch that is replayed after a failure overwrites its own earlier output:
together with the stream checkpoint this gives exactly-once results across
stops and restarts. Redeliveries are recognised across batches through a
ledger of content keys of every line already seen, and late lines are never
dropped: their rows simply join the totals whenever they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.operators import partial_stats as ps
from reviewlens.sources import feed as fd
from reviewlens.sources import tables as tb
from reviewlens.session import path_exists


def feed_stream(spark: SparkSession, path: str, files_per_trigger: int = 1,
                glob: str | None = None, bytes_per_trigger: int | None = None) -> DataFrame:
    """The feed table (a Parquet folder, or a single Parquet file) read as a stream.

    With ``bytes_per_trigger`` a batch takes as many files as fit in, and one at least, instead
    of a fixed number. A backlog of many small files is then worked off in few batches.

    A file source watches a folder, so a single file is read by watching its
    folder with a glob on the file's name.
    """
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hp) and fs.getFileStatus(hp).isFile():
        path, glob = hp.getParent().toString(), hp.getName()
    size = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    reader = spark.readStream.schema(tb.FEED_SCHEMA).option(*size)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def run_batches(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                available_now: bool = True):
    """Run ``handler(batch, batch_id)`` over the stream until the input is drained."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


def _batch_paths(spark: SparkSession, root: str, kind: str = "batch") -> list[tuple[int, str]]:
    """(batch id, path) of the complete batch folders below ``root``."""
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(f"{kind}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                st.getPath(), "_SUCCESS")):
            out.append((int(name.split("=", 1)[1]), st.getPath().toString()))
    return sorted(out)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    paths = [p for _, p in _batch_paths(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


class BatchTable:
    """A table to which every batch adds one folder.

    Once ``SNAPSHOT_BATCHES`` folders have gathered, ``merge`` (which must return the same
    columns) sums all earlier rows up in a snapshot, so a batch never opens more folders than that.
    """

    SNAPSHOT_BATCHES = 20

    def __init__(self, root: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.root, self.schema, self.merge = root, schema, merge

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        path = f"{self.root}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return rows.sparkSession.read.schema(self.schema).parquet(path)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of all batches before this one."""
        start, paths = 0, []
        for upto, path in _batch_paths(spark, self.root, "snapshot"):
            if upto <= batch_id:
                start, paths = upto, [path]
        paths += [path for b, path in _batch_paths(spark, self.root) if start <= b < batch_id]
        if not paths:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*paths)
        if batch_id - start < self.SNAPSHOT_BATCHES:
            return rows
        snapshot = f"{self.root}/snapshot={batch_id}"
        self.merge(rows).write.mode("overwrite").parquet(snapshot)
        return spark.read.schema(self.schema).parquet(snapshot)


def _first_copies(seen: DataFrame) -> DataFrame:
    return seen.groupBy("h1", "h2").agg(F.min(F.struct("seq", "arrived_at")).alias("first")).select("h1", "h2", "first.*")


class Ledger:
    """Content keys of all lines seen in earlier batches (valid or not), with their first-numbered copy."""

    def __init__(self, root: str):
        self.seen = BatchTable(root.rstrip("/") + "/seen", "h1 bigint, h2 bigint, seq bigint, arrived_at timestamp", _first_copies)

    def split(self, parsed: DataFrame, batch_id: int) -> DataFrame:
        """Flag ``repeat`` on lines seen before (earlier batch or smaller seq
        within this batch). A copy that arrives later but was numbered first
        holds the copy that it ``supersedes``.

        Earlier keys are first cut down to those of the batch, which are few enough to
        send to them, so the ledger itself isn't shuffled.
        """
        first = parsed.groupBy("key").agg(F.min("seq").alias("first_seq"))
        seen = self.seen.before(parsed.sparkSession, batch_id).select(F.struct("h1", "h2").alias("key"), F.struct("seq", "arrived_at").alias("copy"))
        old = seen.join(first.select("key"), "key", "left_semi").groupBy("key").agg(F.min("copy").alias("old"))
        flagged = parsed.join(first, "key").join(old, "key", "left")
        is_first = F.col("seq") == F.col("first_seq")
        return flagged.withColumns({
            "repeat": F.col("old").isNotNull() | ~is_first,
            "supersedes": F.when(is_first & (F.col("seq") < F.col("old.seq")), F.col("old"))}).drop("old", "first_seq")

    def record(self, flagged: DataFrame, batch_id: int) -> None:
        """Remember the batch's first copies."""
        fresh = flagged.where(~F.col("repeat") | F.col("supersedes").isNotNull())
        self.seen.write(fresh.select("key.h1", "key.h2", "seq", "arrived_at"), batch_id)


def run_lines(stream: DataFrame, root: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Run ``handler(lines, batch_id)`` over the parsed lines of each batch, repeats flagged."""
    ledger = Ledger(root)

    def handle(batch: DataFrame, batch_id: int):
        lines = ledger.split(fd.with_parsed(batch), batch_id).persist()
        ledger.record(lines, batch_id)
        handler(lines, batch_id)
        lines.unpersist()

    run_batches(stream, f"{root}/checkpoint", handle)


#: Lines that are the first of their text and hold a review.
NEW_REVIEW = "not repeat and reason is null"


STORE_SCHEMA = ("seq bigint, arrived_at timestamp, asin string, reviewerID string, verified boolean, "
                "unixReviewTime bigint, vote string, image array<string>, reviewText string, "
                "summary string, votes double")


def ingest_stream(stream: DataFrame, root: str) -> DataFrame:
    """Turn arriving lines into review rows: invalid lines go to quarantine,
    redeliveries are dropped, each new review is appended exactly once. Of all copies
    of a line the one with the smallest seq counts, also if it arrives last."""
    spark = stream.sparkSession

    def handle(lines: DataFrame, batch_id: int):
        fd.rejects(lines).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        rows = lines.where((~F.col("repeat") | F.col("supersedes").isNotNull()) & F.col("reason").isNull())
        lines.where("supersedes is not null").select("supersedes.seq").write.mode("overwrite").parquet(
            f"{root}/superseded/batch={batch_id}")
        rows.select(*fd.FEED_REVIEW_COLUMNS, "votes").write.mode("overwrite").parquet(
            f"{root}/rows/batch={batch_id}")

    run_lines(stream, root, handle)
    superseded = read_batches(spark, f"{root}/superseded", "seq bigint")
    return read_batches(spark, f"{root}/rows", STORE_SCHEMA).join(superseded, "seq", "left_anti")


def _utc_day(seconds: Column) -> Column:
    """The UTC day of an epoch time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def daily_product_reviews(stream: DataFrame, root: str) -> DataFrame:
    """Per-product daily review counts kept current as reviews arrive.

    Each batch writes partial counts of its new reviews; the current table
    sums the partials, so a late review adds to its day whenever it arrives.
    """
    spark = stream.sparkSession
    schema = "asin string, review_date date, reviews bigint, verified_reviews bigint, votes double"

    def handle(lines: DataFrame, batch_id: int):
        rows = lines.where(NEW_REVIEW).where("unixReviewTime is not null")
        part = rows.groupBy("asin", _utc_day(F.col("unixReviewTime")).alias("review_date")).agg(
            F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("verified")).alias("verified_reviews"),
            F.sum("votes").alias("votes"))
        part.write.mode("overwrite").parquet(f"{root}/partials/batch={batch_id}")

    run_lines(stream, root, handle)
    parts = read_batches(spark, f"{root}/partials", schema)
    return parts.groupBy("asin", "review_date").agg(
        F.sum("reviews").cast("long").alias("reviews"),
        F.sum("verified_reviews").cast("long").alias("verified_reviews"),
        F.sum("votes").alias("votes"))


def arrival_lag(stream: DataFrame, root: str) -> DataFrame:
    """Per arrival day: delivered, repeated, invalid and late lines and the
    largest arrival lag in whole days.

    If a copy arrives that was numbered before the first one so far, that one turns into a
    repeat: its batch's counts stay, and the new batch subtracts it from its day. Counts are
    kept by lag for this reason, as a largest lag can't be taken back.
    """
    spark = stream.sparkSession
    schema = "arrival_date date, lag_days bigint, lines bigint, firsts bigint, invalid bigint, late bigint, usable bigint"

    def handle(lines: DataFrame, batch_id: int):
        first = (~F.col("repeat") | F.col("supersedes").isNotNull()).cast("int")
        taken_back = lines.where("supersedes is not null").select(
            F.col("supersedes.arrived_at").alias("arrived_at"), "reason", "unixReviewTime", F.lit(0).alias("line"), F.lit(-1).alias("first"))
        counted = lines.select("arrived_at", "reason", "unixReviewTime", F.lit(1).alias("line"), first.alias("first")).unionByName(taken_back)
        valid = F.col("reason").isNull()
        lag = F.unix_seconds("arrived_at") - F.col("unixReviewTime")

        def firsts(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("first"))), F.lit(0))

        counted.groupBy(_utc_day(F.unix_seconds("arrived_at")).alias("arrival_date"),
                        F.when(valid, F.floor(lag / 86400)).alias("lag_days")).agg(
            F.sum("line").alias("lines"), F.sum("first").alias("firsts"), firsts(~valid).alias("invalid"),
            firsts(valid & (lag > 86400)).alias("late"), firsts(valid & lag.isNotNull()).alias("usable"),
        ).write.mode("overwrite").parquet(f"{root}/partials/batch={batch_id}")

    run_lines(stream, root, handle)
    sums = ("lines", "firsts", "invalid", "late", "usable")
    by_lag = read_batches(spark, f"{root}/partials", schema).groupBy("arrival_date", "lag_days").agg(*[F.sum(c).alias(c) for c in sums])
    return by_lag.groupBy("arrival_date").agg(
        F.sum("lines").alias("lines"), (F.sum("lines") - F.sum("firsts")).alias("repeats"), F.sum("invalid").alias("invalid"),
        F.sum("late").alias("late"), F.max(F.when(F.col("usable") > 0, F.col("lag_days"))).alias("max_lag_days"))


STAT_SCHEMA = ("asin string, review_rows bigint, review_count bigint, verified_count bigint, "
               "total_votes double, last_review_time bigint")


def _partial_stats(rows: DataFrame, votes) -> DataFrame:
    return rows.groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_rows"), F.count("reviewerID").alias("review_count"),
        F.count_if(F.col("verified") & F.col("reviewerID").isNotNull()).alias("verified_count"),
        F.sum(votes).alias("total_votes"), F.max("unixReviewTime").alias("last_review_time"))


def merged_stats(parts: DataFrame) -> DataFrame:
    return parts.groupBy("asin").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("review_rows", "review_count", "verified_count")],
        F.sum("total_votes").alias("total_votes"), F.max("last_review_time").alias("last_review_time"))


def upsert_stats(reviews: DataFrame, stream: DataFrame, root: str) -> DataFrame:
    """A per-product statistics table: a base from the stored reviews, then one
    delta per feed batch. Deltas are sums and maxima, so merging is associative;
    rewriting a batch's delta with the same content changes nothing."""
    spark = reviews.sparkSession
    base = f"{root}/base"
    if not path_exists(spark, f"{base}/_SUCCESS"):
        _partial_stats(reviews, tx.parse_votes("vote")).write.mode("overwrite").parquet(base)

    def handle(lines: DataFrame, batch_id: int):
        _partial_stats(lines.where(NEW_REVIEW), F.col("votes")).write.mode("overwrite").parquet(
            f"{root}/delta/batch={batch_id}")

    run_lines(stream, root, handle)
    parts = spark.read.schema(STAT_SCHEMA).parquet(base).unionByName(
        read_batches(spark, f"{root}/delta", STAT_SCHEMA))
    return merged_stats(parts)


def score_stream(reviews: DataFrame, products: DataFrame, stream: DataFrame, root: str,
                 model) -> DataFrame:
    """Rescore the unlabelled products each batch mentions with the saved model,
    from their stored reviews plus every feed review so far; the latest
    prediction per product wins.

    The stored reviews are read once, for each product's sums and counts. Batches
    add their own to those, so a batch costs as much as its lines and one row per product.
    """
    spark = reviews.sparkSession
    unlabelled = products.where(F.col("awesomeness").isNull()).select("asin")
    base = f"{root}/stored"
    if not path_exists(spark, f"{base}/_SUCCESS"):
        ps.partial_statistics(reviews, tx.parse_votes("vote")).join(unlabelled, "asin", "left_semi").write.mode("overwrite").parquet(base)
    added = BatchTable(f"{root}/added", ps.SCHEMA, ps.merged)

    def handle(lines: DataFrame, batch_id: int):
        rows = lines.where(NEW_REVIEW).join(unlabelled, "asin", "left_semi")
        new = added.write(ps.partial_statistics(rows, F.col("votes")), batch_id)
        session, touched = lines.sparkSession, new.select("asin")
        feed = ps.merged(added.before(session, batch_id).join(touched, "asin", "left_semi").unionByName(new))
        stored = session.read.schema(ps.SCHEMA).parquet(base).join(touched, "asin", "left_semi")
        known = ps.merged(stored.unionByName(feed)).select("asin", *ps.statistics())
        pred = model.transform(known).select("asin", F.col("prediction").cast("int").alias("prediction"))
        pred.join(feed.select("asin", F.col("rows").alias("feed_reviews")), "asin").withColumn("batch", F.lit(batch_id)).write.mode(
            "overwrite").parquet(f"{root}/predictions/batch={batch_id}")

    run_lines(stream, root, handle)
    preds = read_batches(spark, f"{root}/predictions",
                         "asin string, prediction int, feed_reviews bigint, batch int")
    latest = preds.groupBy("asin").agg(F.max(F.struct("batch", "feed_reviews", "prediction")).alias("l"))
    return latest.select("asin", F.col("l.feed_reviews").alias("feed_reviews"),
                         F.col("l.prediction").alias("prediction"))
