"""Feed parsing against Python's JSON parser, and batch-versus-stream equality."""

import json
import os

from pyspark.sql import functions as F

from reviewlens.plans import feed as P
from reviewlens.sources import feed as fd
from reviewlens.sources import tables as tb
from reviewlens.streaming import feed as sf

PY_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _reason(line):
    t = line.strip(PY_WS)
    if t == "":
        return "empty"
    try:
        obj = json.loads(t)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    a = obj.get("asin")
    if not isinstance(a, str) or a.strip(PY_WS) == "":
        return "missing_asin"
    return None


def test_rejects_match_python_json(spark, sf001):
    feed = tb.review_feed(spark, sf001)
    want = {r["seq"]: _reason(r["line"]) for r in feed.collect()}
    want = {k: v for k, v in want.items() if v}
    got = {r["seq"]: r["reason"] for r in fd.rejects(fd.with_parsed(feed)).collect()}
    assert got == want


def test_reject_cases(spark):
    # Made-up feed lines covering each rejection reason.
    lines = ['  \r', '{"asin": "x"', '{"asin": "x"} trailing', '[1, 2]', '"text"', 'null',
             '{"asin": 5}', '{"asin": "  "}', '{"reviewText": "no key"}', ' {"asin": " AbC "}\r']
    df = spark.createDataFrame([(i, None, "s", ln) for i, ln in enumerate(lines)],
                               "seq long, arrived_at timestamp, source string, line string")
    got = {r["seq"]: r["reason"] for r in fd.with_parsed(df).collect()}
    assert [got[i] for i in range(len(lines))] == [
        "empty", "malformed", "malformed", "malformed", "malformed", "malformed",
        "missing_asin", "missing_asin", "missing_asin", None]
    parsed = fd.with_parsed(df).where("seq = 9").first()
    assert parsed["asin"] == "abc"


def test_field_types(spark):
    # Made-up feed line with a numeric vote, a digit-string time and a "None" image.
    line = ('{"asin": "A1", "vote": 12, "unixReviewTime": "1528070400", "image": "None", '
            '"verified": true, "reviewText": "caf\\u00e9", "overall": 5}')
    df = spark.createDataFrame([(1, None, "s", line)],
                               "seq long, arrived_at timestamp, source string, line string")
    r = fd.with_parsed(df).first()
    assert (r["vote"], r["unixReviewTime"], r["image"], r["verified"], r["reviewText"]) == \
        ("12", 1528070400, None, True, "café")


def test_stream_equals_batch_and_survives_restart(spark, sf001, tmp_path):
    batch = sorted(P.ingest_review_feed(spark, sf001, str(tmp_path / "batch")).collect())
    feed = tb.review_feed(spark, sf001).withColumn("d", F.to_date("arrived_at"))
    days = sorted(r["d"] for r in feed.select("d").distinct().collect())
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "stream")
    half = days[len(days) // 2]
    feed.where(F.col("d") <= half).drop("d").write.parquet(f"{landing}/part=early")
    first = sf.ingest_stream(sf.feed_stream(spark, landing + "/*"), root).count()
    feed.where(F.col("d") > half).drop("d").write.parquet(f"{landing}/part=late")
    stream = sorted(sf.ingest_stream(sf.feed_stream(spark, landing + "/*"), root)
                    .select(*fd.FEED_REVIEW_COLUMNS).collect())
    assert 0 < first < len(stream)
    assert stream == batch


def test_the_first_numbered_copy_counts_even_if_it_arrives_last(spark, tmp_path):
    # Made-up feed lines; each batch delivers the same review under other numbers.
    line, other = '{"asin": "a", "reviewText": "same"}', '{"asin": "b"}'
    landing, root = tmp_path / "landing", str(tmp_path / "stream")
    for name, rows in (("1", [(7, line), (9, line), (8, other)]), ("2", [(5, line), (6, line)]), ("3", [(2, line), (10, other)])):
        spark.createDataFrame([(seq, None, "s", text) for seq, text in rows],
                              "seq long, arrived_at timestamp, source string, line string").coalesce(1).write.parquet(f"{landing}/part={name}")
        got = sf.ingest_stream(sf.feed_stream(spark, f"{landing}/*"), root)
        assert sorted(r["seq"] for r in got.collect()) == {"1": [7, 8], "2": [5, 8], "3": [2, 8]}[name]


def test_a_backlog_of_small_files_is_worked_off_in_one_batch(spark, sf0001, tmp_path):
    tb.review_feed(spark, sf0001).repartition(6).write.parquet(f"{tmp_path}/tables/review_feed.parquet")
    got = P.stream_ingest_review_feed(spark, f"{tmp_path}/tables", f"{tmp_path}/stream")
    assert sorted(got.collect()) == sorted(P.ingest_review_feed(spark, sf0001, f"{tmp_path}/batch").collect())
    assert [b for b, _ in sf._batch_paths(spark, f"{tmp_path}/stream/rows")] == [0]


def test_a_file_larger_than_a_batch_is_a_batch_of_its_own(spark, sf0001, tmp_path):
    landing, root = f"{tmp_path}/landing", f"{tmp_path}/stream"
    tb.review_feed(spark, sf0001).repartition(2).write.parquet(landing)
    got = sf.ingest_stream(sf.feed_stream(spark, landing, bytes_per_trigger=1), root)
    assert got.count() == P.ingest_review_feed(spark, sf0001, f"{tmp_path}/batch").count()
    assert [b for b, _ in sf._batch_paths(spark, f"{root}/rows")] == [0, 1]


def test_merge_rerun_inserts_nothing(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    a = P.merge_feed_into_reviews(spark, sf0001, store).count()
    b = P.merge_feed_into_reviews(spark, sf0001, store).count()
    n = spark.read.parquet(os.path.join(sf0001, "reviews.parquet")).count()
    assert a == b and a >= n


def _landing(spark, tables, folder, parts=3):
    """The feed cut into several files, the later-numbered lines of each text often first."""
    feed = tb.review_feed(spark, tables)
    for part in range(parts):
        feed.where(F.pmod(F.xxhash64("seq"), F.lit(parts)) == part).coalesce(1).write.parquet(f"{folder}/part={part}")
    return sf.feed_stream(spark, f"{folder}/*")


def _reviews_by_text(spark, folder):
    """Trimmed texts with the row that has the smallest seq."""
    first = {}
    for r in sorted(tb.review_feed(spark, folder).collect(), key=lambda r: r["seq"]):
        first.setdefault(r["line"].strip(PY_WS), r)
    return first


def _seconds(value):
    if isinstance(value, bool) or not isinstance(value, (int, str)):
        return None
    return int(value) if isinstance(value, int) or value.isdigit() else None


def test_arrival_lag_is_right_in_any_order_of_delivery(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(sf.BatchTable, "SNAPSHOT_BATCHES", 2)
    first = _reviews_by_text(spark, sf001)
    want = {}
    for r in tb.review_feed(spark, sf001).withColumn("at", F.unix_seconds("arrived_at")).collect():
        day = want.setdefault(r["at"] // 86400, [0, 0, 0, 0, None])
        day[0] += 1
        text = r["line"].strip(PY_WS)
        if first[text]["seq"] != r["seq"]:
            day[1] += 1
        elif _reason(text):
            day[2] += 1
        else:
            time = _seconds(json.loads(text).get("unixReviewTime"))
            if time is not None:
                day[3] += r["at"] - time > 86400
                day[4] = max((r["at"] - time) // 86400, day[4] if day[4] is not None else -10**9)
    got = sf.arrival_lag(_landing(spark, sf001, str(tmp_path / "in"), 5), str(tmp_path / "out"))
    assert {r[0]: list(r)[1:] for r in got.withColumn("arrival_date", F.unix_date("arrival_date")).collect()} == want


def test_daily_reviews_equal_a_plain_count(spark, sf001, tmp_path):
    want = {}
    for text in _reviews_by_text(spark, sf001):
        review = None if _reason(text) else json.loads(text)
        time = review and _seconds(review.get("unixReviewTime"))
        if time is not None and review:
            day = want.setdefault((review["asin"].strip(PY_WS).lower(), time // 86400), [0, 0])
            day[0] += 1
            day[1] += review.get("verified") is True
    got = sf.daily_product_reviews(_landing(spark, sf001, str(tmp_path / "in")), str(tmp_path / "out"))
    assert {(r[0], r[1]): list(r)[2:4] for r in got.withColumn("review_date", F.unix_date("review_date")).collect()} == want


def test_stream_scores_equal_scoring_all_rows_at_once(spark, sf001, tmp_path, monkeypatch):
    from pyspark.ml import PipelineModel
    from reviewlens.functions.aggregates import SEVEN
    from reviewlens.operators.stats import product_statistics
    from reviewlens.plans import models
    monkeypatch.setattr(sf.BatchTable, "SNAPSHOT_BATCHES", 2)
    models.fit_product_classifier(spark, sf001, str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    reviews, products = tb.reviews(spark, sf001), tb.products(spark, sf001)
    got = sf.score_stream(reviews, products, _landing(spark, sf001, str(tmp_path / "in"), 4), str(tmp_path / "out"), model)
    feed = fd.first_deliveries(fd.with_parsed(tb.review_feed(spark, sf001)))
    feed = feed.join(products.where("awesomeness is null"), "asin", "left_semi")
    columns = ["asin", "reviewerID", "verified", "vote", "reviewText", "summary"]
    union = reviews.join(feed, "asin", "left_semi").select(columns).unionByName(feed.select(columns))
    want = model.transform(product_statistics(union, SEVEN)).join(feed.groupBy("asin").count(), "asin")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.selectExpr("asin", "count", "int(prediction)").collect()))


def test_upsert_equals_stats_over_union(spark, sf0001, tmp_path):
    def votes(value):
        if isinstance(value, str):
            try:
                return float(value.replace(",", ""))
            except ValueError:
                return 0.0
        return float(value or 0)

    rows = [r.asDict() for r in tb.reviews(spark, sf0001).collect()]
    stored = len(rows)
    for text in _reviews_by_text(spark, sf0001):
        if not _reason(text):
            r = json.loads(text)
            rows.append({**r, "asin": r["asin"].strip(PY_WS).lower(), "unixReviewTime": _seconds(r.get("unixReviewTime"))})
    want = {}
    for r in rows:
        s = want.setdefault(r["asin"], [0, 0, 0, 0.0, None])
        counted = r.get("reviewerID") is not None
        s[0] += 1
        s[1] += counted
        s[2] += counted and r.get("verified") is True
        s[3] += votes(r.get("vote"))
        s[4] = max((t for t in (s[4], r["unixReviewTime"]) if t is not None), default=None)
    got = {r["asin"]: list(r)[1:] for r in P.upsert_product_stats(spark, sf0001, str(tmp_path / "u")).collect()}
    assert len(rows) > stored
    assert got == want


def test_deeply_nested_lines_are_valid_and_trailing_text_is_not(spark):
    deep = '{"asin": "a", "extra": ' + "[" * 50 + "]" * 50 + "}"
    # Damaged lines, made up for the test.
    lines = [deep, '{"asin": "a"} x', '{"asin": "a"}, {"asin": "b"}', '{"asin": "a"}]', '{"asin": "a"}}', '{"asin": "a"}] x', '{"asin": "a"}, null', '["a"]']
    feed = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "seq long, line string")
    got = {r["seq"]: r["reason"] for r in fd.with_parsed(feed).collect()}
    assert got == {0: None, **dict.fromkeys(range(1, 8), "malformed")}
