from datetime import datetime, timedelta

from reviewlens.llm.revisits import resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, payload string, id long, at string"
START = datetime(2024, 1, 1)


def resolved(spark, rows):
    data = [(i, u, None if t is None else START + timedelta(hours=t), s, h, p, 1, "x") for i, u, t, s, h, p in rows]
    return {r.record_id: r for r in resolve_revisits(spark.createDataFrame(data, SCHEMA)).collect()}


def test_latest_earlier_response(spark):
    found = resolved(spark, [
        (1, "http://a.example/x?b=2&a=1", 0, 200, {"ETag": '"1"', "Content-Type": "text/html", "Server": "s"}, "old"),
        (2, "https://A.example:443/x?a=1&b=2&utm_source=q#top", 50, 200, {"ETag": '"2"', "Content-Type": "text/html"}, "new"),
        (3, "a.example/x?a=1&b=2", 10, 304, {"etag": 'W/"1"', "Content-Type": "no", "Server": "t"}, None),
        (4, "http://a.example/x?a=1&b=2", 100, 304, {"ETag": '"1"'}, None),
        (5, "http://a.example/x?a=1&b=2", 100, 304, {}, None),
        (6, "http://a.example/x?a=1&b=2", 0, 304, {}, None),
        (7, None, 5, 304, None, None), (8, "http://a.example/x", None, 304, None, None),
        (9, "http://a.example/x?a=1&b=2", 200, 404, {}, "gone")])
    assert {i: (r.source_id, r.outcome, r.payload) for i, r in found.items()} == {
        3: (1, "resolved", "old"), 4: (2, "changed", None), 5: (2, "unvalidated", "new"), 6: (None, "missing", None),
        7: (None, "missing", None), 8: (None, "missing", None)}
    assert found[3]["headers"] == {"etag": 'W/"1"', "content-type": "text/html", "server": "t"}


def test_repeated_captures_count_once_and_equal_times_have_an_order(spark):
    rows = [(1, "a.example", 0, 200, {}, "one"), (2, "a.example", 0, 200, {}, "two"), (3, "a.example", 5, 304, {}, None),
            (4, "a.example", 5, 200, {}, "same time"), (None, "a.example", 9, 304, {}, None), (None, "b.example", 9, 304, {}, None)]
    data = [(i, u, START + timedelta(hours=t), s, h, p, 1, "x") for i, u, t, s, h, p in rows * 2]
    got = [(r.record_id, r.source_id, r.outcome, r.payload) for r in resolve_revisits(spark.createDataFrame(data, SCHEMA)).collect()]
    assert sorted(got, key=repr) == [(3, 2, "unvalidated", "two"), (None, None, "missing", None), (None, None, "missing", None)]


def test_empty_table(spark):
    assert resolved(spark, []) == {}


def test_equals_scan_of_all_earlier_captures(spark):
    rows = [(i, f"http://a.example/{i * i % 7}", i * 37 % 400, 200 if i % 3 else 304, {}, str(i)) for i in range(400)]
    found = resolved(spark, rows)
    for i, url, at, status, _, _ in rows:
        if status == 304:
            earlier = [(t, j) for j, u, t, s, _, _ in rows if u == url and s == 200 and t < at]
            assert found[i].source_id == (max(earlier)[1] if earlier else None)
