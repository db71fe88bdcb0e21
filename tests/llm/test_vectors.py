import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import embedding_dedup, hamming_search

SCHEMA = "vec_id long, embedding array<float>, label int, id long, bucket int"


def usable(vector):
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector) and any(vector)


def brute_nearest(rows, k=20):
    rows = {i: v for i, v in rows if i is not None and usable(v)}
    ids = np.array(sorted(rows))
    data = np.array([rows[i] for i in ids.tolist()], np.float32).astype(float)
    out = {}
    for i in ids[ids % 20 == 0].tolist():
        scores = data @ np.array(rows[i], np.float32).astype(float)
        scores[ids == i] = -np.inf
        order = np.lexsort((ids, -scores))[:min(k, len(ids) - 1)]
        out[i] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_finds_the_nearest(spark, data_folder, folder):
    vectors = spark.read.parquet(os.path.join(data_folder, folder, "embeddings.parquet"))
    got = {}
    for r in hamming_search.nearest(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    want = brute_nearest([(r.vec_id, r.embedding) for r in vectors.collect()])
    assert got.keys() == want.keys()
    hits = 0
    for query, found in got.items():
        assert [rank for rank, _, _ in found] == list(range(1, len(want[query]) + 1))
        true = dict(want[query])
        hits += sum(i in true for _, i, _ in found)
        assert all(abs(s - true[i]) < 1e-9 for _, i, s in found if i in true)
    assert hits >= 0.95 * sum(map(len, want.values()))


def test_search_of_odd_rows(spark):
    assert hamming_search.nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0
    rows = [(0, [1.0, 0.0], 1), (1, [2.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, None, 1), (4, [0.0, 0.0], 1), (5, [float("nan"), 1.0], 1),
            (6, [None, 1.0], 1), (7, [-1.0, 0.5], None), (20, [float("inf"), 0.0], 2), (None, [1.0, 1.0], 1), (1, [2.0, 0.0], 1)]
    vectors = spark.createDataFrame([(*r, 9, 9) for r in rows], SCHEMA)
    got = [(r.query_id, r["rank"], r.vec_id, r.score) for r in
           hamming_search.nearest(vectors, F.col("vec_id") % 20 == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 7, -1.0)]


def test_search_among_vectors_of_several_lengths(spark):
    # Most queries are shorter than most rows.
    rows = [(i, [1.0 + i, 2.0] if i % 20 == 0 else [float(i), 1.0, 3.0], 1, 9, 9) for i in range(61)] + [(80, [1.0, 1.0, 5.0, 2.0], 1, 9, 9)]
    got = hamming_search.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=100).collect()
    scores = {(a[0], b[0]): sum(x * y for x, y in zip(a[1], b[1])) for a in rows for b in rows if a[0] % 20 == 0 and a[0] != b[0]}
    assert {(r.query_id, r.vec_id): r.score for r in got} == scores


@pytest.mark.parametrize("entries", [embedding_dedup.PART_ENTRIES, 20])
def test_embedding_links_equal_brute_force(spark, reached, monkeypatch, entries):
    monkeypatch.setattr(embedding_dedup, "PART_ENTRIES", entries)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    data = [(centres[i % 12] + rng.normal(size=24) * rng.choice([0, 0.05, 0.2, 0.3])).astype(np.float32).tolist() for i in range(300)]
    rows = [(i, v, int(i % 12 > 5) if i % 17 else None) for i, v in enumerate(data)]
    rows += [(300, None, 1), (301, [0.0] * 24, 1), (302, [float("nan")] * 24, 1), (303, [None] * 24, 1), (304, [], 1)]
    links = []
    for i, v, a in rows:
        for j, w, b in rows[i + 1:]:
            if a is not None and a == b and usable(v) and usable(w):
                x, y = np.array(v), np.array(w)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93:
                    links.append((i, j))
    want = reached([r[0] for r in rows], links)
    number = np.bincount(np.array(links).ravel(), minlength=len(rows))
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame([(*r, 9, 9) for r in rows], SCHEMA)).collect()}
    assert len(got) == len(rows)
    found = sum(r.n_links for r in got.values())
    assert all(r.n_links <= number[i] for i, r in got.items()) and found >= 0.99 * number.sum() > 0
    assert sum(r.component_id == want[i] for i, r in got.items()) >= 0.98 * len(rows)
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_embedding_links_of_odd_rows(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(5, [1.0, 0.0], 1), (3, [2.0, 0.0], 1), (4, [1.0, 0.0], 1), (2, [1.0, 0.0], 2), (1, [1.0, 0.0], None), (6, [1.0, 0.0, 0.0], 1)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in
           embedding_dedup.near_duplicates(spark.createDataFrame([(*r, 9, 9) for r in rows], SCHEMA)).collect()}
    assert got == {5: (2, 3), 3: (2, 3), 4: (2, 3), 2: (0, 2), 1: (0, 1), 6: (0, 6)}
