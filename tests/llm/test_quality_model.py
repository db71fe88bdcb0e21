import os

import numpy as np
import pytest

from reviewlens.llm import jobs, quality


@pytest.fixture(scope="module")
def scored(spark, data_folder):
    folder = os.path.join(data_folder, "sf0.1")
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    return [(r.held_out, r.score, r.predicted, truth.get(r.doc_id)) for r in jobs.document_quality(spark, folder).collect()]


def test_held_out_accuracy(scored):
    rows = [(s, p, t) for held, s, p, t in scored if held and t is not None]
    good = np.array([s for s, _, t in rows if t == 1])
    bad = np.array([s for s, _, t in rows if t == 0])
    assert (good[:, None] > bad).mean() > 0.95
    assert np.mean([p for _, p, t in rows if t == 1]) > 0.97
    assert np.mean([p for _, p, t in rows if t == 0]) < 0.3


def test_scores_are_probabilities(scored):
    assert all(0 <= s <= 1 and p == (s >= 0.3) for _, s, p, _ in scored)
    rows = [(s, t) for held, s, _, t in scored if held and t is not None]
    assert abs(np.mean([s for s, _ in rows]) - np.mean([t for _, t in rows])) < 0.1


def test_odd_rows(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "one"), (3, "one"), (None, "word " * 20_000)])
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "doc_id long, label int")
    for known in (labels, labels.where("doc_id = 1"), labels.where("false")):
        found = quality.score(docs, quality.fit(docs, known)).collect()
        assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)
    empty = documents([])
    assert quality.score(empty, quality.fit(empty, labels)).count() == 0
