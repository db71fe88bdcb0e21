import random
import re

import pytest

from reviewlens.llm import ngram_join, suffix_dedup


def made_up_texts(seed):
    """Random texts of few words, with copies, near copies and shared passages."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(60)]
    passages = [" ".join(rng.choices(words, k=25)) for _ in range(4)]
    texts = []
    for i in range(120):
        if i % 3 == 0 and texts:
            old = rng.choice(texts).split(" ")
            for _ in range(rng.randint(0, 3)):
                old[rng.randrange(len(old))] = rng.choice(words)
            texts.append(" ".join(old))
        else:
            texts.append(" ".join(rng.choices(words, k=rng.randint(1, 70))))
            if i % 4 == 0:
                texts[-1] += " " + rng.choice(passages) + " " + rng.choice(words)
    return texts + ["", " \n", "one", "One", "one two", None, "a b", passages[0], passages[0]]


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (2, 60)])
def test_similarity_join_equals_brute_force(documents, reached, words, percent):
    rows = list(enumerate(made_up_texts(words)))
    sets = {i: shingles(t, words) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = reached(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           ngram_join.near_duplicates(documents(rows), words, percent).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}
    assert len(set(want.values())) < len(rows)


def test_similarity_join_of_odd_rows(documents):
    assert ngram_join.near_duplicates(documents([])).count() == 0
    rows = documents([(None, "a b c d e f"), (4, "a b c d e f"), (4, "other words"), (None, None), (9, None), (5, "other words")])
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(rows).collect()), key=repr)
    assert (None, 0, None) in got and (9, 0, 9) in got and len(got) == 6
    assert (None, 2, 4) in got and (5, 1, 4) in got


def without_repeats(rows):
    """Bytes left of each document, removed bytes and runs, by comparing all strings of 50 bytes."""
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            first[data[at:at + 50]] = min(i, first.get(data[at:at + 50], i))
    out = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < i:
                gone[at:at + 50] = [True] * 50
        runs = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repeats_equal_brute_force(documents, seed):
    rows = list(enumerate(made_up_texts(seed))) + [(500, "ab" * 200), (501, "ba" * 150), (502, "\x00" * 70), (503, "\x00" * 60)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
           suffix_dedup.remove_repeats(documents(rows)).collect()}
    assert got == without_repeats(rows)


def test_repeats_across_batches(documents, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BATCH_BYTES", 2000)
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 3000)
    rows = list(enumerate(made_up_texts(3)))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
           suffix_dedup.remove_repeats(documents(rows)).collect()}
    assert got == without_repeats(rows)


def test_repeats_of_odd_rows(documents):
    assert suffix_dedup.remove_repeats(documents([])).count() == 0
    text = "a passage that is surely longer than fifty bytes, as it must be to count"
    rows = documents([(3, text), (3, text), (None, text), (4, None)])
    got = sorted(((r.doc_id, r.n_removed) for r in suffix_dedup.remove_repeats(rows).collect()), key=repr)
    assert got == [(3, 0), (3, 0), (4, 0), (None, len(text))]


def test_loser_tree_merges_runs():
    rng = random.Random(4)
    runs = [sorted(rng.choices([b"aaaa", b"aaab", b"abaa", b"bbbb", b"aabb", b"zzzz"], k=n)) for n in (5, 0, 3, 9, 1)]
    coded = []
    for run in runs:
        common = [0] + [next((k for k in range(4) if a[k] != b[k]), 4) for a, b in zip(run, run[1:])]
        coded.append(([int.from_bytes(x) for x in run], common[:len(run)]))
    order, places, shared = suffix_dedup.merge_runs(coded, 4)
    merged = [runs[r][p] for r, p in zip(order, places)]
    assert merged == sorted(x for r in runs for x in r)
    assert shared[1:] == [next((k for k in range(4) if a[k] != b[k]), 4) for a, b in zip(merged, merged[1:])]


def test_count_tables_of_many_tasks_add_up(spark, monkeypatch):
    from reviewlens.llm import ngram_join, sums
    texts = spark.createDataFrame([(f"w{i % 7} of w{i % 3} and w{i}",) for i in range(200)], "text string")
    plain = ngram_join.commonness(texts.coalesce(1), 2)
    monkeypatch.setattr(sums, "TASKS_TOGETHER", 3)
    assert plain.any() and (ngram_join.commonness(texts.repartition(11), 2) == plain).all()
