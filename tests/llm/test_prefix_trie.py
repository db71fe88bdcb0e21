import hashlib
import random

import pytest

from reviewlens.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string, depth long, segment string, high string"


def brute(turns, ids):
    """Nodes by plain search over all openings: {(conv_id, depth): measures}."""
    convs = {c: [] for c in ids}
    for c, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        convs[c].append((role or "", text or ""))
    members = {}
    for c, sequence in convs.items():
        for d in range(len(sequence) + 1):
            members.setdefault(tuple(sequence[:d]), []).append(c)
    children, leaves, saved = {}, dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node, inside in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    out = []
    for node, inside in members.items():
        ends = ",".join(str(c) for c in sorted(inside) if len(convs[c]) == len(node))
        out.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children.get(node, [])),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return sorted(out, key=repr)


def found(spark, turns, ids):
    rows = spark.createDataFrame([(*t, 1, "s", "h") for t in turns], SCHEMA)
    nodes, ends = pt.prefix_trie(rows, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    joined = nodes.join(pt.member_digests(ends), pt.KEY, "left")
    return sorted((tuple(r) for r in joined.select("conv_id", "depth", "parent_conv_id", *pt.SUMS, "ends_sha256").collect()), key=repr)


@pytest.mark.parametrize("longest", [4, 70])
def test_nodes_equal_plain_search(spark, longest):
    """Short and long conversations (made up) with shared openings, copies, and some that end where others go on."""
    rng = random.Random(longest)
    paths = [[(rng.choice(["user", "assistant"]), rng.choice("abc") * rng.randint(0, 3)) for _ in range(longest)] for _ in range(3)]
    turns, ids = [], list(range(1, 150))
    for c in ids:
        sequence = rng.choice(paths)[:rng.choice([0, 1, 2, 3, 16, 17, 32, longest])] + [("user", rng.choice("xyz"))] * rng.randint(0, 2)
        turns += [(c, i, *t) for i, t in enumerate(sequence)]
    rng.shuffle(turns)
    assert found(spark, turns, ids) == brute(turns, ids)


def test_odd_rows(spark):
    turns = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, "", ""), (2, 5, "user", "a"), (3, 1, "user", "b"),
             (3, 1, "user", "a"), (4, 9, "user", "퟿\U0001f600" * 3000)]
    assert found(spark, turns, [1, 2, 3, 4, 9]) == brute(turns, [1, 2, 3, 4, 9])
    assert found(spark, [(None, 1, "user", "a")], []) == []
    assert found(spark, [], []) == []
    assert found(spark, [], [5, 6]) == brute([], [5, 6])
