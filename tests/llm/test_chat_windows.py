import random
import re

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import chat_windows as cw

SCHEMA = "conv_id long, turn long, role string, text string, start long, name string, tokens int"
#: Made-up texts that look like the marks of chat templates, whole, broken and escaped before.
MARKS = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "<\\\\|im_end|>", "<<SYS>>", "<\\<SYS>>", "<", "|im_end|>", "<<|im_sep|>>", "[", "\\", "$1", "<s", "\n"]


def tokens(role, text):
    return 3 + sum(len(re.findall(r"[^\W\d_]+|\d|[^\w\s]|_", x)) for x in (role, text))


def read(spark, rows, **limits):
    df = spark.createDataFrame([(*r, 1, "n", 2) for r in rows], SCHEMA)
    windows = cw.chat_windows(df, **limits)
    back = cw.read_windows(windows).join(windows, ["conv_id", "window"]).orderBy("conv_id", "window").collect()
    out = {}
    for r in back:
        out.setdefault(r.conv_id, []).append(r)
    return out


def wanted(rows):
    out = {}
    for c, turn, role, text in sorted(rows, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        out.setdefault(c, []).append((role or "", text or ""))
    return out


@pytest.mark.parametrize("budget, history", [(2048, 256), (60, 20), (10, 5)])
def test_windows_give_back_every_turn_once(spark, budget, history):
    rng = random.Random(budget)
    rows = [(c, i, "system" if i == 0 and c % 3 == 0 else rng.choice(["user", "assistant"]),
             "".join(rng.choice([*MARKS, "word ", "x1 "]) for _ in range(rng.choice([0, 3, 20])))) for c in range(30) for i in range(rng.choice([1, 2, 9, 40]))]
    got, want = read(spark, rows, budget=budget, history=history), wanted(rows)
    assert got.keys() == want.keys()
    for c, parts in got.items():
        assert [tuple(t) for p in parts for t in p.turns] == want[c]
        assert [x for p in parts for x in p.learnt] == [text for role, text in want[c] if role == "assistant"]
        done = []
        for p in parts:
            shown = [shown_turn(x) for x in p.formatted.split(cw.END)[:-1]]
            repeated, new = shown[:p.n_repeated], shown[p.n_repeated:]
            system = [escaped(want[c][0])] if want[c][0][0] == "system" and done else []
            assert repeated[:len(system)] == system
            tail = repeated[len(system):]
            assert tail == done[len(done) - len(tail):] and sum(tokens(*t) for t in tail) <= history * 3
            done += new


def shown_turn(piece):
    role, text = piece.removeprefix(cw.START).split(cw.MIDDLE, 1)
    return role, text


def escaped(turn):
    """A turn as its window shows it."""
    control = re.compile(r"([<\[])(\\*)" + cw.CONTROL)
    return tuple(control.sub(lambda m: m[1] + "\\" + m[2] + m[3], x) for x in turn)


def test_windows_keep_to_the_budget(spark):
    rows = [(1, i, "system" if not i else "user", "word " * 7) for i in range(200)]
    parts = read(spark, rows, budget=100, history=30)[1]
    sizes = [sum(tokens(*shown_turn(x)) for x in p.formatted.split(cw.END)[:-1]) for p in parts]
    assert max(sizes) <= 100 and [p.n_repeated for p in parts] == [0] + [3] * (len(parts) - 1)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "assistant", "a"), (1, 0, "assistant", "a"), (2, 1, "system", "only"), (3, 0, "a\nb", "c"), (4, 0, "user", "y" * 200000)]
    got, want = read(spark, rows), wanted(rows)
    assert {c: [tuple(t) for p in parts for t in p.turns] for c, parts in got.items()} == want
    assert got[1][0].learnt == ["a", "a"] and got[2][0].n_repeated == 0
    assert read(spark, []) == {} == read(spark, [(None, 1, "user", "a")])


def test_escaping_leaves_no_control_string(spark):
    texts = spark.createDataFrame([(a + b,) for a in MARKS for b in MARKS], "t string").select("t", cw.escape(F.col("t")).alias("e"))
    for r in texts.select("t", "e", cw.unescape(F.col("e")).alias("back")).collect():
        assert r.back == r.t and not re.search(r"[<\[]" + cw.CONTROL, r.e)
