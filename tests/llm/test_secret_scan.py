import random
import re

from reviewlens.llm import secret_scan

# All credentials here are made up for the tests.
KEY = "AKIA" + "Q7RT2XMN5VLP8WZK"
TEXTS = ["password = 'correct-horse-battery'", "API_KEY:\"abcdEFGH1234\" and apikey=short", "token: abcdefghijk", KEY, "AKIA" + "A" * 13,
         "x" + KEY + " AKIA" + "B" * 14, "0123456789abcdef", "0123456789abcde", "DEADBEEFDEADBEEFDEAD", "secret=token=abcdefghijklmnop",
         "päss🙂 passwd:" + "a" * 40, None, "", "password  =  " + "f" * 16, "ſecret=abcdefghijklmnop", "toKen=abcdefghijklmnop"]


def base_spans(text):
    """The three patterns as they are defined, weak matches dropped after matching."""
    found = [("assign", m) for m in re.finditer(
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 12]
    found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    kinds = ["assign", "access", "hex"]
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, m in sorted(found, key=lambda x: (x[1].start(), kinds.index(x[0]))))


def test_patterns(documents):
    rng = random.Random(8)
    noise = ["".join(rng.choices("pasword=:'\" token0123456789abcdefAKIA", k=200)) for _ in range(200)]
    rows = list(enumerate(TEXTS + noise + [" ".join(TEXTS[:9])]))
    for r in secret_scan.find_secrets(documents(rows)).collect():
        text = rows[r.doc_id][1] or ""
        assert r.base_spans == base_spans(text), text
        spans = r.spans.split(",") if r.spans else []
        assert set(filter(None, r.base_spans.split(","))) <= set(spans)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex")]


def test_random_tokens_are_found_and_names_are_not(documents):
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    tokens = ["".join(rng.choices(letters, k=44)) for _ in range(60)]
    names = ["zzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzz1", "0000000000-1111111111-2222222222-a", "xyzxyzxyzxyzxyzxyzxyzxyzxyzxyzxyz123123123"] * 20 + ["-" * 30 + "a1"]
    rows = list(enumerate([f"see {t} here" for t in tokens + names]))
    found = {r.doc_id: r.spans for r in secret_scan.find_secrets(documents(rows)).collect()}
    assert sum("random:4:48" in found[i] for i in range(60)) >= 54
    assert not any(found[i] for i in range(60, 121))


def test_random_tokens_of_every_encoding_are_found(documents):
    rng = random.Random(10)
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    kinds = {"upper hex": (digits + "ABCDEF", 32), "base32": (upper + "234567", 32), "upper": (upper + digits, 40), "lower": (lower + digits, 40),
             "base64": (upper + lower + digits + "+/", 44), "url": (upper + lower + digits + "-_", 43)}
    tokens = [(kind, "".join(rng.choices(letters, k=n))) for kind, (letters, n) in kinds.items() for _ in range(50)]
    for letters in (digits + "abcdef", digits + "ABCDEF"):
        tokens += [("parted", "-".join("".join(rng.choices(letters, k=n)) for n in (8, 4, 4, 4, 12))) for _ in range(25)]
    rows = list(enumerate(f"see {t} here" for _, t in tokens))
    found = {r.doc_id: r.spans for r in secret_scan.find_secrets(documents(rows)).collect()}
    for kind in [*kinds, "parted"]:
        assert sum(f":4:{4 + len(t)}" in found[i] for i, (k, t) in enumerate(tokens) if k == kind) >= 45, kind


def test_random_tokens_are_found_in_any_place_and_length(documents):
    rng = random.Random(12)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    def token(n, alphabet=letters + "0123456789+/"):
        return "".join(rng.choices(alphabet, k=n))
    parts = [("AWS_SECRET_ACCESS_KEY=", token(40), ""), ("https://a.example/b?sig=", token(43), "&x=1"), ("client_key=", token(42), "=="),
             ("", token(1600), ""), ("key ", token(24, letters), " end")] * 20
    parts = [(a, token(len(t), letters if a == "key " else letters + "0123456789+/"), b) for a, t, b in parts]
    words = ["internationalization", "MAXIMUM_CONNECTION_TIMEOUT=30", "/usr/local/share/documents/letters", "a-page-about-long-and-winding-gardens",
             "getElementsByClassNameAndTitle", "Donaudampfschifffahrtsgesellschaft"] * 20
    rows = list(enumerate(["".join(p) for p in parts] + words))
    found = {r.doc_id: r.spans for r in secret_scan.find_secrets(documents(rows)).collect()}
    for kind in range(5):
        hits = [f"random:{len(a)}:{len(a + t) + (2 if b == '==' else 0)}" in found[i] for i, (a, t, b) in enumerate(parts) if i % 5 == kind]
        assert sum(hits) >= 17, (kind, sum(hits))
    assert not [rows[i][1] for i in range(len(parts), len(rows)) if found[i]]


def test_masking(documents):
    docs = documents([(1, f"key {KEY} end"), (2, "plain"), (3, None), (4, "password=" + "ab" * 20 + " x")])
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked == {1: "key [secret] end", 2: "plain", 3: None, 4: "[secret] x"}
    assert secret_scan.mask_secrets(documents([])).count() == 0
