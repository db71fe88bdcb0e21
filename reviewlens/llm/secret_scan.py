"""Secrets in texts: fixed credential patterns, and strings that pass a battery of randomness tests.

Passwords after an assignment, access keys and long hexadecimal strings are
found by pattern. Other long tokens with letters are judged by how random they
look: an encoding is inferred from their letters and digits, and uniformity
of its alphabet (chi-squared), runs about the middle and serial correlation are
tested. The tests' joint p-value says how unlikely a truly random string is to
look like this. A token is ordinary text if it is rejected as random with the
false-discovery rate held over all tokens of the corpus; short tokens, on
which the tests have less power, get less weight. What is left counts as secret.
"""

from __future__ import annotations

import re
from math import erfc, exp, log, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_LENGTH = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Tokens of 20 characters or more, with padding at their end; shorter ones leave the tests without power.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
LETTER = re.compile(r"[A-Za-z]")
#: Letters from common to rare, so that words crowd into the first bins of an alphabet; random strings don't.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
#: Alphabets from narrow to wide; a token is tested against the first that holds its letters and digits.
ENCODINGS = ("0123456789abcdef", "0123456789ABCDEF", LETTERS.upper() + "234567", LETTERS.upper() + "0123456789",
             LETTERS + "0123456789", LETTERS + LETTERS.upper() + "0123456789")
SEPARATORS = re.compile(r"[^A-Za-z0-9]+")
#: Letters and digits that a token needs for the tests to have power; ruled lines have fewer.
LEAST_TESTED = 16
DISCOVERY_RATE = 0.05
TYPICAL_LENGTH = 40
#: Steps of log10(p) by which p-values are counted, and the least value told apart.
STEP, LEAST = 0.05, -60.0


def _chi_squared_tail(x: float, freedom: int) -> float:
    """Upper tail by the cube-root normal approximation."""
    spread = 2 / (9 * freedom)
    return erfc(((x / freedom) ** (1 / 3) - 1 + spread) / sqrt(2 * spread)) / 2


def randomness(token: str) -> float:
    """Joint p-value of the battery under the hypothesis that ``token`` is random in its encoding."""
    body = SEPARATORS.sub("", token)
    alphabet = next(a for a in ENCODINGS if set(body) <= set(a))
    place = {c: i for i, c in enumerate(alphabet)}
    values = np.array([place[c] for c in body])
    n, size = len(values), len(alphabet)
    bins = max(2, min(size, n // 5))
    seen = np.bincount(values * bins // size, minlength=bins)
    expected = np.bincount(np.arange(size) * bins // size, minlength=bins) * n / size
    tails = [_chi_squared_tail(float(((seen - expected) ** 2 / expected).sum()), bins - 1)]
    high = values >= size / 2
    up, down = int(high.sum()), int((~high).sum())
    if up and down:
        mean = 2 * up * down / n + 1
        spread = sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        tails.append(erfc(abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / spread / sqrt(2)))
    else:
        tails.append(2.0 ** (1 - n))
    centred = values - values.mean()
    power = float((centred ** 2).sum())
    serial = float((centred[1:] * centred[:-1]).sum()) / power if power else 1.0
    tails.append(erfc(abs(serial + 1 / n) * sqrt(n) / sqrt(2)))
    half = -sum(log(max(p, 1e-300)) for p in tails)  # half of Fisher's statistic; six degrees of freedom
    joint = exp(-half) * (1 + half + half ** 2 / 2)
    digits = sum(c.isdigit() for c in alphabet)
    no_digit = 1.0 if any(c.isdigit() for c in body) else (1 - digits / size) ** n  # as in long words
    return min(1.0, 2 * joint, 2 * no_digit)


def _weighted(token: str) -> float:
    """log10 of the p-value over the token's weight, by which short tokens are rejected less readily.

    No weight is above 1: random tokens of any length would be rejected by it.
    """
    return max(LEAST, log(max(randomness(token), 1e-300) * TYPICAL_LENGTH / min(len(token), TYPICAL_LENGTH), 10))


def _tokens(text: str):
    return (m for m in TOKEN.finditer(text) if LETTER.search(m[0]) and len(SEPARATORS.sub("", m[0])) >= LEAST_TESTED)


def ordinary_below(docs: DataFrame, text: str = "text", rate: float = DISCOVERY_RATE) -> float:
    """The weighted log10 p-value up to which tokens are ordinary text, from all tokens of ``docs``.

    Step-up control of the false-discovery rate on counts per step of the
    p-value, so only a table of bounded size reaches the caller.
    """
    def run(batches):
        for batch in batches:
            steps = [int(_weighted(m[0]) // STEP) for x in batch.column(0) for m in _tokens(x.as_py() or "")]
            step, number = np.unique(np.array(steps, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(number)], names=["step", "number"])

    rows = (docs.select(F.col(text)).mapInArrow(run, "step long, number long")
            .groupBy("step").agg(F.sum("number").alias("number")).collect())
    total, below, limit = sum(r["number"] for r in rows), 0, LEAST - STEP
    for r in sorted(rows, key=lambda r: r["step"]):
        below += r["number"]
        upper = (r["step"] + 1) * STEP
        if 10 ** upper <= rate * below / total:
            limit = upper
    return limit


def spans_of(text: str, limit: float) -> list[tuple[int, int, int]]:
    """All spans of a text as (start, place in KINDS, end), in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = list(spans)
    spans += [(m.start(), 3, m.end()) for m in _tokens(text) if _weighted(m[0]) >= limit
              and not any(a < m.end() and m.start() < b for a, _, b in known)]
    return sorted(spans)


def _join(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets per text: ``key``, a count per pattern kind, ``base_spans`` (patterns only) and ``spans`` (all).

    Spans are ``kind:start:end`` in code points, joined by commas. A null or
    empty text has none. Repeated rows are scanned like any other; other columns are left out.
    """
    limit = ordinary_below(docs, text)

    def run(batches):
        for batch in batches:
            found = [spans_of(x.as_py() or "", limit) for x in batch.column(1)]
            counts = [pa.array([sum(s[1] == k for s in spans) for spans in found], pa.int64()) for k in range(3)]
            base = [_join([s for s in spans if s[1] < 3]) for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(base, pa.string()), pa.array(map(_join, found), pa.string())],
                names=[key, "n_assign", "n_access", "n_hex", "base_spans", "spans"])

    rows = docs.select(F.col(key), F.col(text))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, n_assign long, n_access long, n_hex long, "
                                "base_spans string, spans string")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; texts without one stay as they are."""
    limit = ordinary_below(docs, text)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: _mask(x, limit, mask))

    return docs.withColumn(text, masked(F.col(text)))


def _mask(text: str | None, limit: float, mask: str) -> str | None:
    parts, at = [], 0
    for start, _, end in spans_of(text or "", limit):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text
