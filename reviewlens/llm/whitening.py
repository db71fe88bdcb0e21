"""Whitening of embeddings: rotated and scaled so that their covariance is the identity.

Only blocks of rows are ever in a task. Each task reduces its centred rows to a small
triangle R by QR steps, and the triangles, which are rows as well, are reduced again.
The rest works on one R as wide as the vectors: Householder reflections make it
bidiagonal, the dqds iteration finds all singular values to high relative accuracy,
and twisted factorisations give the direction that belongs to each of them. The
covariance itself, which would square the condition number, is never formed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps
#: Tasks that reduce the triangles of all others.
MERGING_TASKS = 32
#: Vector entries that a task works on at once.
BLOCK_ENTRIES = 2_000_000


def complete(vector: Column | str) -> Column:
    """Whether a vector is there, with neither null nor non-finite entries."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def bidiagonal(R: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal ``a``, superdiagonal ``b`` and rotation ``V`` with ``R V = U B``, by Householder reflections."""
    A, n = np.array(R, float), R.shape[1]
    V = np.eye(n)

    def reflector(x):
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflector(A[k:, k])
        A[k:, k:] -= 2 * np.outer(v, v @ A[k:, k:])
        if k < n - 2:
            v = reflector(A[k, k + 1:])
            A[k:, k + 1:] -= 2 * np.outer(A[k:, k + 1:] @ v, v)
            V[:, k + 1:] -= 2 * np.outer(V[:, k + 1:] @ v, v)
    return np.diag(A).copy(), np.diag(A, 1).copy(), V


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first, by the dqds iteration.

    A step with shift s turns the squares q and e into those of a matrix whose squared values are s
    smaller. The inverses of the unshifted step's d sum up to the trace of the inverse, which bounds
    the smallest value from below, so shifts are safe but for rounding. The last q is a value once its e has gone.
    """
    found, work = [], [((a ** 2).tolist(), (b ** 2).tolist(), 0.0)]
    while work:
        q, e, total = work.pop()
        while len(q) > 1:
            split = next((i for i in reversed(range(len(e))) if e[i] <= EPS ** 2 * (q[i] + q[i + 1] + total)), None)
            if split is not None:  # independent blocks
                work.append((q[:split + 1], e[:split], total))
                q, e = q[split + 1:], e[split + 1:]
                continue
            if q[0] < q[-1]:  # small values should leave first
                q, e = q[::-1], e[::-1]
            d = _dqds(q, e, 0.0)[2]
            shift = (1 - 4 * len(q) * EPS) / sum(1 / x for x in d) if min(d) > 0 else 0.0
            while min((step := _dqds(q, e, shift))[2]) < 0:
                shift = shift / 2 if shift > EPS * (total + max(q)) else 0.0
            q, e, total = step[0], step[1], total + shift
        found.append(total + q[0])
    return np.sort(found)[::-1]


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    new_q, new_e, d = [], [], [q[0] - shift]
    for e_i, q_next in zip(e, q[1:]):
        new_q.append(d[-1] + e_i)
        ratio = q_next / new_q[-1] if new_q[-1] else 0.0
        new_e.append(e_i * ratio)
        d.append(d[-1] * ratio - shift)
    return [*new_q, d[-1]], new_e, d


def _apart(z: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, float]:
    """A unit vector at right angles to the others, and how much of ``z`` was left for it."""
    z, left = z / np.linalg.norm(z), 1.0
    for _ in range(3):
        z = z - others @ (others.T @ z)
        size = np.linalg.norm(z)
        if not size:
            return z, 0.0
        z, left = z / size, left * size
    return z, left


def right_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix for its squared singular ``values``, as columns.

    ``B'B - value`` is factorised from the top and from the bottom. Where the two meet with the
    smallest pivot, a vector is solved for without any cancellation. Vectors of close values are
    kept at right angles; if too little of one is left, the next best meeting place is taken.
    """
    n, floor = len(a), EPS * max(np.abs(a).max(initial=0), np.abs(b).max(initial=0), np.finfo(float).tiny)
    a, b = np.where(np.abs(a) < floor, floor, a), np.where(np.abs(b) < 4 * n * floor, 0.0, b)
    D, off = a ** 2, a[:-1] * b
    tiny = floor ** 2
    out = np.zeros((n, len(values)))

    def pivot(x):
        return x if abs(x) > tiny else tiny

    for j, value in enumerate(values):
        s, p, down, up = np.full(n, -value), np.zeros(n), np.zeros(n), np.zeros(n)
        for i in range(n - 1):
            down[i] = off[i] / pivot(s[i] + D[i])
            s[i + 1] = down[i] * b[i] / a[i] * s[i] - value
        p[-1] = D[-1] - value
        for i in reversed(range(n - 1)):
            below = pivot(b[i] ** 2 + p[i + 1])
            up[i] = off[i] / below
            p[i] = D[i] * (p[i + 1] / below if b[i] else 1.0) - value
        close = out[:, [k for k in range(j) if values[k] - value <= 1e-3 * values[k]]]
        for meet in np.argsort(np.abs(s + p + value), kind="stable"):
            z = np.zeros(n)
            z[meet] = 1
            for i in reversed(range(meet)):
                z[i] = -down[i] * z[i + 1]
            for i in range(meet, n - 1):
                z[i + 1] = -up[i] * z[i]
            z, left = _apart(z, close)
            if left > 0.1:
                break
        else:  # equal values whose directions no meeting place tells apart: inverse iteration beside those found
            T = np.diag(D + np.append(0, b ** 2)) + np.diag(off, 1) + np.diag(off, -1) - value * (1 + 8 * EPS) * np.eye(n)
            z = _apart(np.random.default_rng(j).normal(size=n), close)[0]
            for _ in range(4):
                z = _apart(np.linalg.solve(T, z), close)[0]
        out[:, j] = z
    return out


@dataclass
class Whitening:
    """What was learnt from the vectors of one length."""

    count: int
    sums: np.ndarray        # of every dimension; exact for whole numbers
    values: np.ndarray      # variance along every component, falling
    directions: np.ndarray  # unit vectors as columns, one for every component with variance

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of all variance."""
        total = self.values.sum()
        return self.values / total if total else self.values

    def apply(self, rows: np.ndarray, components: int) -> np.ndarray:
        k = min(components, self.directions.shape[1])
        return (rows - self.sums / self.count) @ (self.directions[:, :k] / np.sqrt(self.values[:k]))


def _blocks(column: pa.Array):
    """Row numbers and matrix for the vectors of every length, in blocks of limited size."""
    lengths = pc.list_value_length(column).to_numpy()
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        for part in np.array_split(rows, len(rows) * length // BLOCK_ENTRIES + 1):
            flat = pc.list_flatten(column.take(pa.array(part))).to_numpy(zero_copy_only=False)
            yield part, flat.astype(float).reshape(len(part), length)


def _sums(batches):
    sums = {}
    for batch in batches:
        for _, rows in _blocks(batch.column(0)):
            n, total = sums.get(rows.shape[1], (0, 0.0))
            sums[rows.shape[1]] = n + len(rows), total + rows.sum(axis=0)
    for length, (n, total) in sums.items():
        yield pa.record_batch([pa.array([x] * length) for x in (length, n)] + [pa.array(range(length)), pa.array(total)],
                              names=["length", "n", "i", "total"])


def _triangles(means: dict[int, np.ndarray]):
    """Reduces rows, less their mean, to the triangles of their QR factorisation."""
    def run(batches):
        found = {}
        for batch in batches:
            for _, rows in _blocks(batch.column(0)):
                length = rows.shape[1]
                stacked = np.vstack([found.get(length, np.zeros((0, length))), rows - means.get(length, 0.0)])
                found[length] = np.linalg.qr(stacked, mode="r")
        for R in found.values():
            yield pa.record_batch([pa.array(list(R), pa.list_(pa.float64()))], names=["vector"])
    return run


def fit(vectors: DataFrame, vector: str = "embedding") -> dict[int, Whitening]:
    """Learn from all complete vectors; those of different lengths are whitened apart.

    Vectors that are null, empty or hold null or non-finite entries take no part. Repeated rows count again.
    """
    rows = vectors.select(F.col(vector).cast("array<double>").alias("vector")).where(complete("vector") & (F.size("vector") > 0))
    sums = rows.mapInArrow(_sums, "length long, n long, i long, total double").groupBy("length", "i").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("length", "i").collect()
    counts = {r.length: r.n for r in sums}
    totals = {length: np.array([r.total for r in sums if r.length == length]) for length in counts}
    centred = _triangles({length: total / counts[length] for length, total in totals.items()})
    merged = rows.mapInArrow(centred, "vector array<double>").repartition(MERGING_TASKS).mapInArrow(
        _triangles({}), "vector array<double>").collect()
    out = {}
    for length, total in totals.items():
        triangle = np.linalg.qr(np.array([r.vector for r in merged if len(r.vector) == length]), mode="r")
        a, b, V = bidiagonal(np.vstack([triangle, np.zeros((length - len(triangle), length))]))
        squares = squared_singular_values(a, b)
        held = squares[squares > (EPS * length) ** 2 * squares[0]]
        out[length] = Whitening(counts[length], total, squares / counts[length], V @ right_vectors(a, b, held))
    return out


def whiten(vectors: DataFrame, model: dict[int, Whitening], vector: str = "embedding", components: int = 8,
           out: str = "whitened") -> DataFrame:
    """Add the first ``components`` whitened coordinates of every vector.

    Vectors that took no part in the fit, or have a length it didn't see, get null. Where the
    vectors vary along fewer directions, or have fewer entries, there are fewer coordinates.
    """
    @F.arrow_udf("array<double>")
    def coordinates(column: pa.Array) -> pa.Array:
        found = np.full(len(column), None, object)
        for part, rows in _blocks(column):
            if rows.shape[1] in model:
                found[part] = list(model[rows.shape[1]].apply(rows, components))
        return pa.array(found, pa.list_(pa.float64()))

    full = F.col(vector).cast("array<double>")
    return vectors.withColumn(out, F.when(complete(vector), coordinates(F.when(complete(vector), full).otherwise(F.array()))))


def identity_error(whitened: DataFrame, column: str = "whitened", components: int = 8) -> float | None:
    """The largest difference between an entry of the coordinates' covariance and of the identity matrix."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.covar_pop(F.get(column, F.lit(i)), F.get(column, F.lit(j))) for i, j in pairs]).first()
    return max((abs(x - (i == j)) for (i, j), x in zip(pairs, found) if x is not None), default=None)
