"""Nearest vectors by inner product through multi-index hashing of learned binary codes.

Vectors get one more entry that makes all of them equally long, so the largest
inner product is the smallest angle. Rotations learned on a sample turn them into
binary codes that lose little of the angle. A code is split into substrings. If
two codes differ in at most ``radius`` bits, some substring differs in at most
``radius / substrings`` bits, so looking up all substrings that near finds every
code within the radius. What is found is ranked by the original vectors.

The radius isn't guessed: the true neighbours of a few queries among all rows
show how far codes of neighbours are apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.vectors import matrix, smallest_hashes, usable

BITS, SUBSTRINGS = 128, 16
#: Rows on which the rotations are learned, and queries by which the radius is set.
SAMPLE_ROWS, RADIUS_QUERIES = 10_000, 100
#: Share of the true neighbours that the radius must reach.
REACHED = 0.98
ROW_BLOCK, QUERY_BLOCK = 16_384, 16_384
FOUND = "query_id long, vec_id long, score double"
_BYTES = np.arange(256, dtype=np.uint8)


def learn_rotations(sample: np.ndarray, rounds: int = 25) -> np.ndarray:
    """A matrix whose columns give ``BITS`` code bits: rotations under which the sample is close to its signs."""
    rng, size = np.random.default_rng(12), sample.shape[1]
    parts = []
    for _ in range(-(-BITS // size)):
        rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(rounds if len(sample) else 0):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
            rotation = left @ right
        parts.append(rotation)
    return np.hstack(parts)[:, :BITS]


def lengthen(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more entry, by which every vector gets the length ``longest``."""
    rest = np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0)
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


def of_queries(vectors: np.ndarray) -> np.ndarray:
    """Queries get a zero as their added entry, so it has no say in the inner product."""
    return np.hstack([vectors, np.zeros((len(vectors), 1))])


def encode(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ rotations > 0, axis=1)


def apart(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Bits in which each code differs from ``code``."""
    return np.bitwise_count(codes.view(np.uint64) ^ code.view(np.uint64)).sum(axis=1)


class CodeIndex:
    """Codes listed by the value of each of their substrings (of eight bits)."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(codes[:, j], kind="stable") for j in range(SUBSTRINGS)]
        self.start = [np.searchsorted(codes[o, j], np.arange(257)) for j, o in enumerate(self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes that differ from ``code`` in at most ``radius`` bits."""
        near = _BYTES[np.bitwise_count(_BYTES) <= radius // SUBSTRINGS]
        found = np.zeros(len(self.codes), bool)
        for j in range(SUBSTRINGS):
            values = (near ^ code[j]).astype(np.int64)
            start, number = self.start[j][values], self.start[j][values + 1] - self.start[j][values]
            ends = np.cumsum(number)
            found[self.order[j][np.arange(ends[-1]) + np.repeat(start - ends + number, number)]] = True
        places = np.flatnonzero(found)
        return places[apart(self.codes[places], code) <= radius]


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest scores, ties to the smaller id."""
    if len(ids) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(ids))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _calibrate(rows: DataFrame, some: pd.DataFrame, rotations: np.ndarray, longest: float, k: int) -> int:
    """The radius that reaches enough of the true neighbours of a few queries among all rows."""
    if not len(some):
        return 0
    wanted = np.stack(some["vector"]).astype(float)
    codes = encode(of_queries(wanted), rotations)

    def run(batches):
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), matrix(batch.column(1))
            own = encode(lengthen(vectors, longest), rotations)
            for query, vector, code in zip(some["id"], wanted, codes):
                scores = np.where(ids == query, -np.inf, vectors @ vector)
                top = best(ids, scores, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(top), query)), pa.array(ids[top]), pa.array(scores[top]),
                     pa.array(apart(own[top], code).astype(np.int64))], names=["query_id", "vec_id", "score", "apart"])

    found = _ranked(rows.mapInArrow(run, FOUND + ", apart long").where("query_id != vec_id"), k)
    distances = np.array([r["apart"] for r in found.select("apart").collect()])
    return int(np.quantile(distances, REACHED, method="higher")) if len(distances) else 0


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 20, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` marks the queries; every other row is a candidate. Ties go to
    the smaller id. Vectors that are null, zero or hold null or non-finite entries
    take no part; what a shorter vector lacks counts as zeros. Rows with equal keys count as the same row.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asked")).where(
        F.col("id").isNotNull() & usable("vector")).dropDuplicates(["id"])
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    size = rows.agg(F.count("*").alias("n"), F.count_if("asked").alias("asked"), F.max(length).alias("longest"),
                    F.max(F.size("vector")).alias("entries")).first()
    zeros = F.array_repeat(F.lit(0).cast(rows.schema["vector"].dataType.elementType), F.lit(size["entries"] or 0) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", zeros))
    rows, queries = rows.drop("asked"), rows.where("asked").drop("asked")
    longest, row_blocks = size["longest"] or 0.0, size["n"] // ROW_BLOCK + 1
    query_blocks = size["asked"] // QUERY_BLOCK + 1
    sample = smallest_hashes(rows, SAMPLE_ROWS, size["n"]).toPandas()["vector"]
    sample = lengthen(np.stack(sample).astype(float), longest) if len(sample) else np.zeros((0, 2))
    rotations = learn_rotations(sample)
    radius = _calibrate(rows, smallest_hashes(queries, RADIUS_QUERIES, size["asked"]).toPandas(), rotations, longest, k)

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(asked) and len(block):
            ids, data = block.column("id").to_numpy(), matrix(block.column("vector"))
            index = CodeIndex(encode(lengthen(data, longest), rotations))
            wanted = matrix(asked.column("vector"))
            codes = encode(of_queries(wanted), rotations)
            for query, vector, code in zip(asked.column("id").to_numpy(), wanted, codes):
                places = index.within(code, radius)
                if len(places) <= k:  # too few to be sure of k others: rank the whole block
                    places = np.arange(len(ids))
                places = places[ids[places] != query]
                scores = data[places] @ vector
                top = best(ids[places], scores, k)
                found.append((np.full(len(top), query), ids[places][top], scores[top]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    def blocks(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(int(n) - 1)))

    stored = rows.withColumn("row_block", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int")).withColumn(
        "query_block", blocks(query_blocks))
    asked = queries.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).withColumn(
        "row_block", blocks(row_blocks))
    found = asked.groupBy("row_block", "query_block").cogroup(stored.groupBy("row_block", "query_block")).applyInArrow(
        search, FOUND)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
