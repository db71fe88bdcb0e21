"""Near-duplicate embeddings: p-stable hashing in several tables, then exact cosine checks.

Normalised vectors are projected on random directions, and the projections are
cut into steps. Vectors with equal steps on all directions of a table share a
bucket there. Close vectors share one in some table almost surely: at a cosine of
0.93 a pair is missed with a probability of 0.002, and closer pairs less often.
Every pair in a bucket is checked by its exact cosine, once for all tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import components
from reviewlens.llm.vectors import matrix, usable
from reviewlens.llm.words import mix
from reviewlens.session import checkpoint_root

TABLES, DIRECTIONS, STEP = 24, 14, 3.0
LEAST_COSINE = 0.93
#: Groups into which buckets are dealt: this many at least, and enough for so many bucket entries in each.
PARTS, PART_ENTRIES = 64, 500_000
#: Linked pairs after which a task merges what they join, to free their memory.
HELD_PAIRS = 2_000_000


def bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """A bucket code for each vector (of length 1) and table."""
    rng = np.random.default_rng(93)
    shifts = rng.uniform(0, STEP, TABLES * DIRECTIONS)
    directions = rng.normal(size=(vectors.shape[1], TABLES * DIRECTIONS))
    steps = np.floor((vectors @ directions + shifts) / STEP).astype(np.int64).astype(np.uint64)
    codes = np.zeros((len(vectors), TABLES), np.uint64)
    for i in range(DIRECTIONS):
        codes = mix(codes * np.uint64(31) + steps[:, i::DIRECTIONS])
    return codes


def merge_pairs(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that each place reaches, given the ``label`` so far and further pairs."""
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (label[a], label[b], a, b):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def links_in_buckets(table: pa.Table, least: float) -> pa.Table:
    """Exact links of the vectors in each bucket: how many a vector has, and stars that join the same vectors."""
    key = table.column("bucket").to_numpy()
    order = np.argsort(key, kind="stable")
    key = key[order]
    ids, weight = table.column("id").to_numpy()[order], table.column("weight").to_numpy()[order]
    place = table.column("place").to_numpy()[order]
    data = np.frombuffer(b"".join(table.column("vector").take(pa.array(order)).to_pylist()), np.float32)
    data = data.reshape(len(key), -1)
    codes = np.frombuffer(b"".join(table.column("codes").take(pa.array(order)).to_pylist()), np.uint32).reshape(-1, TABLES)
    norm = np.sqrt(np.einsum("ij,ij->i", data, data, dtype=float))
    number, label = np.zeros(len(key), np.int64), np.arange(len(key))
    held, first, step = [], np.arange(len(key)), 1
    while len(first):
        first = first[first + step < len(key)]
        first = first[key[first] == key[first + step]]
        for a in np.array_split(first, len(first) // 50_000 + 1):
            b = a + step
            earlier = (codes[a] == codes[b]) & (np.arange(TABLES) < place[a, None])  # counted at that table
            a, b = a[~earlier.any(axis=1)], b[~earlier.any(axis=1)]
            cosine = np.einsum("ij,ij->i", data[a].astype(float), data[b].astype(float)) / (norm[a] * norm[b])
            a, b = a[cosine >= least], b[cosine >= least]
            np.add.at(number, a, weight[b])
            np.add.at(number, b, weight[a])
            held.append((a, b))
        if sum(len(a) for a, _ in held) > HELD_PAIRS:
            label, held = merge_pairs(label, *map(np.concatenate, zip(*held))), []
        step += 1
    if held:
        label = merge_pairs(label, *map(np.concatenate, zip(*held)))
    linked = np.flatnonzero(number)
    return pa.table({"a": ids[linked], "b": ids[label[linked]], "links": number[linked]})


def near_duplicates(vectors: DataFrame, least: float = LEAST_COSINE, key: str = "vec_id",
                    vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per row: ``key``, ``n_links``, ``component_id`` and ``kept`` (it has the smallest key of its component).

    Rows are compared if their labels are equal. A null label, and a vector that
    is null, zero or holds null or non-finite entries, links with nothing. Equal
    vectors of a label are one in the search, with their number as weight.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<float>").alias("vector"))
    rows = rows.withColumn("class", F.when(F.col("label").isNotNull() & F.col("id").isNotNull() & usable("vector"),
                                           F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.to_json("vector")), 256)))
    classes = rows.where("class is not null").groupBy("class").agg(
        F.min("id").alias("id"), F.count("*").alias("weight"), F.first("label").alias("label"),
        F.first("vector").alias("vector"))

    def deal(batches):
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector")])
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                for at in range(0, len(part), 1024):
                    yield from dealt(part.slice(at, 1024))

    def dealt(part):
        data = matrix(part.column("vector"))
        codes = bucket_codes(data / np.linalg.norm(data, axis=1, keepdims=True))
        spread = part.column("salt").to_numpy().astype(np.uint64) + np.uint64(data.shape[1])
        bucket = mix(codes + spread[:, None] + np.arange(TABLES, dtype=np.uint64)).view(np.int64)
        row = np.repeat(np.arange(len(part)), TABLES)
        texts = [v.astype(np.float32).tobytes() for v in data]
        short = [c.astype(np.uint32).tobytes() for c in codes]
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket.ravel()), part.column("id").take(pa.array(row)), part.column("weight").take(pa.array(row)),
             pa.array(np.tile(np.arange(TABLES), len(part))), pa.array(short, pa.binary()).take(pa.array(row)),
             pa.array(texts, pa.binary()).take(pa.array(row))],
            names=["bucket", "id", "weight", "place", "codes", "vector"])

    parts = max(PARTS, vectors.count() * TABLES // PART_ENTRIES, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = (classes.select("id", "weight", F.xxhash64("label").alias("salt"), "vector")
             .mapInArrow(deal, "bucket long, id long, weight long, place long, codes binary, vector binary")
             .groupBy(F.pmod("bucket", F.lit(parts)).alias("part"), F.octet_length("vector").alias("size"))
             .applyInArrow(lambda t: links_in_buckets(t, least), "a long, b long, links long").checkpoint())
    number = found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("others"))
    joined = components(found.select("a", "b")).select(F.col("node").alias("rep"), F.col("component"))
    named = classes.select("class", F.col("id").alias("rep"), "weight").join(number, "rep", "left").join(
        joined, "rep", "left").select("class", (F.coalesce("others", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                                      F.coalesce("component", "rep").alias("component"))
    return (rows.join(named, "class", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))
