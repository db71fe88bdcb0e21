"""Packing of token sequences into as few training sequences as possible.

Which lengths share a sequence depends only on how many pieces of each length
exist, and there are at most ``capacity`` lengths. So the plan is made for all
pieces at once from that small count table, and every task then looks up the
places of its own pieces.

Items over a third of the capacity fit at most twice into a sequence: the
longest is matched with the longest other one that still fits. Shorter items
then fill the smallest gap that takes them.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.bpe import in_batches, read_vocabulary, shared
from reviewlens.session import checkpoint_root

CAPACITY = 2048
SEPARATOR_ID = 0
PIECES = "piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY,
                 key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode whole texts, end each with the separator id and cut what is longer than ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32``. With ``with_ids``,
    ``token_ids`` holds each piece's ids as little-endian 32-bit integers, too.
    A null or empty text is a piece that holds the separator alone. Repeated
    rows are packed again. Other columns are left out.
    """
    spec = read_vocabulary(vocabulary)
    names = [key, "piece", "start", "length", "ids_crc32"] + ["token_ids"] * with_ids

    def run(batches):
        bpe = shared(spec)
        for batch in batches:
            done = 0
            for texts in in_batches(x.as_py() for x in batch.column(1)):
                rows, kept = [], []
                for i, ids in enumerate(bpe.encode(texts), done):
                    ids = np.append(ids, SEPARATOR_ID).astype("<u4")
                    pieces = [(at, ids[at:at + capacity].tobytes()) for at in range(0, len(ids), capacity)]
                    rows += [(i, p, at, len(part) // 4, zlib.crc32(part)) for p, (at, part) in enumerate(pieces)]
                    kept += [part for _, part in pieces] if with_ids else []
                done += len(texts)
                row, piece, start, length, crc = (np.array(c, np.int64) for c in zip(*rows))
                columns = [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)),
                           pa.array(start), pa.array(length), pa.array(crc), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns[:len(names)], names=names)
        bpe.forget_words()

    rows = docs.select(F.col(key), F.col(text))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, {PIECES}" + ", token_ids binary" * with_ids)


def plan_places(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Places for ``counts[length]`` items of each length, as runs of equal places.

    A run tells for the items of ``length`` from number ``first`` on (until the
    next run of that length): ``each`` of them share a sequence, side by side
    from ``offset``, and the sequences count up from ``sequence``.
    """
    left = {n: c for n, c in counts.items() if c}
    runs, gaps, sequences = [], [[] for _ in range(capacity + 1)], 0
    used = dict.fromkeys(left, 0)

    def place(length: int, number: int, each: int, sequence: int, offset: int) -> None:
        runs.append((length, used[length], each, sequence, offset))
        used[length] += number
        left[length] -= number

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for n in large:
        while left[n]:
            mate = next((m for m in large if m <= min(n, capacity - n) and left[m] > (m == n)), None)
            if mate is None:
                many = left[n]
                place(n, many, 1, sequences, 0)
            elif mate == n:
                many = left[n] // 2
                place(n, 2 * many, 2, sequences, 0)
            else:
                many = min(left[n], left[mate])
                place(n, many, 1, sequences, 0)
                place(mate, many, 1, sequences, n)
            gaps[capacity - n - (mate or 0)].append((sequences, many))
            sequences += many
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        gap = n
        while left[n]:
            while gap < capacity and not gaps[gap]:
                gap += 1
            if not gaps[gap]:
                gaps[capacity].append((sequences, -(-left[n] // (capacity // n))))
                sequences += gaps[capacity][-1][1]
            start, many = gaps[gap].pop()
            each = gap // n
            full = min(many, left[n] // each)
            rest = left[n] - full * each if full < many else 0
            if full:
                place(n, full * each, each, start, capacity - gap)
                gaps[gap - each * n].append((start, full))
            if rest:
                place(n, rest, rest, start + full, capacity - gap)
                gaps[gap - rest * n].append((start + full, 1))
            if many > full + bool(rest):
                gaps[gap].append((start + full + bool(rest), many - full - bool(rest)))
    return pd.DataFrame(runs, columns=["length", "first", "each", "sequence", "offset"]).sort_values(
        ["length", "first"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = CAPACITY, key: str = "doc_id") -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; sequences have no gaps.

    ``pieces`` needs ``key``, ``piece`` and ``length`` (1 to ``capacity``);
    all its columns are kept. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts))).checkpoint()
    # Numbering within a length: a common length is split by salt, whose counts give the offsets.
    groups = pieces.groupBy("length", "_salt").count()
    counts = {r["length"]: r["count"] for r in groups.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select("length", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_salt").orderBy(key, "piece")
    runs = plan_places(counts, capacity)
    table = {n: g[["first", "each", "sequence", "offset"]].to_numpy() for n, g in runs.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for n, at in length.groupby(length).indices.items():
            first, each, sequence, offset = table[n].T
            number_at = number.to_numpy()[at]
            run = np.searchsorted(first, number_at, "right") - 1
            share = number_at - first[run]
            out[at, 0] = sequence[run] + share // each[run]
            out[at, 1] = offset[run] + share % each[run] * n
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    number = F.row_number().over(inside) - 1
    placed = (pieces.withColumn("_number", number).join(offsets, ["length", "_salt"])
              .withColumn("_place", look_up("length", F.col("_number") + F.col("_before"))))
    return placed.select(*[c for c in pieces.columns if c != "_salt"], "_place.sequence_id", "_place.offset")
