"""Which hashed grams do several documents have? Packed questions and answers between batches and buckets.

A gram is a 64-bit number: its bucket above, 32 bits of hash below. Batches of
documents report their distinct grams to the buckets, and hear for each one
whether another document reported it as well. Equal hashes of unequal grams only
cost later work, since every use compares the real content.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

REPORT = "bucket long, batch long, grams binary, marks binary"
ANSWER = "batch long, bucket long, marks binary"


def gram_numbers(codes: np.ndarray, buckets: int) -> np.ndarray:
    """Gram numbers of well mixed 64-bit codes."""
    return ((codes >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (codes & np.uint64(0xFFFFFFFF))


def buckets_of(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(32)).astype(np.int64)


def runs_of(values: np.ndarray) -> list[tuple[int, int, int]]:
    """Value, start and end of each run of equal, non-negative values."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return list(zip(values[starts].tolist(), starts.tolist(), np.append(starts[1:], len(values)).tolist()))


def starts_of(sorted_values: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.diff(sorted_values, prepend=~sorted_values[:1]))


def report(batch: int, grams: np.ndarray, holders: np.ndarray) -> pa.Table:
    """The distinct grams of a batch by bucket, marked where two different holders in the batch have one."""
    order = np.argsort(grams)
    grams, holders = grams[order], holders[order]
    starts = starts_of(grams)
    grams, several = grams[starts], np.zeros(0, bool)
    if len(starts):
        several = np.minimum.reduceat(holders, starts) != np.maximum.reduceat(holders, starts)
    parts, low = runs_of(buckets_of(grams)), grams.astype("<u4")
    return pa.table({
        "bucket": pa.array([b for b, _, _ in parts], pa.int64()),
        "batch": pa.array([batch] * len(parts), pa.int64()),
        "grams": pa.array([low[i:j].tobytes() for _, i, j in parts], pa.binary()),
        "marks": pa.array([np.packbits(several[i:j]).tobytes() for _, i, j in parts], pa.binary())})


def answer(table: pa.Table) -> pa.Table:
    """For each report to a bucket: which of its grams are marked or reported by another batch."""
    grams = [np.frombuffer(x.as_py(), "<u4") for x in table.column("grams")]
    marks = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8))[:len(g)] for x, g in zip(table.column("marks"), grams)]
    flat, several = np.concatenate(grams), np.concatenate(marks).astype(bool)
    order = np.argsort(flat)
    starts = np.flatnonzero(np.diff(flat[order].astype(np.int64), prepend=-1))
    number = np.diff(starts, append=len(flat))
    found = np.empty(len(flat), bool)
    found[order] = np.repeat((number > 1) | np.logical_or.reduceat(several[order], starts), number)
    cuts = np.cumsum([len(g) for g in grams])[:-1]
    return pa.table({"batch": table.column("batch"), "bucket": table.column("bucket"), "marks": pa.array(
        [np.packbits(x).tobytes() for x in np.split(found, cuts)], pa.binary())})


def answers(reports: DataFrame) -> DataFrame:
    return reports.groupBy("bucket").applyInArrow(answer, ANSWER)


def is_shared(grams: np.ndarray, heard: pa.Table) -> np.ndarray:
    """Whether other holders have the grams of a batch, from the answers it heard."""
    distinct = np.unique(grams)
    marks = dict(zip(heard.column("bucket").to_pylist(), heard.column("marks").to_pylist()))
    found = [np.unpackbits(np.frombuffer(marks[b], np.uint8))[:j - i] for b, i, j in runs_of(buckets_of(distinct))]
    return np.concatenate(found).astype(bool)[np.searchsorted(distinct, grams)] if found else np.zeros(0, bool)
