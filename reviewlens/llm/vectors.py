"""Reading embedding columns in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column | str) -> Column:
    """Whether a vector has entries, all of them finite and not all zero."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def smallest_hashes(rows: DataFrame, n: int, total: int) -> DataFrame:
    """The ``n`` rows whose ids have the smallest hashes. Only rows below a bound that some more than ``n`` of ``total`` reach are sorted."""
    share = min(1.0, (2 * n + 100) / max(total, 1))
    bound = min(int((2 * share - 1) * 2.0 ** 63), 2 ** 63 - 1)
    place = F.xxhash64("id")
    return rows.where(place <= F.lit(bound).cast("long")).orderBy(place).limit(n)
