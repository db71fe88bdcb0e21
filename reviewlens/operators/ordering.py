"""Distributed positions and running totals.

A window without a partition key moves every row into one task. These helpers
give each row its global position (or a running total) in a total order while
keeping the work spread out: range-partition on the order, number rows inside
each partition, then add the sizes of all earlier partitions. Only one row per
partition (a few hundred at most) is aggregated centrally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import checkpoint_root

_PID = "__pid"
_LOCAL = "__local"


def _order_exprs(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                  partitions: int | None = None, sums: Sequence[str] = ()) -> DataFrame:
    """Add a 0-based global ``name`` following ``order``, which must be total.

    With ``sums``, also add ``<col>_running``: the inclusive running total of
    each listed column in the same order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    exprs = _order_exprs(order)
    # Ranges are cut by a sample, so they are written once: sizes and rows must come from the same ones.
    checkpoint_root(spark)
    ranged = df.repartitionByRange(n, *exprs).withColumn(_PID, F.spark_partition_id()).checkpoint()
    local = Window.partitionBy(_PID).orderBy(*exprs)
    ranged = ranged.withColumn(_LOCAL, F.row_number().over(local) - 1)
    for c in sums:
        ranged = ranged.withColumn(f"{c}_local", F.sum(c).over(
            local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sizes = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"),
                                     *[F.sum(c).alias(f"{c}__tot") for c in sums])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"),
        *[F.coalesce(F.sum(f"{c}__tot").over(before), F.lit(0)).alias(f"{c}__off") for c in sums])
    out = ranged.join(F.broadcast(offsets), _PID)
    out = out.withColumn(name, (F.col("__off") + F.col(_LOCAL)).cast("long"))
    for c in sums:
        out = out.withColumn(f"{c}_running", F.col(f"{c}__off") + F.col(f"{c}_local"))
    drop = [_PID, _LOCAL, "__off", *[f"{c}__off" for c in sums], *[f"{c}_local" for c in sums]]
    return out.drop(*drop)
