"""Product feature matrices: one row per product, for training and for scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import aggregates as ag
from reviewlens.operators.stats import LABEL, product_statistics


def assembler(names: Sequence[str] = ag.SEVEN, out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(names), outputCol=out)


#: Products in one partition of a matrix. Fits run a job per step, so small matrices are best kept together.
PARTITION_ROWS = 100_000


class Matrices:
    """Training and scoring matrices from one aggregation over the reviews.

    Rows are products with at least one review; ``train`` has a label, ``score``
    does not. Both are persisted because every model fit re-reads them.
    """

    def __init__(self, reviews: DataFrame, products: DataFrame, names: Sequence[str] = ag.SEVEN,
                 shift: float | None = 1.0, label: str = LABEL):
        self.names = list(names)
        stats = product_statistics(reviews, self.names)
        vals = [F.col(n).cast("double") for n in self.names]
        if shift is not None:
            vals = [F.sqrt(v + F.lit(shift)) for v in vals]
        joined = stats.join(products.select("asin", label), "asin").select(
            "asin", *[v.alias(n) for v, n in zip(vals, self.names)], F.col(label).alias("awesomeness"))
        full = assembler(self.names).transform(joined).withColumn(
            "label", F.col("awesomeness").cast("double"))
        self.partitions = products.count() // PARTITION_ROWS + 1
        self.all = self.together(full).persist(StorageLevel.MEMORY_AND_DISK)
        self.train = self.all.where(F.col("awesomeness").isNotNull())
        self.score = self.all.where(F.col("awesomeness").isNull())

    def together(self, rows: DataFrame) -> DataFrame:
        """Rows of products in as many partitions as their number asks for."""
        return rows.repartition(self.partitions, "asin")
