"""Adding up the count tables of many tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks whose tables are added up together before those of all tasks are.
TASKS_TOGETHER = 256


def added_in_steps(tables: DataFrame, kind: str) -> DataFrame:
    """Per ``part``, the sums (as doubles) over up to ``TASKS_TOGETHER`` tasks of numbers of a ``kind`` in ``sums``.

    Every task has a table of counts, cut into parts. However many tasks there are, no group receives the parts of all.
    """
    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), kind).astype(float) for x in table.column("sums"))
        return pa.table({"part": table.column("part")[:1], "sums": [total.tobytes()]})

    together = F.floor(F.spark_partition_id() / TASKS_TOGETHER).alias("tasks")
    return tables.select("part", "sums", together).groupBy("tasks", "part").applyInArrow(add, "part int, sums binary")
