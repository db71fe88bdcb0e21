"""Decision-tree inspection and minimum-split pruning.

MLlib grows a tree greedily and has no minimum-rows-to-split setting. The split
chosen at a node does not depend on what happens below it, so growing the tree
without that limit and then turning every split node with fewer rows than the
limit into a leaf gives the tree the limit would have grown. The pruned tree is
small (depth-bounded), so it is compiled into one CASE expression for scoring.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _walk(jnode, names, node_id, parent, depth, out, counter):
    stats = list(jnode.impurityStats().stats())
    rows = int(round(sum(stats)))
    leaf = jnode.getClass().getSimpleName() == "LeafNode"
    rec = {"node_id": node_id, "parent_id": parent, "depth": depth, "rows": rows,
           "impurity": float(jnode.impurity()), "prediction": int(jnode.prediction()),
           "counts": [float(x) for x in stats], "feature": None, "threshold": None,
           "left": None, "right": None}
    out.append(rec)
    if not leaf:
        split = jnode.split()
        rec["feature"] = names[int(split.featureIndex())]
        rec["threshold"] = float(split.threshold())
        counter[0] += 1
        left_id = counter[0]
        rec["left"] = left_id
        _walk(jnode.leftChild(), names, left_id, node_id, depth + 1, out, counter)
        counter[0] += 1
        right_id = counter[0]
        rec["right"] = right_id
        _walk(jnode.rightChild(), names, right_id, node_id, depth + 1, out, counter)


def tree_nodes(model, feature_names: Sequence[str], min_split_rows: int = 0) -> list[dict]:
    """Nodes of a fitted tree in pre-order, pruned at nodes below ``min_split_rows``."""
    out: list[dict] = []
    _walk(model._java_obj.rootNode(), list(feature_names), 0, None, 0, out, [0])
    by_id = {n["node_id"]: n for n in out}
    keep, stack = [], [0]
    while stack:
        n = by_id[stack.pop()]
        keep.append(n)
        if n["left"] is None:
            continue
        if n["rows"] < min_split_rows:
            n["left"] = n["right"] = n["feature"] = n["threshold"] = None
            continue
        stack += [n["right"], n["left"]]
    keep.sort(key=lambda n: n["node_id"])
    for n in keep:
        counts = n["counts"]
        total = sum(counts) or 1.0
        n["impurity"] = 1.0 - sum((c / total) ** 2 for c in counts)
        n["prediction"] = max(range(len(counts)), key=lambda i: (counts[i], -i))
    return keep


def node_table(spark: SparkSession, nodes: list[dict]) -> DataFrame:
    rows = [(n["node_id"], n["parent_id"], n["depth"], n["feature"], n["threshold"], n["rows"],
             n["impurity"], n["prediction"]) for n in nodes]
    return spark.createDataFrame(rows, "node_id int, parent_id int, depth int, feature string, "
                                       "threshold double, rows bigint, impurity double, prediction int")


def tree_expression(nodes: list[dict]) -> Column:
    """The tree's prediction as one nested CASE over the named feature columns."""
    by_id = {n["node_id"]: n for n in nodes}

    def build(i):
        n = by_id[i]
        if n["left"] is None:
            return F.lit(n["prediction"])
        return F.when(F.col(n["feature"]) <= F.lit(n["threshold"]), build(n["left"])).otherwise(
            build(n["right"]))
    return build(0).cast("int")


def min_split_rows(share: float, n: int) -> int:
    return int(math.ceil(share * n))
