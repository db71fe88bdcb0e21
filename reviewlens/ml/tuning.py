"""Hyper-parameter search for the product forest.

A forest that was grown deeper, with more trees or without a minimum split share holds
every smaller one, so one fit per fold and leaf size scores all other axes in one pass.
Independent fits are submitted from driver threads so the cluster runs them concurrently.
"""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.ml.forest import ForestClassifier, confusion_counts, split_rows

GRID = {
    "trees": [30, 40, 50, 60],
    "depth": [8, 9, 10, 11],
    "min_split": [0.005, 0.01, 0.015],
    "min_leaf": [2, 7, 10],
}


def _f1(tp, fp, fn):
    d = 2 * tp + fp + fn
    return 2 * tp / d if d else 0.0


def grid_settings(grid: dict = GRID) -> list[dict]:
    keys = ["trees", "depth", "min_split", "min_leaf"]
    return [dict(zip(keys, v)) for v in itertools.product(*[grid[k] for k in keys])]


def score_settings(train_folds: DataFrame, settings: list[dict], parallelism: int = 8) -> list[dict]:
    """Mean fold F1 (class 1 positive) of each setting over ``train_folds.fold``."""
    rows = {r["fold"]: r["count"] for r in train_folds.groupBy("fold").count().collect()}
    trees = sorted({s["trees"] for s in settings})
    limits = sorted({(s["depth"], s["min_split"]) for s in settings})
    jobs = [(leaf, fold) for leaf in sorted({s["min_leaf"] for s in settings}) for fold in sorted(rows)]

    def run(job):
        leaf, fold = job
        grown = ForestClassifier(trees=trees[-1], depth=limits[-1][0], minLeaf=leaf, minSplit=min(m for _, m in limits)).fit(
            train_folds.where(F.col("fold") != fold))
        n = sum(rows.values()) - rows[fold]
        counts = confusion_counts(grown.forest, train_folds.where(F.col("fold") == fold), trees,
                                  [(depth, split_rows(share, n)) for depth, share in limits])
        return {(t, *limit, leaf): _f1(*counts[i, j].tolist()) for i, limit in enumerate(limits) for j, t in enumerate(trees)}

    found: dict[tuple, list] = {}
    with ThreadPoolExecutor(parallelism) as pool:
        for scores in pool.map(run, jobs):
            for setting, score in scores.items():
                found.setdefault(setting, []).append(score)
    means = {setting: sum(scores) / len(scores) for setting, scores in found.items()}
    return [{**s, "cv_f1": means[s["trees"], s["depth"], s["min_split"], s["min_leaf"]]} for s in settings]


def best_setting(scores: list[dict]) -> dict:
    return max(scores, key=lambda s: (s["cv_f1"], -s["min_split"], -s["trees"], -s["depth"],
                                      -s["min_leaf"]))


def holdout_f1(train: DataFrame, test: DataFrame, setting: dict) -> float:
    model = ForestClassifier(trees=setting["trees"], depth=setting["depth"], minLeaf=setting["min_leaf"],
                             minSplit=setting["min_split"]).fit(train)
    return _f1(*confusion_counts(model.forest, test, [setting["trees"]], [(None, 0)]).ravel().tolist())


def halving_rounds(n_rows: int, n_candidates: int, factor: int = 3, min_rows: int = 40) -> list[tuple[int, int]]:
    """(candidates, rows) per round: keep the best 1/factor, multiply rows by factor."""
    rounds, cand, rows = [], n_candidates, min_rows
    while True:
        rounds.append((cand, min(rows, n_rows)))
        if cand <= 1 or rows * factor > n_rows:
            break
        cand = max(1, math.ceil(cand / factor))
        rows *= factor
    return rounds
