"""Text quality from random-indexing word vectors and a small calibrated network.

Every word has a sparse random index vector that follows from its spelling. A
word's context vector is the sum of the index vectors beside it in all texts of
the corpus; words share a fixed number of slots, so the table has the same size
for any corpus. A document is described by the mean and spread of its words'
context vectors, and a two-layer network scores that description. Its
temperature is set on rows that the fit didn't see, so scores are probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.sums import added_in_steps
from reviewlens.llm.words import word_codes

SLOTS, WIDTH, INDEX_ENTRIES = 1 << 14, 32, 2
FEATURES = 2 * WIDTH + 3
#: The network learns from at most this many labelled rows, those with the smallest hashes of their key.
TRAINING_ROWS = 20_000
HIDDEN, EPOCHS, BATCH = 48, 60, 128
ACCEPTED = 0.3
BATCH_ROWS = 512
BLOCK_WORDS = 1 << 13


def _index_entries(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Place and sign of each non-zero entry of the words' index vectors."""
    return [((codes >> np.uint64(8 * i)).astype(np.int64) % WIDTH,
             ((codes >> np.uint64(8 * i + 7)).astype(np.int64) & 1) * 2.0 - 1) for i in range(INDEX_ENTRIES)]


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def context_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The context vector of every slot, of length 1, gathered from all texts of ``docs``."""
    def run(batches):
        total = np.zeros(SLOTS * WIDTH)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                codes, counts = word_codes(batch.column(0).slice(at, BATCH_ROWS))
                if len(codes) < 2:
                    continue
                beside = np.ones(len(codes) - 1, bool)
                ends = np.cumsum(counts)
                beside[ends[(ends > 0) & (ends < len(codes))] - 1] = False
                left = np.flatnonzero(beside)
                slots = _slots(codes) * WIDTH
                for place, sign in _index_entries(codes):
                    total += np.bincount(slots[left] + place[left + 1], sign[left + 1], len(total))
                    total += np.bincount(slots[left + 1] + place[left], sign[left], len(total))
        rows = total.astype(np.float32).reshape(64, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(64), pa.int32()), pa.array([r.tobytes() for r in rows])], names=["part", "sums"])

    def add(table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(x.as_py()) for x in table.column("sums"))
        return pa.table({"part": table.column("part")[:1], "sums": [sums.astype(np.float32).tobytes()]})

    parts = (added_in_steps(docs.select(F.col(text)).mapInArrow(run, "part int, sums binary"), "<f4")
             .groupBy("part").applyInArrow(add, "part int, sums binary").collect())
    out = np.zeros((64, SLOTS * WIDTH // 64), np.float32)
    for r in parts:
        out[r["part"]] = np.frombuffer(r["sums"], np.float32)
    out = out.reshape(SLOTS, WIDTH)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def describe(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Features per text: zeros without words.

    They are the mean and the spread of its words' vectors, the mean likeness of
    neighbouring words, the share of neighbours with equal vectors, and the
    length on a log scale.
    """
    codes, counts = word_codes(texts)
    out = np.zeros((len(counts), FEATURES), np.float32)
    full = np.flatnonzero(counts)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        sums = np.zeros((len(full), 2 * WIDTH + 2))
        before = np.zeros((1, WIDTH), np.float32)
        for at in range(0, len(codes), BLOCK_WORDS):  # the vectors of a block fit in the processor's cache
            rows = vectors[_slots(codes[at:at + BLOCK_WORDS])]
            first = np.searchsorted(starts, at, "right") - 1
            begins = np.maximum(starts[first:np.searchsorted(starts, at + len(rows))] - at, 0)
            likeness = np.einsum("ij,ij->i", rows, np.concatenate([before, rows[:-1]]))
            likeness[begins[int(starts[first] < at):]] = 0
            values = np.column_stack([rows, rows * rows, likeness, likeness > 0.9999])
            sums[first:first + len(begins)] += np.add.reduceat(values, begins, axis=0)
            before = rows[-1:]
        number = counts[full, None]
        mean, square = sums[:, :WIDTH] / number, sums[:, WIDTH:2 * WIDTH] / number
        out[full] = np.hstack([mean, np.sqrt(np.maximum(square - mean ** 2, 0)),
                               sums[:, 2 * WIDTH:] / np.maximum(number - 1, 1), np.log1p(number) / 10])
    return out


@dataclass
class QualityModel:
    """Context vectors, input scaling, the network's two layers and its temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.centre) / self.scale @ w1 + b1) @ w2 + b2[0]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality for each text; an empty text gets one fixed score."""
        out = [np.zeros(0)]
        for at in range(0, len(texts), BATCH_ROWS):
            logits = self.logits(describe(texts.slice(at, BATCH_ROWS), self.vectors))
            out.append(1 / (1 + np.exp(-np.clip(logits / self.temperature, -50, 50))))
        return np.concatenate(out)


def _train(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Two layers by Adam on the logistic loss, each label with half of the weight."""
    rng = np.random.default_rng(5)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    step = 0
    for epoch in range(EPOCHS):
        rate = 0.003 * (1 - epoch / EPOCHS)
        for at in np.array_split(rng.permutation(len(x)), max(1, len(x) // BATCH)):
            hidden = np.tanh(x[at] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -50, 50))) - y[at]) / len(at)
            back = error[:, None] * layers[2] * (1 - hidden ** 2)
            step += 1
            for i, g in enumerate((x[at].T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True))):
                g = g + 1e-5 * layers[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                layers[i] = layers[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return layers


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label",
        rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from ``labels`` (``key``, 0/1 ``label``) of texts in ``docs``, with word vectors from all of ``docs``.

    Rows with a null label are left out. With fewer than two labels present, the
    model gives every text the share of good rows (one half without any rows).
    """
    vectors = context_vectors(docs, text)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                found = [r.tobytes() for r in describe(part.column(0), vectors)]
                yield pa.RecordBatch.from_arrays([pa.array(found), part.column(1)], names=["features", "label"])

    chosen = (labels.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("key"), "key", "label").limit(rows))
    learnt = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
              .join(F.broadcast(chosen), "key").select("text", "label"))  # chosen has a bounded number of rows
    found = learnt.mapInArrow(run, "features binary, label int").toPandas()
    y = found["label"].to_numpy(float)
    x = np.array([np.frombuffer(f, np.float32) for f in found["features"]], float).reshape(-1, FEATURES)
    centre, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(FEATURES), np.ones(FEATURES))
    if len(set(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        flat = [np.zeros((x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([np.log(share / (1 - share))])]
        return QualityModel(vectors, centre, scale, flat)
    kept = np.random.default_rng(6).random(len(x)) < 0.2  # for the temperature
    if len(set(y[~kept])) < 2 or len(set(y[kept])) < 2:
        kept = np.zeros(len(x), bool)
    scaled = (x - centre) / scale
    model = QualityModel(vectors, centre, scale, _train(scaled[~kept], y[~kept]))
    if kept.any():
        logits, truth = model.logits(x[kept]), y[kept]
        losses = {t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean()
                  for t in np.geomspace(0.25, 8, 60)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def score(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every whole text; null and empty texts are scored as well."""
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.scores(batch.column(1)))], names=[key, "score"])

    rows = docs.select(F.col(key), F.col(text))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, score double")


def accepted(docs: DataFrame, model: QualityModel, text: str = "text", least: float = ACCEPTED) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return docs.where(scores(F.col(text)) >= least)
