"""Text quality by naive-Bayes support vectors.

A text is the set of its n-grams: character trigrams, and runs of words that repeat one of the words just before them.
Each n-gram's indicator is scaled by the log ratio of its frequencies in the two classes.  On these a linear model with hinge
loss is fitted by dual coordinate descent, and a logistic curve turns its margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.llm.labelled import held_out, training_texts
from eventpipe.sources.tables import read_table

BITS = 16
#: Words that repeat the one 1 to 4 places before them are counted in runs of 1, 2, 4 and so on.
DISTANCES, RUNS = range(1, 5), (1, 2, 4, 8, 16)
FEATURES = (1 << BITS) + len(DISTANCES) * len(RUNS)
#: At most this many documents of each class are learned from.
MOST_ROWS = 6_000


def ngrams(text: str | None) -> np.ndarray:
    """Numbers of the distinct n-grams of a whole text, ascending; a null or empty text has none."""
    data = (text or "").encode()
    if not data:
        return np.empty(0, np.int64)
    signs = np.frombuffer(b" " + data + b" ", np.uint8).astype(np.uint32)
    grams = signs[:-2] | signs[1:-1] << np.uint32(8) | signs[2:] << np.uint32(16)
    seen = np.zeros(FEATURES, bool)
    seen[grams * np.uint32(2654435761) >> np.uint32(32 - BITS)] = True
    words = data.split()
    number = np.fromiter(map(hash, words), np.int64, len(words))
    for d in DISTANCES:
        same = np.flatnonzero(number[d:] != number[:-d]) if len(words) > d else np.empty(0, int)
        longest = int(np.diff(np.r_[-1, same, max(0, len(words) - d)]).max()) - 1
        for k, run in enumerate(RUNS):
            seen[(1 << BITS) + (d - 1) * len(RUNS) + k] = longest >= run
    return np.flatnonzero(seen)


def dual_coordinate_descent(rows: list[np.ndarray], scale: np.ndarray, signs: np.ndarray, cost: float,
                            passes: int) -> np.ndarray:
    """Weights of the linear model that minimises half their squares plus ``cost`` times the hinge losses.

    ``rows`` hold the numbers of the features that are on, each worth its ``scale``; ``signs`` are -1 or 1.
    """
    weights, dual = np.zeros(scale.size), np.zeros(len(rows))
    values = [scale[r] for r in rows]
    norms = np.array([max(float(v @ v), 1e-12) for v in values])
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)).tolist():
            slope = signs[i] * float(weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - slope / norms[i], 0.0), cost)
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * signs[i] * values[i]
                dual[i] = new
    return weights


def logistic_curve(margins: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn margins into log odds, by Newton's method on softened labels."""
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    x, best = np.stack([margins, np.ones(margins.size)], axis=1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ best, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        best = best - np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (best - [1.0, 0.0])), -2, 2)
    return float(best[0]), float(best[1])


@dataclass
class QualityModel:
    """Weights of the n-grams, and the curve that gives probabilities."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, text: str | None) -> float:
        found = ngrams(text)
        return float(self.weights[found].sum() / np.sqrt(max(1, found.size)))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(text) + self.shift, -30, 30))))


def fit(texts: list[str], y: np.ndarray, cost: float = 1.0, passes: int = 20) -> QualityModel:
    """A model of ``y`` (0 or 1).  Without both classes it gives the same score to every text."""
    if len(set(y.tolist())) < 2:
        return QualityModel(np.zeros(FEATURES), 0.0, 5.0 if y.size and y[0] else -5.0 if y.size else 0.0)
    rows = [ngrams(t) for t in texts]
    counts = np.ones((2, FEATURES))
    for row, label in zip(rows, y, strict=True):
        counts[label, row] += 1
    ratio = np.log(counts[1] / (y.sum() + 2)) - np.log(counts[0] / ((1 - y).sum() + 2))
    size = np.array([1 / np.sqrt(max(1, r.size)) for r in rows])

    def weights(some: np.ndarray) -> np.ndarray:
        # A row's length scales its signs and its cost alike, so that long texts don't outweigh short ones.
        return ratio * dual_coordinate_descent([rows[i] for i in some], ratio, np.where(y[some] == 1, 1.0, -1.0), cost, passes)

    # The curve is fitted to margins of rows that a model hasn't learned from.
    fold = np.random.default_rng(0).permutation(y.size) % 3 == 0
    part = weights(np.flatnonzero(~fold))
    margins = np.array([part[rows[i]].sum() * size[i] for i in np.flatnonzero(fold)])
    return QualityModel(weights(np.arange(y.size)), *logistic_curve(margins, y[fold]))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row, from its whole text; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document of a data folder; label 1 is predicted from a score of 0.3."""
    docs = read_table(spark, base, "documents")
    model = fit(*training_texts(docs, read_table(spark, base, "labels"), "quality", MOST_ROWS))
    return score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
