"""Toxicity by a bidirectional gated recurrent network with attention, in numpy.

A word enters the network as the sum of learned vectors for the word itself, for the characters it begins with, and for every
four characters in it, so that inflected, compound and unseen forms of a word are recognised.  Two gated recurrent passes read
a window of words in both directions, attention weighs the words, and a logistic unit scores the window.  Windows overlap by
half and cover the whole text; a document is as toxic as its most toxic window.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.llm.labelled import held_out, training_texts
from eventpipe.sources.tables import read_table

WORD = re.compile(r"\w+")
#: Characters of a word's beginnings, and of the pieces inside it.
BEGINNINGS, PIECE = range(2, 8), 4
ROWS = 1 << 15
INPUT, HIDDEN, WINDOW = 12, 8, 48
#: At most this many documents of each class are learned from.
MOST_ROWS = 5_000
MOST_WORDS = 200_000


def features(word: str) -> list[int]:
    """Rows of the vectors that make up a word: the word's own, and one for each distinct beginning and piece."""
    beginnings = (f"<{word}>"[:n + 1] for n in BEGINNINGS if n <= len(word))
    pieces = (f"{word}>"[i:i + PIECE] for i in range(len(word) + 2 - PIECE))
    return [zlib.crc32(p.encode()) % (ROWS - 1) + 1 for p in dict.fromkeys((f"={word}", *beginnings, *pieces))]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ToxicityModel:
    """Parameters of the network, by name."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p: dict[str, np.ndarray] = {"vectors": 0.02 * draw.standard_normal((ROWS, INPUT)).astype(np.float32)}
        for way in "fb":
            self.p |= {f"{way}_in": normal(INPUT, 3 * HIDDEN), f"{way}_bias": np.zeros(3 * HIDDEN, np.float32),
                       f"{way}_state": normal(HIDDEN, 3 * HIDDEN)}
        self.p |= {"look": normal(2 * HIDDEN, HIDDEN), "weigh": normal(HIDDEN), "out": normal(2 * HIDDEN),
                   "out_bias": np.zeros(1, np.float32)}

    def word_vectors(self, words: list[str]) -> np.ndarray:
        rows = [features(w) for w in words]
        if not rows:
            return np.empty((0, INPUT), np.float32)
        starts = np.cumsum([0, *map(len, rows[:-1])])
        return np.add.reduceat(self.p["vectors"][np.concatenate(rows)], starts, axis=0)

    def _pass(self, x: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States of one recurrent pass over ``x`` (steps, windows, inputs)."""
        h, state = HIDDEN, np.zeros((x.shape[1], HIDDEN), np.float32)
        given = x @ self.p[f"{way}_in"] + self.p[f"{way}_bias"]
        out, steps = np.empty((*x.shape[:2], h), np.float32), range(len(x))
        for t in steps if way == "f" else reversed(steps):
            own = state @ self.p[f"{way}_state"]
            gates = _sigmoid(given[t, :, :2 * h] + own[:, :2 * h])
            new = np.tanh(given[t, :, 2 * h:] + gates[:, h:] * own[:, 2 * h:])
            before, state = state, new + gates[:, :h] * (state - new)
            out[t] = state
            if keep is not None:
                keep.append((t, before, gates, new, own[:, 2 * h:]))
        return out

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log odds of windows: ``x`` (steps, windows, inputs), ``mask`` true where a word stands."""
        steps = {w: [] for w in "fb"} if keep is not None else {"f": None, "b": None}
        states = np.concatenate([self._pass(x, w, steps[w]) for w in "fb"], axis=2)
        looked = np.tanh(states @ self.p["look"])
        weight = np.where(mask, looked @ self.p["weigh"], np.float32(-1e9))
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep |= {"steps": steps, "states": states, "looked": looked, "weight": weight, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["out_bias"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean logistic loss for all parameters but the vectors, and for ``x``."""
        keep: dict = {}
        odds = self.forward(x, mask, keep)
        d_odds = (_sigmoid(odds) - y) / y.size
        states, weight, looked = keep["states"], keep["weight"], keep["looked"]
        grads = {"out": d_odds @ keep["pooled"], "out_bias": d_odds.sum(keepdims=True)}
        d_pooled = d_odds[:, None] * self.p["out"]
        d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_looked = d_score[..., None] * self.p["weigh"] * (1 - looked * looked)
        grads |= {"weigh": np.einsum("tb,tbh->h", d_score, looked), "look": np.einsum("tbi,tbj->ij", states, d_looked)}
        d_states = weight[..., None] * d_pooled + d_looked @ self.p["look"].T
        d_x, h = np.zeros_like(x), HIDDEN
        for k, way in enumerate("fb"):
            given, state = np.empty((*x.shape[:2], 3 * h), np.float32), np.zeros((x.shape[1], h), np.float32)
            grads[f"{way}_state"] = np.zeros((h, 3 * h), np.float32)
            for t, before, gates, new, own in reversed(keep["steps"][way]):
                state = state + d_states[t, :, k * h:(k + 1) * h]
                d_new = state * (1 - gates[:, :h]) * (1 - new * new)
                d_gates = np.concatenate([state * (before - new), d_new * own], axis=1) * gates * (1 - gates)
                given[t] = np.concatenate([d_gates, d_new], axis=1)
                d_own = np.concatenate([d_gates, d_new * gates[:, h:]], axis=1)
                grads[f"{way}_state"] += before.T @ d_own
                state = state * gates[:, :h] + d_own @ self.p[f"{way}_state"].T
            grads |= {f"{way}_in": np.einsum("tbi,tbj->ij", x, given), f"{way}_bias": given.sum(axis=(0, 1))}
            d_x += given @ self.p[f"{way}_in"].T
        return grads, d_x


def windows(n_words: int) -> np.ndarray:
    """First words of the windows of a text: each begins half a window after the last, until the end is covered."""
    return np.arange(0, max(1, n_words - WINDOW // 2), WINDOW // 2) if n_words else np.empty(0, np.int64)


def gather(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers (steps, windows) of the windows at ``starts``, and where they lie before ``ends``, their texts' ends."""
    at = starts + np.arange(WINDOW)[:, None]
    mask = at < ends
    return np.where(mask, numbers[np.minimum(at, numbers.size - 1)], 0), mask


def window_odds(model: ToxicityModel, vectors: np.ndarray, texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Text, first word and log odds of every window; ``texts`` hold each word's row in ``vectors``."""
    numbers = np.concatenate(texts) if texts else np.empty(0, np.int64)
    firsts = [windows(t.size) for t in texts]
    text = np.repeat(np.arange(len(texts)), [f.size for f in firsts])
    first = np.concatenate(firsts) if firsts else np.empty(0, np.int64)
    sizes = np.array([t.size for t in texts], np.int64)
    ends = np.cumsum(sizes)[text]
    starts, odds = ends - sizes[text] + first, np.empty(first.size, np.float32)
    for a in range(0, first.size, 2048):
        words, mask = gather(numbers, starts[a:a + 2048], ends[a:a + 2048])
        odds[a:a + 2048] = model.forward(vectors[words], mask)
    return text, first, odds


class Scorer:
    """Scores whole texts; remembers the vectors of a bounded number of words."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known, self.vectors = {"": 0}, np.zeros((1, INPUT), np.float32)

    def learn(self, texts: list[list[str]]) -> None:
        if len(self.known) > MOST_WORDS:
            self.forget()
        new = list(set().union(*texts).difference(self.known))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.vectors = np.concatenate([self.vectors, self.model.word_vectors(new)])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The highest window score of each text; 0 for texts without words."""
        out = np.full(len(texts), -np.inf, np.float32)
        batch: list[list[str]] = []
        begin = size = 0
        for i, text in enumerate(texts):
            batch.append(WORD.findall((text or "").lower()))
            size += len(batch[-1])
            if size > 50_000 or i == len(texts) - 1:
                self.learn(batch)
                numbers = [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in batch]
                own, _, odds = window_odds(self.model, self.vectors, numbers)
                np.maximum.at(out, own + begin, odds)
                batch, begin, size = [], i + 1, 0
        return np.where(np.isinf(out), 0.0, _sigmoid(out.astype(np.float64)))


class Vocabulary:
    """The distinct words of the texts to learn from, by number, and the vector rows of each; word 0 pads."""

    def __init__(self, texts: list[str]):
        known: dict[str, int] = {}
        self.texts = [np.array([known.setdefault(w, len(known) + 1) for w in WORD.findall(t.lower())], np.int32) for t in texts]
        flat, sizes = array("i", [0]), array("i", [1])
        for word in known:
            own = features(word)
            flat.extend(own)
            sizes.append(len(own))
        self.flat, self.sizes = np.array(flat, np.int64), np.array(sizes, np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def rows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vector rows of all ``words`` in turn, and how many each has."""
        sizes = self.sizes[words]
        before = np.cumsum(sizes) - sizes
        return self.flat[np.repeat(self.starts[words] - before, sizes) + np.arange(sizes.sum())], sizes


def fit(texts: list[str], y: np.ndarray, rounds: int = 4, epochs: int = 2, rate: float = 0.01) -> ToxicityModel:
    """A model of ``y`` (0 or 1), from documents of which only some windows may show the label.

    Each round takes every document's most toxic window under the model so far, and learns the document's label from it.
    The first windows are those with the highest log ratio of the classes.
    """
    model, words = ToxicityModel(), Vocabulary(texts)
    some = [i for i, t in enumerate(words.texts) if t.size]
    numbers, y = [words.texts[i] for i in some], y[some].astype(np.float32)
    if len(set(y.tolist())) < 2:
        model.p["out"][:] = 0
        model.p["out_bias"][:] = 5.0 if y.size and y[0] else -5.0
        return model
    counts = np.full((2, ROWS), 2.0)
    for own, label in zip(numbers, y.astype(int), strict=True):
        counts[label, np.unique(words.rows(np.unique(own))[0])] += 1
    ratio = np.log(counts[1] / (y.sum() + 4)) - np.log(counts[0] / ((1 - y).sum() + 4))
    model.p["vectors"][0] = 0
    ratio[0] = 0
    worst = np.maximum(np.maximum.reduceat(ratio[words.flat], words.starts), 0)

    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.p.items()}
    order, step = np.random.default_rng(1), 0
    for turn in range(rounds):
        if turn:
            vectors = np.add.reduceat(model.p["vectors"][words.flat], words.starts, axis=0)
            own, first, odds = window_odds(model, vectors, numbers)
        else:
            firsts = [windows(t.size) for t in numbers]
            own, first = np.repeat(np.arange(len(numbers)), [f.size for f in firsts]), np.concatenate(firsts)
            odds = np.concatenate([[worst[n[a:a + WINDOW]].max() for a in f] for n, f in zip(numbers, firsts, strict=True)])
        best = np.lexsort((odds, own))
        best = best[np.r_[own[best][1:] != own[best][:-1], True]]
        chosen = np.zeros((WINDOW, best.size), np.int64)
        for k, i in enumerate(best.tolist()):
            part = numbers[own[i]][first[i]:first[i] + WINDOW]
            chosen[:part.size, k] = part
        for _ in range(epochs):
            shuffled = order.permutation(best.size)
            for a in range(0, best.size, 64):
                batch = shuffled[a:a + 64]
                ids = chosen[:, batch]
                flat, sizes = words.rows(ids.ravel())
                x = np.add.reduceat(model.p["vectors"][flat], np.cumsum(sizes) - sizes, axis=0).reshape(*ids.shape, INPUT)
                grads, d_x = model.gradients(x, ids > 0, y[own[best[batch]]])
                step += 1
                by_row = np.argsort(flat, kind="stable")
                starts = np.flatnonzero(np.r_[True, np.diff(flat[by_row]) > 0])
                touched = flat[by_row][starts]
                d_rows = np.add.reduceat(np.repeat(d_x.reshape(-1, INPUT), sizes, axis=0)[by_row], starts, axis=0)
                d_rows[touched == 0] = 0
                for name, grad in (*grads.items(), ("vectors", d_rows)):
                    at = touched if name == "vectors" else slice(None)
                    mean, square = moments[name]
                    mean[at] = 0.9 * mean[at] + 0.1 * grad
                    square[at] = 0.99 * square[at] + 0.01 * grad * grad
                    model.p[name][at] -= rate * (mean[at] / (1 - 0.9 ** step)) / (np.sqrt(square[at] / (1 - 0.99 ** step)) + 1e-6)
    return model


_scorers: dict[int, Scorer] = {}


def _scores(shared, batch: pa.RecordBatch) -> np.ndarray:
    """Scores of a batch, by this worker's scorer for the broadcast model."""
    if shared.value not in (s.model for s in _scorers.values()):
        _scorers.clear()
        _scorers[0] = Scorer(shared.value)
    return _scorers[0].scores([t.as_py() for t in batch["text"]])


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row, from its whole text; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_scores(shared, batch))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def remove_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """The documents that score below ``least``, with all their columns; null and empty texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(shared, batch) < least))

    return docs.mapInArrow(run, docs.schema)


def learned_model(spark: SparkSession, base: str) -> ToxicityModel:
    """A model learned from the labels of a data folder."""
    return fit(*training_texts(read_table(spark, base, "documents"), read_table(spark, base, "labels"), "toxic", MOST_ROWS))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document of a data folder; label 1 is predicted from a score of 0.5."""
    return score_documents(read_table(spark, base, "documents"), learned_model(spark, base)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
