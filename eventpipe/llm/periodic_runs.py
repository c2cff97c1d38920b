"""Stretches of words that repeat with a fixed period, such as looping or pasted text.

A run repeats its period at least three times, so each of its words occurs at least three times between the same two rare
words.  Texts are therefore split at words that are too rare within their segment, again and again until no such word is
left; ordinary prose falls apart into segments too short for a run.  What survives is scanned lag by lag.  Blocks on a grid
are compared with those one lag behind, by hash sums, and a block that agrees is extended word by word.  The grid is
so wide that a run can't miss it, so a segment of n words costs n log n comparisons instead of one for each pair of
places and lags.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAST_WORDS = 24
LEAST_PERIODS = 3
BATCH_WORDS = 1_000_000
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def surviving_segments(words: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of the segments that can hold a run.

    ``words`` are numbers of words, ``segment`` rises where a new text begins.
    """
    place = np.arange(words.size)
    while place.size:
        new = np.r_[True, (np.diff(segment) != 0) | (np.diff(place) != 1)]
        segment = np.cumsum(new) - 1
        long = (np.bincount(segment) >= LEAST_WORDS)[segment]
        place, segment = place[long], segment[long]
        key = segment * (int(words.max()) + 1) + words[place]
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0]) if key.size else np.zeros(0, int)
        times = np.diff(np.r_[first, key.size])
        often = np.empty(key.size, bool)
        often[order] = np.repeat(times >= LEAST_PERIODS, times)
        if often.all():
            starts = np.flatnonzero(np.r_[True, np.diff(segment) != 0]) if key.size else first
            return place[starts], np.diff(np.r_[starts, key.size])
        place, segment = place[often], segment[often]
    return place, place


def _reach(a: np.ndarray, b: np.ndarray) -> int:
    """How many values at the beginning of both are equal."""
    size, at = 32, 0
    while at < min(a.size, b.size):
        differ = a[at:at + size] != b[at:at + size]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + differ.size, size * 2
    return at


def find_runs(words: np.ndarray, segment: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs in texts that are set one after another, by start, then period."""
    starts, sizes = surviving_segments(words, segment)
    if not starts.size:
        return []
    # Longest first, with a word of its own behind each segment: a lag needs only the segments that are long enough.
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    at = np.cumsum(sizes + 1) - sizes - 1
    line = np.empty(int((sizes + 1).sum()), np.int64)
    inside = np.ones(line.size, bool)
    inside[at + sizes] = False
    origin = np.repeat(starts - at, sizes + 1) + np.arange(line.size)
    line[inside] = words[origin[inside]]
    line[~inside] = int(words.max()) + 1 + np.arange(sizes.size)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.r_[np.uint64(1), np.full(line.size, 0x9E3779B97F4A7C15, np.uint64)])
        mixed = (line.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        sums = np.r_[np.uint64(0), np.cumsum((mixed ^ (mixed >> np.uint64(31))) * powers[:-1])]
    covered = np.zeros(line.size, np.int64)  # where the farthest known run over a place ends
    found = []
    for lag in range(1, int(sizes[0]) // LEAST_PERIODS + 1):
        least = max(LEAST_WORDS, LEAST_PERIODS * lag)
        used = int(np.searchsorted(-sizes, -least, "right"))
        end = int(at[used - 1] + sizes[used - 1])
        block = (least - lag + 1) // 2
        grid = np.arange(0, end - lag - block + 1, block)
        with np.errstate(over="ignore"):
            alike = ((sums[grid + block] - sums[grid]) * powers[lag] == sums[grid + lag + block] - sums[grid + lag])
        grid = grid[alike]
        # What lies in a run of a smaller period repeats that one.
        grid = grid[covered[grid] < grid + lag + block]
        past = 0
        for i in grid.tolist():
            if i < past:
                continue
            past = i + _reach(line[i:end - lag], line[i + lag:end])
            begin = i - _reach(line[:i][::-1], line[:i + lag][lag:][::-1])
            if past + lag - begin >= least:
                found.append((int(origin[begin]), past + lag - begin, lag))
                covered[begin:past + lag] = np.maximum(covered[begin:past + lag], past + lag)
    return sorted((start, length, period) for start, length, period in found)


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without repetitions: of each run only what precedes the end of its first period counts as new."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def runs_of_texts(texts: list[str | None]) -> list[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs of each text, and the text without repetitions."""
    split = [(text or "").encode().split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    line = np.fromiter((numbers[w] for words in split for w in words), np.int64, int(sizes.sum()))
    first = np.cumsum(sizes) - sizes
    own: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(line, np.repeat(np.arange(sizes.size), sizes)) if line.size else []:
        text = int(np.searchsorted(first, start, "right")) - 1
        own[text].append((start - int(first[text]), length, period))
    return [(runs, collapse(words, runs)) for words, runs in zip(split, own, strict=True)]


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` in place of the text; columns of those names are replaced.

    Words are what stands between ASCII white space.  ``runs`` lists ``start`` (a word's number, from 0), ``length`` and
    ``period`` of each longest stretch of at least 24 words and three periods.  ``collapsed`` is the text without the
    repetitions, its words joined by single spaces.  Null and empty texts have no runs and an empty ``collapsed``.
    Rows are independent of each other; a text may be of any length.
    """
    keep = [c for c in docs.columns if c not in (text, "runs", "collapsed")]
    run = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
    schema = T.StructType([*docs.select(keep).schema.fields, T.StructField("runs", T.ArrayType(run)),
                           T.StructField("collapsed", T.StringType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text]
            sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False))
            # A word has two bytes at least, with the space behind it.
            part = (sizes // (2 * BATCH_WORDS)) if sizes.size else sizes
            cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, batch.num_rows]
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                if a == b:
                    continue
                found = runs_of_texts(texts.slice(a, b - a).to_pylist())
                runs = pa.array([[{"start": s, "length": n, "period": p} for s, n, p in r] for r, _ in found], RUNS)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(a, b - a) for c in keep), runs, pa.array([c.decode() for _, c in found], pa.string())],
                    names=[*keep, "runs", "collapsed"])

    return docs.select(*keep, text).mapInArrow(scan, schema)


def _most_repeated(runs: Column) -> Column:
    """The run with the most periods, compared as exact fractions; of equal ones the first."""
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.aggregate(runs, F.get(runs, 0), lambda best, run: F.when(more(best, run), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """For each document (``doc_id``, ``text``) the number of runs, the one with the most periods, and digests of all.

    ``runs_sha256`` covers a line ``start,length,period`` for each run, ``collapsed_sha256`` the text without repetitions.
    Documents without runs have nulls for the run and digests of what is left.
    """
    best = F.col("best")
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return with_runs(docs.select("doc_id", "text")).withColumn("best", _most_repeated(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *(best[c].alias(c) for c in ("start", "length", "period")),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") == 0, "").otherwise(F.concat(lines, F.lit("\n"))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
