"""Documents that hold passages of benchmark items.

A window of an item's length slides over the text, but only windows that begin with a word shingle of the benchmark
can be similar enough: moving a window right to its first shared shingle never loses a shared one.  These windows
get a SimHash fingerprint.  Of the items, those whose fingerprints lie within the radius are looked up by byte blocks:
if two fingerprints differ in at most 23 bits, one of their eight bytes differs in at most two.  What is found is
verified by the exact weighted similarity of the shingles.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.llm.simhash import majority_bits
from eventpipe.sources.tables import read_table

WORDS = 5
RADIUS = 23
WORD = re.compile(r"\w+")
#: Odd multipliers that turn the word numbers of a shingle into one key.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93], np.uint64)


def _shingles(words: list[str]) -> list[str]:
    return [" ".join(words[i:i + WORDS]) for i in range(len(words) - WORDS + 1)]


def _hashes(shingles: list[str]) -> np.ndarray:
    return np.frombuffer(b"".join(xxhash.xxh64_digest(s.encode()) for s in shingles), ">u8")


def similarity(a: Counter, b: Counter) -> float:
    """Shared weight over total weight; a shingle weighs as often as it occurs."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


class Benchmark:
    """What documents are compared with; built once for a slice of the items and sent to every executor."""

    def __init__(self, items: list[tuple[int, str | None]]):
        words = [WORD.findall((text or "").lower()) for _, text in items]
        kept = [k for k, w in enumerate(words) if len(w) >= WORDS]
        self.ids = [items[k][0] for k in kept]
        self.shingles = [Counter(_shingles(words[k])) for k in kept]
        self.numbers = {w: n for n, w in enumerate(dict.fromkeys(w for k in kept for w in words[k]), 1)}
        self.prints = np.array([majority_bits(_hashes(_shingles(words[k])), np.zeros(1, int))[0] for k in kept], np.uint64)
        found = [(key, len(words[k])) for k in kept for key in self.keys([self.numbers[w] for w in words[k]]).tolist()]
        table = np.unique(np.array(found, np.uint64).reshape(-1, 2), axis=0)
        self.known, self.sizes = table[:, 0].copy(), table[:, 1].astype(np.int64)
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None, None] ^ self.prints.view(np.uint8).reshape(1, -1, 8)) <= 2
        self.blocks = near.transpose(2, 0, 1).copy()  # block, byte, item

    @staticmethod
    def keys(numbers: list[int]) -> np.ndarray:
        n = np.array(numbers, np.uint64)
        return sum((n[i:n.size - WORDS + 1 + i] * MIX[i] for i in range(WORDS)), np.zeros(n.size - WORDS + 1, np.uint64))

    def within(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions in ``prints``, items and distances of all pairs within the radius."""
        data = prints.view(np.uint8).reshape(-1, 8)
        near = self.blocks[0][data[:, 0]]
        for block in range(1, 8):
            near |= self.blocks[block][data[:, block]]
        at, item = np.nonzero(near)
        apart = np.bitwise_count(prints[at] ^ self.prints[item])
        some = apart <= RADIUS
        return at[some], item[some], apart[some]

    def leaks(self, text: str | None, least: float) -> list[tuple[int, int, int, float]]:
        """Item id, start, end and similarity of each passage of an item in the whole text; those of one item don't overlap."""
        if not self.ids or not text:
            return []
        lower = text.lower()
        words = WORD.findall(lower)
        if len(words) < WORDS:
            return []
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        gaps = np.cumsum(numbers == 0)
        full = np.flatnonzero(gaps[WORDS - 1:] - gaps[:gaps.size - WORDS + 1] + (numbers[:gaps.size - WORDS + 1] == 0) == 0)
        if not full.size:
            return []
        keys = sum((numbers[full + i] * MIX[i] for i in range(WORDS)), np.zeros(full.size, np.uint64))
        first, end = np.searchsorted(self.known, keys), np.searchsorted(self.known, keys, "right")
        starts = np.repeat(full, end - first)
        if not starts.size:
            return []
        places = np.concatenate([np.arange(a, b) for a, b in zip(first, end, strict=True) if a < b])
        ends = np.minimum(starts + self.sizes[places], len(words)) - WORDS + 1
        starts, ends = np.unique(np.stack([starts, ends]), axis=1)

        shingles = _shingles(words)
        best: dict[int, list[tuple[int, int, float]]] = {}
        for part in range(0, starts.size, 1024):
            s, e = starts[part:part + 1024], ends[part:part + 1024]
            low = int(s.min())
            bits = np.unpackbits(_hashes(shingles[low:int(e.max())]).view(np.uint8)).reshape(-1, 64)
            sums = np.r_[np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)]
            over = 2 * (sums[e - low] - sums[s - low]) > (e - s)[:, None]
            at, items, apart = self.within(np.packbits(over, axis=1).view(">u8").ravel().astype(np.uint64))
            for k in np.argsort(apart, kind="stable").tolist():
                item, a, b = int(items[k]), int(s[at[k]]), int(e[at[k]])
                if all(b + WORDS - 1 <= start or end <= a for start, end, _ in best.get(item, ())):
                    found = similarity(Counter(shingles[a:b]), self.shingles[item])
                    if found >= least:
                        best.setdefault(item, []).append((a, b + WORDS - 1, found))
        if not best:
            return []
        # Lower case may change a text's length, so positions are taken from the text itself where they can be.
        spans = [m.span() for m in WORD.finditer(text if len(lower) == len(text) else lower)]
        return [(self.ids[item], spans[a][0], spans[b - 1][1], found)
                for item, passages in sorted(best.items()) for a, b, found in sorted(passages)]


def benchmark_slices(items: DataFrame, size: int = 5_000) -> Iterator[Benchmark]:
    """The benchmark in slices of at most ``size`` items, so that what is broadcast stays bounded whatever its size."""
    rows = items.select(F.col("item_id").cast("long"), "text").toLocalIterator()
    while part := [tuple(r) for r in islice(rows, size)]:
        yield Benchmark(part)


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end`` and ``similarity`` for each passage of an item in a document.

    Texts are compared by runs of five words, without case and punctuation.  Positions count code points.  An item of fewer
    than five words, or a null one, matches nothing; repeated items are found each.  Other columns are ignored.
    """
    schema = "doc_id long, item_id long, start long, end long, similarity double"
    types = [pa.int64()] * 4 + [pa.float64()]

    def search(shared) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc, *leak) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
                        for leak in shared.value.leaks(text.as_py(), least)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                     names=["doc_id", "item_id", "start", "end", "similarity"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for part in benchmark_slices(items):
        found = found.union(search(docs.sparkSession.sparkContext.broadcast(part)))
    return found


def remove_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; null and empty texts stay."""
    def clean(rows: DataFrame, shared) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not shared.value.leaks(t.as_py(), least) for t in batch["text"]], pa.bool_()))

        return rows.mapInArrow(run, docs.schema)

    for part in benchmark_slices(items):
        docs = clean(docs, docs.sparkSession.sparkContext.broadcast(part))
    return docs


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """All passages of benchmark items in the documents of a data folder."""
    return find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
