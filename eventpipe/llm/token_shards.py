"""Token-id shards compressed with a grammar of repeated id pairs (Re-Pair).

A shard holds consecutive documents in order of ``doc_id``.  Pairs of neighbouring ids that occur often are
replaced by new symbols, then pairs of those, until no pair is frequent.  The shard stores the rules, how many ids
each rule expands to, and where each document begins among the symbols, so that one document or a
range of its ids can be decoded without the rest.  Shards are rows of a Parquet table, which makes
writing them atomic on any file system that Spark can write to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpipe.llm.tokens import default_tokenizer, encode_all
from eventpipe.session import scratch_path
from eventpipe.sources.tables import read_table

SHARD_SCHEMA = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_symbols", pa.binary()),
    ("terminals", pa.binary()), ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])
SHARD_DDL = ("part int, shard int, n_tokens long, doc_ids array<long>, doc_symbols binary, "
             "terminals binary, rules binary, lengths binary, symbols binary")

#: Entries of a table of frequent pairs; beyond, pairs are looked up in a sorted list.
LARGEST_TABLE = 1 << 24


def compress(ids: np.ndarray, last: np.ndarray, least: int = 64) -> tuple[np.ndarray, ...]:
    """Re-Pair over one shard.

    ``last`` marks the final id of each document; no pair spans two documents.  A pair is frequent if it occurs at
    least ``least`` times.  Each pass replaces all frequent pairs; where two overlap, the more frequent one wins.
    The passes end when no pair is frequent.
    Returns the distinct ids, the rules as pairs of symbols, the ids in each rule, the symbols, and the mark
    for each symbol.  Symbols below the number of distinct ids stand for those, the others for rules in order.  They have
    16 bits, or 32 in a shard that needs more than 65,536 of them.
    """
    places = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    places[ids] = 1
    terminals = np.flatnonzero(places)
    places[terminals] = np.arange(terminals.size)
    found = _replace_pairs(places, ids, last, terminals.size, least, 16) or _replace_pairs(
        places, ids, last, terminals.size, least, 32)
    return terminals.astype("<u4"), *found


def _look_up(keys: np.ndarray, values: np.ndarray, lefts: np.ndarray, rights: np.ndarray, bits: int, symbols: int) -> np.ndarray:
    """The value of each pair that is among the sorted ``keys``, and -1 for the others."""
    first, second = (keys >> keys.dtype.type(bits)).astype(np.int64), (keys & keys.dtype.type((1 << bits) - 1)).astype(np.int64)
    rows, columns = np.zeros((2, symbols), np.int32)
    for numbers, used in ((rows, first), (columns, second)):
        numbers[used] = 1
        numbers[numbers > 0] = np.arange(1, np.count_nonzero(numbers) + 1)
    width = int(columns.max()) + 1
    if (int(rows.max()) + 1) * width > LARGEST_TABLE:
        pairs = lefts.astype(keys.dtype) << keys.dtype.type(bits) | rights
        found = np.minimum(np.searchsorted(keys, pairs), keys.size - 1)
        return np.where(keys[found] == pairs, values[found], -1)
    rows *= width
    table = np.full(int(rows.max()) + width, -1, np.int32)
    table[rows[first] + columns[second]] = values
    return table[rows[lefts] + columns[rights]]


def _replace_pairs(places: np.ndarray, ids: np.ndarray, last: np.ndarray, terminals: int, least: int,
                   bits: int) -> tuple[np.ndarray, ...] | None:
    """The passes of :func:`compress` with symbols of ``bits``; None if these are too few for all symbols.

    After the first pass only places are counted again whose pair holds a symbol put in by the pass before, and those of
    frequent pairs that had to give way: no other pair can have become frequent.
    """
    most, narrow, wide = 1 << bits, np.dtype(f"<u{bits // 8}"), np.dtype(f"<u{bits // 4}")
    if terminals > most:
        return None
    symbols, last = places.astype(narrow)[ids], last.copy()
    rules: dict[int, int] = {}
    lengths = [1] * terminals
    where = np.flatnonzero(~last[:-1])
    while where.size:
        lefts, rights = symbols[where], symbols[where + 1]
        pairs = lefts.astype(wide) << wide.type(bits) | rights
        ordered = np.sort(pairs)
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        counts = np.diff(np.r_[first, ordered.size])
        keys, counts = ordered[first[counts >= least]], counts[counts >= least]
        if not keys.size:
            break
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(keys.size, np.int32)
        rank[order] = np.arange(keys.size)
        own = _look_up(keys, rank, lefts, rights, bits, terminals + len(rules))
        frequent = np.flatnonzero(own >= 0)
        at, own = where[frequent], own[frequent]
        touching = np.diff(at) == 1
        before = np.r_[keys.size, np.where(touching, own[:-1], keys.size)]
        after = np.r_[np.where(touching, own[1:], keys.size), keys.size]
        # Of a run of one pair, such as the same id many times, every second place is replaced.
        starts = np.maximum.accumulate(np.where(own != before, np.arange(own.size), 0))
        keep = (own <= before) & (own <= after) & ((np.arange(own.size) - starts) % 2 == 0)
        gone, waiting, own = at[keep], at[~keep], own[keep]
        numbers = np.zeros(keys.size, np.int64)
        for r in np.unique(own).tolist():
            key = int(keys[order[r]])
            if key not in rules:
                rules[key] = terminals + len(rules)
                lengths.append(lengths[key >> bits] + lengths[key & most - 1])
            numbers[r] = rules[key]
        if terminals + len(rules) > most:
            return None
        symbols[gone] = numbers[own]
        last[gone] = last[gone + 1]
        stay = np.ones(symbols.size, bool)
        stay[gone + 1] = False
        waiting = waiting[stay[waiting]]
        symbols, last = symbols[stay], last[stay]
        fresh = np.zeros(terminals + len(rules), bool)
        fresh[numbers[own]] = True
        again = fresh[symbols]
        again[:-1] |= again[1:]
        again[waiting - np.searchsorted(gone + 1, waiting)] = True
        where = np.flatnonzero(again[:-1] & ~last[:-1])
    return np.array(list(rules), wide), np.array(lengths, "<u4"), symbols, last


class Shard:
    """Decodes one row of a shard table."""

    def __init__(self, row: dict):
        terminals = np.frombuffer(row["terminals"], "<u4")
        self.doc_symbols = np.frombuffer(row["doc_symbols"], "<u4")
        width = len(row["symbols"]) // int(self.doc_symbols[-1])
        rules = np.frombuffer(row["rules"], f"<u{2 * width}")
        self.lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
        self.symbols = np.frombuffer(row["symbols"], f"<u{width}")
        self.at = np.cumsum(self.lengths) - self.lengths
        self.texts = np.empty(int(self.lengths.sum()), dtype="<u4")
        self.texts[:terminals.size] = terminals
        at, size = self.at.tolist(), self.lengths.tolist()
        for n, pair in enumerate(rules.tolist(), terminals.size):
            a, b, to = pair >> 8 * width, pair & (1 << 8 * width) - 1, at[n]
            self.texts[to:to + size[a]] = self.texts[at[a]:at[a] + size[a]]
            self.texts[to + size[a]:to + size[n]] = self.texts[at[b]:at[b] + size[b]]

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        sizes = self.lengths[symbols]
        before = np.cumsum(sizes) - sizes
        return self.texts[np.repeat(self.at[symbols] - before, sizes) + np.arange(int(sizes.sum()))]

    def document(self, n: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """The ids ``start`` to ``end`` of the shard's n-th document; only the symbols that cover them are expanded."""
        symbols = self.symbols[self.doc_symbols[n]:self.doc_symbols[n + 1]]
        if start == 0 and end is None:
            return self.expand(symbols)
        ends = np.cumsum(self.lengths[symbols])
        end = int(ends[-1]) if end is None else min(end, int(ends[-1]))
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
        skipped = int(ends[a - 1]) if a else 0
        return self.expand(symbols[a:b])[start - skipped:end - skipped]


def write_token_shards(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0,
                       shard_tokens: int = 1_000_000) -> None:
    """Encode all documents and write them as compressed shards in ascending order of ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each document is the ids of its whole text and
    ``end_id``; a null text counts as empty.  Null ids come first, and rows with equal ids follow in order of their
    text.  A shard ends with the document that reaches ``shard_tokens``.
    """
    source = tokenizer or default_tokenizer()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, ends = TaskContext.get().partitionId(), 0, end_id.to_bytes(4, "little")
        names: list[int | None] = []
        parts: list[bytes] = []
        size = 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            last = np.zeros(ids.size, bool)
            last[np.cumsum([len(p) // 4 for p in parts]) - 1] = True
            terminals, rules, lengths, symbols, last = compress(ids, last)
            starts = np.r_[0, np.flatnonzero(last) + 1].astype("<u4")
            row = [part, number, ids.size, names, *(x.tobytes() for x in (starts, terminals, rules, lengths, symbols))]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, SHARD_SCHEMA.types, strict=True)],
                                              schema=SHARD_SCHEMA)

        for batch in batches:
            texts = (t.as_py() for t in batch["text"])
            for name, ids in zip(batch["doc_id"].to_pylist(), encode_all(source, texts), strict=True):
                names.append(name)
                parts.append(ids + ends)
                size += len(ids) // 4 + 1
                if size >= shard_tokens:
                    yield shard()
                    names, parts, size, number = [], [], 0, number + 1
        if parts:
            yield shard()

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(shards, SHARD_DDL).write.parquet(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a shard table: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    table = spark.read.parquet(path)
    before = lambda window: F.sum("n_tokens").over(window) - F.col("n_tokens")
    sizes = table.select("part", "shard", "n_tokens")
    # One row for each partition that wrote shards, so this window stays small.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select(
        "part", before(Window.orderBy("part")).alias("before_part"))
    starts = sizes.select("part", "shard", before(Window.partitionBy("part").orderBy("shard")).alias("before")).join(
        parts, "part").select("part", "shard", (F.col("before") + F.col("before_part")).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {n: batch[n][k].as_py() for n in batch.schema.names}
                shard = Shard(row)
                ids = shard.expand(shard.symbols)
                sizes = np.add.reduceat(shard.lengths[shard.symbols], shard.doc_symbols[:-1].astype(np.int64))
                ends = np.cumsum(sizes)
                data = pa.Array.from_buffers(pa.binary(), sizes.size, [
                    None, pa.py_buffer((np.r_[0, ends] * 4).astype("<i4")), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes), data],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return table.drop("n_tokens").join(starts, ["part", "shard"]).mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary")


def token_id_shards(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents of a data folder as compressed token shards, read them back and sum up each document."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(read_table(spark, base, "documents"), path)
    return read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
