"""Near-duplicate documents by SimHash, found with multi-index hashing.

A fingerprint has 64 bits; bit i is the majority of bit i over the hashes of a text's word shingles.  Two texts are linked
if their fingerprints differ in few bits.  To find all such pairs, a fingerprint is split into two halves: within a
distance of 4, one half differs in 2 bits at most, and then some value lies within one bit of both halves.  So each
distinct fingerprint enters a table under the 33 values around each half, and only fingerprints that meet there are
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventpipe.llm.components import connected_components
from eventpipe.session import scratch_path
from eventpipe.sources.tables import read_table

HALF = 32
#: Values around a half's value that a fingerprint enters the table under: itself and one bit changed.
BALL = [0, *(1 << i for i in range(HALF))]
MOST_BITS = 5
SEED = 42
#: A run of fingerprints under one value is searched from neighbour to neighbour if it is longer than this.
LONG_RUN = 32


def majority_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One fingerprint for each group of hashes (big-endian unsigned 64-bit); ``starts`` are the groups' first positions."""
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    sizes = np.diff(np.r_[starts, hashes.size])
    over = 2 * np.add.reduceat(bits, starts, axis=0, dtype=np.int32) > sizes[:, None]
    return np.packbits(over, axis=1).view(">u8").ravel().astype(np.uint64)


def shingle_hashes(text: str | None, words: int) -> list[bytes]:
    """XXH64 of each run of ``words`` words of the text, with A-Z in lower case; a shorter text is one run."""
    found = (text or "").encode().lower().split()
    if not found:
        return []
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    n = min(words, len(found))
    starts = [0, *(ends[:len(found) - n] + 1).tolist()]
    digest = xxhash.xxh64_digest
    return [digest(line[a:b], SEED) for a, b in zip(starts, ends[n - 1:].tolist(), strict=True)]


def fingerprints(texts: Iterable[str | None], words: int) -> np.ndarray:
    """SimHash fingerprints as unsigned 64-bit integers; a text without words has 0."""
    out: list[np.ndarray] = []
    hashes: list[bytes] = []
    counts: list[int] = []

    def flush() -> None:
        sizes = np.array(counts, dtype=np.int64)
        prints = np.zeros(sizes.size, np.uint64)
        some = np.flatnonzero(sizes)
        if some.size:
            joined = np.frombuffer(b"".join(hashes), ">u8")
            prints[some] = majority_bits(joined, (np.cumsum(sizes) - sizes)[some])
        out.append(prints)
        hashes.clear()
        counts.clear()

    for text in texts:
        own = shingle_hashes(text, words)
        hashes += own
        counts.append(len(own))
        if len(hashes) > 100_000:
            flush()
    flush()
    return np.concatenate(out)


def with_fingerprint(docs: DataFrame, words: int = 4, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) and ``fingerprint`` (long), which replaces one of that name."""
    keep = [c for c in keep or docs.columns if c != "fingerprint"]
    schema = StructType([*docs.select(keep).schema.fields, StructField("fingerprint", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprints((t.as_py() for t in batch[text]), words)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(prints.view(np.int64))],
                                             names=[*keep, "fingerprint"])

    return docs.mapInArrow(run, schema)


def _near(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= bits


def run_links(prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected within one run, one for each newly reached fingerprint.

    From each reached fingerprint only those not reached yet are compared, so a dense run costs little more
    than its length, and never are all its pairs emitted.
    """
    rest = prints
    while rest.size:
        edge, rest = [rest[0]], rest[1:]
        while edge and rest.size:
            here = edge.pop()
            near = _near(rest, here, bits)
            if near.any():
                found, rest = rest[near], rest[~near]
                yield np.full(found.size, here), found
                edge += list(found)


def links_of(keys: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that stand under equal keys; ``keys`` are sorted."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[first, keys.size])
    left, right = [], []
    for start, size in zip(first[sizes > LONG_RUN].tolist(), sizes[sizes > LONG_RUN].tolist(), strict=True):
        for a, b in run_links(prints[start:start + size], bits):
            left.append(a)
            right.append(b)
    length = np.repeat(np.where(sizes > LONG_RUN, 0, sizes), sizes)
    place = np.arange(keys.size) - np.repeat(first, sizes)
    for step in range(1, LONG_RUN):
        at = np.flatnonzero(place + step < length)
        if not at.size:
            break
        at = at[_near(prints[at], prints[at + step], bits)]
        left.append(prints[at])
        right.append(prints[at + step])
    pairs = np.stack([np.concatenate(left), np.concatenate(right)]) if left else np.empty((2, 0), np.uint64)
    pairs = np.unique(pairs, axis=1)
    return pairs[0], pairs[1]


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same: one from each linked value to the smallest that it is connected with."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = place[:a.size], place[a.size:]
    root = np.arange(values.size)
    while (apart := root[left] != root[right]).any():
        low, high = np.minimum(root[left], root[right])[apart], np.maximum(root[left], root[right])[apart]
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    some = root != np.arange(values.size)
    return values[root[some]], values[some]


def fingerprint_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints which a chain of steps of up to ``bits`` bits connects."""
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"two halves and one changed bit find distances of up to {MOST_BITS} bits")
    entries = F.explode(F.array(*(F.lit(m) for m in BALL))).alias("change")
    low = F.lit((1 << HALF) - 1)
    table = prints.select("fingerprint", entries).select("fingerprint", F.explode(F.array(
        F.shiftrightunsigned("fingerprint", HALF).bitwiseXOR(F.col("change")),
        F.col("fingerprint").bitwiseAND(low).bitwiseXOR(F.col("change")).bitwiseOR(F.lit(1 << HALF)))).alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        links = np.empty((2, 0), np.uint64)
        for batch in batches:
            keys = np.r_[keys, batch["key"].to_numpy(zero_copy_only=False)]
            values = np.r_[values, batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)]
            if keys.size < 200_000:
                continue
            whole = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
            links = np.stack(stars(*np.c_[links, links_of(keys[:whole], values[:whole], bits)]))
            keys, values = keys[whole:], values[whole:]
            if links.shape[1] > 2_000_000:
                yield batch_of(links)
                links = links[:, :0]
        if keys.size:
            links = np.stack(stars(*np.c_[links, links_of(keys, values, bits)]))
        yield batch_of(links)

    def batch_of(links: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in np.ascontiguousarray(links)], names=["a", "b"])

    return table.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 4, bits: int = 4, text: str = "text",
                          keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with ``fingerprint`` (long) and ``group`` (long), equal for all documents that links connect.

    Columns named ``fingerprint`` or ``group`` are replaced; others stay.  The rows are written to the shared scratch
    folder once.  Texts without words, null or empty, have fingerprint 0 and are linked like any other.  ``group`` is the
    smallest fingerprint of the group.  Exact copies share a fingerprint, which is compared only once.
    """
    path = scratch_path(docs.sparkSession, "fingerprints")
    with_fingerprint(docs, words, text, [c for c in keep or docs.columns if c != "group"]).write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    links = fingerprint_links(marked.select("fingerprint").distinct(), bits)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    return marked.join(roots, "fingerprint", "left").select(
        *marked.columns, F.coalesce("root", "fingerprint").alias("group"))


def keep_one_of_each_group(docs: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest ``doc_id`` stays.

    Null ids come last, and of rows with equal ids one stays.  All columns of ``docs`` are kept, whatever their names.
    """
    names = docs.columns
    place = {n: f"column_{i}" for i, n in enumerate(names)}
    rows = docs.toDF(*place.values()).withColumn("row", F.monotonically_increasing_id())
    marked = near_duplicate_groups(rows, words, bits, place["text"])
    order = F.struct(F.col(place["doc_id"]).isNull(), place["doc_id"], "row")
    kept = marked.groupBy("group").agg(F.min(order).alias("first")).select("first.row")
    return marked.join(kept, "row", "left_semi").select(*place.values()).toDF(*names)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and component of every document of a data folder; a component is named after its smallest id."""
    docs = near_duplicate_groups(read_table(spark, base, "documents").select("doc_id", "text"), keep=["doc_id"])
    # Read back from a table, the names can be joined with a very large group in several tasks.
    path = scratch_path(spark, "group-names")
    docs.groupBy("group").agg(F.min("doc_id").alias("component_id")).write.parquet(path)
    return docs.join(spark.read.parquet(path), "group").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
