"""Exact nearest vectors by inner product, with blocks skipped by their bounds.

Vectors lie in blocks of neighbouring ids.  A block keeps the largest and the smallest value of each component, and the sum of
a query's components times these bounds every score in the block.  Each query visits the blocks in order of that bound and
stops when the next one can't reach its k-th best score.  Queries and blocks are packed into rows of some thousand vectors, and
each row of queries meets each row of blocks in a task of its own, so no task holds all vectors or all queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpipe.sources.tables import read_table

BLOCK, PACK, QUERIES = 128, 8_192, 1_024
#: Sums of products below this are exact as floating-point numbers, which multiply much faster.
EXACT = 2 ** 53


def _pack(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows of up to ``size`` vectors each: their ids, and their components padded with zeros to one length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []

        def packed() -> pa.RecordBatch:
            width = max(map(len, vectors))
            data = np.zeros((len(vectors), width), "<i8")
            for k, v in enumerate(vectors):
                data[k, :len(v)] = v
            return pa.RecordBatch.from_arrays([pa.array([np.array(ids, "<i8").tobytes()]), pa.array([data.tobytes()])],
                                              names=[f"{name}_ids", f"{name}_data"])

        for batch in batches:
            codes = batch["codes"]
            flat, ends = codes.values.to_numpy(zero_copy_only=False), codes.offsets.to_numpy()
            for k, i in enumerate(batch["vec_id"].to_pylist()):
                ids.append(i)
                vectors.append(flat[ends[k]:ends[k + 1]])
                if len(ids) == size:
                    yield packed()
                    ids, vectors = [], []
        if ids:
            yield packed()

    return rows.mapInArrow(run, f"{name}_ids binary, {name}_data binary")


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Positions of queries, ids and scores of each query's ``k`` best vectors, those with its own id left out.

    Equal scores go to the smaller id.  All values are whole numbers; the results are exact.
    """
    width = min(queries.shape[1], vectors.shape[1])  # the rest counts as zeros
    queries, vectors = queries[:, :width], vectors[:, :width]
    largest = max(1, int(np.abs(queries).max(initial=0))) * max(1, int(np.abs(vectors).max(initial=0)))
    kind = np.float64 if largest * max(1, width) < EXACT else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    starts = np.arange(0, len(vectors), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    none = np.finfo(np.float64).min if kind is np.float64 else np.iinfo(np.int64).min
    best = np.full((len(queries), k), none, kind)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(starts.size):
        block = order[active, turn]
        going = bounds[active, block] >= best[active, -1]
        active, block = active[going], block[going]
        if not active.size:
            break
        for b in np.unique(block).tolist():
            own, part = active[block == b], slice(starts[b], starts[b] + BLOCK)
            scores = queries[own] @ vectors[part].T
            names = np.broadcast_to(ids[part], scores.shape)
            scores = np.where(names == query_ids[own, None], none, scores)
            names = np.where(names == query_ids[own, None], np.iinfo(np.int64).max, names)
            better = np.flatnonzero((scores >= best[own, -1:]).any(axis=1))
            own = own[better]
            scores, names = np.c_[best[own], scores[better]], np.c_[best_ids[own], names[better]]
            first = np.lexsort((names, -scores if kind is np.float64 else ~scores), axis=1)[:, :k]
            best[own], best_ids[own] = np.take_along_axis(scores, first, 1), np.take_along_axis(names, first, 1)
    at, rank = np.nonzero(best != none)
    return at, best_ids[at, rank], best[at, rank].astype(np.int64)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` vectors with the largest inner product.

    Both tables need ``vec_id`` and ``codes``, an array of whole numbers; other columns are ignored.  A query doesn't find rows
    with its own id.  Rows with a null id or array take no part, a query id that repeats counts once, and missing
    components of shorter vectors count as zero.  Fewer than ``k`` candidates give fewer rows.
    """
    usable = lambda rows: rows.select(F.col("vec_id").cast("long"), F.col("codes").cast("array<long>")).dropna()
    packs = _pack(usable(vectors).repartitionByRange("vec_id").sortWithinPartitions("vec_id"), PACK, "vector")
    asked = _pack(usable(queries).dropDuplicates(["vec_id"]), QUERIES, "query")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lambda cell: np.frombuffer(cell.as_buffer(), "<i8")
        for batch in batches:
            for row in range(batch.num_rows):
                names, ids = read(batch["query_ids"][row]), read(batch["vector_ids"][row])
                at, found, scores = search(read(batch["query_data"][row]).reshape(names.size, -1), names,
                                           read(batch["vector_data"][row]).reshape(ids.size, -1), ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names[at], found, scores)],
                                                 names=["query_id", "vec_id", "score"])

    found = asked.crossJoin(packs).mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding of a data folder, by components in steps of 1/256."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = read_table(spark, base, "embeddings").where(F.forall("embedding", finite)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("codes"))
    return nearest_vectors(rows, rows.where("vec_id % 50 = 0"), 5)
