"""Recommendations from what buyers have in common (cosine similarity of products)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.operators.ranking import top_n_per_group
from eventpipe.session import checkpoint_root

#: Up to this many products, the similarities of all pairs are sent to every task as one matrix (at most 32 MB).
MATRIX_ITEMS = 2_000
#: Buyers whose purchases are multiplied at once.
BLOCK = 1_024


def recommend_items(bought: DataFrame, n: int, matrix_items: int = MATRIX_ITEMS) -> DataFrame:
    """Per ``buyer`` the ``n`` items it hasn't bought that are most like those it has: ``buyer, rank, item, score``.

    ``bought`` holds distinct pairs of ``buyer`` and ``item`` without nulls.  Two items are alike when many of those who
    bought one bought the other, and an item's score is the sum of its likenesses to a buyer's items, to 6 decimals.
    Items without a score are never recommended, and ties go to the smaller item.  A larger catalogue than
    ``matrix_items`` is joined by item, with the same result.
    """
    checkpoint_root(bought.sparkSession)
    bought = bought.checkpoint()
    items = [(r["item"], r["buyers"]) for r in bought.groupBy("item").agg(F.count("*").alias("buyers")).limit(
        matrix_items + 1).collect()]
    return _by_join(bought, n) if len(items) > matrix_items else _by_matrix(bought, sorted(items), n)


def _by_join(bought: DataFrame, n: int) -> DataFrame:
    buyers = bought.groupBy("item").agg(F.count("*").alias("buyers"))
    other = bought.select("buyer", F.col("item").alias("other"))
    both = bought.join(other, "buyer").where(F.col("item") < F.col("other")).groupBy("item", "other").agg(
        F.count("*").alias("both"))
    sizes = buyers.select(F.col("item").alias("other"), F.col("buyers").alias("other_buyers"))
    alike = both.join(buyers, "item").join(sizes, "other").select(
        "item", "other", (F.col("both") / F.sqrt(F.col("buyers") * F.col("other_buyers"))).alias("likeness"))
    ways = F.inline(F.array(F.struct(F.col("item").alias("have"), F.col("other").alias("item"), "likeness"),
                            F.struct(F.col("other").alias("have"), "item", "likeness")))
    scored = bought.withColumnRenamed("item", "have").join(alike.select(ways), "have").groupBy("buyer", "item").agg(
        F.round(F.sum("likeness"), 6).alias("score"))
    new = scored.where(F.col("score") > 0).join(bought, ["buyer", "item"], "left_anti")
    return top_n_per_group(new, ["buyer"], [F.col("score").desc(), F.col("item").asc()], n).select(
        "buyer", "rank", "item", "score")


def _purchases(baskets: pa.Array, items: int) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of buyers as matrices with a 1 for each item bought, and the number of each block's first buyer."""
    for first in range(0, len(baskets), BLOCK):
        block = baskets.slice(first, BLOCK)
        held = np.zeros((len(block), items))
        sizes = block.value_lengths().to_numpy(zero_copy_only=False)
        held[np.repeat(np.arange(len(block)), sizes), block.flatten().to_numpy()] = 1
        yield first, held


def _by_matrix(bought: DataFrame, items: list[tuple[str, int]], n: int) -> DataFrame:
    spark, size = bought.sparkSession, len(items)
    numbers = spark.createDataFrame([(item, i) for i, (item, _) in enumerate(items)], "item string, number int")
    # A buyer's list is no longer than the catalogue.
    baskets = bought.join(F.broadcast(numbers), "item").groupBy("buyer").agg(F.collect_list("number").alias("numbers"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((size, size))
        for batch in batches:
            for _, held in _purchases(batch["numbers"], size):
                both += held.T @ held
        a, b = np.nonzero(np.triu(both, 1))
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                                          pa.array(both[a, b].astype(np.int64))], names=["a", "b", "both"])

    pairs = baskets.select("numbers").mapInArrow(count, "a int, b int, both long").groupBy("a", "b").agg(
        F.sum("both").alias("both")).toArrow()
    a, b, both = (pairs[c].to_numpy() for c in ("a", "b", "both"))
    buyers = np.array([k for _, k in items], np.float64)
    likeness = np.zeros((size, size))
    likeness[a, b] = likeness[b, a] = both / np.sqrt(buyers[a] * buyers[b])
    shared = spark.sparkContext.broadcast(likeness)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, held in _purchases(batch["numbers"], size):
                scores = np.where(held > 0, 0, np.floor((held @ shared.value) * 1e6 + 0.5) / 1e6)
                # Numbers follow the order of the items, which a stable sort keeps among equal scores.
                best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
                top = np.take_along_axis(scores, best, axis=1)
                row, place = np.nonzero(top > 0)
                yield pa.RecordBatch.from_arrays(
                    [batch["buyer"].take(pa.array(row + first)), pa.array(place + 1, pa.int32()),
                     pa.array(best[row, place], pa.int32()), pa.array(top[row, place])],
                    names=["buyer", "rank", "number", "score"])

    return baskets.mapInArrow(choose, "buyer string, rank int, number int, score double").join(
        F.broadcast(numbers), "number").select("buyer", "rank", "item", "score")
