"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use DataSketches HLL sketches (exact in their list mode for
small sets, a fixed few KB per group otherwise); quantiles use Spark's
mergeable quantile summaries; heavy hitters use Spark's frequent-items
sketch.  All of them combine partial results
before the shuffle, so a hot group costs no more memory than a cold one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: Column | str, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-null values; relative standard error about 1 / sqrt(2^lg_k)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_quantiles(col: Column | str, probabilities: list[float], accuracy: int = 10_000) -> Column:
    """Array of values at the given ranks, each within n / ``accuracy`` positions of the exact rank."""
    col = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(col, probabilities, accuracy)


def heavy_hitters(tokens: DataFrame, column: str, share: float) -> DataFrame:
    """Non-null values whose count is at least ``share`` of all rows, with estimated counts.

    One pass with a frequent-items sketch of fixed size, merged from one sketch for each partition.  Its estimates
    are within a tenth of ``share`` of all rows, so every value at ``share`` is found, and none below 0.8 ``share``
    is reported.
    """
    most = math.ceil(1 / (0.8 * share))
    tracked = math.ceil(35 / share)
    found = tokens.select(F.col(column).alias("word")).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"))
    return found.select("n", F.inline("top").alias("word", "count_estimate")).where(
        F.col("word").isNotNull() & (F.col("count_estimate") >= F.col("n") * F.lit(0.9 * share))).select(
        "word", F.col("count_estimate").cast("bigint").alias("count_estimate"))
