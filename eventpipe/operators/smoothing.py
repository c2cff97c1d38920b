"""Exponential smoothing along each key's ordered history, without a per-key sequential scan.

``s_1 = x_1`` and ``s_n = alpha * x_n + (1 - alpha) * s_(n-1)``.  Unrolled,
``s_n`` weighs ``x_(n-k)`` by ``alpha * (1 - alpha)^k``, so rows more than a
far enough back contribute less than double precision can hold.  Each key's rows are numbered (a chunked
running count, so a hot key stays spread out) and cut into blocks of
``block`` rows; every block is evaluated together with the block before it,
starting the recurrence at that earlier block's first row, as a closed-form
weighted prefix sum inside one window partition of at most ``2 * block``
rows.  The first block of a key starts at the key's first row, where the
recurrence itself starts, so it is exact; later blocks differ from the
sequential result by at most ``(1 - alpha)^block`` of the difference between
the true and the assumed starting value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpipe.operators.running import running_aggregate


def ewma(df: DataFrame, key: str, order: list[str], value: str, out: str, chunk: Column,
         alpha: float = 0.2, block: int | None = None) -> DataFrame:
    """Add ``out``, the smoothed ``value`` after each row of ``key`` in ``order``.

    ``alpha`` lies between 0 and 1, both excluded.  By default a block is as long as it takes for a row's weight to fall
    below 1e-17, so the warm-up leaves no error and the powers in the closed form stay in range.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie between 0 and 1")
    decay = 1.0 - alpha
    block = block or math.ceil(-17 * math.log(10) / math.log(decay))
    numbered = running_aggregate(df.withColumn("_one", F.lit(1)), "_one", "_rn", [key], order, chunk)
    numbered = numbered.drop("_one").withColumn("_blk", F.floor((F.col("_rn") - 1) / F.lit(block)))
    # Each row is evaluated in its own block and serves as warm-up for the next
    # one: one generated copy per role, from a single read of the rows.
    both = numbered.withColumn("_part", F.explode(F.array(F.col("_blk"), F.col("_blk") + 1))).withColumn(
        "_target", F.col("_part") == F.col("_blk"))

    w = Window.partitionBy(key, "_part").orderBy("_rn")
    first = Window.partitionBy(key, "_part")
    r = F.col("_rn") - F.min("_rn").over(first)
    x = F.col(value).cast("double")
    start_value = F.min_by(x, F.col("_rn")).over(first)
    staged = both.withColumn("_r", r).withColumn("_x0", start_value)
    weighted = F.when(F.col("_r") > 0, F.lit(alpha) * x * F.pow(F.lit(decay), -F.col("_r"))).otherwise(F.lit(0.0))
    running = F.sum(weighted).over(w.rowsBetween(Window.unboundedPreceding, 0))
    smoothed = F.pow(F.lit(decay), F.col("_r")) * (F.col("_x0") + running)
    result = staged.withColumn(out, smoothed).where("_target")
    return result.drop("_rn", "_blk", "_part", "_target", "_r", "_x0")
