"""Sums that start again from zero when they would fall below it, as used to notice lasting changes of a series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def resetting_sums(df: DataFrame, steps: dict[str, Column], keys: list[str], order: list[str], chunk: Column) -> DataFrame:
    """Add for each ``out -> step`` the sum ``max(0, previous sum + step)`` after every row of a key, beginning at 0.

    ``order`` must order a key's rows totally, ``chunk`` must never decrease along it, and steps must not be null.

    What a chunk does to the sum before it is ``max(before + total, own)``, where ``own`` is the chunk's last sum if it began
    at 0.  Such steps can be joined, so chunks are added up by tasks of their own, and a window over one row for each key
    and chunk carries the sums from chunk to chunk.
    """
    names = list(enumerate(steps))
    base = df.withColumn("_chunk", chunk).withColumns({f"_x{i}": steps[out] for i, out in names})
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    base = base.withColumns({f"_sum{i}": F.sum(f"_x{i}").over(within) for i, _ in names})
    base = base.withColumns({f"_own{i}": F.col(f"_sum{i}") - F.min(f"_sum{i}").over(within) for i, _ in names})

    last = F.max_by(F.struct(*(f"_{part}{i}" for i, _ in names for part in ("sum", "own"))), F.struct(*order))
    chunks = base.groupBy(*keys, "_chunk").agg(last.alias("_last")).select(*keys, "_chunk", "_last.*")
    so_far = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
    chunks = chunks.withColumns({f"_total{i}": F.sum(f"_sum{i}").over(so_far) for i, _ in names})
    chunks = chunks.withColumns({f"_after{i}": F.col(f"_total{i}") + F.greatest(
        F.lit(0.0), F.max(F.col(f"_own{i}") - F.col(f"_total{i}")).over(so_far)) for i, _ in names})
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    carried = chunks.select(*keys, "_chunk", *(F.lag(f"_after{i}", 1, 0.0).over(by_chunk).alias(f"_before{i}") for i, _ in names))

    return base.join(carried, [*keys, "_chunk"]).withColumns(
        {out: F.greatest(F.col(f"_before{i}") + F.col(f"_sum{i}"), F.col(f"_own{i}")) for i, out in names}).drop(
        "_chunk", *(f"_{part}{i}" for i, _ in names for part in ("x", "sum", "own", "before")))
