"""Top-n rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, groups: list[str], order: list[Column], n: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered 1..n without gaps.

    ``order`` must be total within a group so ranks are deterministic.  Spark
    plans this as a per-partition group limit before the shuffle, so each
    group ships at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n).withColumn(
        rank, F.col(rank).cast("int"))
