"""Collapsing redelivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earliest_per_key(df: DataFrame, key: str, order: tuple[str, ...] = ("logged_at", "record_id"),
                     copies: str | None = "copies") -> DataFrame:
    """One row per ``key``: the row that sorts first on ``order``; optionally the copy count.

    Runs as one hash aggregation with map-side combining, so a key delivered
    very many times is merged before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    agg = [F.min_by(F.struct(*others), F.struct(*order)).alias("_first")]
    if copies:
        agg.append(F.count(F.lit(1)).alias(copies))
    out = df.groupBy(key).agg(*agg)
    return out.select(key, *[F.col("_first")[c].alias(c) for c in others], *([copies] if copies else []))


def distinct_records(df: DataFrame, keys: tuple[str, ...] = ("partition_no", "msg_offset")) -> DataFrame:
    """Drop the copies that a replayed segment delivered twice: one row per record position."""
    return df.dropDuplicates(list(keys))
