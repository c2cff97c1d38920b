"""Keyed upserts: newest version wins, so replaying input changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` (nulls lose).

    A single hash aggregation with a map-side partial step, so a hot key is
    merged before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    pick = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order_by]))
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def upsert(current: DataFrame, changes: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """The table after applying ``changes``: per key, the newest of the stored and changed rows."""
    return latest_per_key(current.unionByName(changes.select(*current.columns)), keys, order_by)


def merge_greatest(table: DataFrame, updates: DataFrame, key: str, column: str) -> DataFrame:
    """Raise ``table.column`` to the greatest value in ``updates`` for its key; add no rows.

    ``updates`` is pre-aggregated to one row per key before the join, so a key
    updated millions of times costs one row in the shuffle.
    """
    best = updates.groupBy(key).agg(F.max(column).alias("_new"))
    joined = table.join(best, key, "left")
    return joined.withColumn(column, F.greatest(F.col(column), F.col("_new"))).drop("_new").select(*table.columns)
