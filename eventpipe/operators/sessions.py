"""Gap-based sessions, runs and streaks over ordered per-key histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpipe.operators.running import number_by_starts, time_chunk


def gap_sessions(df: DataFrame, keys: list[str], ts: str, gap_seconds: int,
                 tiebreak: list[str] | tuple[str, ...] = (), session: str = "session_no") -> DataFrame:
    """Number each row's session: a new one starts when the gap to the previous row is >= ``gap_seconds``.

    The numbering is chunked by hour, so one very busy key is still split
    over many tasks.
    """
    gap_us = F.lit(gap_seconds * 1_000_000)

    def starts(prev: Column, cur: Column) -> Column:
        return prev.isNull() | (F.unix_micros(cur["t"]) - F.unix_micros(prev["t"]) >= gap_us)

    return number_by_starts(df, keys, [ts, *tiebreak], time_chunk(ts), {"t": ts}, starts, session)


def runs_where(df: DataFrame, keys: list[str], order: list[str], condition: Column,
               chunk: Column, run: str = "run_no") -> DataFrame:
    """Keep the rows where ``condition`` holds, numbered by maximal run of consecutive such rows."""
    flagged = df.withColumn("_hit", F.coalesce(condition, F.lit(False)))

    def starts(prev: Column, cur: Column) -> Column:
        return cur["hit"] & ~F.coalesce(prev["hit"], F.lit(False))

    numbered = number_by_starts(flagged, keys, order, chunk, {"hit": "_hit"}, starts, run)
    return numbered.where("_hit").drop("_hit")


def day_streaks(days: DataFrame, keys: list[str], day: str = "day") -> DataFrame:
    """Maximal runs of consecutive dates per key: (keys, first_day, last_day, days).

    ``days`` holds distinct (keys, day) rows, at most one per key and date, so
    a per-key window here is bounded by the number of dates.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(day)
    grouped = days.withColumn("_island", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))
    return (grouped.groupBy(*keys, "_island")
            .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count("*").cast("int").alias("days"))
            .drop("_island"))
