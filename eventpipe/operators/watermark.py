"""Event-time lateness measured against arrival order.

A record's watermark is the greatest valid event time among the records that
arrived strictly before it, minus the allowed delay.  This is the rule a
stream applies when every record is its own micro-batch, so a replay of an
archive decides lateness exactly the same way however it is batched.

The prefix maximum over arrival order is computed without funnelling the
feed through one task: arrival time is cut into chunks; each chunk is sorted
by its own task; the per-chunk maxima (one row per chunk, bounded by the time
span, not by the data volume) are scanned once and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def arrival_watermark(df: DataFrame, event_time: str, arrival: str = "logged_at",
                      delay_seconds: int = 1800, out: str = "watermark",
                      chunk_seconds: int = 60, seen_before: Column | None = None) -> DataFrame:
    """Add ``out``: max ``event_time`` over rows with a strictly smaller ``arrival``, minus the delay.

    Null when nothing valid arrived earlier.  Null event times are ignored by
    the maximum but their rows still get a watermark.  ``seen_before`` is the
    greatest event time of input that arrived before all of ``df`` (for a
    micro-batch: the earlier batches).
    """
    arrival_us = F.unix_micros(F.col(arrival))
    base = (df.withColumn("_arr_us", arrival_us)
              .withColumn("_chunk", F.floor(F.col("_arr_us") / F.lit(chunk_seconds * MICROS))))
    earlier = Window.partitionBy("_chunk").orderBy("_arr_us").rangeBetween(Window.unboundedPreceding, -1)
    # The chunk maxima are aggregated map-side before their shuffle, so that
    # branch moves one row per chunk and task.
    chunk_max_src = base
    base = base.withColumn("_in_chunk", F.max(event_time).over(earlier))

    # One row per arrival chunk; its size depends on the time span only.
    chunk_max = chunk_max_src.select("_chunk", event_time).groupBy("_chunk").agg(F.max(event_time).alias("_chunk_max"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = chunk_max.select(F.col("_chunk").alias("_pchunk"),
                             F.max("_chunk_max").over(before).alias("_before"))
    joined = base.join(prior, base["_chunk"] == prior["_pchunk"], "left")
    seen = F.greatest(F.col("_in_chunk"), F.col("_before"), *([seen_before] if seen_before is not None else []))
    return (joined.withColumn(out, seen - F.make_dt_interval(secs=F.lit(delay_seconds)))
                  .drop("_arr_us", "_chunk", "_in_chunk", "_pchunk", "_before"))


def is_late(window_end_col: Column, watermark: Column) -> Column:
    """A row counts for a window unless the window ends at or before the watermark."""
    return F.coalesce(window_end_col <= watermark, F.lit(False))
