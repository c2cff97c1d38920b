"""Enrichment and time-range joins, for batch tables and streams alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpipe.operators.windows import parse_duration, tumbling_start
from eventpipe.session import checkpoint_root


def time_range(ts: Column, anchor: Column, within: str | int) -> Column:
    """``anchor <= ts <= anchor + within``, both ends inclusive.

    The bound is an interval literal, which lets a stream-stream join derive
    how long each side's rows must be buffered.
    """
    upper = anchor + F.expr(f"INTERVAL {parse_duration(within)} SECONDS")
    return (ts >= anchor) & (ts <= upper)


def enrich(stream: DataFrame, table: DataFrame, on: str | list[str], broadcast_table: bool = False) -> DataFrame:
    """Inner equi-join of a stream (or batch) with a dimension table, keeping one copy of the key.

    Unknown and null keys are dropped.  The physical join is left to Spark:
    with adaptive execution a small table is broadcast at run time and a big
    one is sort-merge joined.  ``broadcast_table`` forces the broadcast and is
    only for tables whose size is known to be bounded.
    """
    right = F.broadcast(table) if broadcast_table else table
    return stream.join(right, on, "inner")


def spread_nulls(key: Column, by: Column) -> Column:
    """A join key whose nulls are dealt over all tasks by the hash of ``by``; the other side takes :func:`plain_key`.

    Null keys match nothing, but an outer or anti join keeps their rows, which would all go to one task.
    """
    return F.struct(key.alias("key"), F.when(key.isNull(), F.xxhash64(by)).otherwise(F.lit(0)).alias("part"))


def plain_key(key: Column) -> Column:
    """The other side's key for :func:`spread_nulls`; it must not be null."""
    return F.struct(key.alias("key"), F.lit(0).cast("long").alias("part"))


#: Rows meet by key and period.  A longer period means fewer copies of the right side, a shorter one more tasks for a hot key.
RANGES_PER_PERIOD = 4


def interval_join(left: DataFrame, right: DataFrame, on: str, left_ts: str, right_ts: str, within: str | int,
                  how: str = "left", right_first: bool = False) -> DataFrame:
    """Join rows with equal ``on`` where ``left_ts <= right_ts <= left_ts + within``.

    With ``right_first`` the right row comes first: ``right_ts <= left_ts <= right_ts + within``.  ``how`` is ``left``,
    which keeps unmatched left rows with nulls on the right, ``inner``, ``left_semi`` or ``left_anti``.

    Rows are joined by key and period of time, so a busy key takes many tasks.  A right row near the end of a period is also
    sent to the next one.  Left rows without a key or time match nothing and are dealt out evenly.  On streams both sides
    must carry a watermark; Spark then buffers each side only as long as the range and the watermarks allow.
    Column names of the two sides must not clash, except ``on``, which is taken from the left.
    """
    span = parse_duration(within) * 1_000_000
    period = lambda micros: F.floor(micros / F.lit(span * RANGES_PER_PERIOD))
    here, there = F.unix_micros(left_ts), F.unix_micros(right_ts)
    other_end = there + span if right_first else there - span
    matchable = F.col(on).isNotNull() & F.col(left_ts).isNotNull()
    l = left.withColumn("_period", F.when(matchable, period(here)).otherwise(F.xxhash64(*left.columns)))
    r = right.where(F.col(on).isNotNull() & F.col(right_ts).isNotNull()).withColumnRenamed(on, "_r_key").withColumn(
        "_r_period", F.explode(F.array_distinct(F.array(period(there), period(other_end)))))
    in_range = (time_range(l[left_ts], r[right_ts], within) if right_first else time_range(r[right_ts], l[left_ts], within))
    cond = (l[on] == r["_r_key"]) & (l["_period"] == r["_r_period"]) & in_range
    return l.join(r, cond, how).drop("_r_key", "_period", "_r_period")


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` written once to the checkpoint folder, and marked for broadcasting if it has at most ``max_rows`` rows.

    For narrow tables only.  A larger one is joined as Spark chooses.
    """
    checkpoint_root(df.sparkSession)
    kept = df.checkpoint(eager=True)
    return F.broadcast(kept) if kept.count() <= max_rows else kept


def timely_windows(df: DataFrame, ts: str, closings: DataFrame, size: str | int, slide: str | int,
                   arrival: str = "logged_at", out: str = "window_ends") -> DataFrame:
    """Add ``out``: the ends of the windows that hold a row and were open when it arrived, earliest first.

    ``closings`` come from :func:`~eventpipe.operators.windows.closing_times`.  Rows aren't copied to their windows, so
    those with equal ``out`` can be aggregated before they are.  Rows without a time are dropped, and rows that are late
    for all of their windows get an empty list.
    """
    step, length = parse_duration(slide), parse_duration(size)
    slots = F.array(*(F.col("window_end") - F.make_dt_interval(secs=F.lit(s)) for s in range(step, length + 1, step)))
    by_slot = closings.select(F.explode(slots).alias("_slot"), "window_end", "closed_at").groupBy("_slot").agg(
        F.sort_array(F.collect_list(F.struct("window_end", "closed_at"))).alias("_windows"))
    rows = df.where(F.col(ts).isNotNull()).withColumn("_slot", tumbling_start(F.col(ts), step))
    is_open = lambda w: w.closed_at.isNull() | (F.col(arrival) <= w.closed_at)
    return rows.join(broadcast_if_small(by_slot), "_slot").withColumn(
        out, F.transform(F.filter("_windows", is_open), lambda w: w.window_end)).drop("_slot", "_windows")
