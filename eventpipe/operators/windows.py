"""Epoch-aligned event-time windows: assignment and grouped measures.

Tumbling windows use Spark's ``window`` grouping key; sliding windows are
assigned explicitly (``size / slide`` copies of each row) so that a lateness
rule can be applied to each (row, window) pair before aggregating.  Either
way the aggregation is a hash aggregate with a map-side partial step, which
absorbs hot windows and hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpipe.operators.watermark import MICROS


def parse_duration(text: str | int) -> int:
    """Seconds in '15 minutes', '1 hour', '30 seconds' or a plain number of seconds."""
    if isinstance(text, int):
        return text
    n, unit = text.split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(n) * scale


def window_starts(ts: Column, size: str | int, slide: str | int | None = None) -> Column:
    """Array of the starts of every window [s, s + size) holding ``ts``; s is a multiple of ``slide``."""
    size_us = parse_duration(size) * MICROS
    slide_us = parse_duration(slide if slide is not None else size) * MICROS
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    us = F.unix_micros(ts)
    last = us - F.pmod(us, F.lit(slide_us))
    copies = size_us // slide_us
    return F.array(*(F.timestamp_micros(last - F.lit(i * slide_us).cast("long")) for i in range(copies)))


def assign_windows(df: DataFrame, ts: str, size: str | int, slide: str | int | None = None,
                   start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per (row, window) pair; rows with a null time get no window."""
    size_s = parse_duration(size)
    out = df.where(F.col(ts).isNotNull()).withColumn(start, F.explode(window_starts(F.col(ts), size, slide)))
    return out.withColumn(end, F.col(start) + F.make_dt_interval(secs=F.lit(size_s)))


def tumbling_start(ts: Column, size: str | int) -> Column:
    size_us = parse_duration(size) * MICROS
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def sliding_peaks(df: DataFrame, keys: list[str], ts: str, value: str, size: str | int, slide: str | int,
                  counts: Callable[[Column], Column] | None = None, out: str = "peak") -> DataFrame:
    """The greatest ``value`` of each key in each sliding window that holds a row of it; null if all values there are.

    ``counts`` gets the end of a window and tells whether a row counts for it; without it, all do.  A window may have up to
    32 slides.

    Rows aren't copied to their windows, as a table of all windows takes several times the memory of the rows.  They are
    aggregated by key and block, a period as long as a window.  A window is the end of one block and the beginning of the
    next, so what remains is to compare each block with the one after it.
    """
    step, length = parse_duration(slide) * MICROS, parse_duration(size) * MICROS
    n = length // step
    if length % step or n > 32:
        raise ValueError("window size must be a multiple of the slide, at most 32 times as long")
    shifts = range(1 - n, n)  # of the windows that overlap a block, in slides from its start
    bit = {i: 1 << (i + n - 1) for i in shifts}
    at, block = F.unix_micros(ts), F.col("_block")
    start = lambda i: block + F.lit(i * step)
    end = lambda i: F.timestamp_micros(start(i) + F.lit(length))

    def held(i: int) -> Column:
        inside = F.col("_slot").between(i, i + n - 1)
        return F.when(inside & counts(end(i)) if counts else inside, F.lit(bit[i])).otherwise(F.lit(0)).cast("long")

    rows = df.where(F.col(ts).isNotNull()).withColumns({
        "_block": at - F.pmod(at, F.lit(length)), "_slot": F.floor(F.pmod(at, F.lit(length)) / F.lit(step))})
    rows = rows.select(*keys, "_block", F.col(value).alias("_value"), sum((held(i) for i in shifts), F.lit(0)).alias("_held"))
    has = lambda held, i: held.bitwiseAND(F.lit(bit[i])) != 0
    blocks = rows.groupBy(*keys, "_block").agg(
        F.bit_or("_held").alias("_held"),
        *(F.max(F.when(has(F.col("_held"), i), F.col("_value"))).alias(f"_peak{i}") for i in shifts))

    # A key has one row per block by now, however busy it is.
    order = Window.partitionBy(*keys).orderBy("_block")
    near = blocks.withColumns({
        "_follows": F.coalesce(F.lag("_block").over(order) == block - F.lit(length), F.lit(False)),
        "_precedes": F.coalesce(F.lead("_block").over(order) == block + F.lit(length), F.lit(False)),
        "_next_held": F.lead("_held").over(order), **{f"_next{i}": F.lead(f"_peak{i}").over(order) for i in range(1 - n, 0)}})

    def window(i: int) -> Column:
        exists, peak = has(F.col("_held"), i), F.col(f"_peak{i}")
        if i < 0:  # begins in the block before, which has it unless that block is missing
            exists = exists & ~F.col("_follows")
        elif i > 0:
            exists = exists | (F.col("_precedes") & has(F.col("_next_held"), i - n))
            peak = F.greatest(peak, F.when(F.col("_precedes"), F.col(f"_next{i - n}")))
        return F.struct(exists.alias("_exists"), F.timestamp_micros(start(i)).alias("window_start"),
                        end(i).alias("window_end"), peak.alias(out))

    return near.select(*keys, F.inline(F.array(*(window(i) for i in shifts)))).where("_exists").drop("_exists")


def labelled_sums(category: Column, amount: Column, labels: dict[str, str]) -> list[Column]:
    """One sum per label: the amount where ``category`` equals the label exactly, else 0.

    Null amounts and null or other categories add nothing; an empty sum is 0.
    """
    return [F.coalesce(F.sum(F.when(category == F.lit(value), amount)), F.lit(0)).cast("bigint").alias(name)
            for name, value in labels.items()]


def conditional_measures(df: DataFrame, category: str, amount: str, labels: dict[str, str]) -> DataFrame:
    """Add one column per label holding ``amount`` on an exact match and 0 otherwise (null category too)."""
    return df.withColumns({name: F.when(F.col(category) == F.lit(value), F.col(amount)).otherwise(F.lit(0))
                           for name, value in labels.items()})


def closing_times(df: DataFrame, ts: str, size: str | int, slide: str | int | None = None,
                  delay: str | int = "30 minutes", arrival: str = "logged_at") -> DataFrame:
    """When each window holding rows closes: (window_end, closed_at), one row per window.

    A window closes with the first arrival of a row timed at or past its end plus ``delay``; rows that arrive after
    that are late for it.  ``closed_at`` is null while no such row has come.  The rows are only aggregated, never
    sorted; what is sorted has one row per window.
    """
    step = parse_duration(slide if slide is not None else size)
    length = parse_duration(size)
    late_by = F.make_dt_interval(secs=F.lit(parse_duration(delay)))
    slots = df.where(F.col(ts).isNotNull()).groupBy(
        tumbling_start(F.col(ts), step).alias("slot"), tumbling_start(F.col(ts) - late_by, step).alias("closes")).agg(
        F.min(arrival).alias("arrival"))
    held = [F.struct((F.col("slot") + F.make_dt_interval(secs=F.lit(s))).alias("window_end"),
                     F.lit(None).cast("timestamp").alias("arrival")) for s in range(step, length + 1, step)]
    closed = F.struct(F.col("closes").alias("window_end"), "arrival")
    ends = slots.select(F.inline(F.array(closed, *held))).groupBy("window_end").agg(F.min("arrival").alias("arrival"))
    # What closes a window closes all earlier ones.
    onwards = Window.orderBy(F.col("window_end").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return ends.select("window_end", F.min("arrival").over(onwards).alias("closed_at"))


def drop_late(pairs: DataFrame, closings: DataFrame, arrival: str = "logged_at") -> DataFrame:
    """The (row, window) pairs that arrived before their window closed."""
    joined = pairs.join(closings, "window_end", "left")
    return joined.where(F.col("closed_at").isNull() | (F.col(arrival) <= F.col("closed_at"))).drop("closed_at")
