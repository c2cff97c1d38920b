"""Statistics of each row's trailing time frame, per key, without sliding-frame re-aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000
# Relative rounding error of one double operation.
EPSILON = 2.220446049250313e-16


def trailing_stats(df: DataFrame, key: str, ts: str, value: str, span_seconds: int,
                   prefix: str = "") -> DataFrame:
    """Add count, mean and population sd of ``value`` over the same key's rows in ``[t - span, t)``.

    Rows are bucketed by ``span`` of their time; each bucket is windowed
    together with a copy of the bucket before it, so a busy key is spread
    over buckets instead of being sorted in one task.  A sliding frame would
    be re-aggregated for every row (rows times rows-per-span for a busy key);
    instead the count, sum and sum of squares are running totals from the
    bucket's start (frames open to the past are updated row by row), taken
    just before the row and just before the span it looks back to, and their
    differences are the frame's totals.  Values are shifted by the bucket's
    first value so the sums stay small, and a variance within the sums'
    rounding error is taken as zero (a constant frame).  ``value`` must not
    be null; an empty frame gives count 0 and null mean and sd.
    """
    span_us = span_seconds * MICROS
    rows = df.withColumn("_us", F.unix_micros(F.col(ts)))
    rows = rows.withColumn("_span", F.floor(F.col("_us") / F.lit(span_us)))
    # Each row is a target in its own bucket and context for the next one:
    # one generated copy per role, from a single read of the rows.
    both = rows.withColumn("_bucket", F.explode(F.array(F.col("_span"), F.col("_span") + 1))).withColumn(
        "_target", F.col("_bucket") == F.col("_span"))
    part = Window.partitionBy(key, "_bucket")
    ordered = part.orderBy("_us")
    upto_now = ordered.rangeBetween(Window.unboundedPreceding, -1)
    upto_start = ordered.rangeBetween(Window.unboundedPreceding, -span_us - 1)
    shifted = both.withColumn("_x0", F.min_by(value, "_us").over(part)).withColumn(
        "_d", F.col(value).cast("double") - F.col("_x0"))
    squares_so_far = F.coalesce(F.sum(F.col("_d") * F.col("_d")).over(upto_now), F.lit(0.0))
    totals = {}
    for name, expr in {"n": F.lit(1.0), "s": F.col("_d"), "q": F.col("_d") * F.col("_d")}.items():
        totals[name] = (F.coalesce(F.sum(expr).over(upto_now), F.lit(0.0))
                        - F.coalesce(F.sum(expr).over(upto_start), F.lit(0.0)))
    stats = shifted.select("*", *[c.alias(f"_{k}") for k, c in totals.items()],
                           squares_so_far.alias("_all")).where("_target")
    shift_mean = F.when(F.col("_n") > 0, F.col("_s") / F.col("_n"))
    mean_square = F.col("_q") / F.col("_n")
    var = mean_square - shift_mean * shift_mean
    # The frame's totals are differences of running totals, so they carry the rounding of those.
    noise = F.lit(8 * EPSILON) * F.greatest(F.col("_n"), F.lit(1.0)) * F.greatest(mean_square, F.col("_all") / F.col("_n"))
    sd = F.when(F.col("_n") > 0, F.when(var > noise, F.sqrt(var)).otherwise(F.lit(0.0)))
    out = stats.select("*", F.round(F.col("_n")).cast("long").alias(f"{prefix}n"),
                       (F.col("_x0") + shift_mean).alias(f"{prefix}mean"), sd.alias(f"{prefix}sd"))
    return out.drop("_us", "_span", "_bucket", "_target", "_x0", "_d", "_n", "_s", "_q", "_all")
