"""Window totals whose lateness rule does not depend on how the stream is batched.

Spark's watermark advances once per micro-batch, so which late rows it drops
depends on batch boundaries.  This sink applies the per-record rule instead:
a record meets the greatest event time of everything that arrived before it
(earlier batches and earlier rows of its own batch), minus the delay.

Beside the changelog, each batch leaves a snapshot: the windows that later rows
can still change, with their totals, and the greatest event time so far.  The
next batch reads that one snapshot, so its work depends on the open
windows and not on how long the stream has been running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.operators.watermark import arrival_watermark, is_late
from eventpipe.plans.trades import SIDES, hourly_totals, window_totals
from eventpipe.operators.windows import parse_duration, tumbling_start
from eventpipe.streaming.files import batch_folder, path_exists, publish, remove, writer_id
from eventpipe.streaming.sinks import BatchFn


def exact_window_changelog(path: str, size: str = "15 minutes", delay: str = "30 minutes",
                           late_path: str | None = None, hourly_path: str | None = None) -> BatchFn:
    """A batch function for decoded trades writing changed windows with exact per-record lateness.

    ``hourly_path`` takes the totals of the hours in which windows changed, added up from these windows.
    ``late_path`` takes the late trades themselves, with their raw payload and the watermark that they met.
    """
    size_s, delay_s = parse_duration(size), parse_duration(delay)
    snapshots = f"{path.rstrip('/')}_open"
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds the watermark's two branches, the window totals and
        # its greatest event time; it is kept for the call and released after.
        batch = batch.persist()
        try:
            spark = batch.sparkSession
            before = batch_folder(snapshots, writer_id(spark), batch_id - 1)
            held = spark.read.parquet(before) if batch_id > 0 and path_exists(spark, before) else spark.createDataFrame(
                [], "window_start timestamp, window_end timestamp, TotalBuy long, TotalSell long, seen timestamp")
            seen = held.agg(F.max("seen")).first()[0]
            marked = arrival_watermark(batch, "event_time", delay_seconds=delay_s,
                                       seen_before=F.lit(seen).cast("timestamp") if seen else None)
            marked = marked.where(F.col("event_time").isNotNull())
            end = tumbling_start(F.col("event_time"), size) + F.make_dt_interval(secs=F.lit(size_s))
            if late_path:
                late = marked.where(is_late(end, F.col("watermark"))).select(
                    "record_id", "payload", F.col("event_time").alias("CreatedTime"), "logged_at", "watermark")
                publish(late, late_path, batch_id)
            changed = window_totals(marked.where(~is_late(end, F.col("watermark"))), size).withColumn("_new", F.lit(True))
            open_windows = held.where(F.col("window_start").isNotNull()).select("window_start", "window_end", *SIDES)
            both = open_windows.unionByName(changed, allowMissingColumns=True).groupBy("window_start", "window_end").agg(
                *(F.sum(k).cast("bigint").alias(k) for k in SIDES), F.coalesce(F.max("_new"), F.lit(False)).alias("_new"))
            both = both.persist()
            try:
                publish(both.where("_new").drop("_new").withColumn("published_at", F.current_timestamp()), path, batch_id)
                hour = tumbling_start(F.col("window_start"), "1 hour")
                if hourly_path:
                    touched = both.where("_new").select(hour.alias("hour_start")).distinct()
                    hours = hourly_totals(both).join(touched, "hour_start", "left_semi")
                    publish(hours.withColumn("published_at", F.current_timestamp()), hourly_path, batch_id)
                newest = batch.agg(F.greatest(F.max("event_time"), F.lit(seen).cast("timestamp")).alias("seen")).first()[0]
                closed = F.lit(newest).cast("timestamp") - F.make_dt_interval(secs=F.lit(delay_s))
                needed_to = hour + F.expr("INTERVAL 1 HOUR") if hourly_path else F.col("window_end")
                still = both.where(F.lit(newest is None) | (needed_to > closed)).drop("_new")
                mark = spark.range(1).select(F.lit(newest).cast("timestamp").alias("seen"))
                snapshot = publish(still.unionByName(mark, allowMissingColumns=True), snapshots, batch_id)
                made.extend([snapshot] if snapshot else [])
            finally:
                both.unpersist()
            # The newest two stay: the last batch may be handed over again.
            while len(made) > 2:
                remove(spark, made.pop(0))
        finally:
            batch.unpersist()

    return write
