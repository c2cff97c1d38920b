"""Sensor-network jobs: sliding peaks, window statistics, anomalies, gaps and smoothing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpipe.operators.baselines import trailing_stats
from eventpipe.operators.cusum import resetting_sums
from eventpipe.operators.dedup import distinct_records
from eventpipe.operators.joins import timely_windows
from eventpipe.operators.running import neighbour_values, running_aggregates, time_chunk
from eventpipe.operators.sessions import runs_where
from eventpipe.operators.sketches import approx_quantiles
from eventpipe.operators.smoothing import ewma
from eventpipe.operators.upsert import latest_per_key
from eventpipe.operators.watermark import MICROS, arrival_watermark, is_late
from eventpipe.operators.windows import closing_times, parse_duration, sliding_peaks, tumbling_start
from eventpipe.plans import feeds
from eventpipe.session import checkpoint_root, scratch_path
from eventpipe.sources.tables import read_feed

SIZE, SLIDE, DELAY = "15 minutes", "5 minutes", 1800


def distinct_sensor_rows(spark: SparkSession, base: str) -> DataFrame:
    """The sensor archive with replayed copies removed: one row per (partition_no, msg_offset)."""
    return distinct_records(read_feed(spark, base, "sensor_feed"))


def sensor_replay_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Records delivered twice by a replayed segment, kept once, all columns unchanged."""
    return distinct_sensor_rows(spark, base)


def _decoded_distinct(spark: SparkSession, base: str) -> DataFrame:
    from eventpipe.functions import schemas
    from eventpipe.functions.decoding import decode_feed, parse_event_time
    keep = ["record_id", "partition_no", "msg_offset", "msg_key", "logged_at"]
    rows = distinct_records(decode_feed(read_feed(spark, base, "sensor_feed"), schemas.SENSOR, keep=keep))
    return rows.withColumn("event_time", parse_event_time(F.col("CreatedTime")))


def _readings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records with a sensor key, a valid time and a reading."""
    return _decoded_distinct(spark, base).where(
        F.col("msg_key").isNotNull() & F.col("event_time").isNotNull() & F.col("Reading").isNotNull())


def _peaks(rows: DataFrame, counts: Callable[[Column], Column] | None = None) -> DataFrame:
    """The greatest reading per sensor and window; see :func:`sliding_peaks` for ``counts``."""
    return sliding_peaks(rows, ["msg_key"], "event_time", "Reading", SIZE, SLIDE, counts, out="MaxReading").withColumnRenamed(
        "msg_key", "SensorID")


def sensor_peaks(spark: SparkSession, base: str) -> DataFrame:
    """Highest reading per sensor over 15-minute windows sliding by 5 minutes, late (record, window) pairs dropped.

    A pair is late when its window ended 30 minutes or more before the greatest event time logged earlier.
    """
    path = scratch_path(spark, "readings")
    feeds.sensors(spark, base).select("msg_key", "event_time", "Reading", "logged_at").where(
        F.col("event_time").isNotNull()).write.parquet(path)
    readings = spark.read.parquet(path)
    timely = timely_windows(readings, "event_time", closing_times(readings, "event_time", SIZE, SLIDE, DELAY), SIZE, SLIDE)
    return _peaks(timely, lambda end: F.array_contains("window_ends", end))


def sensor_peaks_batch_parity(spark: SparkSession, base: str) -> DataFrame:
    """Sliding-window peaks with every timed record counted: what a stream gives when nothing is late."""
    return _peaks(feeds.sensors(spark, base))


def late_sensor_rows(spark: SparkSession, base: str) -> DataFrame:
    """Records that the 30-minute watermark drops from every sliding window they belong to."""
    rows = arrival_watermark(_decoded_distinct(spark, base), "event_time", delay_seconds=DELAY)
    rows = rows.where(F.col("event_time").isNotNull())
    last_end = tumbling_start(F.col("event_time"), SLIDE) + F.make_dt_interval(mins=F.lit(15))
    return rows.where(is_late(last_end, F.col("watermark"))).select(
        "record_id", F.col("msg_key").alias("sensor"), F.col("event_time").alias("CreatedTime"), "logged_at",
        "watermark")


def sensor_window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, min, mean and max reading per sensor per 15-minute window of distinct records."""
    rows = _decoded_distinct(spark, base).where(F.col("event_time").isNotNull())
    return (rows.groupBy(F.col("msg_key").alias("sensor"),
                         tumbling_start(F.col("event_time"), SIZE).alias("window_start"))
            .agg(F.count("Reading").alias("readings"), F.min("Reading").alias("min_reading"),
                 F.avg("Reading").alias("avg_reading"), F.max("Reading").alias("max_reading")))


def sensor_zscore_anomalies(spark: SparkSession, base: str, sigmas: float = 4.0,
                            min_baseline: int = 10) -> DataFrame:
    """Readings more than ``sigmas`` population deviations from their sensor's preceding-hour mean.

    The baseline of a record is the same sensor's readings in the hour before
    it, the record's own time excluded; see :func:`trailing_stats` for how it
    stays incremental and spread over tasks for a busy sensor.
    """
    stats = trailing_stats(_readings(spark, base), "msg_key", "event_time", "Reading", 3600, prefix="base_")
    flagged = stats.where((F.col("base_n") >= min_baseline) & (F.col("base_sd") > 0)
                          & (F.abs(F.col("Reading") - F.col("base_mean")) > F.lit(sigmas) * F.col("base_sd")))
    return flagged.select("record_id", F.col("msg_key").alias("sensor"), F.col("event_time").alias("CreatedTime"),
                          "Reading", F.col("base_mean").alias("mean"), F.col("base_sd").alias("sd"),
                          ((F.col("Reading") - F.col("base_mean")) / F.col("base_sd")).alias("z"))


def sensor_gaps(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Silences longer than ``gap_minutes`` between consecutive distinct reading times of a sensor."""
    times = (feeds.sensors(spark, base).where(F.col("msg_key").isNotNull() & F.col("event_time").isNotNull())
             .select(F.col("msg_key").alias("sensor"), "event_time").distinct())
    paired = neighbour_values(times, ["sensor"], ["event_time"], time_chunk("event_time"),
                              {"gap_start": "event_time"})
    diff_us = F.unix_micros("event_time") - F.unix_micros("gap_start")
    return paired.where(diff_us > F.lit(gap_minutes * 60 * MICROS)).select(
        "sensor", "gap_start", F.col("event_time").alias("gap_end"),
        F.floor(diff_us / F.lit(60 * MICROS)).cast("bigint").alias("gap_minutes"))


def sensor_latest_value(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's newest reading: greatest event time, then latest arrival, then largest record id."""
    rows = feeds.sensors(spark, base).where(
        F.col("msg_key").isNotNull() & F.col("event_time").isNotNull() & F.col("Reading").isNotNull())
    latest = latest_per_key(rows.select(F.col("msg_key").alias("sensor"), F.col("event_time").alias("last_time"),
                                        F.col("Reading").alias("last_reading"), "logged_at", "record_id"),
                            ["sensor"], ["last_time", "logged_at", "record_id"])
    return latest.select("sensor", "last_time", "last_reading")


def sensor_threshold_episodes(spark: SparkSession, base: str, threshold: float = 50.0) -> DataFrame:
    """Maximal runs of consecutive readings above ``threshold`` per sensor."""
    rows = _readings(spark, base).withColumnRenamed("msg_key", "sensor")
    runs = runs_where(rows, ["sensor"], ["event_time", "record_id"], F.col("Reading") > F.lit(threshold),
                      time_chunk("event_time"), run="episode")
    return (runs.groupBy("sensor", "episode")
            .agg(F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
                 F.count("*").alias("readings"), F.max("Reading").alias("peak"))
            .drop("episode"))


def sensor_hourly_percentiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 99th percentile reading per sensor per hour."""
    rows = _readings(spark, base)
    return (rows.groupBy(F.col("msg_key").alias("sensor"), F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count("*").alias("n"), approx_quantiles("Reading", [0.5, 0.99]).alias("_q"))
            .select("sensor", "hour", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))


def sensor_ewma(spark: SparkSession, base: str, alpha: float = 0.2, chunk_seconds: int = 3600) -> DataFrame:
    """Exponentially smoothed reading of each sensor after every record, in event-time order."""
    rows = _readings(spark, base).select("record_id", F.col("msg_key").alias("sensor"), "event_time", "Reading")
    out = ewma(rows, "sensor", ["event_time", "record_id"], "Reading", "smoothed",
               time_chunk("event_time", chunk_seconds), alpha)
    return out.select("record_id", "sensor", F.col("event_time").alias("CreatedTime"), "Reading", "smoothed")


def sensor_daily_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Reading count, mean and max per sensor and day, per day, and overall, in one grouping-sets pass."""
    rows = _readings(spark, base).select(F.col("msg_key").alias("sensor"), F.to_date("event_time").alias("day"),
                                         "Reading")
    grouped = rows.groupingSets([["sensor", "day"], ["day"], []], "sensor", "day").agg(
        F.grouping_id().alias("_gid"), F.count("Reading").alias("readings"),
        F.avg("Reading").alias("avg_reading"), F.max("Reading").alias("max_reading"))
    level = (F.when(F.col("_gid") == 0, "sensor_day").when(F.col("_gid") == 2, "day").otherwise("all"))
    return grouped.select(level.alias("level"), "sensor", "day", "readings", "avg_reading", "max_reading")


def sensor_peaks_native_watermark(spark: SparkSession, base: str, trigger: str = "1 minute") -> DataFrame:
    """Sliding-window peaks as a stream gives them whose batches start every ``trigger``.

    Its watermark moves between batches only: a record meets the greatest event time of all batches before the
    preceding one, minus the delay.  One row per batch decides that, so the feed itself is never sorted.
    """
    readings = feeds.sensors(spark, base).withColumn("batch", time_chunk("logged_at", parse_duration(trigger)))
    seen = readings.groupBy("batch").agg(F.max("event_time").alias("seen"))
    earlier = Window.orderBy("batch").rangeBetween(Window.unboundedPreceding, -2)
    marks = seen.select("batch", F.greatest(
        F.max("seen").over(earlier) - F.make_dt_interval(secs=F.lit(DELAY)),
        F.timestamp_seconds(F.lit(0))).alias("watermark"))
    return _peaks(readings.join(marks, "batch"), lambda end: ~is_late(end, F.col("watermark")))


def sensor_regular_series(spark: SparkSession, base: str, step: str = "15 minutes",
                          longest_gap: str = "6 hours") -> DataFrame:
    """Each sensor's readings as an even series, on a straight line between readings but not across long silences.

    Readings with equal times are averaged.  A value never leaves the range of the two readings around it.
    """
    step_us, gap_us = parse_duration(step) * MICROS, parse_duration(longest_gap) * MICROS
    points = _readings(spark, base).groupBy(F.col("msg_key").alias("sensor"), "event_time").agg(
        F.avg("Reading").alias("reading"))
    spans = neighbour_values(points, ["sensor"], ["event_time"], time_chunk("event_time"),
                             {"next_time": "event_time", "next_reading": "reading"}, direction="next")
    start, end = F.unix_micros("event_time"), F.unix_micros("next_time")
    # Grid times from this reading up to, but without, the next one; across a long gap only the reading's own.
    first = F.ceil(start / F.lit(step_us)) * step_us
    last = F.when(end - start <= gap_us, end - 1).otherwise(start)
    last = F.floor(F.coalesce(last, start) / F.lit(step_us)) * step_us
    grid = spans.where(first <= last).withColumn("at", F.explode(F.sequence(first, last, F.lit(step_us))))
    share = (F.col("at") - start) / (end - start)
    line = F.col("reading") + (F.col("next_reading") - F.col("reading")) * share
    inside = F.least(F.greatest(line, F.least("reading", "next_reading")), F.greatest("reading", "next_reading"))
    between = F.col("at") > start
    return grid.select("sensor", F.timestamp_micros("at").alias("time"),
                       F.when(between, inside).otherwise(F.col("reading")).alias("value"),
                       between.alias("interpolated"))


def sensor_silence_alerts(spark: SparkSession, base: str, silence: str = "30 minutes") -> DataFrame:
    """Times at which a sensor had sent nothing for ``silence``, by the arrival times of the whole feed.

    A sensor that never returns is reported too, once a record of any other arrives after that time.  No silence fits between
    two records of one period as long as itself, so only the first and last arrival of each period are compared.
    """
    seconds = parse_duration(silence)
    rows = read_feed(spark, base, "sensor_feed")
    spans = rows.where(F.col("msg_key").isNotNull()).groupBy(
        F.col("msg_key").alias("sensor"), time_chunk("logged_at", seconds).alias("period")).agg(
        F.min("logged_at").alias("first"), F.max("logged_at").alias("last_seen"))
    back = F.lead("first").over(Window.partitionBy("sensor").orderBy("period"))
    spans = spans.select("sensor", "last_seen", back.alias("back"),
                         (F.col("last_seen") + F.make_dt_interval(secs=F.lit(seconds))).alias("alert_at"))
    feed_end = rows.agg(F.max("logged_at")).scalar()
    return spans.where(F.coalesce("back", feed_end) > F.col("alert_at")).select("sensor", "last_seen", "alert_at")


def level_shifts(readings: DataFrame, allowed: float = 1.0, least: float = 20.0, most_step: float = 5.0) -> DataFrame:
    """Runs of readings that together lie far above or below their sensor's mean.

    ``readings`` has ``sensor``, ``event_time``, ``record_id`` and ``Reading``.  What a reading differs from the mean, at most
    ``most_step`` and less ``allowed``, is summed up in each direction, never below zero.  A run lasts while the sum is
    above zero, and counts if the sum exceeds ``least``; a single spike is too small for that.
    """
    means = readings.groupBy("sensor").agg(F.avg("Reading").alias("mean"))
    off = F.greatest(F.least(F.col("Reading") - F.col("mean"), F.lit(most_step)), F.lit(-most_step))
    order, chunk = ["event_time", "record_id"], time_chunk("event_time")
    rows = readings.join(means, "sensor").select("sensor", *order, off.alias("off"))
    sums = resetting_sums(rows, {"up": F.col("off") - allowed, "down": -F.col("off") - allowed}, ["sensor"], order, chunk)
    # The rows at zero so far number the runs between them.
    numbered = running_aggregates(sums, {f"{way}_run": ((F.round(way, 6) <= 0).cast("long"), "sum") for way in ("up", "down")},
                                  ["sensor"], order, chunk)
    both = numbered.select("sensor", *order, F.inline(F.array(*(F.struct(
        F.lit(way).alias("direction"), F.col(f"{way}_run").alias("run"), F.col(way).alias("sum")) for way in ("up", "down")))))
    runs = both.where(F.round("sum", 6) > 0).groupBy("sensor", "direction", "run").agg(
        F.min(F.struct(*order)).alias("first"), F.min(F.when(F.round("sum", 6) > least, F.col("event_time"))).alias("detected_time"),
        F.max("event_time").alias("end_time"), F.max("sum").alias("peak"))
    return runs.where(F.col("detected_time").isNotNull()).select(
        "sensor", "direction", F.col("first.record_id").alias("first_record"), F.col("first.event_time").alias("start_time"),
        "detected_time", "end_time", "peak")


def sensor_level_shifts(spark: SparkSession, base: str) -> DataFrame:
    """When the readings of a sensor moved to a lasting higher or lower level.

    The decoded readings are written once, as several steps read them.
    """
    checkpoint_root(spark)
    readings = _readings(spark, base).select(F.col("msg_key").alias("sensor"), "event_time", "record_id", "Reading")
    return level_shifts(readings.checkpoint(eager=True))
