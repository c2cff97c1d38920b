"""Jobs over the raw record archives of all feeds: validation, lag and start positions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpipe.functions.decoding import decode_feed, is_json_object, parse_event_time
from eventpipe.operators.dedup import distinct_records
from eventpipe.plans.invoices import millis_to_timestamp
from eventpipe.sources.tables import FEEDS, read_feed

#: The field of each feed's payload that holds the event time: a text, or for invoices epoch milliseconds.
TIME_FIELDS = {feed: "created_time" if feed == "login_feed" else "CreatedTime" for feed in FEEDS}
#: What copies of one row have in common.
RECORD = ("record_id", "partition_no", "msg_offset")
DEFAULT_START = "2026-02-15 00:00:00"


def payload_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct record of the six feeds whose payload is not exactly one JSON object."""
    parts = []
    for feed in FEEDS:
        bad = read_feed(spark, base, feed).where(~is_json_object(F.col("payload"))).select(
            F.lit(feed).alias("feed"), "record_id", "partition_no", "msg_offset")
        parts.append(distinct_records(bad, RECORD))
    return reduce(DataFrame.unionByName, parts)


def feed_lag_report(spark: SparkSession, base: str) -> DataFrame:
    """Arrival lag per feed and event day: records, over 30 minutes late, early, and the largest lag."""
    parts = []
    for feed, field in TIME_FIELDS.items():
        kind, parse = (T.LongType(), millis_to_timestamp) if feed == "invoice_feed" else (T.StringType(), parse_event_time)
        created = decode_feed(read_feed(spark, base, feed), T.StructType([T.StructField(field, kind)]), keep=[*RECORD, "logged_at"])
        timed = created.select(F.lit(feed).alias("feed"), *RECORD, "logged_at", parse(F.col(field)).alias("ts"))
        parts.append(distinct_records(timed.where(F.col("ts").isNotNull()), RECORD))
    rows = reduce(DataFrame.unionByName, parts)
    lag = F.floor((F.unix_micros("logged_at") - F.unix_micros("ts")) / F.lit(1_000_000)).cast("bigint")
    lagged = rows.select("feed", F.to_date("ts").alias("day"), lag.alias("lag"))
    return lagged.groupBy("feed", "day").agg(
        F.count("*").alias("records"), F.count(F.when(F.col("lag") > 1800, 1)).alias("late_30m"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("early"), F.max("lag").alias("max_lag_s"))


def start_positions(archive: DataFrame, start_time: str) -> DataFrame:
    """Per partition, the greatest offset logged before ``start_time`` (the 'latest' position then)."""
    before = archive.where(F.col("logged_at") < F.to_timestamp(F.lit(start_time)))
    return before.groupBy("partition_no").agg(F.max("msg_offset").alias("start_offset"))


def records_after(archive: DataFrame, positions: DataFrame) -> DataFrame:
    """Records above their partition's start position; partitions without one start at their first record.

    ``positions`` has one row per topic partition; adaptive execution broadcasts it at run time.
    """
    joined = archive.join(positions, "partition_no", "left")
    keep = F.col("start_offset").isNull() | (F.col("msg_offset") > F.col("start_offset"))
    return joined.where(keep).select(*archive.columns)


def feed_start_latest(spark: SparkSession, base: str, start_time: str = DEFAULT_START) -> DataFrame:
    """The invoice records a consumer started at 'latest' at ``start_time`` would read."""
    archive = read_feed(spark, base, "invoice_feed")
    return records_after(archive, start_positions(archive, start_time))
