"""Loading the feeds into typed tables, and profiling the fields that their payloads hold."""

from __future__ import annotations

import json
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.functions import schemas
from eventpipe.functions.decoding import is_json_object, parse_event_time
from eventpipe.plans.feeds import OBJECT_FLAG, decoded
from eventpipe.plans.invoices import millis_to_timestamp
from eventpipe.session import scratch_path
from eventpipe.sources.tables import FEED_COLUMNS, FEEDS, read_feed
from eventpipe.streaming.files import path_exists

SCHEMAS = {"sensor_feed": schemas.SENSOR, "trade_feed": schemas.TRADE, "invoice_feed": schemas.INVOICE,
           "login_feed": schemas.LOGIN, "impression_feed": schemas.IMPRESSION, "click_feed": schemas.CLICK}
# A record's place in its topic, and a digest of its content: equal for identical rows only.
IDENTITY = ["record_id", "partition_no", "msg_offset", "content"]
IDENTITY_SCHEMA = "record_id long, partition_no int, msg_offset long, content long"
JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer",
              float: "decimal"}


def _content(*columns: str):
    return F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))])


def _judged(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """All rows of a feed, decoded, with their event time, content digest and status."""
    rows = decoded(spark, base, feed, SCHEMAS[feed], time_field=None)
    time = (millis_to_timestamp(F.col("CreatedTime")) if feed == "invoice_feed"
            else parse_event_time(F.col("created_time" if feed == "login_feed" else "CreatedTime")))
    status = F.when(~F.col(OBJECT_FLAG), "not_object").when(time.isNull(), "bad_time").otherwise("loaded")
    return rows.withColumns({"event_date": F.to_date(time), "status": status,
                             "content": _content("msg_key", "payload", "logged_at")})


def _append_new(spark: SparkSession, rows: DataFrame, path: str, by: str, partitioned: bool = False) -> None:
    """Append the rows whose identity the table doesn't hold yet; identical rows count once."""
    if path_exists(spark, path):
        held = spark.read.schema(IDENTITY_SCHEMA).parquet(path)
        rows = rows.join(held, IDENTITY, "left_anti")
    # Rows of one day go to few tasks, however many that day has, so the table gets few files.
    out = rows.dropDuplicates(IDENTITY).hint("rebalance", by).write.mode("append")
    (out.partitionBy(by) if partitioned else out).parquet(path)


def load_feeds(spark: SparkSession, base: str, target: str) -> None:
    """Write each feed's usable records to ``target/<feed>``, by UTC event date, and the others to ``target/quarantine``.

    A typed table holds the archive's columns except the payload, and the payload's fields.  The quarantine holds raw
    payloads with the reason, in one folder for each feed.  Rows that a table already holds are skipped, so loading
    them again, or after a failure, changes nothing.
    """
    for feed in FEEDS:
        rows = _judged(spark, base, feed)
        typed = rows.where(F.col("status") == "loaded").drop("payload", OBJECT_FLAG, "status")
        _append_new(spark, typed, f"{target}/{feed}", "event_date", partitioned=True)
        bad = rows.where(F.col("status") != "loaded").select(
            *FEED_COLUMNS, "content", F.col("status").alias("reason"))
        _append_new(spark, bad, f"{target}/quarantine/{feed}", "reason")


def load_report(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Per feed and day of arrival: rows received, surplus copies, and the records that the tables hold."""
    parts = []
    for feed in FEEDS:
        day = F.to_date("logged_at").alias("day")
        received = read_feed(spark, base, feed).groupBy(day).agg(F.count("*").alias("received"))
        kept = spark.read.schema("logged_at timestamp").parquet(f"{target}/{feed}").select(
            day, F.lit("loaded").alias("status"))
        bad = spark.read.schema("logged_at timestamp, reason string").parquet(f"{target}/quarantine/{feed}").select(
            day, F.col("reason").alias("status"))
        counts = kept.union(bad).groupBy("day").agg(
            *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ("not_object", "bad_time", "loaded")])
        handled = F.col("not_object") + F.col("bad_time") + F.col("loaded")
        parts.append(received.join(counts, "day").select(
            F.lit(feed).alias("feed"), "day", "received", (F.col("received") - handled).alias("copies"),
            "not_object", "bad_time", "loaded"))
    return reduce(DataFrame.unionByName, parts)


def feed_warehouse_load(spark: SparkSession, base: str) -> DataFrame:
    """Load all feeds into new tables in the shared scratch folder and account for every row received."""
    target = scratch_path(spark, "warehouse")
    load_feeds(spark, base, target)
    return load_report(spark, base, target)


def json_fields(payload: str) -> list[tuple[str, str]]:
    """The distinct (path, type) pairs of a JSON object, sorted; ``[]`` marks the elements of an array."""
    # Only the kind of a number matters, and one of many digits would be slow to read.
    doc = json.loads(payload, strict=False, parse_int=lambda _: 0, parse_float=lambda _: 0.0)
    found, todo = set(), list(doc.items())
    while todo:
        path, value = todo.pop()
        found.add((path, JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            todo += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", inner) for inner in value]
    return sorted(found)


def feed_schema_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per feed, every field path and JSON type found in its payloads, with the number of records that hold it.

    Records with the same fields and types share one signature.  These are counted first, so only few of them
    are taken apart, however many records there are.
    """
    @F.pandas_udf("string")
    def signature(payloads: pd.Series) -> pd.Series:
        return payloads.map(lambda p: json.dumps(json_fields(p)))

    parts = []
    for feed in FEEDS:
        rows = read_feed(spark, base, feed).where(is_json_object(F.col("payload"))).select(
            F.lit(feed).alias("feed"), *IDENTITY[:3], _content("msg_key", "payload", "logged_at").alias("content"),
            signature("payload").alias("signature"))
        parts.append(rows.dropDuplicates(IDENTITY).groupBy("feed", "signature").agg(F.count("*").alias("records")))
    fields = F.explode(F.from_json("signature", "array<array<string>>")).alias("field")
    return (reduce(DataFrame.unionByName, parts).select("feed", "records", fields)
            .groupBy("feed", F.col("field")[0].alias("path"), F.col("field")[1].alias("json_type"))
            .agg(F.sum("records").alias("records")))
