"""Decoded views of the feed archives shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpipe.functions import schemas
from eventpipe.functions.decoding import decode_feed, parse_event_time
from eventpipe.sources.tables import FEED_COLUMNS, read_feed, read_table

OBJECT_FLAG = "is_object"


def decoded(spark: SparkSession, base: str, feed: str, schema: T.StructType,
            time_field: str | None = "CreatedTime") -> DataFrame:
    """A feed with its payload decoded into top-level fields and ``event_time`` parsed.

    Archive columns are kept; ``is_object`` tells whether the payload was one
    JSON object.
    """
    df = decode_feed(read_feed(spark, base, feed), schema, keep=list(FEED_COLUMNS), flag=OBJECT_FLAG)
    if time_field:
        df = df.withColumn("event_time", parse_event_time(F.col(time_field)))
    return df


def trades(spark: SparkSession, base: str) -> DataFrame:
    return decoded(spark, base, "trade_feed", schemas.TRADE)


def sensors(spark: SparkSession, base: str) -> DataFrame:
    return decoded(spark, base, "sensor_feed", schemas.SENSOR)


def logins(spark: SparkSession, base: str) -> DataFrame:
    return decoded(spark, base, "login_feed", schemas.LOGIN, time_field="created_time")


def impressions(spark: SparkSession, base: str) -> DataFrame:
    return decoded(spark, base, "impression_feed", schemas.IMPRESSION)


def clicks(spark: SparkSession, base: str) -> DataFrame:
    return decoded(spark, base, "click_feed", schemas.CLICK)


def invoices(spark: SparkSession, base: str, schema: T.StructType = schemas.INVOICE) -> DataFrame:
    return decoded(spark, base, "invoice_feed", schema, time_field=None)


def users(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_accounts")


def text_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")
