"""Batch access to the tables of one data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
The six feed tables are archives of message-topic records: ``record_id``,
``partition_no``, ``msg_offset``, ``msg_key``, ``payload`` and ``logged_at``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from eventpipe.session import use_utc

FEEDS = ("sensor_feed", "trade_feed", "invoice_feed", "login_feed", "impression_feed", "click_feed")
FEED_COLUMNS = ("record_id", "partition_no", "msg_offset", "msg_key", "payload", "logged_at")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of a data folder; times are read in UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(base, name))


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One feed archive."""
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name!r}; expected one of {FEEDS}")
    return read_table(spark, base, name)


@dataclass(frozen=True)
class KeyedTable:
    """A table in a store that Spark reaches through a connector, such as Cassandra, and that replaces rows by key.

    ``format`` and ``options`` are those of the connector.
    """

    format: str
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).options(**self.options).load()

    def put(self, rows: DataFrame) -> None:
        """Write rows; the store replaces those that it has with the same key."""
        rows.write.format(self.format).options(**self.options).mode("append").save()
