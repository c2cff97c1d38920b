"""Sinks for streaming queries: files, topics, changelogs, batch callbacks, upserts and fan-out.

Every sink runs from a checkpointed query.  Sinks built on ``foreachBatch``
add each micro-batch as a folder named by its writer and batch id, which appears
whole and is never replaced, so a batch re-run after a failure leaves one copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventpipe.sources.streams import KafkaTopic
from eventpipe.streaming.bucketed import BucketedTable
from eventpipe.streaming.files import publish

BatchFn = Callable[[DataFrame, int], None]


def _writer(df: DataFrame, mode: str, checkpoint: str, name: str | None, trigger: str | None) -> DataStreamWriter:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if trigger == "available_now":
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    return w


def write_json(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
               trigger: str | None = None):
    """Append rows as JSON-lines files, exactly once through the file sink's commit log."""
    return _writer(df, "append", checkpoint, name, trigger).format("json").option("path", path).start()


def write_parquet(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                  trigger: str | None = None):
    """Append rows as Parquet files, exactly once through the file sink's commit log."""
    return _writer(df, "append", checkpoint, name, trigger).format("parquet").option("path", path).start()


def write_batches(df: DataFrame, fn: BatchFn, mode: str, checkpoint: str, name: str | None = None,
                  trigger: str | None = None):
    """Hand each micro-batch to ``fn(batch_df, batch_id)``; a batch may be handed over again on replay."""
    return _writer(df, mode, checkpoint, name, trigger).foreachBatch(fn).start()


def changelog_writer(path: str) -> BatchFn:
    """A batch function that adds each batch's rows to ``path``, with the time in ``published_at``.

    The rows also carry their ``writer`` and ``batch_id``, so a stream with a new checkpoint, or a second stream, leaves
    earlier rows alone.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch.withColumn("published_at", F.current_timestamp()), path, batch_id)
    return write


def write_changelog(df: DataFrame, path: str, mode: str, checkpoint: str, name: str | None = None,
                    trigger: str | None = None):
    """Keep every micro-batch's output rows, tagged with its batch id."""
    return write_batches(df, changelog_writer(path), mode, checkpoint, name, trigger)


def read_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value per key: the row that was published last."""
    log = spark.read.parquet(path)
    others = [c for c in log.columns if c not in (*keys, "batch_id", "writer", "published_at")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct("published_at", "batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def topic_writer(path: str, topic: str) -> BatchFn:
    """A batch function appending ``(key, value)`` records to a record archive of ``topic``; none is ever replaced."""
    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select(F.col("key").cast("string").alias("key"), "value", F.lit(topic).alias("topic")), path, batch_id)
    return write


def write_topic(df: DataFrame, target: str | KafkaTopic, topic: str, mode: str, checkpoint: str,
                name: str | None = None, trigger: str | None = None):
    """Publish ``(key, value)`` rows to a Kafka topic, or as records of ``topic`` into an archive folder.

    Kafka may get rows again when a failed batch is repeated.
    """
    if isinstance(target, KafkaTopic):
        return (_writer(df.select("key", "value"), mode, checkpoint, name, trigger).format("kafka")
                .option("kafka.bootstrap.servers", target.servers).option("topic", target.name)
                .options(**target.options).start())
    return write_batches(df, topic_writer(target, topic), mode, checkpoint, name, trigger)


def upsert_writer(table: str, keys: list[str], order_by: list[str], initial: Callable[[], DataFrame] | None = None,
                  restrict_to_known: bool = False, buckets: int = 64) -> BatchFn:
    """A batch function that upserts each batch into a :class:`~eventpipe.streaming.bucketed.BucketedTable`.

    Per key the row with the greatest ``order_by`` among the stored and new rows stays.  A batch rewrites only the buckets
    in which a row changes; a repeated one changes nothing.  A running stream-static join can keep reading the version
    that it began with.  With ``restrict_to_known`` keys absent from the table are ignored, as for a table that only
    accepts updates.  ``initial`` gives the rows of a new table.
    """
    tables: list[BucketedTable] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if not tables:
            tables.append(BucketedTable(batch.sparkSession, table, keys, buckets))
            tables[0].create(initial() if initial else batch.limit(0))
        tables[0].upsert(batch, order_by, restrict_to_known)
    return write


def read_upserted(spark: SparkSession, table: str) -> DataFrame | None:
    """All current rows of a table that upserts keep, or None before its first batch."""
    return BucketedTable(spark, table, []).read()


def fan_out(sinks: list[BatchFn]) -> BatchFn:
    """One batch function delivering the same batch to several sinks.

    The batch is computed once and cached while the sinks write; a failing
    sink raises, which stops the query so nothing is silently lost.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()
    return write
