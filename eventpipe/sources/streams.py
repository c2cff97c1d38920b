"""Streaming sources: text lines, JSON-lines files, and keyed-record topics.

A topic is a :class:`KafkaTopic`, which needs Spark's Kafka connector, or a
*record archive*: a folder of Parquet files with the feed columns
(``record_id, partition_no, msg_offset, msg_key, payload, logged_at``) that
grows as records are appended.  Both are read with Spark's own streaming
sources, so offsets and progress live in the query's checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpipe.session import use_utc

START_POSITIONS = ("earliest", "latest")

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("partition_no", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()), T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()), T.StructField("logged_at", T.TimestampType()),
])

MESSAGE_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType()),
                               T.StructField("topic", T.StringType()), T.StructField("writer", T.StringType()),
                               T.StructField("batch_id", T.LongType())])


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on the Kafka servers ``servers``; ``options`` go to Spark's Kafka source or sink as they are."""

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)


def read_lines(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream of ``value`` lines from the text files appearing in ``path``."""
    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def infer_json_schema(spark: SparkSession, sample_path: str) -> T.StructType:
    """The schema Spark infers from the JSON-lines files of a dedicated folder.

    Integers come out as bigint and conflicting types as string.  Inferring
    once from a folder that holds only this kind of document keeps unrelated
    files from widening the schema.
    """
    return spark.read.json(sample_path).schema


def check_start(start: str) -> str:
    if start not in START_POSITIONS:
        raise ValueError(f"start position must be one of {START_POSITIONS}, got {start!r}")
    return start


def _read_kafka(spark: SparkSession, topic: KafkaTopic, start: str) -> DataFrame:
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name).option("startingOffsets", start).options(**topic.options).load())


def feed_records(messages: DataFrame) -> DataFrame:
    """Kafka's message columns as the feed columns, with the value read as text."""
    return messages.select(
        F.lit(None).cast("bigint").alias("record_id"), F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"), F.col("timestamp").alias("logged_at"))


def read_messages(spark: SparkSession, source: str | KafkaTopic) -> DataFrame:
    """A stream of (key, value) messages with their values as bytes, as Avro records need."""
    if isinstance(source, KafkaTopic):
        messages = _read_kafka(spark, source, "earliest")
    else:
        messages = spark.readStream.schema(MESSAGE_SCHEMA).parquet(source)
    return messages.select(F.col("key").cast("string").alias("key"), "value")


def read_topic(spark: SparkSession, source: str | KafkaTopic, start: str = "earliest",
               checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """A stream of keyed records with the feed columns, from a Kafka topic or a record-archive folder.

    ``start="latest"`` skips history: on an archive the start position of every
    partition (its greatest offset at first start) is saved under ``checkpoint``
    and reused on restart.  Kafka's positions are kept by Spark.
    """
    use_utc(spark)
    check_start(start)
    if isinstance(source, KafkaTopic):
        return feed_records(_read_kafka(spark, source, start))
    reader = spark.readStream.schema(ARCHIVE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source)
    if start == "earliest":
        return stream
    if checkpoint is None:
        raise ValueError("start='latest' on a record archive needs the query's checkpoint folder")
    positions = saved_start_positions(spark, source, checkpoint)
    from eventpipe.plans.archive import records_after
    return records_after(stream, positions)


def saved_start_positions(spark: SparkSession, archive: str, checkpoint: str) -> DataFrame:
    """Per-partition start offsets, computed at first start and kept in the checkpoint folder."""
    target = f"{checkpoint.rstrip('/')}/start_positions"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(conf)
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(f"{target}/_SUCCESS")):
        current = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)
        (current.groupBy("partition_no").agg(F.max("msg_offset").alias("start_offset"))
         .write.mode("overwrite").parquet(target))
    return spark.read.parquet(target)
