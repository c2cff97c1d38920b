"""The streaming jobs: each builds its query from a source, the shared logic and a sink, and starts it.

All of them take a checkpoint folder; restarting with the same folder
resumes from the last committed batch.  ``trigger`` is a processing-time
interval such as ``"1 minute"``, ``"available_now"`` for a bounded run over
what is there, or None to run batches back to back.  Topics are folders of
records or :class:`~eventpipe.sources.streams.KafkaTopic` objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpipe.functions import schemas
from eventpipe.functions.decoding import decode_feed, parse_event_time
from eventpipe.operators.windows import labelled_sums
from eventpipe.plans import clicks, feeds, invoices, logins, text
from eventpipe.plans.trades import SIDES
from eventpipe.sources.streams import KafkaTopic, read_lines, read_messages, read_topic
from eventpipe.sources.tables import KeyedTable
from eventpipe.streaming import sinks
#: Where a topic job reads or writes: a record-archive folder or a Kafka topic.
Topic = str | KafkaTopic


def _decoded(stream: DataFrame, schema: T.StructType, time_field: str | None = "CreatedTime",
             flag: str | None = None) -> DataFrame:
    df = decode_feed(stream, schema, keep=list(stream.columns), flag=flag)
    return df.withColumn("event_time", parse_event_time(F.col(time_field))) if time_field else df


def word_count_stream(spark: SparkSession, lines_dir: str, changelog: str, checkpoint: str,
                      trigger: str | None = None):
    """Running token counts over a folder of text files, republished whole after every batch."""
    counts = text.word_count(read_lines(spark, lines_dir))
    return sinks.write_changelog(counts, changelog, "complete", checkpoint, "word_count", trigger)


def invoice_files_stream(spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str,
                         schema: T.StructType | None = None, max_files: int = 1, trigger: str | None = None):
    """Invoice JSON-lines files, one new file per batch, flattened to JSON-lines line items."""
    items = invoices.flatten_invoice_lines(read_lines(spark, in_dir, max_files=max_files), schema=schema)
    return sinks.write_json(items, out_dir, checkpoint, "invoice_flatten_files", trigger)


def invoice_topic_stream(spark: SparkSession, archive: Topic, out_dir: str, checkpoint: str,
                         start: str = "earliest", trigger: str | None = None, max_files: int | None = None):
    """The invoice topic decoded with the fixed schema and written as flat JSON-lines line items."""
    feed = read_topic(spark, archive, start=start, checkpoint=checkpoint, max_files=max_files)
    items = invoices.flat_items(_decoded(feed, schemas.INVOICE, time_field=None))
    return sinks.write_json(items, out_dir, checkpoint, "invoice_flatten_topic", trigger)


def loyalty_stream(spark: SparkSession, archive: Topic, out_topic: Topic, checkpoint: str, trigger: str | None = None):
    """One notification record per invoice, published to the notifications topic."""
    feed = read_topic(spark, archive)
    notes = invoices.loyalty_notifications(_decoded(feed, schemas.INVOICE, time_field=None))
    return sinks.write_topic(notes, out_topic, "notifications", "append", checkpoint, name="loyalty", trigger=trigger)


def flat_items_avro_stream(spark: SparkSession, archive: Topic, out_topic: Topic, checkpoint: str,
                           trigger: str | None = None):
    """One Avro message per line item, keyed by invoice number, for the rewards job."""
    feed = read_topic(spark, archive)
    messages = invoices.flat_item_messages(_decoded(feed, schemas.INVOICE, time_field=None))
    return sinks.write_topic(messages, out_topic, "flattened-invoices", "append", checkpoint,
                             name="flat_items_avro", trigger=trigger)


def rewards_stream(spark: SparkSession, items_topic: Topic, out_topic: Topic, checkpoint: str,
                   trigger: str | None = None):
    """Lifetime spend and points per PRIME card from the Avro item topic; changed cards republished."""
    rewards = invoices.customer_rewards(invoices.decode_flat_items(read_messages(spark, items_topic)))
    return sinks.write_topic(invoices.reward_messages(rewards), out_topic, "customer-rewards", "update",
                             checkpoint, name="customer_rewards", trigger=trigger)


def trade_summary_stream(spark: SparkSession, archive: Topic, changelog: str, checkpoint: str,
                         size: str = "15 minutes", delay: str = "30 minutes", trigger: str | None = None,
                         max_files: int | None = None, by_broker: bool = False):
    """Buy and sell totals per event-time window with Spark's watermark; changed windows per batch.

    With ``by_broker`` each broker has its own totals and the number of its trades.
    """
    trades = _decoded(read_topic(spark, archive, max_files=max_files), schemas.TRADE)
    keys = ["BrokerCode"] if by_broker else []
    count = [F.count("*").alias("trades")] if by_broker else []
    windowed = (trades.withWatermark("event_time", delay).groupBy(*keys, F.window("event_time", size))
                .agg(*labelled_sums(F.col("Type"), F.col("Amount"), SIDES), *count))
    out = windowed.select(*keys, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                          *SIDES, *(["trades"] if by_broker else []))
    return sinks.write_changelog(out, changelog, "update", checkpoint, "trade_summary", trigger)


def sensor_peaks_stream(spark: SparkSession, archive: Topic, changelog: str, checkpoint: str,
                        size: str = "15 minutes", slide: str = "5 minutes", delay: str = "30 minutes",
                        trigger: str | None = None, max_files: int | None = None):
    """Peak reading per sensor (the record key) over sliding windows, with Spark's watermark."""
    readings = _decoded(read_topic(spark, archive, max_files=max_files), schemas.SENSOR)
    peaks = (readings.withWatermark("event_time", delay)
             .groupBy(F.col("msg_key").alias("SensorID"), F.window("event_time", size, slide))
             .agg(F.max("Reading").alias("MaxReading")))
    out = peaks.select("SensorID", F.col("window.start").alias("window_start"),
                       F.col("window.end").alias("window_end"), "MaxReading")
    return sinks.write_changelog(out, changelog, "update", checkpoint, "sensor_peaks", trigger)


def last_login_stream(spark: SparkSession, archive: Topic, users_table: str, initial_users: DataFrame,
                      matched_log: str, checkpoint: str, trigger: str | None = None, unknown_log: str | None = None):
    """Logins joined to the newest user snapshot each batch; one query feeds the upsert and the other sinks.

    ``unknown_log`` takes the logins that match no user, for review.
    """
    feed = _decoded(read_topic(spark, archive), schemas.LOGIN, time_field="created_time", flag=feeds.OBJECT_FLAG)
    upsert = sinks.upsert_writer(users_table, ["login_id"], ["last_login"], initial=lambda: initial_users,
                                 restrict_to_known=True)
    deliver = sinks.fan_out([upsert, sinks.changelog_writer(matched_log)])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        users = sinks.read_upserted(batch.sparkSession, users_table)
        users = initial_users if users is None else users
        if unknown_log:
            sinks.changelog_writer(unknown_log)(logins.unknown_logins(batch, users), batch_id)
        deliver(logins.enrich_logins(batch, users), batch_id)

    return sinks.write_batches(feed, per_batch, "append", checkpoint, "last_login", trigger)


def last_login_store_stream(spark: SparkSession, archive: Topic, users: KeyedTable, checkpoint: str,
                            trigger: str | None = None):
    """Write each known user's newer login times back into a keyed store; only changed rows are written."""
    feed = _decoded(read_topic(spark, archive), schemas.LOGIN, time_field="created_time")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        stored = users.read(batch.sparkSession)
        newest = batch.groupBy("login_id").agg(F.max("event_time").alias("_new"))
        newer = F.col("last_login").isNull() | (F.col("_new") > F.col("last_login"))
        changed = stored.join(newest.where(F.col("_new").isNotNull()), "login_id").where(newer)
        users.put(changed.withColumn("last_login", F.col("_new")).select(*stored.columns))

    return sinks.write_batches(feed, per_batch, "append", checkpoint, "last_login", trigger)


def click_attribution_stream(spark: SparkSession, impression_archive: Topic, click_archive: Topic, out_dir: str,
                             checkpoint: str, within: str = "15 minutes", delay: str = "30 minutes",
                             trigger: str | None = None):
    """Stream-stream left join: matches at once, unclicked impressions once the watermarks pass."""
    imps = _decoded(read_topic(spark, impression_archive), schemas.IMPRESSION).withWatermark("event_time", delay)
    clks = _decoded(read_topic(spark, click_archive), schemas.CLICK).withWatermark("event_time", delay)
    joined = clicks.attribute_clicks(imps, clks, within)
    out = joined.select("ImpressionID", "Campaigner", "ImpressionTime", "ClickTime")
    return sinks.write_json(out, out_dir, checkpoint, "click_attribution", trigger)
