"""Streams that keep tables: quarantines, deduplicated records, latest values, sessions, alerts and histories.

Each restarts from its checkpoint without losing or repeating a row.  Tables written batch by batch hold one
folder for each batch, which a repeated batch overwrites.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventpipe.functions import schemas
from eventpipe.functions.decoding import is_json_object
from eventpipe.operators.dedup import earliest_per_key
from eventpipe.operators.quarantine import split_by_checks
from eventpipe.operators.windows import parse_duration
from eventpipe.plans import cards, feeds, invoices, logins, trades
from eventpipe.sources.streams import read_topic
from eventpipe.sources.tables import FEED_COLUMNS
from eventpipe.streaming import sinks
from eventpipe.streaming.bucketed import BucketedTable
from eventpipe.streaming.jobs import Topic, _decoded


def _split_stream(rows: DataFrame, checks: list[tuple[str, Column]], clean: str, quarantine: str, checkpoint: str,
                  name: str, trigger: str | None, keep: tuple[str, ...] = FEED_COLUMNS):
    """Write rows that pass all checks to ``clean``, and the raw records of the others, with the reason, to ``quarantine``."""
    good, bad = sinks.changelog_writer(clean), sinks.changelog_writer(quarantine)
    write = sinks.fan_out([
        lambda batch, n: good(split_by_checks(batch, checks)[0], n),
        lambda batch, n: bad(split_by_checks(batch, checks)[1].select(*keep, "reason"), n)])
    return sinks.write_batches(rows, write, "append", checkpoint, name, trigger)


def invoice_quarantine_stream(spark: SparkSession, archive: Topic, clean: str, quarantine: str, checkpoint: str,
                              trigger: str | None = None):
    """Usable invoices go to one table; the others, with payload and reason, to another."""
    rows = _decoded(read_topic(spark, archive), schemas.INVOICE, time_field=None, flag=feeds.OBJECT_FLAG)
    return _split_stream(rows, invoices.invoice_checks(), clean, quarantine, checkpoint, "invoice_quarantine", trigger)


def trade_quarantine_stream(spark: SparkSession, archive: Topic, clean: str, quarantine: str, checkpoint: str,
                            trigger: str | None = None):
    """Trades that can be totalled go to one table; the others, with payload and reason, to another."""
    rows = _decoded(read_topic(spark, archive), schemas.TRADE, flag=feeds.OBJECT_FLAG)
    return _split_stream(rows, trades.trade_checks(), clean, quarantine, checkpoint, "trade_quarantine", trigger)


def payload_quarantine_stream(spark: SparkSession, archives: dict[str, Topic], clean: str, quarantine: str,
                              checkpoint: str, trigger: str | None = None):
    """Records of several feeds: those whose payload is one JSON object pass on, the others are set aside."""
    rows = reduce(DataFrame.unionByName, [read_topic(spark, archive).select(F.lit(feed).alias("feed"), *FEED_COLUMNS)
                                          for feed, archive in archives.items()])
    return _split_stream(rows, [("not_object", ~is_json_object(F.col("payload")))], clean, quarantine, checkpoint,
                         "payload_quarantine", trigger, keep=("feed", *FEED_COLUMNS))


def _new_invoices(spark: SparkSession, archive: Topic) -> DataFrame:
    """Invoices whose number has not been seen before; the query's state keeps all numbers."""
    rows = _decoded(read_topic(spark, archive), schemas.INVOICE, time_field=None)
    return rows.where(F.col("InvoiceNumber").isNotNull()).dropDuplicates(["InvoiceNumber"])


def invoice_dedup_stream(spark: SparkSession, archive: Topic, table: str, checkpoint: str,
                         fields: tuple[str, ...] = ("CreatedTime", "StoreID", "CustomerCardNo", "TotalAmount"),
                         trigger: str | None = None):
    """A keyed table with the earliest delivery of each invoice, however often and late it is sent again.

    The query's state keeps the invoice numbers, with ``fields`` and the number of ``copies``.
    """
    rows = _decoded(read_topic(spark, archive), schemas.INVOICE, time_field=None).where(F.col("InvoiceNumber").isNotNull())
    kept = earliest_per_key(rows.select("InvoiceNumber", "record_id", "logged_at", *fields), "InvoiceNumber")
    return sinks.write_batches(kept, sinks.upsert_writer(table, ["InvoiceNumber"], ["copies"]), "update", checkpoint,
                               "invoice_dedup", trigger)


def sensor_replay_dedup_stream(spark: SparkSession, archive: Topic, out_dir: str, checkpoint: str,
                               delay: str = "1 hour", trigger: str | None = None):
    """Sensor records without replayed copies.

    Positions are remembered until ``delay`` after their arrival time; records replayed later are dropped as late.
    """
    rows = read_topic(spark, archive).withWatermark("logged_at", delay)
    once = rows.dropDuplicates(["partition_no", "msg_offset", "logged_at"])
    return sinks.write_parquet(once, out_dir, checkpoint, "sensor_replay_dedup", trigger)


def sensor_latest_value_stream(spark: SparkSession, archive: Topic, table: str, checkpoint: str,
                               trigger: str | None = None):
    """A keyed table with each sensor's most recent reading."""
    rows = _decoded(read_topic(spark, archive), schemas.SENSOR).where(
        F.col("msg_key").isNotNull() & F.col("event_time").isNotNull() & F.col("Reading").isNotNull())
    values = rows.select(F.col("msg_key").alias("sensor"), F.col("event_time").alias("last_time"),
                         F.col("Reading").alias("last_reading"), "logged_at", "record_id")
    write = sinks.upsert_writer(table, ["sensor"], ["last_time", "logged_at", "record_id"])
    return sinks.write_batches(values, write, "append", checkpoint, "sensor_latest_value", trigger)


def card_purchase_sessions_stream(spark: SparkSession, archive: Topic, out_dir: str, checkpoint: str,
                                  gap: str = "30 minutes", delay: str = "30 minutes", trigger: str | None = None):
    """Shopping sessions of each card, written once the watermark has passed their end.

    Spark joins sessions that merely touch.  A purchase exactly ``gap`` after another starts a new one here, so
    Spark's gap is a microsecond shorter.
    """
    shorter = f"{parse_duration(gap) - 1} seconds 999999 microseconds"
    timed = _new_invoices(spark, archive).where(F.col("CustomerCardNo").isNotNull()).select(
        "CustomerCardNo", "TotalAmount", invoices.millis_to_timestamp(F.col("CreatedTime")).alias("created_ts"))
    sessions = timed.withWatermark("created_ts", delay).groupBy(
        "CustomerCardNo", F.session_window("created_ts", shorter).alias("session")).agg(
        F.count("*").alias("invoices"), F.sum("TotalAmount").alias("spend"))
    out = sessions.select("CustomerCardNo", F.col("session.start").alias("session_start"),
                          (F.col("session.end") + F.expr("INTERVAL 0.000001 SECOND")).alias("session_end"),
                          "invoices", "spend")
    return sinks.write_parquet(out, out_dir, checkpoint, "card_purchase_sessions", trigger)


def card_misuse_alerts_stream(spark: SparkSession, archive: Topic, out_dir: str, checkpoint: str,
                              within: str = "60 minutes", trigger: str | None = None):
    """Alerts for cards used at two stores within an hour, each written once.

    Every invoice counts, however late it comes, so the query's state keeps the few fields needed of all invoices.
    """
    alerts = cards.misuse_alerts(_new_invoices(spark, archive), within)
    return sinks.write_parquet(alerts, out_dir, checkpoint, "card_misuse_alerts", trigger)


def last_login_history_stream(spark: SparkSession, archive: Topic, table: str, initial_users: DataFrame,
                              checkpoint: str, trigger: str | None = None):
    """The history table of each user's last login, extended by every batch; a repeated batch changes nothing.

    A batch rewrites the buckets of the users who logged in.
    """
    feed = _decoded(read_topic(spark, archive), schemas.LOGIN, time_field="created_time")

    history: list[BucketedTable] = []

    def extend(batch: DataFrame, batch_id: int) -> None:
        if not history:
            history.append(BucketedTable(batch.sparkSession, table, ["login_id"]))
            history[0].create(logins.first_login_versions(initial_users))
        history[0].change(batch, logins.extend_login_history)

    return sinks.write_batches(feed, extend, "append", checkpoint, "last_login_history", trigger)


def sensor_silence_alerts_stream(spark: SparkSession, archive: Topic, out_dir: str, checkpoint: str,
                                 silence: str = "30 minutes", disorder: str = "1 second", trigger: str | None = None):
    """Alerts for sensors that have sent nothing for ``silence``, each written once, before the sensor's next record.

    The clock is the greatest arrival time in the whole feed.  The state keeps when each sensor was last heard, with a timer.
    Records of different partitions may be read up to ``disorder`` out of order; older ones are taken for replayed copies.
    """
    most, slack = parse_duration(silence) * 1_000_000, parse_duration(disorder) * 1_000
    # Records without a key move the clock, so they may only be left out behind it; Spark keeps filters there that read the time.
    heard = read_topic(spark, archive).select(F.col("msg_key").alias("sensor"), "logged_at").withWatermark("logged_at", disorder)
    heard = heard.where(F.col("sensor").isNotNull() | F.col("logged_at").isNull()).withColumn("at", F.unix_micros("logged_at"))

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        silent: list[int] = []
        if state.hasTimedOut:
            silent = [state.get[0]]
            state.remove()
        else:
            # No silence fits into a period of its own length, so the first and last record of each say enough.
            spans = [(state.get[0],) * 2] if state.exists else []
            for frame in frames:
                spans += frame["at"].groupby(frame["at"] // most).agg(["min", "max"]).itertuples(index=False, name=None)
            spans.sort()
            last = spans[0][1]
            for first, end in spans[1:]:
                silent += [last] if first - last > most else []
                last = max(last, end)
            state.update((last,))
            state.setTimeoutTimestamp(last // 1000 + most // 1000 - slack)
        yield pd.DataFrame({"sensor": [key[0]] * len(silent), "at": pd.Series(silent, dtype="int64")})

    alerts = heard.groupBy("sensor").applyInPandasWithState(
        watch, "sensor string, at long", "last long", "append", GroupStateTimeout.EventTimeTimeout)
    out = alerts.select("sensor", F.timestamp_micros("at").alias("last_seen"), F.timestamp_micros(F.col("at") + most).alias("alert_at"))
    return sinks.write_parquet(out, out_dir, checkpoint, "sensor_silence_alerts", trigger)


def publish_restatement(published: BucketedTable, restated: DataFrame) -> None:
    """Put restated trade totals into the table of published windows, keyed by ``window_start``; its other windows stay.

    Windows with totals that are right already, such as those of an earlier call, aren't written again.
    """
    rows = restated.select("window_start", "window_end", *trades.SIDES)
    changed = rows.subtract(published.read().select(*rows.columns)).persist()
    try:
        published.change(changed, lambda held, new: held.join(new, "window_start", "left_anti").unionByName(new))
    finally:
        changed.unpersist()
