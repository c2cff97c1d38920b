"""Streams that keep tables are stopped and started again; no row may be lost or repeated."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from test_streaming import T0, _append, _trade

from eventpipe.functions import schemas
from eventpipe.operators.joins import timely_windows
from eventpipe.operators.watermark import arrival_watermark
from eventpipe.operators.windows import assign_windows, closing_times, drop_late
from eventpipe.sources.streams import feed_records, infer_json_schema, read_topic
from eventpipe.sources.tables import KeyedTable
from eventpipe.streaming import jobs, sinks, tables
from eventpipe.streaming.bucketed import BucketedTable
from eventpipe.streaming.exact import exact_window_changelog
from eventpipe.streaming.runner import await_done


@pytest.fixture()
def paths(workdir):
    return lambda *names: [os.path.join(workdir, n) for n in names]


def at(minute):
    return T0 + dt.timedelta(minutes=minute)


def text(minute):
    return at(minute).strftime("%Y-%m-%d %H:%M:%S")


def invoice(number, minute, logged=None, **fields):
    """A made-up invoice record."""
    doc = {"InvoiceNumber": number, "CreatedTime": int(at(minute).replace(tzinfo=dt.timezone.utc).timestamp() * 1000),
           "StoreID": "S1", "CustomerCardNo": "c1", "TotalAmount": 10.0, "InvoiceLineItems": [{"ItemCode": "a"}],
           **fields}
    return json.dumps(doc), at(minute if logged is None else logged)


def run_twice(spark, archive, first, second, start, keys=(None, None)):
    """Run a stream over the first records, then again from its checkpoint after the second ones came."""
    for seq, (records, k) in enumerate(zip((first, second), keys)):
        _append(spark, archive, records, seq, keys=k)
        await_done(start())


def test_quarantine_keeps_every_record_once(spark, paths):
    archive, clean, bad, ckpt = paths("inv", "clean", "bad", "ckpt")
    run_twice(spark, archive, [invoice("1", 0), ("{broken", at(1))],
              [invoice("2", 2, InvoiceLineItems=[]), invoice("3", 3)],
              lambda: tables.invoice_quarantine_stream(spark, archive, clean, bad, ckpt, "available_now"))
    assert sorted(r.InvoiceNumber for r in spark.read.parquet(clean).collect()) == ["1", "3"]
    got = {r.reason: r.payload for r in spark.read.parquet(bad).collect()}
    assert got.keys() == {"not_object", "no_items"} and got["not_object"] == "{broken"


def test_trade_and_payload_quarantines(spark, paths):
    archive, clean, bad, ckpt = paths("trades", "clean", "bad", "ckpt")
    run_twice(spark, archive, [_trade(0, "BUY", 1, 0), _trade(1, "HOLD", 1, 1)], [_trade(2, "SELL", -1, 2)],
              lambda: tables.trade_quarantine_stream(spark, archive, clean, bad, ckpt, "available_now"))
    assert spark.read.parquet(clean).count() == 1
    assert sorted(r.reason for r in spark.read.parquet(bad).collect()) == ["bad_amount", "bad_type"]
    other, passed, aside, ckpt = paths("other", "passed", "aside", "ckpt2")
    _append(spark, other, [("[]", at(0)), ("{}", at(1))], 0)
    await_done(tables.payload_quarantine_stream(spark, {"trade_feed": archive, "click_feed": other}, passed, aside,
                                                ckpt, "available_now"))
    assert spark.read.parquet(passed).count() == 4
    assert [(r.feed, r.payload) for r in spark.read.parquet(aside).collect()] == [("click_feed", "[]")]


def test_invoices_sent_again_are_dropped_after_a_restart(spark, paths):
    archive, out, ckpt = paths("inv", "out", "ckpt")
    run_twice(spark, archive, [invoice("1", 0, logged=7), invoice("1", 0), invoice("2", 1)], [invoice("1", 0, logged=500), invoice("3", 2)],
              lambda: tables.invoice_dedup_stream(spark, archive, out, ckpt, trigger="available_now"))
    got = {r.InvoiceNumber: (r.record_id, r.copies) for r in sinks.read_upserted(spark, out).collect()}
    assert got == {"1": (1, 3), "2": (2, 1), "3": (1001, 1)}


def test_replayed_sensor_records_are_dropped(spark, paths):
    archive, out, ckpt = paths("sensor", "out", "ckpt")
    _append(spark, archive, [("{}", at(0)), ("{}", at(1))], 0)
    await_done(tables.sensor_replay_dedup_stream(spark, archive, out, ckpt, trigger="available_now"))
    again, staged = spark.read.parquet(archive), paths("again")[0]
    again.coalesce(1).write.parquet(staged)
    name = next(n for n in os.listdir(staged) if n.endswith(".parquet"))
    os.rename(os.path.join(staged, name), os.path.join(archive, f"replayed-{name}"))
    _append(spark, archive, [("{}", at(2))], 1)
    await_done(tables.sensor_replay_dedup_stream(spark, archive, out, ckpt, trigger="available_now"))
    assert sorted(r.msg_offset for r in spark.read.parquet(out).collect()) == [0, 1, 2]


def test_latest_sensor_value(spark, paths):
    archive, table, ckpt = paths("sensor", "latest", "ckpt")

    def reading(minute, value, logged):
        return json.dumps({"CreatedTime": text(minute), "Reading": value}), at(logged)

    run_twice(spark, archive, [reading(1, 5.0, 1), reading(3, 6.0, 3)], [reading(2, 7.0, 4), reading(9, 8.0, 9)],
              lambda: tables.sensor_latest_value_stream(spark, archive, table, ckpt, "available_now"),
              keys=(["a", "a"], ["a", "b"]))
    got = {r.sensor: r.last_reading for r in sinks.read_upserted(spark, table).collect()}
    assert got == {"a": 6.0, "b": 8.0}


def test_card_sessions_close_behind_the_watermark(spark, paths):
    archive, out, ckpt = paths("inv", "out", "ckpt")
    run_twice(spark, archive, [invoice("1", 0), invoice("2", 29)], [invoice("2", 29, logged=30), invoice("3", 59)],
              lambda: tables.card_purchase_sessions_stream(spark, archive, out, ckpt, trigger="available_now"))
    _append(spark, archive, [invoice("4", 900)], 2)
    await_done(tables.card_purchase_sessions_stream(spark, archive, out, ckpt, trigger="available_now"))
    got = sorted((r.session_start, r.session_end, r.invoices, r.spend) for r in spark.read.parquet(out).collect())
    assert got == [(at(0), at(59), 2, 20.0), (at(59), at(89), 1, 10.0)]


def test_misuse_alerts_come_once_however_late(spark, paths):
    archive, out, ckpt = paths("inv", "out", "ckpt")
    run_twice(spark, archive, [invoice("1", 0), invoice("2", 60, StoreID="S2")],
              [invoice("2", 60, logged=61, StoreID="S2"), invoice("3", 10, logged=999, StoreID="S3"),
               invoice("4", 121, StoreID="S1")],
              lambda: tables.card_misuse_alerts_stream(spark, archive, out, ckpt, trigger="available_now"))
    got = sorted((r.first_invoice, r.second_invoice, r.seconds_apart) for r in spark.read.parquet(out).collect())
    assert got == [("1", "2", 3600), ("1", "3", 600), ("3", "2", 3000)]


def test_login_history_and_unknown_logins(spark, paths):
    archive, table, users_table, matched, unknown, c1, c2 = paths("log", "hist", "users", "matched", "unknown", "c1", "c2")
    users = spark.createDataFrame([("u1", "Ann", at(5)), ("u2", "Bo", None)],
                                  "login_id string, user_name string, last_login timestamp")

    def login(uid, minute, logged):
        return json.dumps({"login_id": uid, "created_time": text(minute)}), at(logged)

    def start():
        await_done(jobs.last_login_stream(spark, archive, users_table, users, matched, c2, "available_now", unknown))
        return tables.last_login_history_stream(spark, archive, table, users, c1, "available_now")

    run_twice(spark, archive, [login("u1", 4, 4), login("u1", 10, 10), login("x", 1, 11)],
              [login("u1", 20, 20), login("u2", 21, 21), login("u1", 15, 22)], start)
    got = sorted((r.login_id, r.version, r.last_login, r.valid_from, r.valid_to)
                 for r in sinks.read_upserted(spark, table).where("login_id = 'u1'").collect())
    assert got == [("u1", 0, at(5), None, at(10)), ("u1", 1, at(10), at(10), at(20)), ("u1", 2, at(20), at(20), None)]
    assert sinks.read_upserted(spark, table).where("login_id = 'u2'").count() == 2
    assert [(r.login_id, r.reason) for r in spark.read.parquet(unknown).collect()] == [("x", "unknown_id")]


def test_broker_totals_and_late_trades(spark, paths):
    archive, log, ckpt, exact, late, ckpt2 = paths("t", "log", "ckpt", "exact", "late", "ckpt2")
    run_twice(spark, archive, [_trade(0, "BUY", 3, 0)], [_trade(1, "SELL", 2, 1), _trade(90, "BUY", 1, 90)],
              lambda: jobs.trade_summary_stream(spark, archive, log, ckpt, trigger="available_now", by_broker=True))
    current = sinks.read_changelog(spark, log, ["BrokerCode", "window_start"]).where(F.col("window_start") == T0)
    assert [(r.BrokerCode, r.TotalBuy, r.TotalSell, r.trades) for r in current.collect()] == [("B1", 3, 2, 2)]
    _append(spark, archive, [_trade(2, "BUY", 7, 91)], 2)
    decoded = jobs._decoded(read_topic(spark, archive, max_files=1), schemas.TRADE)
    await_done(sinks.write_batches(decoded, exact_window_changelog(exact, late_path=late), "append", ckpt2,
                                   trigger="available_now"))
    rows = spark.read.parquet(late).collect()
    assert [(r.CreatedTime, r.watermark, json.loads(r.payload)["Amount"]) for r in rows] == [(at(2), at(60), 7)]


def test_kafka_messages_become_feed_records(spark):
    schema = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
                           T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType())])
    row = feed_records(spark.createDataFrame([(b"k", "{é}".encode(), "t", 3, 9, T0)], schema)).first()
    assert tuple(row) == (None, 3, 9, "k", "{é}", T0)


def test_window_closing_agrees_with_the_arrival_watermark(spark):
    # Made-up arrivals with ties, late and early records, and a record without a time.
    minutes = [(0, 0), (20, 20), (44, 44), (45, 45), (3, 45), (3, 46), (100, 47), (69, 48), (70, 48), (None, 49), (54, 50)]
    df = spark.createDataFrame([(i, None if m is None else at(m), at(a)) for i, (m, a) in enumerate(minutes)],
                               "id int, event_time timestamp, logged_at timestamp")
    pairs = assign_windows(df, "event_time", "15 minutes", "5 minutes")
    closings = closing_times(df, "event_time", "15 minutes", "5 minutes", "30 minutes")
    kept = drop_late(pairs, closings)
    listed = timely_windows(df, "event_time", closings, "15 minutes", "5 minutes")
    marked = assign_windows(arrival_watermark(df, "event_time"), "event_time", "15 minutes", "5 minutes")
    want = marked.where(F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark")))
    pick = lambda d: sorted((r.id, r.window_end) for r in d.collect())
    assert pick(kept) == pick(want) and len(pick(kept)) < pairs.count()
    assert pick(listed.select("id", F.explode("window_ends").alias("window_end"))) == pick(want)


def test_keyed_store_gets_only_newer_logins(spark, paths):
    # A Parquet folder stands in for the store; it appends where a real one would replace rows.
    archive, store, ckpt = paths("log", "store", "ckpt")
    users = KeyedTable("parquet", {"path": store})
    users.put(spark.createDataFrame([("u1", "Ann", at(5)), ("u2", "Bo", None), ("u3", "Cy", at(50))],
                                    "login_id string, user_name string, last_login timestamp"))
    logins = [(uid, minute) for uid, minute in [("u1", 9), ("u1", 7), ("u2", 1), ("u3", 2), ("x", 3)]]
    _append(spark, archive, [(json.dumps({"login_id": u, "created_time": text(m)}), at(m)) for u, m in logins], 0)
    await_done(jobs.last_login_store_stream(spark, archive, users, ckpt, "available_now"))
    got = sorted((r.login_id, r.user_name, r.last_login) for r in users.read(spark).where("last_login is not null").collect())
    assert got == [("u1", "Ann", at(5)), ("u1", "Ann", at(9)), ("u2", "Bo", at(1)), ("u3", "Cy", at(50))]


def test_inferred_schema_drives_the_files_stream(spark, paths):
    sample, src, out, ckpt = paths("sample", "in", "out", "ckpt")
    for folder in (sample, src):
        os.makedirs(folder)
        with open(os.path.join(folder, "f.json"), "w") as f:
            f.write(invoice("1", 0, PosID="P", CustomerType="PRIME", PaymentMethod="CARD", DeliveryType="TAKEAWAY",
                            DeliveryAddress={"City": "Q", "State": "R", "PinCode": "1"})[0] + "\n")
    schema = infer_json_schema(spark, sample)
    await_done(jobs.invoice_files_stream(spark, src, out, ckpt, schema=schema, trigger="available_now"))
    assert [(r.City, r.ItemCode) for r in spark.read.json(out).collect()] == [("Q", "a")]


def test_silent_sensors_are_reported_before_they_return(spark, paths):
    archive, out, ckpt = paths("sensor", "alerts", "ckpt")
    start = lambda: tables.sensor_silence_alerts_stream(spark, archive, out, ckpt, trigger="available_now")
    alerts = lambda: sorted((r.sensor, (r.last_seen - T0).seconds // 60, (r.alert_at - r.last_seen).seconds // 60)
                            for r in spark.read.parquet(out).collect())
    # Sensor a sends nothing after minute 5; b is heard exactly 30 minutes later, which is in time.
    _append(spark, archive, [("{}", at(m)) for m in (0, 5, 5, 10)], 0, keys=["b", "a", "a", None])
    await_done(start())
    _append(spark, archive, [("x", at(30)), ("x", at(35))], 1, keys=["b", None])
    await_done(start())
    assert alerts() == []
    _append(spark, archive, [("x", at(36))], 2, keys=[None])
    await_done(start())
    assert alerts() == [("a", 5, 30)]
    # It returns, and is silent again within one batch; b is silent until the end.
    _append(spark, archive, [("x", at(m)) for m in (50, 90, 95)], 3, keys=["a", "a", None])
    await_done(start())
    await_done(start())
    assert alerts() == [("a", 5, 30), ("a", 50, 30), ("b", 30, 30)]


def test_restated_windows_are_published_once(spark, paths):
    (table,) = paths("published")
    row = lambda minute, buy: (at(minute), at(minute + 15), buy, 0)
    schema = "window_start timestamp, window_end timestamp, TotalBuy long, TotalSell long"
    published = BucketedTable(spark, table, ["window_start"], buckets=4)
    published.create(spark.createDataFrame([row(0, 1), row(15, 2), row(30, 3)], schema))
    restated = spark.createDataFrame([row(15, 20), row(30, 3), row(60, 5)], schema).withColumn("late_trades", F.lit(1))
    for _ in range(2):
        tables.publish_restatement(published, restated)
        assert published.version()[0] == 1
    assert sorted(r.TotalBuy for r in published.read().collect()) == [1, 3, 5, 20]


def test_peaks_and_notifications_as_streams(spark, paths):
    archive, log, ckpt = paths("sensor", "peaks", "ckpt")
    reading = lambda minute, value: (json.dumps({"CreatedTime": text(minute), "Reading": value}), at(minute))
    run_twice(spark, archive, [reading(1, 5.0), reading(6, 8.0)], [reading(7, 6.0), reading(12, 9.0)],
              lambda: jobs.sensor_peaks_stream(spark, archive, log, ckpt, trigger="available_now"), keys=(["a", "a"], ["a", "b"]))
    peaks = sinks.read_changelog(spark, log, ["SensorID", "window_start"])
    got = {(r.SensorID, (r.window_start - at(-15)).seconds // 60): r.MaxReading for r in peaks.collect()}
    assert got == {("a", 5): 5.0, ("a", 10): 8.0, ("a", 15): 8.0, ("a", 20): 8.0, ("b", 15): 9.0, ("b", 20): 9.0, ("b", 25): 9.0}
    archive, topic, ckpt = paths("inv", "notes", "ckpt2")
    run_twice(spark, archive, [invoice("1", 0)], [invoice("2", 1, TotalAmount=25.0), ("[]", at(2))],
              lambda: jobs.loyalty_stream(spark, archive, topic, ckpt, trigger="available_now"))
    notes = {r.key: json.loads(bytes(r.value) if isinstance(r.value, bytearray) else r.value) for r in spark.read.parquet(topic).collect()}
    assert {k: v.get("EarnedLoyaltyPoints") for k, v in notes.items()} == {"1": 2.0, "2": 5.0, None: None}
