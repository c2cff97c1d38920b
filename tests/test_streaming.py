"""Streaming jobs run as real micro-batch queries over small made-up archives and folders."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from eventpipe.functions import schemas
from eventpipe.sources.streams import ARCHIVE_SCHEMA, read_topic
from eventpipe.streaming import jobs, sinks
from eventpipe.streaming.exact import exact_window_changelog
from eventpipe.streaming.runner import await_done

T0 = dt.datetime(2026, 2, 1, 10, 0, 0)
_offsets = {}


def _append(spark, folder, payloads, seq, keys=None, partition=0):
    """Append records to a record archive as one new file, stamped to be read after earlier ones."""
    rows = []
    for i, (payload, logged) in enumerate(payloads):
        off = _offsets.get((folder, partition), 0)
        _offsets[(folder, partition)] = off + 1
        rows.append((seq * 1000 + i, partition, off, keys[i] if keys else None, payload, logged))
    staging = f"{folder}_stage{seq}"
    spark.createDataFrame(rows, ARCHIVE_SCHEMA).coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(staging):
        if name.endswith(".parquet"):
            dest = os.path.join(folder, f"{seq:04d}-{name}")
            os.rename(os.path.join(staging, name), dest)
            os.utime(dest, (1_700_000_000 + seq, 1_700_000_000 + seq))


def _trade(minute, kind, amount, logged_min):
    doc = {"CreatedTime": (T0 + dt.timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M:%S"), "Type": kind,
           "Amount": amount, "BrokerCode": "B1"}
    return json.dumps(doc), T0 + dt.timedelta(minutes=logged_min)


def test_word_count_stream_restarts_without_recounting(spark, workdir):
    lines, log, ckpt = (os.path.join(workdir, n) for n in ("lines", "log", "ckpt"))
    os.makedirs(lines)
    with open(os.path.join(lines, "a.txt"), "w") as f:
        f.write("a b  a\n\n")
    await_done(jobs.word_count_stream(spark, lines, log, ckpt, trigger="available_now"))
    with open(os.path.join(lines, "b.txt"), "w") as f:
        f.write("b #x\n")
    await_done(jobs.word_count_stream(spark, lines, log, ckpt, trigger="available_now"))
    latest = spark.read.parquet(log)
    last = latest.agg(F.max("batch_id")).first()[0]
    got = {r.word: r["count"] for r in latest.where(F.col("batch_id") == last).collect()}
    assert got == {"a": 2, "b": 2, "": 2, "#x": 1}


def test_trade_summary_stream_drops_late_rows(spark, workdir):
    archive, log, ckpt = (os.path.join(workdir, n) for n in ("trades", "log", "ckpt"))
    _append(spark, archive, [_trade(1, "BUY", 10, 1), _trade(2, "SELL", 4, 2)], 0)
    _append(spark, archive, [_trade(120, "BUY", 1, 120)], 1)
    _append(spark, archive, [_trade(125, "HOLD", 9, 125)], 2)
    # window 10:00 ends 10:15, the watermark is 12:00 - 30 min, so this row is late
    _append(spark, archive, [_trade(3, "BUY", 100, 126)], 3)
    await_done(jobs.trade_summary_stream(spark, archive, log, ckpt, trigger="available_now", max_files=1))
    current = sinks.read_changelog(spark, log, ["window_start"])
    got = sorted((r.window_start.strftime("%H:%M"), r.TotalBuy, r.TotalSell) for r in current.collect())
    assert got == [("10:00", 10, 4), ("12:00", 1, 0)]


def test_exact_changelog_does_not_depend_on_batching(spark, workdir):
    trades = [_trade(m, k, a, lg) for m, k, a, lg in
              [(1, "BUY", 5, 1), (20, "SELL", 3, 20), (70, "BUY", 1, 70), (2, "BUY", 50, 71), (44, "SELL", 7, 72),
               (140, "BUY", 2, 140), (71, "SELL", 8, 141), (100, "BUY", 6, 142)]]
    results = []
    for split in ([8], [3, 5], [2, 2, 2, 2]):
        tag = "-".join(map(str, split))
        archive, log, ckpt = (os.path.join(workdir, f"{n}{tag}") for n in ("a", "log", "ck"))
        pos = 0
        for seq, size in enumerate(split):
            _append(spark, archive, trades[pos:pos + size], seq)
            pos += size
        decoded = jobs._decoded(read_topic(spark, archive, max_files=1), schemas.TRADE)
        await_done(sinks.write_batches(decoded, exact_window_changelog(log), "append", ckpt, trigger="available_now"))
        results.append(sorted(tuple(r) for r in sinks.read_changelog(spark, log, ["window_start"]).collect()))
    assert results[0] == results[1] == results[2]
    # hand-derived: the trades at 10:02, 11:11 and 11:40 reach windows already behind their watermark
    got = [(r[0].strftime("%H:%M"), r[2], r[3]) for r in results[0]]
    assert got == [("10:00", 5, 0), ("10:15", 0, 3), ("10:30", 0, 7), ("11:00", 1, 0), ("12:15", 2, 0)]


def test_click_attribution_stream_reports_unclicked_after_watermark(spark, workdir):
    imps, clks, out, ckpt = (os.path.join(workdir, n) for n in ("imps", "clicks", "out", "ckpt"))

    def imp(i, minute):
        doc = {"ImpressionID": i, "CreatedTime": (T0 + dt.timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M:%S"),
               "Campaigner": "C"}
        return json.dumps(doc), T0 + dt.timedelta(minutes=minute)

    def clk(i, minute):
        doc = {"ImpressionID": i, "CreatedTime": (T0 + dt.timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M:%S")}
        return json.dumps(doc), T0 + dt.timedelta(minutes=minute)

    _append(spark, imps, [imp("i1", 0), imp("i2", 0)], 0)
    _append(spark, clks, [clk("i1", 15), clk("i2", 16)], 0)
    # later records on both streams move both watermarks past i2's range
    _append(spark, imps, [imp("late", 300)], 1)
    _append(spark, clks, [clk("late", 300)], 1)
    for _ in range(3):
        await_done(jobs.click_attribution_stream(spark, imps, clks, out, ckpt, trigger="available_now"))
    got = sorted((r.ImpressionID, r.ClickTime is not None) for r in spark.read.json(out).collect())
    assert ("i1", True) in got and ("i2", False) in got and ("i2", True) not in got


def test_last_login_stream_upserts_and_replays_harmlessly(spark, workdir):
    archive, table, log, ckpt = (os.path.join(workdir, n) for n in ("logins", "users", "log", "ckpt"))
    users = spark.createDataFrame([("u1", "Ann", T0), ("u2", "Bo", None)], "login_id string, user_name string, last_login timestamp")

    def login(uid, minute):
        return json.dumps({"login_id": uid, "created_time": (T0 + dt.timedelta(minutes=minute)).strftime(
            "%Y-%m-%d %H:%M:%S")}), T0 + dt.timedelta(minutes=minute)

    _append(spark, archive, [login("u1", 30), login("u2", 5), login("nobody", 6)], 0)
    await_done(jobs.last_login_stream(spark, archive, table, users, log, ckpt, trigger="available_now"))
    # an older login for u1 arrives later and must not win
    _append(spark, archive, [login("u1", 10), login("u2", 5)], 1)
    await_done(jobs.last_login_stream(spark, archive, table, users, log, ckpt, trigger="available_now"))
    current = sinks.read_upserted(spark, table)
    got = sorted((r.login_id, r.last_login) for r in current.collect())
    assert got == [("u1", T0 + dt.timedelta(minutes=30)), ("u2", T0 + dt.timedelta(minutes=5))]
    # replaying batch 1 into the table gives the same snapshot
    batch = spark.createDataFrame([("u1", "Ann", T0 + dt.timedelta(minutes=10))], current.schema)
    sinks.upsert_writer(table, ["login_id"], ["last_login"], restrict_to_known=True)(batch, 1)
    again = sorted((r.login_id, r.last_login) for r in sinks.read_upserted(spark, table).collect())
    assert again == got
    assert spark.read.parquet(log).count() == 4


def test_invoice_files_stream_reads_only_new_files(spark, workdir):
    src, out, ckpt = (os.path.join(workdir, n) for n in ("in", "out", "ckpt"))
    os.makedirs(src)
    doc = {"InvoiceNumber": "1", "CreatedTime": 1, "StoreID": "S", "DeliveryAddress": None,
           "InvoiceLineItems": [{"ItemCode": "a", "ItemQty": 2}, {"ItemCode": "b", "ItemQty": 3000000000}]}
    with open(os.path.join(src, "f1.json"), "w") as f:
        f.write(json.dumps(doc) + "\n" + json.dumps([doc]) + "\n")
    await_done(jobs.invoice_files_stream(spark, src, out, ckpt, trigger="available_now"))
    with open(os.path.join(src, "f2.json"), "w") as f:
        f.write(json.dumps({**doc, "InvoiceNumber": "2", "InvoiceLineItems": []}) + "\n"
                + json.dumps({**doc, "InvoiceNumber": "3"}) + "\n")
    await_done(jobs.invoice_files_stream(spark, src, out, ckpt, trigger="available_now"))
    back = spark.read.schema("InvoiceNumber string, ItemCode string, ItemQty long, City string").json(out)
    got = sorted((r.InvoiceNumber, r.ItemCode, r.ItemQty, r.City) for r in back.collect())
    assert got == [("1", "a", 2, None), ("1", "b", 3000000000, None), ("3", "a", 2, None), ("3", "b", 3000000000, None)]


def test_start_latest_skips_history_and_keeps_its_position(spark, workdir):
    archive, out, ckpt = (os.path.join(workdir, n) for n in ("inv", "out", "ckpt"))
    doc = lambda n: json.dumps({"InvoiceNumber": n, "InvoiceLineItems": [{"ItemCode": "x"}]})
    _append(spark, archive, [(doc("old"), T0)], 0)
    await_done(jobs.invoice_topic_stream(spark, archive, out, ckpt, start="latest", trigger="available_now"))
    _append(spark, archive, [(doc("new"), T0 + dt.timedelta(minutes=1))], 1)
    await_done(jobs.invoice_topic_stream(spark, archive, out, ckpt, start="latest", trigger="available_now"))
    assert sorted(r.InvoiceNumber for r in spark.read.json(out).collect()) == ["new"]


def test_start_position_rejects_other_values(spark, workdir):
    import pytest
    with pytest.raises(ValueError):
        read_topic(spark, workdir, start="earlist")


def test_avro_items_feed_the_rewards_stream(spark, workdir):
    archive, items, rewards, ck1, ck2 = (os.path.join(workdir, n) for n in ("inv", "items", "rew", "c1", "c2"))
    docs = [{"InvoiceNumber": "1", "CustomerType": "PRIME", "CustomerCardNo": "c1",
             "InvoiceLineItems": [{"ItemCode": "a", "TotalValue": 10.005}, {"ItemCode": "b", "TotalValue": 2.0}]},
            {"InvoiceNumber": "2", "CustomerType": "NONPRIME", "CustomerCardNo": "c2",
             "InvoiceLineItems": [{"ItemCode": "a", "TotalValue": 1.0}]}]
    _append(spark, archive, [(json.dumps(d), T0) for d in docs], 0)
    await_done(jobs.flat_items_avro_stream(spark, archive, items, ck1, trigger="available_now"))
    await_done(jobs.rewards_stream(spark, items, rewards, ck2, trigger="available_now"))
    from eventpipe.functions.avro import decode_avro
    out = decode_avro(spark.read.parquet(rewards), schemas.REWARD_AVRO, keep=["key"]).collect()
    assert [(r.key, r.TotalPurchase, r.AggregatedRewards) for r in out] == [("c1", 12.01, 2)]
