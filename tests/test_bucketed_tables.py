"""Keyed tables that are rewritten bucket by bucket, and logs that several streams add to."""

import datetime as dt
import json
import os

from test_streaming import T0, _append

from eventpipe.streaming import jobs, sinks
from eventpipe.streaming.bucketed import BucketedTable
from eventpipe.streaming.runner import await_done

USERS = "id long, at long, name string"


def contents(table):
    return sorted((tuple(r) for r in table.read().collect()), key=str)


def test_an_update_rewrites_only_what_it_changes(spark, workdir):
    table = BucketedTable(spark, f"{workdir}/users", ["id"], buckets=8)
    table.create(spark.createDataFrame([(i, 0, f"n{i}") for i in range(200)], USERS))
    number, before = table.version()
    assert number == 0 and len(before["folders"]) == 8
    change = spark.createDataFrame([(7, 5, "seven"), (7, 3, "older"), (8, 0, "as old"), (9, -1, "older")], USERS)
    table.upsert(change, ["at"])
    number, after = table.version()
    changed = {b for b in after["folders"] if after["folders"][b] != before["folders"][b]}
    assert number == 1 and len(changed) == 1
    table.upsert(change, ["at"])
    assert table.version() == (1, after)  # a repeated batch makes no version
    assert contents(table) == sorted([(i, 0, f"n{i}") for i in range(200) if i != 7] + [(7, 5, "seven")], key=str)


def test_replaced_folders_go_after_the_next_update(spark, workdir):
    path = f"{workdir}/users"
    table = BucketedTable(spark, path, ["id"], buckets=2)
    table.create(spark.createDataFrame([(1, 0, "a"), (2, 0, "b"), (3, 0, "c"), (4, 0, "d")], USERS))
    for at in range(1, 5):
        table.upsert(spark.createDataFrame([(i, at, "x") for i in range(1, 5)], USERS), ["at"])
    assert len(table.unused_folders()) == len(table.version()[1]["folders"])  # those of the version before
    other = BucketedTable(spark, path, ["id"])  # another run never deletes what it hasn't written
    for at in range(5, 7):
        other.upsert(spark.createDataFrame([(1, at, "y")], USERS), ["at"])
    assert all(os.path.isdir(f) for f in table.unused_folders()) and len(contents(other)) == 4


def test_updates_at_the_same_time_both_count(spark, workdir):
    table, other = (BucketedTable(spark, f"{workdir}/users", ["id"], buckets=1) for _ in range(2))
    table.create(spark.createDataFrame([], USERS))
    calls = []

    def slow(stored, new):
        if not calls:
            other.upsert(spark.createDataFrame([(2, 1, "fast")], USERS), ["at"])
        calls.append(1)
        return stored.unionByName(new)

    table.change(spark.createDataFrame([(1, 1, "slow")], USERS), slow)
    assert len(calls) == 2 and contents(table) == [(1, 1, "slow"), (2, 1, "fast")]


def test_null_keys_and_unknown_keys(spark, workdir):
    table = BucketedTable(spark, f"{workdir}/users", ["id"])
    table.create(spark.createDataFrame([(None, 1, "nobody"), (1, None, "never")], USERS))
    table.upsert(spark.createDataFrame([(None, 2, "still"), (1, 1, "once"), (5, 1, "new")], USERS), ["at"], only_known=True)
    assert contents(table) == [(1, 1, "once"), (None, 2, "still")]


def test_streams_with_new_checkpoints_keep_published_records(spark, workdir):
    archive, notes = f"{workdir}/invoices", f"{workdir}/notes"
    doc = lambda n: json.dumps({"InvoiceNumber": n, "CustomerCardNo": f"c{n}", "TotalAmount": 100.0, "CustomerType": "PRIME"})
    _append(spark, archive, [(doc("1"), T0), ("{cut", T0)], 0)
    for checkpoint in ("c1", "c1", "c2"):
        await_done(jobs.loyalty_stream(spark, archive, notes, f"{workdir}/{checkpoint}", trigger="available_now"))
    _append(spark, archive, [(doc("2"), T0)], 1)
    await_done(jobs.loyalty_stream(spark, archive, notes, f"{workdir}/c2", trigger="available_now"))
    rows = spark.read.parquet(notes).where("key is not null").collect()
    # The second checkpoint starts anew and publishes the first invoice once more.
    assert sorted(r.key for r in rows) == ["1", "1", "2"] and len({r.writer for r in rows}) == 2
    points = [json.loads(r.value)["EarnedLoyaltyPoints"] for r in rows]
    assert points == [20.0] * 3


def test_sensor_peaks_stream(spark, workdir):
    archive, log, checkpoint = (f"{workdir}/{n}" for n in ("sensor", "log", "ckpt"))

    def reading(minute, value):
        at = T0 + dt.timedelta(minutes=minute)
        return json.dumps({"CreatedTime": at.strftime("%Y-%m-%d %H:%M:%S"), "Reading": value}), at

    for seq, (rows, keys) in enumerate([([reading(1, 5.0), reading(4, 9.0)], ["a", "b"]), ([reading(7, 7.0)], ["a"]),
                                        ([reading(90, 1.0)], ["a"]), ([reading(2, 99.0)], ["a"])]):
        _append(spark, archive, rows, seq, keys=keys)
        await_done(jobs.sensor_peaks_stream(spark, archive, log, checkpoint, trigger="available_now"))
    current = sinks.read_changelog(spark, log, ["SensorID", "window_start"]).where("window_start < '2026-02-01 11:00:00'")
    got = sorted((r.SensorID, int((r.window_start - T0).total_seconds() // 60), r.MaxReading) for r in current.collect())
    assert got == [("a", -10, 5.0), ("a", -5, 7.0), ("a", 0, 7.0), ("a", 5, 7.0), ("b", -10, 9.0), ("b", -5, 9.0), ("b", 0, 9.0)]
