"""Values at the edge of what the jobs accept. All rows here are made up for the tests."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from eventpipe.functions.decoding import is_json_object
from eventpipe.operators.baselines import trailing_stats
from eventpipe.plans import invoices, models, sensors
from eventpipe.sources.streams import saved_start_positions
from eventpipe.streaming import sinks

START = dt.datetime(2026, 2, 1)


def test_only_one_whole_object_is_an_object(spark):
    good = ['{"a":1}', ' {"a":[{"b":"}"}]} ', "{}", '{"a":"] }"}']
    bad = ['{"a":1} {"b":2}', '{"a":1} junk}', '{"a":1}}', '{"a":1}],[{"b":2}', "{'a':1}", '[{"a":1}]', "null", "{", "", None]
    df = spark.createDataFrame([(v,) for v in good + bad], "v string")
    assert [r[0] for r in df.select(is_json_object(F.col("v"))).collect()] == [True] * len(good) + [False] * len(bad)


def test_equal_readings_after_a_spike_have_no_deviation(spark):
    rows = [("s", START, 1e6), ("s", START + dt.timedelta(seconds=1), 20.1)]
    rows += [("s", START + dt.timedelta(minutes=61 + i), 20.1) for i in range(60)]
    out = trailing_stats(spark.createDataFrame(rows, "k string, ts timestamp, v double"), "k", "ts", "v", 3600)
    assert [r.sd for r in out.where("ts > '2026-02-01 01:30:00'").collect()] == [0.0] * 30


def test_rewards_beyond_the_int_range_are_null(spark):
    items = spark.createDataFrame([("PRIME", "a", 6e9), ("PRIME", "a", 6e9), ("PRIME", "b", 1e30), ("PRIME", "b", 10.0)],
                                  "CustomerType string, CustomerCardNo string, TotalValue double")
    found = {r.CustomerCardNo: tuple(r)[1:] for r in invoices.customer_rewards(items).collect()}
    assert found == {"a": (12e9, None), "b": (10.0, 2)}


def test_upserts_survive_a_new_checkpoint(spark, workdir):
    table = f"{workdir}/users"
    write = sinks.upsert_writer(table, ["id"], ["at"])
    for batch_id, at in [(0, 1), (1, 5), (2, 6), (0, 9), (0, 9)]:  # the fourth starts with a new checkpoint, the last is a replay
        write(spark.createDataFrame([("u", at)], "id string, at int"), batch_id)
    assert [tuple(r) for r in sinks.read_upserted(spark, table).collect()] == [("u", 9)]


def test_start_positions_go_with_the_checkpoint(spark, workdir):
    schema = "record_id long, partition_no int, msg_offset long, msg_key string, payload string, logged_at timestamp"
    spark.createDataFrame([(1, 0, 7, None, "{}", START)], schema).write.parquet(f"{workdir}/feed")
    saved_start_positions(spark, f"{workdir}/feed", f"{workdir}/checkpoint").count()
    assert os.listdir(workdir + "/checkpoint") == ["start_positions"]


def test_payloads_are_not_shuffled(spark, data_root):
    for job in (invoices.store_daily_sales, sensors.sensor_window_stats):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        moved = [line for line in plan.splitlines() if re.search("Exchange|Aggregate", line)]
        assert moved and not any("payload" in line or "InvoiceLineItems" in line for line in moved)


@pytest.mark.parametrize("job", [sensors.sensor_peaks, sensors.sensor_peaks_native_watermark, sensors.sensor_peaks_batch_parity])
def test_peaks_keep_no_table_of_all_windows(spark, workdir, job):
    schema = "record_id long, partition_no int, msg_offset long, msg_key string, payload string, logged_at timestamp"
    spark.createDataFrame([(1, 0, 1, "SET1", f'{{"CreatedTime":"{START}","Reading":20.5}}', START)], schema).write.parquet(
        f"{workdir}/sensor_feed.parquet")
    peaks = job(spark, workdir)
    plan = peaks._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Aggregate\(keys=\[[^]]*window_", plan)
    starts = [START - dt.timedelta(minutes=m) for m in (10, 5, 0)]
    assert sorted(tuple(r) for r in peaks.collect()) == [("SET1", s, s + dt.timedelta(minutes=15), 20.5) for s in starts]


def test_every_card_gets_a_segment(spark, data_root):
    base = f"{data_root}/sf0.01"
    assert models.customer_segments(spark, base).count() == invoices.card_rfm(spark, base).count()


def test_forecast_from_a_whole_history(spark, workdir):
    rows, schema = [], "record_id long, partition_no int, msg_offset long, msg_key string, payload string, logged_at timestamp"
    for h in range(72):
        at = START + dt.timedelta(hours=h)
        rows.append((h, 0, h, "SET1", f'{{"CreatedTime":"{at}","Reading":{10 + h / 2}}}', at))
    spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/sensor_feed.parquet")
    found = models.sensor_forecast(spark, workdir).first()
    assert found.history_hours == 72 and found.forecast_reading == pytest.approx(46.0)
