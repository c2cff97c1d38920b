"""Models checked on made-up tables with a known answer, and by held-out quality on the real tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventpipe.plans import models
from eventpipe.sources.streams import ARCHIVE_SCHEMA

D0 = dt.datetime(2026, 2, 2)


def _write_feed(spark, folder, name, payloads, keys=None):
    rows = [(i, 0, i, keys[i] if keys else None, p, t) for i, (p, t) in enumerate(payloads)]
    spark.createDataFrame(rows, ARCHIVE_SCHEMA).write.parquet(f"{folder}/{name}.parquet")


def test_store_forecast_recovers_trend_and_weekdays(spark, workdir):
    # made-up store: revenue = 100 + 10 * day number, plus 50 on Sundays
    payloads = []
    for d in range(28):
        day = D0 + dt.timedelta(days=d)
        t = (day.date() - dt.date(2026, 1, 1)).days
        revenue = 100.0 + 10.0 * t + (50.0 if day.isoweekday() == 7 else 0.0)
        doc = {"InvoiceNumber": f"I{d}", "CreatedTime": int(day.replace(tzinfo=dt.timezone.utc).timestamp() * 1000),
               "StoreID": "S1", "TotalAmount": revenue}
        payloads.append((json.dumps(doc), day))
    _write_feed(spark, workdir, "invoice_feed", payloads)
    out = models.store_sales_forecast(spark, workdir).collect()
    assert len(out) == 7
    sunday_mean = 50.0 * 4 / 28
    for r in out:
        t = (r.day - dt.date(2026, 1, 1)).days
        want = 100.0 + 10.0 * t + (50.0 if r.day.isoweekday() == 7 else 0.0)
        # the fitted trend absorbs the average Sunday bump; the weekday profile restores it
        assert abs(r.forecast_revenue - want) < 1.0 + sunday_mean


def test_sensor_anomaly_flags_an_injected_spike(spark, workdir):
    payloads, keys = [], []
    for i in range(400):
        t = D0 + dt.timedelta(minutes=15 * i)
        reading = 30.0 + (i % 5) * 0.5
        if i == 123:
            reading = 95.0  # injected spike
        payloads.append((json.dumps({"CreatedTime": t.strftime("%Y-%m-%d %H:%M:%S"), "Reading": reading}), t))
        keys.append("S1")
    _write_feed(spark, workdir, "sensor_feed", payloads, keys)
    flagged = [r.record_id for r in models.sensor_anomaly_model(spark, workdir).where("is_anomaly").collect()]
    assert flagged == [123]


def test_held_out_quality_on_tables(spark, data_root):
    base = f"{data_root}/sf0.01"
    prime = models.prime_propensity_model(spark, base).first()
    assert prime.test_auc > 0.7
    ctr = models.click_through_model(spark, base).first()
    assert ctr.test_auc > 0.55
    segs = models.customer_segments(spark, base)
    assert segs.select("segment").distinct().count() == 4
    assert segs.where(F.col("segment").isNull()).count() == 0
