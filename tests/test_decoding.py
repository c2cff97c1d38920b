"""Standard decoding of feed payloads, on made-up records with the usual kinds of dirt."""

import datetime as dt

from eventpipe.functions import schemas
from eventpipe.functions.decoding import decode_feed, parse_event_time
from pyspark.sql import functions as F

RECORDS = [
    ('{"CreatedTime": "2026-02-01 10:00:00", "Type": "BUY", "Amount": 5, "BrokerCode": "B1"}',),
    ('{"CreatedTime": "2026-02-01 10:00:00", "Type": "SELL", "Amount": "7", "BrokerCode": 42}',),
    ('{"CreatedTime": "2026-02-01T10:00:00", "Type": null, "Amount": 2.5}',),
    ('{"CreatedTime": "2026-02-01 10:00:00", "Amount": 3000000000, "Extra": {"x": 1}}',),
    ('{"CreatedTime": "2026-02-01 10:00:00", "Type": "BUY"',),
    ('[{"CreatedTime": "2026-02-01 10:00:00", "Type": "BUY"}]',),
    ("null",),
    ("\x00\x01garbage",),
    ('{"Type": "BUY"} trailing',),
    (None,),
]


def test_standard_decoding(spark):
    df = spark.createDataFrame(RECORDS, "payload string")
    out = decode_feed(df, schemas.TRADE, keep=["payload"], flag="ok").withColumn(
        "ts", parse_event_time(F.col("CreatedTime")))
    got = [(r.ok, r.Type, r.Amount, r.BrokerCode, r.ts) for r in out.collect()]
    ts = dt.datetime(2026, 2, 1, 10, 0, 0)
    assert got[0] == (True, "BUY", 5, "B1", ts)
    # quoted int is null; a number in a string field keeps its text
    assert got[1] == (True, "SELL", None, "42", ts)
    # wrong time format and fractional int are null
    assert got[2] == (True, None, None, None, None)
    # out-of-range int is null, undeclared fields are ignored
    assert got[3] == (True, None, None, None, ts)
    for bad in got[4:]:
        assert bad == (False, None, None, None, None)


def test_double_fields_take_only_json_numbers(spark):
    df = spark.createDataFrame([('{"CreatedTime": "2026-02-01 00:00:00", "Reading": 7}',),
                                ('{"CreatedTime": "2026-02-01 00:00:00", "Reading": "7.5"}',),
                                ('{"CreatedTime": "2026-02-01 00:00:00", "Reading": "NaN"}',)], "payload string")
    got = [r.Reading for r in decode_feed(df, schemas.SENSOR, keep=[]).collect()]
    assert got == [7.0, None, None]


def test_invalid_calendar_time_is_null(spark):
    df = spark.createDataFrame([("2026-02-30 10:00:00",), ("2026-02-28 24:00:00",), ("2026-02-28 23:59:59",)], "t string")
    got = [r.ts for r in df.select(parse_event_time(F.col("t")).alias("ts")).collect()]
    assert got == [None, None, dt.datetime(2026, 2, 28, 23, 59, 59)]


def test_loyalty_notifications_shape(spark, data_root):
    import json

    from eventpipe.plans import feeds, invoices
    base = f"{data_root}/sf0.01"
    decoded = feeds.invoices(spark, base).select("record_id", "InvoiceNumber", "CustomerCardNo", "TotalAmount")
    want = sorted(((r.InvoiceNumber, r.CustomerCardNo, r.TotalAmount) for r in decoded.collect()),
                  key=repr)
    got = []
    for r in invoices.loyalty_notifications_job(spark, base).collect():
        doc = json.loads(r.value)
        expected_order = [k for k in ("CustomerCardNo", "TotalAmount", "EarnedLoyaltyPoints") if k in doc]
        assert list(doc) == expected_order
        assert None not in doc.values()
        if "TotalAmount" in doc:
            assert abs(doc["EarnedLoyaltyPoints"] - doc["TotalAmount"] * 0.2) <= 1e-9 * max(1.0, abs(doc["TotalAmount"]))
        else:
            assert "EarnedLoyaltyPoints" not in doc
        got.append((r.key, doc.get("CustomerCardNo"), doc.get("TotalAmount")))
    got.sort(key=repr)
    assert len(got) == len(want)
    for (gk, gc, ga), (wk, wc, wa) in zip(got, want):
        assert gk == wk and gc == wc
        assert (ga is None and wa is None) or abs(ga - wa) <= 1e-9 * max(1.0, abs(wa))


def test_json_fields_name_every_path_and_type():
    from eventpipe.plans.warehouse import json_fields
    doc = '{"a": [1, 2.0, {"b": null}], "c": {"d": "5", "e": 1e3}, "f": true, "": []}'
    assert json_fields(doc) == [("", "array"), ("a", "array"), ("a[]", "decimal"), ("a[]", "integer"),
                                ("a[]", "object"), ("a[].b", "null"), ("c", "object"), ("c.d", "string"),
                                ("c.e", "decimal"), ("f", "boolean")]


def test_loading_the_same_feeds_again_changes_nothing(spark, data_root, tmp_path):
    from eventpipe.plans.warehouse import load_feeds, load_report
    base, target = f"{data_root}/sf0.001", str(tmp_path / "warehouse")
    load_feeds(spark, base, target)
    first = sorted(map(tuple, load_report(spark, base, target).collect()))
    load_feeds(spark, base, target)
    assert sorted(map(tuple, load_report(spark, base, target).collect())) == first
    assert sum(r[4] for r in first) == spark.read.parquet(f"{target}/quarantine/*").where("reason = 'not_object'").count()
