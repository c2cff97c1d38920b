"""Level shifts, price levels, shared cards, corrections and copies without personal data, against plain Python."""

import datetime as dt
import json
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventpipe.plans import archive, cards, invoices, prices, privacy, sensors
from eventpipe.sources.streams import ARCHIVE_SCHEMA
from eventpipe.sources.tables import FEEDS

T0 = dt.datetime(2026, 2, 1, 10, 0, 0)


def shifts_one_by_one(readings):
    """The runs of one sensor's (time, id, reading) rows, found by going through them in order."""
    mean = sum(r[2] for r in readings) / len(readings)
    found = []
    for way, sign in (("up", 1), ("down", -1)):
        total, run = 0.0, []
        for time, number, value in [*sorted(readings), (None, None, None)]:
            total = 0.0 if value is None else max(0.0, total + sign * max(-5, min(5, value - mean)) - 1)
            if round(total, 6) > 0:
                run.append((time, number, total))
            elif run:
                over = [r[0] for r in run if round(r[2], 6) > 20]
                if over:
                    found.append((way, run[0][1], run[0][0], over[0], run[-1][0], round(max(r[2] for r in run), 6)))
                run = []
    return found


def test_level_shifts_equal_sums_row_by_row(spark):
    draw = random.Random(5)
    rows = []
    for sensor, n, every in (("busy", 4000, 11), ("slow", 300, 1900), ("once", 1, 1)):
        for i in range(n):
            level = 20 + draw.randrange(4) * (i // 170 % 3)
            spike = 60 if i % 97 == 5 else 0
            rows.append((sensor, T0 + dt.timedelta(seconds=i * every // 2 * 2), i * 7 % 5003, level + spike + draw.random()))
    found = sensors.level_shifts(spark.createDataFrame(rows, "sensor string, event_time timestamp, record_id long, Reading double"))
    want = []
    for sensor in ("busy", "slow", "once"):
        want += [(sensor, *r) for r in shifts_one_by_one([r[1:] for r in rows if r[0] == sensor])]
    got = [(r.sensor, r.direction, r.first_record, r.start_time, r.detected_time, r.end_time, round(r.peak, 6)) for r in found.collect()]
    assert len(want) > 5 and sorted(got) == sorted(want)


def test_prices_of_weeks_come_from_days(spark):
    """One product with many prices and one with few; ranks stay within one in a hundred."""
    draw = random.Random(1)
    rows = [(day, draw.lognormvariate(3, 1)) for day in range(20) for _ in range(2500)]
    docs = [(int((T0 + dt.timedelta(days=day)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000), [("many", price)]) for day, price in rows]
    docs += [(0, [("few", 5.0), ("few", 1.0), ("few", None), (None, 3.0)]), (None, [("few", 9.0)]), (1 << 60, [("few", 9.0)]), (0, None)]
    feed = spark.createDataFrame(docs, "CreatedTime long, InvoiceLineItems array<struct<ItemCode: string, ItemPrice: double>>")
    found = prices.period_prices(prices.daily_price_summaries(feed)).collect()
    known = defaultdict(list)
    for day, price in rows:
        date = (T0 + dt.timedelta(days=day)).date()
        for period, start in (("day", date), ("week", date - dt.timedelta(days=date.weekday())), ("month", date.replace(day=1))):
            known["many", period, start].append(price)
    for period, start in (("day", dt.date(1970, 1, 1)), ("week", dt.date(1969, 12, 29)), ("month", dt.date(1970, 1, 1))):
        known["few", period, start] = [1.0, 5.0]
    assert {(r.ItemCode, r.period, r.period_start): r["items"] for r in found} == {k: len(v) for k, v in known.items()}
    for r in found:
        values = sorted(known[r.ItemCode, r.period, r.period_start])
        for value, share in ((r.p50, 0.5), (r.p95, 0.95)):
            assert abs(values.index(value) + 1 - math.ceil(share * len(values))) <= max(1, 0.01 * len(values))


def test_shared_cards_of_small_and_large_stores(spark):
    sizes = {"a": range(0, 30_000), "b": range(20_000, 60_000), "c": range(29_000, 29_900), "d": range(29_500, 30_200), "e": range(70_000, 70_001)}
    seen = [(store, f"{card}") for store, own in sizes.items() for card in own]
    rows = spark.createDataFrame(seen, "StoreID string, card string")
    stores = rows.groupBy("StoreID").agg(F.theta_sketch_agg(F.xxhash64("card"), cards.CARD_SKETCH).alias("cards"))
    found = {(r.store_a, r.store_b): (r.shared, r.either) for r in cards.shared_cards(stores, blocks=3).collect()}
    assert len(found) == 10
    for (a, b), (shared, either) in found.items():
        one, two = set(sizes[a]), set(sizes[b])
        assert abs(shared - len(one & two)) <= 0.05 * len(one | two) and abs(either - len(one | two)) <= 0.05 * len(one | two)
        if max(len(one), len(two)) < 1000:
            assert (shared, either) == (len(one & two), len(one | two))


def test_rewards_count_one_delivery_of_each_invoice(spark):
    """Made-up deliveries: one repeated, one repeated for another card, a refund, and two without a number."""
    item = lambda value: [(value,)]
    rows = [("1", 5, 1, "x", "PRIME", item(100.0)), ("1", 9, 2, "x", "PRIME", item(100.0)), ("2", 5, 3, "y", "PRIME", item(10.0)),
            ("2", 4, 4, "x", "PRIME", item(10.004)), ("3", 1, 5, "z", "PRIME", item(-50.0)), ("3", 2, 6, "z", "PRIME", item(-50.0)),
            (None, 1, 7, None, "PRIME", item(8.0)), (None, 1, 8, None, "PRIME", item(8.0)), ("4", 1, 9, "w", "NONPRIME", item(5.0)),
            ("4", 2, 10, "w", "NONPRIME", item(5.0)), ("5", 1, 11, "v", "PRIME", None), ("5", 2, 12, "v", "PRIME", item(None))]
    feed = spark.createDataFrame(rows, "InvoiceNumber string, logged_at long, record_id long, CustomerCardNo string, CustomerType string, "
                                       "InvoiceLineItems array<struct<TotalValue: double>>")
    assert {tuple(r) for r in cards.reward_differences(feed).collect()} == {
        ("x", 210.0, 110.0, 42, 22, -20), ("y", 10.0, 0.0, 2, 0, -2), ("z", -100.0, -50.0, -20, -10, 10)}


@pytest.fixture()
def feed(spark):
    return lambda payloads: spark.createDataFrame([(i, 0, i, None, p, T0) for i, p in enumerate(payloads)], ARCHIVE_SCHEMA)


def test_copies_hold_no_personal_data(spark, feed):
    """Made-up invoices; none of these people exists."""
    address = {"AddressLine": "1 Some Street", "City": "Pune", "ContactNumber": "0000000000", "Landmark": "mill"}
    docs = [{"CustomerCardNo": "4001", "DeliveryAddress": address, "TaxableAmount": 5, "TotalAmount": "12.5", "StoreID": None},
            {"CustomerCardNo": 4001, "DeliveryAddress": "1 Some Street", "InvoiceLineItems": [{"ItemCode": "a", "Note": "for Ann"}, 7, None]},
            {"CustomerCardNo": None, "InvoiceLineItems": None, "CreatedTime": 1.0}, {}]
    payloads = [*(json.dumps(d) for d in docs), "null", "[{}]", "{} {}", None, '{"TotalAmount": 1e999, "City": "\\ud800"}', '{"StoreID": "\\ud800é"}']
    found = {r.record_id: r for r in privacy.pseudonymised_invoices(feed(payloads), "made up").collect()}
    assert found.keys() == {0, 1, 2, 3, 8, 9} and found[0].logged_at == T0
    first, second, third, fourth, huge, lone = (json.loads(found[i].payload) for i in sorted(found))
    token = first.pop("CustomerCardNo")
    assert second.pop("CustomerCardNo") == token and len(token) == 64
    assert first == {"DeliveryAddress": {"City": "Pune"}, "TotalAmount": "12.5", "StoreID": None}
    assert second == {"DeliveryAddress": None, "InvoiceLineItems": [{"ItemCode": "a"}, 7, None]}
    assert third == docs[2] and fourth == {} and huge["TotalAmount"] > 10 ** 308 and lone == {"StoreID": "\ud800é"}
    other = privacy.pseudonymised_invoices(feed(payloads[:1]), "another").first()
    assert token not in other.payload
    with pytest.raises(ValueError):
        privacy.pseudonymised_invoices(feed([]), "")


def test_reports_are_the_same_on_copies(spark, data_root, workdir):
    base = f"{data_root}/sf0.001"
    privacy.invoice_feed_pseudonymised(spark, base).write.parquet(f"{workdir}/invoice_feed.parquet")
    for report in (invoices.store_daily_sales, invoices.invoice_late_arrivals):
        assert sorted(map(str, report(spark, workdir).collect())) == sorted(map(str, report(spark, base).collect()))
    assert cards.card_cohort_retention(spark, workdir).count() == cards.card_cohort_retention(spark, base).count()


def test_lag_report_covers_all_feeds(spark, feed, workdir):
    for name in FEEDS:
        time = int((T0 - dt.timedelta(hours=1)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000) if name == "invoice_feed" else "2026-02-01 09:00:00"
        field = "created_time" if name == "login_feed" else "CreatedTime"
        rows = feed([json.dumps({field: time}), json.dumps({field: str(time) + "x"}), json.dumps({field: 1 << 62}), "[]"])
        rows.unionAll(rows).write.parquet(f"{workdir}/{name}.parquet")
    found = sorted(tuple(r) for r in archive.feed_lag_report(spark, workdir).collect())
    assert found == [(name, T0.date(), 1, 1, 0, 3600) for name in sorted(FEEDS)]
