"""Approximate jobs against exact answers computed from the same decoded input.

Distinct-count estimates must be exact below 50, within 15% everywhere and
within 5% for at least 95% of groups.  A quantile must be one of the group's
values whose rank lies within 1% of n (at least one position) of ceil(q n).
Heavy hitters must hold every token at 0.5% of all tokens, none below 0.4%,
with counts within 0.1% of all tokens.
"""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventpipe.functions import schemas
from eventpipe.functions.text import space_tokens
from eventpipe.plans import clicks, feeds, invoices, logins, sensors, text

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/{SCALE}"


def _check_distinct(approx, exact, keys, col):
    got = {tuple(r[k] for k in keys): r[col] for r in approx.collect()}
    want = {tuple(r[k] for k in keys): r["exact"] for r in exact.collect()}
    assert got.keys() == want.keys()
    close = 0
    for key, n in want.items():
        est = got[key]
        if n < 50:
            assert est == n, (key, est, n)
        assert abs(est - n) <= 0.15 * n, (key, est, n)
        close += abs(est - n) <= 0.05 * n
    assert close >= 0.95 * len(want)


def _rank_ok(values, v, q):
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
    return any(abs(r - target) <= slack for r in ranks)


def _check_quantiles(approx, values, keys, count_col, quantiles):
    lists = {}
    for r in values.collect():
        lists.setdefault(tuple(r[k] for k in keys), []).append(r["v"])
    got = {tuple(r[k] for k in keys): r for r in approx.collect()}
    assert got.keys() == lists.keys()
    for key, vals in lists.items():
        row = got[key]
        assert row[count_col] == len(vals)
        for col, q in quantiles.items():
            assert _rank_ok(vals, row[col], q), (key, col, row[col])


def test_store_distinct_cards(spark, base):
    inv = feeds.invoices(spark, base).where(F.col("StoreID").isNotNull() & F.col("CustomerCardNo").isNotNull()
                                            & F.col("CreatedTime").isNotNull())
    day = F.to_date(F.timestamp_millis(F.col("CreatedTime"))).alias("day")
    exact = inv.groupBy("StoreID", day).agg(F.countDistinct("CustomerCardNo").alias("exact"))
    _check_distinct(invoices.store_distinct_cards_approx(spark, base), exact, ["StoreID", "day"], "cards")


def test_hourly_active_ids(spark, base):
    rows = feeds.logins(spark, base).where(F.col("event_time").isNotNull() & F.col("login_id").isNotNull())
    exact = rows.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.countDistinct("login_id").alias("exact"))
    _check_distinct(logins.hourly_active_ids_approx(spark, base), exact, ["hour"], "ids")


def test_distinct_words(spark, base):
    lines = feeds.text_lines(spark, base)
    tokens = lines.select(F.to_date("received_at").alias("day"), F.explode(space_tokens(F.col("value"))).alias("t"))
    exact = tokens.groupBy("day").agg(F.countDistinct("t").alias("exact"), F.count("*").alias("n"))
    approx = text.distinct_words_approx(spark, base)
    _check_distinct(approx, exact, ["day"], "distinct_tokens")
    assert {(r.day, r.tokens) for r in approx.collect()} == {(r.day, r.n) for r in exact.collect()}


def test_item_price_quantiles(spark, base):
    items = invoices.flat_items(feeds.invoices(spark, base)).where(
        F.col("ItemCode").isNotNull() & F.col("ItemPrice").isNotNull())
    _check_quantiles(invoices.item_price_quantiles_approx(spark, base),
                     items.select("ItemCode", F.col("ItemPrice").alias("v")), ["ItemCode"], "items",
                     {"p50": 0.5, "p95": 0.95})


def test_sensor_hourly_percentiles(spark, base):
    rows = (feeds.decoded(spark, base, "sensor_feed", schemas.SENSOR)
            .dropDuplicates(["partition_no", "msg_offset"])
            .where(F.col("msg_key").isNotNull() & F.col("event_time").isNotNull() & F.col("Reading").isNotNull()))
    values = rows.select(F.col("msg_key").alias("sensor"), F.date_trunc("hour", "event_time").alias("hour"),
                         F.col("Reading").alias("v"))
    _check_quantiles(sensors.sensor_hourly_percentiles_approx(spark, base), values, ["sensor", "hour"], "n",
                     {"p50": 0.5, "p99": 0.99})


def test_time_to_click_quantiles(spark, base):
    firsts = clicks.first_click_attribution(spark, base).where(F.col("seconds_to_click").isNotNull())
    _check_quantiles(clicks.time_to_click_quantiles_approx(spark, base),
                     firsts.select("Campaigner", F.col("seconds_to_click").alias("v")), ["Campaigner"], "n",
                     {"p50": 0.5, "p90": 0.9})


def test_heavy_hitter_words(spark, base):
    lines = feeds.text_lines(spark, base)
    counts = Counter(r.t for r in lines.select(F.explode(space_tokens(F.col("value"))).alias("t")).collect())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in text.heavy_hitter_words_approx(spark, base).collect()}
    for word, c in counts.items():
        if c >= 0.005 * n:
            assert word in got, word
        if c < 0.004 * n:
            assert word not in got, word
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.001 * n, (word, est, counts[word])
