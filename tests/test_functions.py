"""Avro records, record packing, sketches, windows and joins on made-up rows."""

import datetime as dt
import json
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventpipe.functions import schemas
from eventpipe.functions.avro import AvroDecodeError, decode_avro, decode_columns, encode_avro, encode_columns, schema_fields
from eventpipe.functions.records import from_records, to_records
from eventpipe.functions.text import folded_words, space_tokens
from eventpipe.operators.joins import interval_join
from eventpipe.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from eventpipe.operators.windows import assign_windows, conditional_measures, sliding_peaks

REWARD_FIELDS = schema_fields(schemas.REWARD_AVRO)


def encode_rows(rows, fields):
    types = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "double": pa.float64()}
    columns = [pa.array([r[i] for r in rows], types[kind]) for i, (_, kind) in enumerate(fields)]
    return encode_columns(columns, [kind for _, kind in fields]).to_pylist()


def encode_record(values, fields):
    return encode_rows([values], fields)[0]


def decode_record(data, fields):
    return [column[0].as_py() for column in decode_columns(pa.array([data], pa.binary()), fields)]


def test_avro_bytes_by_hand():
    # ["string","null"] "ab" -> branch 0, length 2 (zigzag 4), bytes; null double -> branch 1; int -3 -> zigzag 5
    assert encode_record(["ab", None, -3], REWARD_FIELDS) == b"\x00\x04ab\x02\x00\x05"
    value = encode_record([None, 1.5, 64], REWARD_FIELDS)
    assert value == b"\x02\x00" + struct.pack("<d", 1.5) + b"\x00\x80\x01"
    assert decode_record(value, REWARD_FIELDS) == [None, 1.5, 64]


@pytest.mark.parametrize("bad", [b"", b"\x00\x04a", b"\x04", b"\x02\x02\x02\xff", b"\x02\x02\x02\x00\x00"])
def test_avro_corrupt_records_raise(bad):
    with pytest.raises(AvroDecodeError):
        decode_record(bad, REWARD_FIELDS)


def plain_number(n):
    """A whole number as Avro writes it, digit by digit."""
    n, out = (n << 1) ^ (n >> 63), bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def test_avro_batches_equal_single_values():
    draw = random.Random(2)
    fields = [("a", "long"), ("b", "string"), ("c", "double"), ("d", "int"), ("e", "string")]
    number = lambda bits: draw.choice([0, -1, 63, 64, -(2 ** bits), 2 ** bits - 1, draw.randrange(-2 ** bits, 2 ** bits)])
    make = {"long": lambda: number(63), "int": lambda: number(31), "double": lambda: draw.choice([0.0, -1.5, 1e300]),
            "string": lambda: "".join(draw.choice("aé€😀") for _ in range(draw.choice([0, 1, 20, 70])))}
    rows = [[None if draw.random() < 0.2 else make[kind]() for _, kind in fields] for _ in range(2000)]

    def plain(row):
        out = b""
        for value, (_, kind) in zip(row, fields, strict=True):
            if value is None:
                out += b"\x02"
            elif kind == "string":
                out += b"\x00" + plain_number(len(value.encode())) + value.encode()
            else:
                out += b"\x00" + (struct.pack("<d", value) if kind == "double" else plain_number(value))
        return out

    data = encode_rows(rows, fields)
    assert data == [plain(row) for row in rows]
    part = pa.array(data, pa.binary()).slice(100, 1500)
    assert list(map(list, zip(*(c.to_pylist() for c in decode_columns(part, fields)), strict=True))) == rows[100:1600]
    assert encode_rows([], fields) == [] and [len(c) for c in decode_columns(pa.array([], pa.binary()), fields)] == [0] * 5
    for end in range(len(data[0])):
        with pytest.raises(AvroDecodeError):
            decode_columns(pa.array([data[0][:end]], pa.binary()), fields)


def test_avro_round_trip_and_failure_in_a_job(spark):
    rows = [("c1", 10.25, 2), (None, None, None), ("ünï", -1e300, -(2 ** 31))]
    df = spark.createDataFrame(rows, "CustomerCardNo string, TotalPurchase double, AggregatedRewards int")
    messages = encode_avro(df, schemas.REWARD_AVRO, key="CustomerCardNo", use_builtin=False)
    back = decode_avro(messages, schemas.REWARD_AVRO, keep=["key"], use_builtin=False)
    assert sorted(map(tuple, back.drop("key").collect()), key=str) == sorted(rows, key=str)
    corrupt = messages.withColumn("value", F.substring("value", 1, 3).cast("binary"))
    with pytest.raises(Exception):
        decode_avro(corrupt, schemas.REWARD_AVRO, use_builtin=False).collect()


def test_json_records_leave_out_nulls(spark):
    df = spark.createDataFrame([("k1", "c", 2.0), (None, None, None)], "k string, card string, total double")
    packed = to_records(df, "k", [F.col("card").alias("CustomerCardNo"), F.col("total").alias("TotalAmount")])
    got = [(r.key, json.loads(r.value)) for r in packed.collect()]
    assert got == [("k1", {"CustomerCardNo": "c", "TotalAmount": 2.0}), (None, {})]
    back = from_records(packed, "CustomerCardNo string, TotalAmount double", key_as="id")
    assert [tuple(r) for r in back.collect()] == [("k1", "c", 2.0), (None, None, None)]


def test_tokenisers(spark):
    df = spark.createDataFrame([(" a  b\tc ",), ("",), ("#Word, WORD! ¿Qué?",)], "v string")
    got = [(r.t, r.f) for r in df.select(space_tokens(F.col("v")).alias("t"), folded_words(F.col("v")).alias("f")).collect()]
    assert got[0] == (["", "a", "", "b\tc", ""], ["a", "b", "c"])
    assert got[1] == ([""], [])
    assert got[2][1] == ["word", "word", "qué"]


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(11)
    # a skewed head plus a long tail of rare words, more distinct words than counters
    words = [f"w{int(rnd.paretovariate(1.1))}" for _ in range(30000)] + [f"rare{i}" for i in range(6000)]
    rnd.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    got = {r.word: r.count_estimate for r in heavy_hitters(df, "word", 0.005).collect()}
    exact, n = Counter(words), len(words)
    assert len(exact) > 1002
    for w, c in exact.items():
        if c >= 0.005 * n:
            assert w in got and abs(got[w] - c) <= 0.001 * n
        if c < 0.004 * n:
            assert w not in got


def test_distinct_and_quantiles(spark):
    df = spark.createDataFrame([(i % 40, float(i)) for i in range(1000)], "k long, v double")
    out = df.agg(approx_distinct("k").alias("d"), approx_quantiles("v", [0.5, 0.95]).alias("q")).first()
    assert out.d == 40
    assert abs(out.q[0] - 499) <= 10 and abs(out.q[1] - 949) <= 10


def test_sliding_windows_and_measures(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 2, 1, 0, 7), "BUY", 5), (dt.datetime(2026, 2, 1, 0, 7), None, 1),
                                (None, "SELL", 2)], "ts timestamp, t string, a int")
    pairs = assign_windows(df, "ts", "15 minutes", "5 minutes")
    starts = sorted({r.window_start for r in pairs.collect()})
    assert starts == [dt.datetime(2026, 1, 31, 23, 55), dt.datetime(2026, 2, 1, 0, 0), dt.datetime(2026, 2, 1, 0, 5)]
    measured = conditional_measures(df, "t", "a", {"buy": "BUY"}).select("buy").collect()
    assert [r.buy for r in measured] == [5, 0, 0]


@pytest.mark.parametrize("size, slide", [(15, 5), (10, 10), (40, 5)])
def test_sliding_peaks_equal_those_of_copied_rows(spark, size, slide):
    # Made-up readings before and after 1970, some without key, value or time; half count only for windows that end after ``mark``.
    rng, zero = random.Random(7), dt.datetime(1970, 1, 1)
    at = lambda: zero + dt.timedelta(seconds=rng.randrange(-40_000, 40_000))
    rows = [(rng.choice(["a", "a ", "b", None]), at() if i % 20 else None, rng.choice([None, -1.5, float(i)]), None) for i in range(400)]
    rows = [(k, t, v, t + dt.timedelta(minutes=rng.randrange(2 * size)) if t and i % 2 else None) for i, (k, t, v, _) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double, mark timestamp")
    counts = lambda end: F.col("mark").isNull() | (end > F.col("mark"))
    size, slide = f"{size} minutes", f"{slide} minutes"
    columns = ["k", "window_start", "window_end", "peak"]
    pick = lambda d: Counter(tuple(r) for r in d.select(columns).collect())
    for rule in (None, counts):
        pairs = assign_windows(df, "ts", size, slide)
        want = (pairs.where(rule(F.col("window_end"))) if rule else pairs).groupBy(columns[:3]).agg(F.max("v").alias("peak"))
        assert pick(sliding_peaks(df, ["k"], "ts", "v", size, slide, rule)) == pick(want)


def test_interval_join_bounds_are_inclusive(spark):
    t = dt.datetime(2026, 2, 1, 12, 0, 0)
    left = spark.createDataFrame([("i1", t), ("i2", t)], "id string, lt timestamp")
    right = spark.createDataFrame([("i1", t), ("i1", t + dt.timedelta(minutes=15)),
                                   ("i1", t + dt.timedelta(minutes=15, seconds=1)), ("i1", t - dt.timedelta(seconds=1))],
                                  "id string, rt timestamp")
    got = sorted((r.id, r.rt) for r in interval_join(left, right, "id", "lt", "rt", "15 minutes").collect())
    assert got == [("i1", t), ("i1", t + dt.timedelta(minutes=15)), ("i2", None)]


@pytest.mark.parametrize("right_first", [False, True])
def test_interval_join_equals_all_pairs(spark, right_first):
    draw, start = random.Random(5), dt.datetime(2026, 2, 1)
    at = lambda: None if draw.random() < 0.1 else start + dt.timedelta(seconds=draw.choice([draw.randrange(9000), 900 * draw.randrange(12)]))
    key = lambda: draw.choice(["hot", "hot", "hot", "a", "b", None])
    left = [(i, key(), at()) for i in range(150)]
    right = [(i, key(), at()) for i in range(150)]
    sides = (spark.createDataFrame(left, "l int, id string, lt timestamp"), spark.createDataFrame(right, "r int, id string, rt timestamp"))

    def meets(a, b):
        early, late = (b[2], a[2]) if right_first else (a[2], b[2])
        return a[1] is not None and a[1] == b[1] and None not in (early, late) and 0 <= (late - early).total_seconds() <= 900

    pairs = {a[0]: [b[0] for b in right if meets(a, b)] for a in left}
    join = lambda how: interval_join(*sides, "id", "lt", "rt", "15 minutes", how, right_first).collect()
    assert Counter((x.l, x.r) for x in join("left")) == Counter((a, b) for a, found in pairs.items() for b in found or [None])
    assert sorted(x.l for x in join("left_anti")) == [a for a, found in pairs.items() if not found]


def test_rows_of_a_hot_or_missing_key_take_many_tasks(spark):
    rows = spark.range(4000).selectExpr("id l", "if(id % 10 < 3, null, 'hot') id", "timestamp_seconds(1769904000 + id * 60) lt")
    other = rows.selectExpr("l r", "id", "lt rt")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    try:
        joined = interval_join(rows, other, "id", "lt", "rt", "15 minutes")
        sizes = [r["count"] for r in joined.select("l").distinct().join(joined.select("l", F.spark_partition_id().alias("p")).distinct(), "l")
                 .groupBy("p").count().collect()]
    finally:
        for name, value in [("autoBroadcastJoinThreshold", "10m"), ("adaptive.enabled", "true"), ("shuffle.partitions", 4)]:
            spark.conf.set(f"spark.sql.{name}", value)
    assert len(sizes) == 16 and max(sizes) < 3 * sorted(sizes)[8]
