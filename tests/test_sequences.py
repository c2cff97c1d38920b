"""Chunked per-key computations against plain Python over made-up histories with one hot key."""

import datetime as dt
import random
from eventpipe.operators.sessions import day_streaks
from eventpipe.operators.watermark import arrival_watermark

T0 = dt.datetime(2026, 2, 1)


def _history(n=400, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", None])
        ts = T0 + dt.timedelta(minutes=rnd.randint(0, 6 * 24 * 60))
        out.append((i, key, ts, rnd.choice([None, rnd.uniform(-5, 80)])))
    return out


def _by_key(data):
    groups = {}
    for row in sorted(data, key=lambda r: (r[2], r[0])):
        groups.setdefault(row[1], []).append(row)
    return groups


def test_day_streaks(spark):
    days = [("u", dt.date(2026, 2, d)) for d in (1, 2, 3, 5, 7, 8)] + [("v", dt.date(2026, 2, 1))]
    out = day_streaks(spark.createDataFrame(days, "u string, day date"), ["u"])
    got = sorted((r.u, r.first_day.day, r.last_day.day, r.days) for r in out.collect())
    assert got == [("u", 1, 3, 3), ("u", 5, 5, 1), ("u", 7, 8, 2), ("v", 1, 1, 1)]


def test_arrival_watermark_is_strictly_earlier_max(spark):
    rnd = random.Random(3)
    data = []
    for i in range(300):
        arrival = T0 + dt.timedelta(seconds=rnd.randint(0, 4 * 3600))
        event = None if rnd.random() < 0.1 else arrival - dt.timedelta(seconds=rnd.randint(-90, 3 * 3600))
        data.append((i, arrival, event))
    df = spark.createDataFrame(data, "id long, logged_at timestamp, ts timestamp")
    got = {r.id: r.watermark for r in arrival_watermark(df, "ts", delay_seconds=1800, chunk_seconds=600).collect()}
    for i, arrival, _ in data:
        earlier = [e for _, a, e in data if a < arrival and e is not None]
        want = max(earlier) - dt.timedelta(minutes=30) if earlier else None
        assert got[i] == want


def test_trailing_stats_match_brute_force(spark):
    from eventpipe.operators.baselines import trailing_stats
    rnd = random.Random(5)
    data = []
    for i in range(600):
        key = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b"])
        ts = T0 + dt.timedelta(seconds=rnd.randint(0, 5 * 3600) // 30 * 30)
        data.append((i, key, ts, round(rnd.uniform(20, 40), 1)))
    # A constant stretch followed by a spike: its baseline has sd exactly 0.
    data += [(1000 + j, "flat", T0 + dt.timedelta(minutes=j), 37.6) for j in range(30)]
    data.append((2000, "flat", T0 + dt.timedelta(minutes=30), 90.0))
    df = spark.createDataFrame(data, "id long, k string, ts timestamp, v double")
    got = {r.id: (r.n, r.mean, r.sd) for r in trailing_stats(df, "k", "ts", "v", 3600).collect()}
    assert len(got) == len(data)
    for i, k, ts, _ in data:
        frame = [v for _, k2, t2, v in data if k2 == k and ts - dt.timedelta(hours=1) <= t2 < ts]
        n, mean, sd = got[i]
        assert n == len(frame)
        if not frame:
            assert mean is None and sd is None
            continue
        m = sum(frame) / len(frame)
        s = (sum((v - m) ** 2 for v in frame) / len(frame)) ** 0.5
        assert abs(mean - m) < 1e-9 and abs(sd - s) < 1e-6, (i, mean, m, sd, s)
        if len(set(frame)) == 1:
            assert sd == 0.0
