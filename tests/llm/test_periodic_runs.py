"""Repeated stretches of words against a search of all places and lags. The texts are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from eventpipe.llm import periodic_runs


def all_runs(words):
    """Longest stretches that repeat with each lag, without those that a smaller lag explains."""
    found, n = [], len(words)
    for lag in range(1, n // 3 + 1):
        i = 0
        while i + lag < n:
            end = i
            while end + lag < n and words[end] == words[end + lag]:
                end += 1
            length = end + lag - i
            if end > i and length >= max(24, 3 * lag) and not any(f[:2] == (i, length) for f in found):
                found.append((i, length, lag))
            i = max(end, i + 1)
    return sorted(found)


def looping_text(draw):
    words = []
    while len(words) < draw.randrange(1, 200):
        kinds = draw.choice([1, 2, 3, 50])
        if draw.random() < 0.5:
            words += [str(draw.randrange(kinds)) for _ in range(draw.randrange(1, 30))]
        else:
            words += ([str(draw.randrange(kinds)) for _ in range(draw.randrange(1, 12))] * 12)[:draw.randrange(1, 90)]
    return " ".join(words)


def test_runs_equal_brute_force():
    draw = random.Random(3)
    texts = [looping_text(draw) for _ in range(600)]
    found = periodic_runs.runs_of_texts(texts)
    assert [runs for runs, _ in found] == [all_runs(t.split()) for t in texts]
    assert sum(len(runs) for runs, _ in found) > 300


def test_long_texts_of_few_words():
    draw = random.Random(4)
    part = [draw.choice("ab") for _ in range(20_000)]
    (one, rest), (many, _) = periodic_runs.runs_of_texts(["a " * 100_000, " ".join(part * 4)])
    assert one == [(0, 100_000, 1)] and rest == b"a" and (0, 80_000, 20_000) in many


def test_report_of_odd_rows(spark):
    loop = "so it goes " * 10
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, f"Start {loop}\nend"), (4, f"Start {loop}\nend"), (5, "é " * 24), (None, "a " * 23),
            (6, "a " * 30 + "b c " * 15 + "d e f " * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"runs": F.lit(1), "collapsed": F.lit("x")})
    report = periodic_runs.run_report(docs).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    by_id = {r.doc_id: tuple(r)[1:] for r in report}
    none = (0, None, None, None, None, digest(""))
    assert len(report) == len(rows) and by_id[1] == by_id[2] == by_id[3] == (*none, digest(""))
    assert by_id[4] == (1, 1, 30, 3, 10_000, digest("1,30,3\n"), digest("Start so it goes end"))
    assert by_id[5] == (1, 0, 24, 1, 24_000, digest("0,24,1\n"), digest("é"))
    assert by_id[None] == (*none, digest(" ".join("a" * 23)))
    assert by_id[6][:5] == (3, 0, 30, 1, 30_000) and by_id[6][5] == digest("0,30,1\n30,30,2\n60,30,3\n")
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
    assert periodic_runs.with_runs(docs).columns == ["doc_id", "runs", "collapsed"]
