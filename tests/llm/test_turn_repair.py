"""Repairs of made-up conversations against all possible edits."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from eventpipe.llm import turn_repair

VALID = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """Cost and edits of the best repair, by trying every way to edit ``(initial, deleted, truncated)`` turns."""
    options = []
    for initial, deleted, truncated in turns:
        own = [("D", "", 3)]
        if not deleted:
            own += [("K", initial, truncated), ("R", "u", 2 + truncated), ("R", "a", 2 + truncated)]
        options.append(own)
    found = []
    for chosen in itertools.product(*options):
        for inserts in itertools.product(["", "u", "a"], repeat=len(turns) + 1):
            roles = inserts[0] + "".join(role + new for (_, role, _), new in zip(chosen, inserts[1:], strict=True))
            if VALID.fullmatch(roles):
                edits = "I" * bool(inserts[0]) + "".join(
                    edit + "I" * bool(new) for (edit, _, _), new in zip(chosen, inserts[1:], strict=True))
                found.append((sum(c for *_, c in chosen) + 2 * sum(map(bool, inserts)), edits))
    return min(found)


def repaired(turns):
    repair = turn_repair.Repair()
    for turn in turns:
        repair.add(*turn)
    return repair.end()


def test_repairs_equal_all_possible_edits():
    draw = random.Random(7)
    for _ in range(150):
        turns = [(draw.choice(["u", "a", "u", "a", "s", "x"]), draw.random() < 0.15, draw.random() < 0.2)
                 for _ in range(draw.randrange(0, 5))]
        assert repaired(turns) == cheapest(turns), turns


def test_undecided_edits_alone_are_remembered(monkeypatch):
    turns = [("ua"[i % 2], i % 97 == 0, i % 31 == 0) for i in range(20_000)]
    repair, most = turn_repair.Repair(), 0
    for turn in turns:
        repair.add(*turn)
        most = max(most, repair.nodes)
    assert most < 300 and len(repair.end()[1].replace("I", "")) == len(turns)
    # Of user turns alone two survivors never meet; short limits must not change the result.
    alone = [("u", False, False)] * 3001
    want = repaired(alone)
    monkeypatch.setattr(turn_repair, "MOST_NODES", 50)
    assert repaired(alone) == want and want[0] == 3002


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello there"), (1, 2, "assistant", "Hi!"), (1, 5, "user", "Bye."),
            (2, None, None, None), (2, 3, "user", "Why?"), (2, 3, "user", "Why?"), (2, 4, "assistant", " \t"), (2, 6, "user", "Why?"),
            (3, 1, "assistant", "A lone answer."), (None, 1, "user", "No number."), (None, 4, "user", "No number."),
            (5, None, "user", "Twice."), (5, 1, "user", "Twice."), (5, 2, "assistant", "Once.")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns(
        {"kind": F.lit("x"), "edits": F.lit(1)}).repartition(3)


def test_report_of_odd_rows(spark, turns):
    ids = turns.select("conv_id").union(spark.createDataFrame([(4,)], "conv_id long"))
    rows = turn_repair.repair_report(turns, ids).collect()
    found = {r.conv_id: tuple(r)[1:-1] for r in rows}
    assert len(rows) == 6 and found == {
        1: (2, 0, 0, 1, 0, 3, "KKKKI"), 2: (1, 2, 2, 0, 2, 14, "DKDDDI"), 3: (0, 0, 0, 0, 0, 2, "IK"), 4: (0, 0, 0, 0, 0, 0, ""),
        5: (0, 0, 1, 0, 1, 3, "KDK"), None: (2, 0, 1, 0, 1, 5, "KDI")}
    digest = {r.conv_id: r.repaired_sha256 for r in rows}
    assert digest[3] == hashlib.sha256(b"user:\nassistant:A lone answer.").hexdigest()
    assert digest[4] == hashlib.sha256(b"").hexdigest()


def test_repaired_turns(turns):
    plans = turn_repair.plan_repairs(turns)
    rows = turn_repair.apply_repairs(turns, plans).where("conv_id in (2, 5)").orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in rows] == [(2, 0, "user", "Why?"), (2, 1, "assistant", ""), (5, 0, "user", "Twice."), (5, 1, "assistant", "Once.")]
    assert turn_repair.repair_report(turns.limit(0), turns.limit(0)).count() == 0
