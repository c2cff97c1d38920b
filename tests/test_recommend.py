"""Recommendations against a plain calculation, for catalogues that fit into one matrix and larger ones."""

from __future__ import annotations

import random
from math import sqrt

import pytest

from eventpipe.operators.recommend import recommend_items


def expected(pairs: set[tuple[str, str]], n: int) -> list[tuple[str, int, str, float]]:
    owners: dict[str, set[str]] = {}
    for buyer, item in pairs:
        owners.setdefault(item, set()).add(buyer)
    alike = lambda a, b: len(owners[a] & owners[b]) / sqrt(len(owners[a]) * len(owners[b]))
    out = []
    for buyer in sorted({b for b, _ in pairs}):
        held = {i for b, i in pairs if b == buyer}
        scores = sorted((-round(sum(alike(i, h) for h in held), 6), i) for i in owners.keys() - held)
        out += [(buyer, rank, item, -score) for rank, (score, item) in enumerate(scores[:n], 1) if score < 0]
    return out


@pytest.mark.parametrize("matrix_items", [100, 3])
def test_recommendations_equal_a_plain_calculation(spark, matrix_items):
    # Made-up purchases: a busy buyer, one with a single rare item, equal scores, and codes outside ASCII.
    draw = random.Random(4)
    pairs = {(f"c{draw.randrange(12)}", f"i{draw.randrange(9)}") for _ in range(50)}
    pairs |= {("all", f"i{k}") for k in range(8)} | {("alone", "rare")} | {("c1", "é"), ("c1", "z"), ("c2", "é"), ("c2", "z")}
    got = recommend_items(spark.createDataFrame(sorted(pairs), "buyer string, item string"), 3, matrix_items).collect()
    want = expected(pairs, 3)
    assert sorted(tuple(r)[:3] for r in got) == [w[:3] for w in want]
    assert [r.score for r in sorted(got)] == pytest.approx([w[3] for w in want], abs=1e-9)
    assert "alone" not in {r.buyer for r in got}


def test_no_purchases_give_no_recommendations(spark):
    assert recommend_items(spark.createDataFrame([], "buyer string, item string"), 3).collect() == []
