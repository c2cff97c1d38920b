"""Hash trees of made-up texts."""

import hashlib

import pytest
from pyspark.sql import functions as F

from eventpipe.llm import hash_tree

TEXT = "# One\nfirst words here\nsecond line\n\n\n# Two\nmore of it, and an end"
TEXTS = [None, "", " ", "\n", "\n\n", "a", "a\n", "\na", TEXT, TEXT + "\n", TEXT + " ", TEXT.replace("second", "third"),
         TEXT.replace("\n\n\n", "\n\n"), "wörter ohne ende" * 500, "x" * 100_000, "buy now " * 300]


@pytest.fixture(scope="module")
def trees(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "n int, text string")
    return {r.n: r.tree for r in rows.select("n", hash_tree.text_tree(F.col("text")).alias("tree")).collect()}


def test_roots_are_equal_for_equal_texts_only(trees):
    assert trees[0].root == trees[1].root
    assert len({t.root for t in trees.values()}) == len(TEXTS) - 1


def test_hashes_cover_the_branches_below(trees):
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    sections = [["# One\n", "first words here\n", "second line\n", "\n", "\n"], ["# Two\n", "more of it, and an end"]]
    hashes = [digest("".join(map(digest, s))) for s in sections]
    assert [s.hash for s in trees[8].sections] == hashes and trees[8].root == digest("".join(hashes))
    assert [len(p.phrases) for p in trees[8].sections[1].paragraphs] == [1, 2]


def compared(spark, pairs):
    rows = spark.createDataFrame([(n, a, b, c) for n, (a, b, c) in enumerate(pairs)], "doc_id long, text string, edited string, next string")
    return hash_tree.compare_versions(rows.withColumn("root", F.lit(1))).orderBy("doc_id").collect()


def test_edits_are_located_and_measured(spark):
    story = "\n".join(f"line {i} tells of ship {i * 7} and port {i * 11}" for i in range(40))
    rows = compared(spark, [
        (TEXT, TEXT.replace("second", "third"), story), (TEXT, TEXT + "\nnew", ""), (TEXT, TEXT, None), (None, "", "x"),
        (story, story.replace("ship 140 ", "boat 140 "), story[::-1]), ("buy now " * 300, "buy now " * 225 + story[:600], "sell"),
        ("one two three four five six", "four five six one two three", "")])
    assert [tuple(r.edit_begins) for r in rows[:5]] == [(1, 3), (2, 2), (0, 0), (0, 0), (1, 21)]
    assert rows[2].near_edited == rows[3].near_edited == 1 and rows[2].near_next == rows[3].near_next == 0
    assert 0.95 < rows[4].near_edited < 1 and rows[4].near_next == 0
    assert rows[5].near_edited > 0.7 and rows[6].near_edited < 1
    assert rows[0].edited_sha256 == hashlib.sha256(TEXT.replace("second", "third").encode()).hexdigest()
    assert rows[3].n_chars == 0 and compared(spark, []) == []
