"""Hash trees of texts: equal roots mean equal texts, and branches that differ show where two versions were edited.

A text is cut into sections after blank lines, a section into paragraphs after line ends, and a paragraph into phrases of
up to three words.  The pieces joined give the text again.  A paragraph's hash covers its characters, a section's
the hashes of its paragraphs, and the root those of all sections.  Phrases carry short hashes, which tell how much of two
differing texts is alike.  Everything is one expression on the text column, so no row leaves the JVM or its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_END = r"(?<=\n\n)(?!\n|\z)"
PARAGRAPH_END = r"(?<=\n)(?!\z)"
#: Up to three words with the white space behind them; words without an end, as in some scripts, are cut after 32 signs.
PHRASE = r"(?:\S{1,32}+\s*+){1,3}+|\s++"


def _digest(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ""), 256)


def text_tree(text: Column) -> Column:
    """The hash tree of a text: ``root`` (hexadecimal SHA-256) and ``sections``, each with ``hash`` and ``paragraphs``.

    Null counts as empty.  An empty text has one section with one paragraph without phrases.
    """
    def paragraphs(section: Column) -> Column:
        return F.transform(F.split(section, PARAGRAPH_END), lambda p: F.struct(
            F.sha2(p, 256).alias("hash"),
            F.transform(F.regexp_extract_all(p, F.lit(PHRASE), F.lit(0)), lambda x: F.xxhash64(x)).alias("phrases")))

    sections = F.transform(
        F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_END), paragraphs),
        lambda found: F.struct(_digest(found["hash"]).alias("hash"), found.alias("paragraphs")))
    # Set into an array, the sections are named once and so built once.
    return F.transform(F.array(sections), lambda found: F.struct(
        _digest(found["hash"]).alias("root"), found.alias("sections")))[0]


def _phrases(tree: Column) -> Column:
    return F.flatten(F.flatten(tree["sections"]["paragraphs"])["phrases"])


def likeness(a: Column, b: Column) -> Column:
    """The share of phrases that two trees have in common, 0 to 1; exactly 1 for equal texts only.

    It is twice the number of different phrases in both over the sum of those in each, or the share of phrases that stand
    at the same place in both, if that is greater: a text that repeats few phrases keeps most of its places in an edit.
    """
    mine, other = _phrases(a), _phrases(b)
    one, two = F.array_distinct(mine), F.array_distinct(other)
    shared = 2 * F.size(F.array_intersect(mine, other)) / F.greatest(F.size(one) + F.size(two), F.lit(1))
    in_place = F.size(F.array_compact(F.zip_with(mine, other, lambda x, y: F.when(x == y, 1)))) / F.greatest(
        F.size(mine), F.size(other), F.lit(1))
    # Texts with the same phrases in another order are alike, but not equal.
    return F.when(a["root"] == b["root"], 1.0).otherwise(F.least(F.greatest(shared, in_place), F.lit(0.9999)))


def _first_difference(a: Column, b: Column) -> Column:
    return F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)


def first_change(a: Column, b: Column) -> Column:
    """Where ``b`` begins to differ from ``a``: ``section`` and ``paragraph`` within it, from 1; both 0 if they are equal.

    Only the branches under the first differing section are compared.
    """
    section = _first_difference(a["sections"]["hash"], b["sections"]["hash"]).cast("int")
    branch = lambda tree: F.coalesce(F.get(tree["sections"], section - 1)["paragraphs"]["hash"], F.array().cast("array<string>"))
    return F.struct(section.alias("section"), F.when(section == 0, 0).otherwise(
        _first_difference(branch(a), branch(b)).cast("int")).alias("paragraph"))


def compare_versions(rows: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike they are.

    ``rows`` has ``doc_id``, ``text``, ``edited`` and ``next``, some other text to compare with; further columns are ignored,
    nulls count as empty texts.  Each row gives one row: ``n_chars``, ``edited_sha256``, both roots, the likeness of the text
    to the edited and to the other one, and the section and paragraph where the edit begins.
    """
    texts = {c: F.coalesce(F.col(c), F.lit("")) for c in ("text", "edited", "next")}
    trees = rows.select("doc_id", F.length(texts["text"]).cast("long").alias("n_chars"),
                        F.sha2(texts["edited"], 256).alias("edited_sha256"),
                        *(text_tree(text).alias(name) for name, text in texts.items()))
    text, edited, other = F.col("text"), F.col("edited"), F.col("next")
    return trees.select(
        "doc_id", "n_chars", "edited_sha256", text["root"].alias("fingerprint"), edited["root"].alias("edited_fingerprint"),
        likeness(text, edited).alias("near_edited"), likeness(text, other).alias("near_next"),
        first_change(text, edited).alias("edit_begins"))
