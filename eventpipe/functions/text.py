"""Tokenising text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Split on the single space character only.

    Leading, trailing and doubled spaces give empty tokens, and an empty line
    gives one empty token; tabs stay inside tokens.
    """
    return F.split(line, " ", -1)


# Characters that are Unicode letters or numbers; everything else is trimmed
# from both ends of a token before folding.
_EDGE = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def folded_words(line: Column) -> Column:
    """Words split on runs of Unicode white space, edge punctuation removed, lower-cased.

    Tokens that become empty are dropped, so the result holds only words.
    """
    tokens = F.split(line, r"(?U)\s+", -1)
    cleaned = F.transform(tokens, lambda t: F.lower(F.regexp_replace(t, _EDGE, "")))
    return F.filter(cleaned, lambda w: F.length(w) > 0)
