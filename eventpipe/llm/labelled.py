"""Labelled documents for training and measuring text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[list[str], np.ndarray]:
    """Whole texts and 0/1 labels of at most ``most`` rows of each class, drawn evenly by a hash of ``doc_id``.

    Rows that are held out, have a null label or id, or no document take no part.  Only the drawn ids are broadcast, so
    the bound on rows also bounds what is sent.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("y")).where(
        F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    draw = lambda y: usable.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    drawn = F.broadcast(draw(0).union(draw(1)))
    rows = docs.select("doc_id", "text").join(drawn, "doc_id").select("doc_id", "text", "y").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    return [r.text or "" for r in rows], np.array([r.y for r in rows], dtype=np.int64)
