"""Validation: the first failed check of each record, in a fixed order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose failure condition is true, else null.

    Each check is ``(reason, failed)``; a null condition counts as passing.
    """
    expr = None
    for reason, failed in reversed(checks):
        expr = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(expr if expr is not None
                                                                                  else F.lit(None))
    return expr


def split_by_checks(df: DataFrame, checks: list[tuple[str, Column]],
                    reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """(clean rows, failing rows with ``reason``) from one evaluation of the checks."""
    tagged = df.withColumn(reason, first_failure(checks))
    return tagged.where(F.col(reason).isNull()).drop(reason), tagged.where(F.col(reason).isNotNull())
