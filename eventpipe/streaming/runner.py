"""Running streaming queries: triggers, names and bounded runs."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def await_done(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query to finish (a bounded ``available_now`` run) and raise its failure, if any."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed") from None
    return query
