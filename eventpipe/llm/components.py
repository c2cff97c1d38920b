"""Connected components of a large graph, as DataFrame joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``links`` (columns ``a``, ``b``: long).

    Alternates two steps until nothing changes: every node hands its larger neighbours to the smallest node
    that it knows, then every node hands its smaller neighbours to it.  The number of steps grows with the
    logarithm of a component's size.  Each step's links are written to the shared scratch folder, so a lost
    executor repeats one step at most.  Links to itself, repeated links and nulls are harmless; no links, no rows.
    """
    spark = links.sparkSession
    path = scratch_path(spark, "components")
    changed, step, state = True, 0, None
    links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).write.parquet(f"{path}/links")
    now = spark.read.parquet(f"{path}/links")
    while changed:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large.where("a <> b").distinct().write.parquet(f"{path}/{step}-large")
        now = spark.read.parquet(f"{path}/{step}-large")
        least = now.groupBy("a").agg(F.min("b").alias("root"))
        small = now.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("x"))
        small.select("x.*").where("a <> b").distinct().write.parquet(f"{path}/{step}-small")
        now = spark.read.parquet(f"{path}/{step}-small")
        found = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        changed, state, step = found != state, found, step + 1
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
