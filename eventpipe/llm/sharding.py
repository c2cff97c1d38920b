"""Contiguous shards of nearly equal byte size, by prefix sums over all rows.

The rows are range-partitioned in their order and written once.  One total per partition gives each partition the
bytes before it; adding the running sum inside the partition places every row on one global byte axis, which is cut at
equal targets.  No step gathers more than one row per partition, and only narrow columns are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpipe.session import scratch_path
from eventpipe.sources.tables import read_table


def balanced_shards(rows: DataFrame, order: str, size: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1, rising with ``order``) and ``slot`` (position in the shard).

    A row belongs to the shard in which the middle of its bytes lies, so a shard misses its equal share by no more than
    one row's size at either end.  ``size`` must not be negative; null counts as 0.  Nulls in ``order`` come first, and
    rows with equal values follow one another in any fixed order, however many there are.  An empty table gives an
    empty result.  ``rows`` may have any other columns, except ``shard`` and ``slot``, which are replaced.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "sharding")
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    row = F.struct(*kept)
    # The row number splits a value of the order column that very many rows share.
    (rows.select(row.alias("row"), F.col(order).alias("key"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("bytes"),
                 F.monotonically_increasing_id().alias("tie"))
     .repartitionByRange("key", "tie").select("*", F.spark_partition_id().alias("part")).write.parquet(path))
    ordered = spark.read.parquet(path)

    by_part = Window.orderBy("part")
    parts = ordered.groupBy("part").agg(F.sum("bytes").alias("n")).select(
        "part", (F.sum("n").over(by_part) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("part").orderBy("key", "tie")
    middle = 2 * (F.col("before") + F.sum("bytes").over(inside)) - F.col("bytes")
    # Whole numbers of any size: a decimal doesn't overflow at many petabytes.
    target = F.floor(middle.cast("decimal(30,0)") * shards / F.greatest(2 * F.col("total"), F.lit(1)))
    placed = ordered.join(parts, "part").withColumn("shard", F.least(target.cast("int"), F.lit(shards - 1)))

    # Rows before each shard's part of a partition: a few rows per partition.
    counts = placed.groupBy("part", "shard").agg(F.count("*").alias("n"))
    firsts = counts.select("part", "shard", (F.sum("n").over(Window.partitionBy("shard").orderBy("part"))
                                             - F.col("n")).alias("first"))
    within = Window.partitionBy("part", "shard").orderBy("key", "tie")
    return placed.join(firsts, ["part", "shard"]).select(
        "row.*", "shard", (F.col("first") + F.row_number().over(within) - 1).alias("slot"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents of a data folder in eight contiguous shards of nearly equal UTF-8 bytes, one added per document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return balanced_shards(docs, "doc_id", "size", 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
