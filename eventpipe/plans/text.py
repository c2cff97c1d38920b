"""Text-feed jobs: token counts, folded word frequencies, sketches and repeated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.functions.text import folded_words, space_tokens
from eventpipe.operators.ranking import top_n_per_group
from eventpipe.operators.sketches import approx_distinct, heavy_hitters
from eventpipe.plans import feeds


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Running count of every single-space token (batch or stream; complete mode on a stream)."""
    return lines.select(F.explode(space_tokens(F.col(value))).alias("word")).groupBy("word").count()


def word_count_job(spark: SparkSession, base: str) -> DataFrame:
    return word_count(feeds.text_lines(spark, base))


def word_count_windowed(spark: SparkSession, base: str) -> DataFrame:
    """Token counts per hour of arrival."""
    lines = feeds.text_lines(spark, base)
    tokens = lines.select(F.date_trunc("hour", "received_at").alias("hour"),
                          F.explode(space_tokens(F.col("value"))).alias("word"))
    return tokens.groupBy("hour", "word").count()


def word_count_folded(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies ignoring case, surrounding punctuation, white-space runs and empty tokens."""
    lines = feeds.text_lines(spark, base)
    return lines.select(F.explode(folded_words(F.col("value"))).alias("word")).groupBy("word").count()


def top_words_daily(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent folded words per day of arrival."""
    lines = feeds.text_lines(spark, base)
    words = lines.select(F.to_date("received_at").alias("day"), F.explode(folded_words(F.col("value"))).alias("word"))
    counts = words.groupBy("day", "word").count()
    top = top_n_per_group(counts, ["day"], [F.col("count").desc(), F.col("word").asc()], n)
    return top.select("day", "rank", "word", "count")


def distinct_words_approx(spark: SparkSession, base: str) -> DataFrame:
    """Exact token count and approximate distinct raw tokens per day of arrival."""
    lines = feeds.text_lines(spark, base)
    tokens = lines.select(F.to_date("received_at").alias("day"), F.explode(space_tokens(F.col("value"))).alias("t"))
    return tokens.groupBy("day").agg(F.count("*").alias("tokens"), approx_distinct("t").alias("distinct_tokens"))


def heavy_hitter_words_approx(spark: SparkSession, base: str, share: float = 0.005) -> DataFrame:
    """Raw tokens making up at least ``share`` of all tokens, from one bounded-memory pass."""
    lines = feeds.text_lines(spark, base)
    tokens = lines.select(F.explode(space_tokens(F.col("value"))).alias("word"))
    return heavy_hitters(tokens, "word", share)


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Line texts received more than once, with the copy count and the first line id."""
    lines = feeds.text_lines(spark, base)
    return (lines.groupBy("value").agg(F.count("*").alias("copies"), F.min("line_id").alias("first_line_id"))
            .where(F.col("copies") >= 2))
