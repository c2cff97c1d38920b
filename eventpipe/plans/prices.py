"""Price levels of products over days, weeks and months, from summaries that are stored once a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.plans import feeds
from eventpipe.plans.invoices import millis_to_timestamp
from eventpipe.session import scratch_path

#: Size of a summary.  Ranks are then within 0.4 % of the number of prices, also after merging.
SUMMARY_SIZE = 1600


def daily_price_summaries(invoices: DataFrame) -> DataFrame:
    """One mergeable quantile summary of all prices for each product and UTC day: ``ItemCode``, ``day``, ``items``, ``prices``.

    ``invoices`` are decoded invoices.  Items without a code or a price, and invoices without a valid time, don't count.
    """
    day = F.to_date(millis_to_timestamp(F.col("CreatedTime")))
    items = invoices.select(day.alias("day"), F.inline("InvoiceLineItems")).where(
        F.col("day").isNotNull() & F.col("ItemCode").isNotNull() & F.col("ItemPrice").isNotNull())
    return items.groupBy("ItemCode", "day").agg(
        F.count("*").alias("items"), F.kll_sketch_agg_double("ItemPrice", SUMMARY_SIZE).alias("prices"))


def period_prices(summaries: DataFrame) -> DataFrame:
    """Number, median and 95th percentile of each product's prices per day, week (from Monday) and month."""
    periods = F.array(*(F.struct(F.lit(name).alias("period"), F.trunc("day", name).alias("period_start") if name != "day"
                                 else F.col("day").alias("period_start")) for name in ("day", "week", "month")))
    merged = summaries.select("ItemCode", "items", "prices", F.inline(periods)).groupBy("ItemCode", "period", "period_start").agg(
        F.sum("items").cast("bigint").alias("items"), F.kll_merge_agg_double("prices", SUMMARY_SIZE).alias("prices"))
    return merged.select("ItemCode", "period", "period_start", "items", *(
        F.kll_sketch_get_quantile_double("prices", F.lit(rank)).alias(name) for name, rank in (("p50", 0.5), ("p95", 0.95))))


def price_quantiles_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Price levels of all products; the feed is read once, for the daily summaries, and all periods come from these."""
    path = scratch_path(spark, "daily-prices")
    daily_price_summaries(feeds.invoices(spark, base)).write.parquet(path)
    return period_prices(spark.read.parquet(path))
