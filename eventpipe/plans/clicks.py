"""Ad jobs: click attribution by time-range join, click-through rates and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.operators.dedup import earliest_per_key
from eventpipe.operators.joins import interval_join, plain_key, spread_nulls
from eventpipe.operators.sketches import approx_quantiles
from eventpipe.plans import feeds

WITHIN = "15 minutes"


def attribute_clicks(impressions: DataFrame, clicks: DataFrame, within: str = WITHIN) -> DataFrame:
    """Each timed impression with every click 0..``within`` after it, or one row with a null ClickTime."""
    imp = impressions.where(F.col("event_time").isNotNull()).select(
        "ImpressionID", "Campaigner", F.col("event_time").alias("ImpressionTime"),
        F.col("record_id").alias("impression_record"))
    clk = clicks.where(F.col("event_time").isNotNull() & F.col("ImpressionID").isNotNull()).select(
        "ImpressionID", F.col("event_time").alias("ClickTime"), F.col("record_id").alias("click_record"))
    return interval_join(imp, clk, "ImpressionID", "ImpressionTime", "ClickTime", within)


def click_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Impressions with their clicks within 15 minutes, or unclicked."""
    joined = attribute_clicks(feeds.impressions(spark, base), feeds.clicks(spark, base))
    return joined.select("ImpressionID", "Campaigner", "ImpressionTime", "ClickTime")


def campaign_ctr_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Impressions, clicked impressions and click-through rate per campaigner per hour."""
    joined = attribute_clicks(feeds.impressions(spark, base), feeds.clicks(spark, base))
    per_impression = joined.groupBy("impression_record", "Campaigner", "ImpressionTime").agg(
        F.count("ClickTime").alias("_clicks"))
    hourly = per_impression.groupBy("Campaigner", F.date_trunc("hour", "ImpressionTime").alias("hour")).agg(
        F.count("*").alias("impressions"), F.count(F.when(F.col("_clicks") > 0, 1)).alias("clicked"))
    return hourly.withColumn("ctr", F.col("clicked") / F.col("impressions"))


def orphan_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Decodable clicks that no timed impression with the same id accounts for within 15 minutes."""
    clicks = feeds.clicks(spark, base).where(F.col(feeds.OBJECT_FLAG))
    imps = feeds.impressions(spark, base)
    timed = imps.where(F.col("event_time").isNotNull() & F.col("ImpressionID").isNotNull()).select(
        "ImpressionID", F.col("event_time").alias("_its"))
    unmatched = interval_join(clicks, timed, "ImpressionID", "event_time", "_its", WITHIN, "left_anti", right_first=True)
    ids = imps.where(F.col("ImpressionID").isNotNull()).select(F.col("ImpressionID").alias("_known")).distinct()
    tagged = unmatched.join(ids, spread_nulls(unmatched["ImpressionID"], unmatched["record_id"]) == plain_key(ids["_known"]), "left")
    reason = (F.when(F.col("ImpressionID").isNull(), "null_id").when(F.col("event_time").isNull(), "bad_time")
              .when(F.col("_known").isNull(), "no_impression").otherwise("out_of_range"))
    return tagged.select("record_id", "ImpressionID", F.col("event_time").alias("ClickTime"), reason.alias("reason"))


def first_clicks(spark: SparkSession, base: str) -> DataFrame:
    imps = feeds.impressions(spark, base).where(F.col("ImpressionID").isNotNull() & F.col("event_time").isNotNull())
    first = earliest_per_key(imps.select("ImpressionID", "Campaigner", "event_time", "logged_at", "record_id"),
                             "ImpressionID", order=("logged_at", "record_id"), copies=None)
    first = first.withColumn("event_time", F.col("event_time")).drop("logged_at")
    joined = attribute_clicks(first, feeds.clicks(spark, base))
    agg = joined.groupBy("ImpressionID", "Campaigner", "ImpressionTime").agg(
        F.min("ClickTime").alias("first_click"), F.count("ClickTime").alias("clicks"))
    seconds = (F.unix_micros("first_click") - F.unix_micros("ImpressionTime")) / F.lit(1_000_000)
    return agg.withColumn("seconds_to_click", F.floor(seconds).cast("bigint"))


def first_click_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct impression: its first click within 15 minutes, the click count and time to click."""
    return first_clicks(spark, base).select("ImpressionID", "Campaigner", "ImpressionTime", "first_click",
                                            "clicks", "seconds_to_click")


def time_to_click_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile seconds from impression to first click per campaigner."""
    firsts = first_clicks(spark, base).where(F.col("seconds_to_click").isNotNull())
    return (firsts.groupBy("Campaigner").agg(F.count("*").alias("n"),
                                             approx_quantiles("seconds_to_click", [0.5, 0.9]).alias("_q"))
            .select("Campaigner", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def duplicate_impressions(spark: SparkSession, base: str) -> DataFrame:
    """Impression ids delivered more than once, with copy count, first/last arrival and content equality."""
    imps = feeds.impressions(spark, base).where(F.col("ImpressionID").isNotNull())
    grouped = imps.groupBy("ImpressionID").agg(
        F.count("*").alias("copies"), F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
        (F.min(F.coalesce(F.col("payload"), F.lit(""))) == F.max(F.coalesce(F.col("payload"), F.lit(""))))
        .alias("same_content"))
    return grouped.where(F.col("copies") >= 2).select("ImpressionID", "copies", "first_logged", "last_logged",
                                                      "same_content")
