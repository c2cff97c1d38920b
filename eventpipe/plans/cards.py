"""Customer-card jobs: retention by cohort, product recommendations and misuse alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpipe.operators.recommend import recommend_items
from eventpipe.operators.windows import parse_duration
from eventpipe.plans import feeds
from eventpipe.plans.invoices import REWARD_RATE, deduplicated, millis_to_timestamp, reward_points
from eventpipe.session import checkpoint_root

#: Binary logarithm of the entries in a store's sketch of cards.
CARD_SKETCH = 14


def card_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of the cards first seen in a week that buy again in each later week.

    Weeks start on Monday, UTC.  Invoices whose time no timestamp can hold are left out.
    """
    week = F.to_date(F.date_trunc("week", millis_to_timestamp(F.col("CreatedTime"))))
    # One row per card and week, so a card's group is bounded by the number of weeks.
    visits = deduplicated(spark, base, "CustomerCardNo", "CreatedTime").select(
        "CustomerCardNo", week.alias("week")).where(
        F.col("CustomerCardNo").isNotNull() & F.col("week").isNotNull()).distinct()
    placed = visits.withColumn("cohort_week", F.min("week").over(Window.partitionBy("CustomerCardNo")))
    weeks = placed.groupBy("cohort_week", "week").agg(F.count("*").alias("cards"))
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("cards"))).over(Window.partitionBy("cohort_week"))
    return weeks.withColumn("cohort_size", size).select(
        "cohort_week", F.expr("CAST(datediff(week, cohort_week) / 7 AS INT)").alias("weeks_since"), "cards",
        "cohort_size", (F.col("cards") / F.col("cohort_size")).alias("retention"))


def card_product_recommendations(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Per card the ``n`` products it hasn't bought that are most like those it has.

    Two products are alike when many of the cards that bought one bought the other (cosine similarity).
    """
    item = F.explode(F.transform("InvoiceLineItems", lambda it: it["ItemCode"])).alias("item")
    bought = deduplicated(spark, base, "CustomerCardNo", "InvoiceLineItems").where(
        F.col("CustomerCardNo").isNotNull()).select(F.col("CustomerCardNo").alias("buyer"), item).where(
        F.col("item").isNotNull()).distinct()
    top = recommend_items(bought, n)
    return top.select(F.col("buyer").alias("CustomerCardNo"), "rank", F.col("item").alias("ItemCode"), "score")


def misuse_alerts(invoices: DataFrame, within: str = "60 minutes") -> DataFrame:
    """Pairs of a card's invoices at different stores at most ``within`` apart (batch or stream).

    Invoices without a card, store or time take no part.  Each invoice meets only those of its own and the next
    period of that length, so a busy card is spread over many tasks.
    """
    span = parse_duration(within) * 1000
    period = F.floor(F.col("CreatedTime") / F.lit(span))
    known = invoices.where(F.col("CustomerCardNo").isNotNull() & F.col("StoreID").isNotNull()
                           & F.col("CreatedTime").isNotNull())
    first = known.select("CustomerCardNo", F.col("InvoiceNumber").alias("first_invoice"),
                         F.col("StoreID").alias("first_store"), F.col("CreatedTime").alias("first_time"),
                         F.explode(F.array(period, period + 1)).alias("period"))
    second = known.select(F.col("CustomerCardNo").alias("card"), F.col("InvoiceNumber").alias("second_invoice"),
                          F.col("StoreID").alias("second_store"), F.col("CreatedTime").alias("second_time"),
                          period.alias("second_period"))
    apart = F.col("second_time") - F.col("first_time")
    later = (apart > 0) | ((apart == 0) & (F.col("second_invoice") > F.col("first_invoice")))
    pairs = first.join(second, (F.col("CustomerCardNo") == F.col("card")) & (F.col("period") == F.col("second_period"))
                       & (F.col("first_store") != F.col("second_store")) & later & (apart <= span))
    return pairs.select("CustomerCardNo", "first_invoice", "second_invoice", "first_store", "second_store",
                        F.floor(apart / F.lit(1000)).cast("bigint").alias("seconds_apart"))


def card_misuse_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Cards used at two different stores within an hour, which hints at a copied card."""
    return misuse_alerts(deduplicated(spark, base, "CustomerCardNo", "StoreID", "CreatedTime"))


def shared_cards(stores: DataFrame, blocks: int = 16) -> DataFrame:
    """For each two stores the estimated number of cards seen at both and at either.

    ``stores`` has ``StoreID`` and ``cards``, a theta sketch.  Stores are dealt into blocks, and each two blocks meet in a
    group of their own, so no task needs the sketches of all stores.
    """
    block, others = F.pmod(F.xxhash64("StoreID"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    a = stores.select(F.col("StoreID").alias("store_a"), F.col("cards").alias("cards_a"), block.alias("block_a"), others.alias("block_b"))
    b = stores.select(F.col("StoreID").alias("store_b"), F.col("cards").alias("cards_b"), block.alias("block_b"), others.alias("block_a"))
    pairs = a.join(b, ["block_a", "block_b"]).where(F.col("store_a") < F.col("store_b"))
    either = F.theta_sketch_estimate(F.theta_union("cards_a", "cards_b", CARD_SKETCH))
    shared = F.theta_sketch_estimate(F.theta_intersection("cards_a", "cards_b"))
    return pairs.select("store_a", "store_b", shared.alias("shared"), either.alias("either")).withColumn(
        "shared", F.least("shared", "either"))


def store_card_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How many customer cards each two stores share, from one sketch for each store.

    Counts are exact up to 16,384 cards of both stores together; beyond, errors are about 1 % of that number.
    """
    seen = feeds.invoices(spark, base).where(F.col("StoreID").isNotNull() & F.col("CustomerCardNo").isNotNull())
    # Sketches leave out empty texts, but not their hashes.
    sketches = seen.groupBy("StoreID").agg(F.theta_sketch_agg(F.xxhash64("CustomerCardNo"), CARD_SKETCH).alias("cards"))
    checkpoint_root(spark)
    return shared_cards(sketches.checkpoint(eager=True))


def reward_differences(invoices: DataFrame, tier: str = "PRIME", rate: str = REWARD_RATE) -> DataFrame:
    """Cards whose purchases, added up over all deliveries, differ from those over one delivery of each invoice.

    ``invoices`` are decoded invoice records.  The earliest record of an invoice number counts (ties: smaller ``record_id``),
    and every record without a number.  The records are narrowed and written once, as both sums read them.
    """
    value = lambda item: F.coalesce(item["TotalValue"].try_cast("decimal(18,2)"), F.lit(0))
    spent = F.aggregate("InvoiceLineItems", F.lit(0).cast("decimal(28,2)"), lambda sum, item: (sum + value(item)).cast("decimal(28,2)"))
    checkpoint_root(invoices.sparkSession)
    rows = invoices.select("InvoiceNumber", "logged_at", "record_id", "CustomerCardNo",
                           F.when(F.col("CustomerType") == tier, spent).alias("spent")).checkpoint(eager=True)
    numbered = F.col("InvoiceNumber").isNotNull()
    first = rows.where(numbered).groupBy("InvoiceNumber").agg(
        F.min(F.struct("logged_at", "record_id", "CustomerCardNo", "spent")).alias("first")).select("first.*")
    nothing = F.lit(None).cast("decimal(28,2)")
    due = first.unionByName(rows.where(~numbered), allowMissingColumns=True)
    both = rows.select("CustomerCardNo", F.col("spent").alias("published"), nothing.alias("due")).unionByName(
        due.select("CustomerCardNo", nothing.alias("published"), F.col("spent").alias("due")))
    sums = both.groupBy("CustomerCardNo").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("published", "due")))
    points = {c: F.coalesce(reward_points(F.col(c), rate), F.lit(0)) for c in ("published", "due")}
    return sums.where("published != due").select(
        "CustomerCardNo", F.col("published").cast("double").alias("published_purchase"), F.col("due").cast("double").alias("due_purchase"),
        points["published"].alias("published_points"), points["due"].alias("due_points"),
        F.try_subtract(points["due"], points["published"]).alias("correction"))


def rewards_correction(spark: SparkSession, base: str) -> DataFrame:
    """Cards whose published rewards count redelivered invoices again, and by how many points to correct them."""
    return reward_differences(feeds.invoices(spark, base))
