"""Retail invoice jobs: validation, dedup, flattening, sales reports, baskets and rewards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpipe.functions import schemas
from eventpipe.functions.avro import decode_avro, encode_avro
from eventpipe.functions.decoding import decode_json
from eventpipe.functions.records import to_records
from eventpipe.operators.dedup import earliest_per_key
from eventpipe.operators.flatten import flatten_invoices
from eventpipe.operators.quarantine import first_failure
from eventpipe.operators.ranking import top_n_per_group
from eventpipe.operators.running import running_aggregates, time_chunk
from eventpipe.operators.sessions import gap_sessions
from eventpipe.operators.sketches import approx_distinct, approx_quantiles
from eventpipe.plans import feeds

LOYALTY_RATE = 0.2
REWARD_RATE = "0.2"
PERIOD_END = "2026-03-01 00:00:00"
# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999: the span a timestamp can hold.
MIN_MILLIS, MAX_MILLIS = -62135596800000, 253402300799999


def millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp; null outside the representable years."""
    return F.when(millis.between(MIN_MILLIS, MAX_MILLIS), F.timestamp_millis(millis))


def flat_items(invoices: DataFrame, with_card: bool = False) -> DataFrame:
    """One row per line item of decoded invoices (the flat layout)."""
    return flatten_invoices(invoices, with_card=with_card)


def deduplicated(spark: SparkSession, base: str, *fields: str) -> DataFrame:
    """The named fields of one invoice per distinct InvoiceNumber: its earliest-logged record (ties: smaller record_id).

    Only these fields are decoded and shuffled.
    """
    decoded = feeds.invoices(spark, base).where(F.col("InvoiceNumber").isNotNull()).select(
        "InvoiceNumber", "logged_at", "record_id", *fields)
    return earliest_per_key(decoded, "InvoiceNumber", order=("logged_at", "record_id"))


def invoice_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Redelivered invoices collapsed to their earliest delivery, with the number of copies."""
    decoded = feeds.invoices(spark, base).where(F.col("InvoiceNumber").isNotNull()).select(
        "InvoiceNumber", "record_id", "logged_at")
    return earliest_per_key(decoded, "InvoiceNumber", order=("logged_at", "record_id"))


def invoice_checks() -> list[tuple[str, Column]]:
    """Validation of a decoded invoice, in order; the first failure is the reason."""
    return [
        ("not_object", ~F.col(feeds.OBJECT_FLAG)),
        ("no_number", F.col("InvoiceNumber").isNull() | (F.col("InvoiceNumber") == "")),
        ("no_time", F.col("CreatedTime").isNull()),
        ("no_items", F.coalesce(F.size("InvoiceLineItems") <= 0, F.lit(True))),
        ("no_total", F.col("TotalAmount").isNull()),
    ]


def invoice_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Invoice records unusable for sales and rewards, with the first failed check."""
    tagged = feeds.invoices(spark, base).withColumn("reason", first_failure(invoice_checks()))
    return tagged.where(F.col("reason").isNotNull()).select("record_id", "logged_at", "reason")


def invoice_total_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Invoices whose stated total or item count disagrees with their line items."""
    inv = deduplicated(spark, base, "TotalAmount", "NumberOfItems", "InvoiceLineItems").where(
        F.col("InvoiceLineItems").isNotNull())
    items_total = F.aggregate("InvoiceLineItems", F.lit(0.0).cast("double"),
                              lambda acc, it: acc + F.coalesce(it["TotalValue"], F.lit(0.0)))
    checked = inv.select("InvoiceNumber", "TotalAmount", items_total.alias("items_total"), "NumberOfItems",
                         F.size("InvoiceLineItems").alias("item_count"))
    bad = (F.col("TotalAmount").isNull() | (F.abs(F.col("TotalAmount") - F.col("items_total")) > 0.005)
           | F.col("NumberOfItems").isNull() | (F.col("NumberOfItems") != F.col("item_count")))
    return checked.where(bad)


def store_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Invoices and revenue per store per UTC day."""
    inv = deduplicated(spark, base, "StoreID", "CreatedTime", "TotalAmount").where(F.col("CreatedTime").isNotNull())
    return (inv.groupBy("StoreID", F.to_date(millis_to_timestamp(F.col("CreatedTime"))).alias("day"))
            .agg(F.count("*").alias("invoices"), F.sum("TotalAmount").alias("revenue")))


def top_items_by_state(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` line items with the highest sales value in each delivery state."""
    items = deduplicated(spark, base, "DeliveryAddress", "InvoiceLineItems").select(
        "DeliveryAddress.State", F.inline("InvoiceLineItems")).where(F.col("State").isNotNull() & F.col("ItemCode").isNotNull())
    # Exact sums: equal totals rank by code, in whatever order the items are added.
    total = F.sum(F.col("TotalValue").try_cast("decimal(28,6)")).cast("double")
    value = items.groupBy("State", "ItemCode").agg(F.coalesce(total, F.lit(0.0)).alias("value"))
    top = top_n_per_group(value, ["State"], [F.col("value").desc(), F.col("ItemCode").asc()], n)
    return top.select("State", "rank", "ItemCode", "value")


def payment_mix_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Invoices per store by payment method, one column per method plus ``other``."""
    inv = deduplicated(spark, base, "StoreID", "PaymentMethod")
    methods = {"card": "CARD", "cash": "CASH", "upi": "UPI"}
    counts = [F.count(F.when(F.col("PaymentMethod") == v, 1)).alias(k) for k, v in methods.items()]
    other = F.count(F.when(~F.coalesce(F.col("PaymentMethod").isin(*methods.values()), F.lit(False)), 1))
    return inv.groupBy("StoreID").agg(*counts, other.alias("other"))


def normalised_city(city: Column) -> Column:
    """City without surrounding Unicode white space, lower-cased."""
    return F.lower(F.regexp_replace(city, r"(?U)^\s+|\s+$", ""))


def deliveries_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Home deliveries and their value per city, matching city names regardless of case and padding."""
    inv = deduplicated(spark, base, "DeliveryType", "DeliveryAddress", "TotalAmount").where(
        (F.col("DeliveryType") == "HOME-DELIVERY") & F.col("DeliveryAddress.City").isNotNull())
    cities = inv.select(normalised_city(F.col("DeliveryAddress.City")).alias("city"), "TotalAmount").where(
        F.col("city") != "")
    return cities.groupBy("city").agg(F.count("*").alias("deliveries"), F.sum("TotalAmount").alias("value"))


def _carded(spark: SparkSession, base: str) -> DataFrame:
    inv = deduplicated(spark, base, "CustomerCardNo", "CreatedTime", "TotalAmount").where(
        F.col("CustomerCardNo").isNotNull() & F.col("CreatedTime").isNotNull())
    return inv.withColumn("created_ts", millis_to_timestamp(F.col("CreatedTime")))


def card_rfm(spark: SparkSession, base: str) -> DataFrame:
    """Recency (days before the period end), frequency and spend per card."""
    per_card = _carded(spark, base).groupBy("CustomerCardNo").agg(
        F.max("created_ts").alias("last_purchase"), F.count("*").alias("invoices"),
        F.sum("TotalAmount").alias("spend"))
    age_us = F.unix_micros(F.to_timestamp(F.lit(PERIOD_END))) - F.unix_micros("last_purchase")
    recency = F.floor(age_us / F.lit(86_400 * 1_000_000)).cast("int")
    return per_card.select("CustomerCardNo", "last_purchase", recency.alias("recency_days"), "invoices", "spend")


def card_running_spend(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative spend of each card after each of its invoices, in time order."""
    inv = _carded(spark, base).select("CustomerCardNo", "InvoiceNumber", "CreatedTime", "created_ts",
                                      F.coalesce(F.col("TotalAmount"), F.lit(0.0)).alias("_amount"),
                                      F.lit(1).alias("_one"))
    order = ["CreatedTime", "InvoiceNumber"]
    chunk = time_chunk("created_ts")
    out = running_aggregates(inv, {"running_spend": ("_amount", "sum"), "seq": ("_one", "sum")},
                             ["CustomerCardNo"], order, chunk)
    return out.select("CustomerCardNo", "InvoiceNumber", "CreatedTime", F.col("seq").cast("int"), "running_spend")


def basket_item_pairs(spark: SparkSession, base: str, min_invoices: int = 5) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_invoices`` invoices.

    A-priori pruning first: a pair can only qualify if both products do, so
    each basket is reduced to its frequent products before its pairs are
    listed.  Pairs are listed within one basket only, so the work per basket
    is bounded by its size.
    """
    inv = deduplicated(spark, base, "InvoiceLineItems").select(
        "InvoiceNumber",
        F.array_distinct(F.filter(F.transform("InvoiceLineItems", lambda it: it["ItemCode"]),
                                  lambda c: c.isNotNull())).alias("items"))
    singles = inv.select("InvoiceNumber", F.explode("items").alias("item"))
    frequent = singles.groupBy("item").agg(F.count("*").alias("_n")).where(F.col("_n") >= min_invoices)
    kept = singles.join(frequent.select("item"), "item", "left_semi")
    baskets = kept.groupBy("InvoiceNumber").agg(F.array_sort(F.collect_list("item")).alias("items"))
    # The products are sorted, so each is paired with those after it.
    placed = baskets.select("items", F.posexplode("items").alias("at", "item_a"))
    pairs = placed.select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
    return (pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("invoices"))
            .where(F.col("invoices") >= min_invoices))


def card_purchase_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Shopping sessions per card, split by ``gap_minutes`` or more without a purchase."""
    gap = gap_minutes * 60
    sessions = gap_sessions(_carded(spark, base), ["CustomerCardNo"], "created_ts", gap, tiebreak=["InvoiceNumber"])
    return (sessions.groupBy("CustomerCardNo", "session_no")
            .agg(F.min("created_ts").alias("session_start"),
                 (F.max("created_ts") + F.make_dt_interval(secs=F.lit(gap))).alias("session_end"),
                 F.count("*").alias("invoices"), F.sum("TotalAmount").alias("spend"))
            .drop("session_no"))


def store_distinct_cards_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of different cards per store per day (a mergeable HLL sketch per group)."""
    inv = feeds.invoices(spark, base).where(F.col("StoreID").isNotNull() & F.col("CustomerCardNo").isNotNull()
                                            & F.col("CreatedTime").isNotNull())
    return (inv.groupBy("StoreID", F.to_date(millis_to_timestamp(F.col("CreatedTime"))).alias("day"))
            .agg(approx_distinct("CustomerCardNo").alias("cards")))


def item_price_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 95th percentile selling price per product, over every delivered item."""
    items = flat_items(feeds.invoices(spark, base)).where(F.col("ItemCode").isNotNull()
                                                          & F.col("ItemPrice").isNotNull())
    return (items.groupBy("ItemCode").agg(F.count("*").alias("items"),
                                          approx_quantiles("ItemPrice", [0.5, 0.95]).alias("_q"))
            .select("ItemCode", "items", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def lag_seconds(arrival: Column, event_millis: Column) -> Column:
    """Whole seconds from an epoch-millisecond event time to the arrival time, rounded down."""
    diff = F.unix_micros(arrival).cast("decimal(24,0)") - event_millis.cast("decimal(24,0)") * 1000
    return F.floor(diff / F.lit(1_000_000)).cast("bigint")


def invoice_late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per store: records, those over 30 minutes late, and the greatest lag in seconds."""
    inv = feeds.invoices(spark, base).where(F.col("CreatedTime").isNotNull())
    lagged = inv.select("StoreID", lag_seconds(F.col("logged_at"), F.col("CreatedTime")).alias("lag"))
    return lagged.groupBy("StoreID").agg(F.count("*").alias("records"),
                                         F.count(F.when(F.col("lag") > 1800, 1)).alias("late_30m"),
                                         F.max("lag").alias("max_lag_s"))


# ---- pipelines: flattening, notifications, Avro items and rewards ----

def invoice_flatten_topic(spark: SparkSession, base: str) -> DataFrame:
    """Every invoice record of the topic, decoded with the fixed schema, as flat line items."""
    return flat_items(feeds.invoices(spark, base))


def flatten_invoice_lines(lines: DataFrame, value: str = "value",
                          schema: T.StructType | None = None) -> DataFrame:
    """Flat line items from JSON-lines text (batch or stream); ItemQty is bigint as in file inference.

    Lines are decoded one by one, so a bracketed array or a broken line gives
    no row instead of being expanded or guessed at.
    """
    schema = schema or schemas.invoice(T.LongType())
    docs = lines.select(F.inline(F.array(decode_json(F.col(value), schema))))
    return flat_items(docs)


def loyalty_notifications(invoices: DataFrame, rate: float = LOYALTY_RATE) -> DataFrame:
    """One (key, value) notification per invoice record: card, total and points earned."""
    points = (F.col("TotalAmount") * F.lit(rate)).alias("EarnedLoyaltyPoints")
    return to_records(invoices, "InvoiceNumber", [F.col("CustomerCardNo"), F.col("TotalAmount"), points])


def loyalty_notifications_job(spark: SparkSession, base: str) -> DataFrame:
    return loyalty_notifications(feeds.invoices(spark, base))


def flat_item_messages(invoices: DataFrame) -> DataFrame:
    """One Avro message per line item, keyed by invoice number, with the card number added."""
    items = flat_items(invoices, with_card=True)
    return encode_avro(items, schemas.FLAT_ITEM_AVRO, key="InvoiceNumber")


def invoice_flatten_avro(spark: SparkSession, base: str) -> DataFrame:
    return flat_item_messages(feeds.invoices(spark, base))


def decode_flat_items(messages: DataFrame) -> DataFrame:
    """Typed flat items from their Avro messages; a corrupt record fails the job."""
    return decode_avro(messages, schemas.FLAT_ITEM_AVRO)


def flat_items_avro_decode(spark: SparkSession, base: str) -> DataFrame:
    return decode_flat_items(invoice_flatten_avro(spark, base))


def reward_points(total: Column, rate: str = REWARD_RATE) -> Column:
    """Points for a decimal amount: the exact product, truncated toward zero; null beyond the int range."""
    return (total * F.lit(rate).cast("decimal(3,2)")).try_cast("int")


def customer_rewards(items: DataFrame, tier: str = "PRIME", rate: str = REWARD_RATE) -> DataFrame:
    """Lifetime spend and reward points per card of ``tier``, from flat items (batch or stream).

    Each item's TotalValue is rounded half-up to cents and summed exactly as a
    decimal; points are the exact product with ``rate``, truncated toward zero.
    A value beyond 16 digits before the point counts as null, and so do points
    beyond the int range.
    """
    kept = items.where(F.col("CustomerType") == F.lit(tier))
    cents = F.col("TotalValue").try_cast("decimal(18,2)")
    totals = kept.groupBy("CustomerCardNo").agg(F.sum(cents).alias("_total"))
    return totals.select("CustomerCardNo", F.col("_total").cast("double").alias("TotalPurchase"),
                         reward_points(F.col("_total"), rate).alias("AggregatedRewards"))


def customer_rewards_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_rewards(decode_flat_items(invoice_flatten_avro(spark, base)))


def reward_messages(rewards: DataFrame) -> DataFrame:
    """Reward rows as Avro messages keyed by card number."""
    return encode_avro(rewards, schemas.REWARD_AVRO, key="CustomerCardNo")
