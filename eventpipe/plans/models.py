"""Learned models over the feeds: forecasts, propensity, segments, anomaly scores and click-through.

Per-group models (one per store or sensor) are fitted with closed-form
aggregates, so each group costs a few sums in a hash aggregation however
many groups there are.  Cross-group models use Spark MLlib estimators,
which train over the partitioned data.  Train and test rows are split by a
hash of the entity id, so a rerun gives the same split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, Imputer, OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.plans import clicks, feeds, invoices
from eventpipe.session import checkpoint_root


def _materialised(df: DataFrame) -> DataFrame:
    """The feature table written once to the shared checkpoint folder.

    Each pipeline stage that is fitted, the model's passes and the final
    scoring read this copy instead of decoding and aggregating the feeds
    again, and a lost executor re-reads it rather than replaying the decode.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _split(col: str, test_share: float = 0.2):
    """'test' for a fixed hash-chosen share of ids, else 'train'."""
    return F.when(F.pmod(F.xxhash64(F.col(col)), F.lit(1000)) < int(test_share * 1000), "test").otherwise("train")


def store_sales_forecast(spark: SparkSession, base: str, horizon_days: int = 7) -> DataFrame:
    """Next ``horizon_days`` of revenue per store from a linear trend plus a weekday profile.

    Per store: least-squares trend of daily revenue over day number, and the
    mean residual per weekday; both come from grouped sums.
    """
    daily = invoices.store_daily_sales(spark, base).where(F.col("revenue").isNotNull())
    # One row per store and day, read by the trend fit, the residuals and the profile.
    daily = _materialised(daily.withColumn("t", F.datediff("day", F.lit("2026-01-01")).cast("double")))
    fit = daily.groupBy("StoreID").agg(
        F.count("*").alias("n"), F.sum("t").alias("st"), F.sum("revenue").alias("sy"),
        F.sum(F.col("t") * F.col("revenue")).alias("sty"), F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.max("day").alias("last_day"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    resid = daily.join(fit.select("StoreID", "slope", "intercept"), "StoreID").withColumn(
        "resid", F.col("revenue") - (F.col("intercept") + F.col("slope") * F.col("t")))
    profile = resid.groupBy("StoreID", F.dayofweek("day").alias("dow")).agg(F.avg("resid").alias("weekday_effect"))
    ahead = fit.select("StoreID", "slope", "intercept", "n",
                       F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days)))
                       .alias("day"))
    ahead = ahead.withColumn("dow", F.dayofweek("day")).join(profile, ["StoreID", "dow"], "left")
    t = F.datediff("day", F.lit("2026-01-01")).cast("double")
    forecast = F.col("intercept") + F.col("slope") * t + F.coalesce(F.col("weekday_effect"), F.lit(0.0))
    return ahead.select("StoreID", "day", forecast.alias("forecast_revenue"), F.col("n").alias("history_days"))


def _card_features(spark: SparkSession, base: str) -> DataFrame:
    inv = invoices.deduplicated(
        spark, base, "CustomerCardNo", "TotalAmount", "InvoiceLineItems", "DeliveryType", "PaymentMethod", "CustomerType").where(F.col("CustomerCardNo").isNotNull())
    return inv.groupBy("CustomerCardNo").agg(
        F.count("*").cast("double").alias("invoices"),
        F.coalesce(F.avg("TotalAmount"), F.lit(0.0)).alias("avg_amount"),
        F.coalesce(F.avg(F.size("InvoiceLineItems")), F.lit(0.0)).alias("avg_items"),
        F.avg(F.when(F.col("DeliveryType") == "HOME-DELIVERY", 1.0).otherwise(0.0)).alias("home_share"),
        F.avg(F.when(F.col("PaymentMethod") == "CARD", 1.0).otherwise(0.0)).alias("card_share"),
        F.avg(F.when(F.col("PaymentMethod") == "UPI", 1.0).otherwise(0.0)).alias("upi_share"),
        F.max(F.when(F.col("CustomerType") == "PRIME", 1.0).otherwise(0.0)).alias("label"))


def prime_propensity_model(spark: SparkSession, base: str) -> DataFrame:
    """Logistic-regression score of how PRIME-like each card's buying behaviour is.

    Trained on the train split of cards; every card is scored, and the held-out
    area under the ROC curve is reported on each row.
    """
    cards = _materialised(_card_features(spark, base).withColumn("split", _split("CustomerCardNo")))
    cols = ["invoices", "avg_amount", "avg_items", "home_share", "card_share", "upi_share"]
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)])
    model = pipe.fit(cards.where(F.col("split") == "train"))
    scored = model.transform(cards).withColumn("score", vector_to_array("probability")[1])
    test = scored.where(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test) \
        if test.limit(1).count() else None
    return scored.select("CustomerCardNo", F.col("label").cast("int").alias("is_prime"), "score", "split",
                         F.lit(auc).cast("double").alias("test_auc"))


def customer_segments(spark: SparkSession, base: str, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of cards by recency, frequency and spend, run until the centres settle."""
    rfm = invoices.card_rfm(spark, base).withColumn("spend_log", F.log1p(F.greatest(F.col("spend"), F.lit(0.0))))
    rfm = rfm.withColumn("freq", F.col("invoices").cast("double")).withColumn("rec", F.col("recency_days").cast("double"))
    rfm = _materialised(rfm)
    # A card without a known time or total keeps its place with the median of the others.
    names = ["rec", "freq", "spend_log"]
    pipe = Pipeline(stages=[Imputer(inputCols=names, outputCols=[f"{n}_known" for n in names], strategy="median"),
                            VectorAssembler(inputCols=[f"{n}_known" for n in names], outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                            KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="features",
                                   predictionCol="segment")])
    model = pipe.fit(rfm)
    return model.transform(rfm).select("CustomerCardNo", "segment", "recency_days", "invoices", "spend")


def sensor_anomaly_model(spark: SparkSession, base: str, cutoff: float = 6.0) -> DataFrame:
    """Robust per-sensor, per-hour-of-day score of every reading: distance from the median in MADs.

    The median and the MAD are grouped aggregates joined back to the readings,
    so the decoded readings are written once and read from that copy.
    """
    from eventpipe.plans.sensors import _readings
    rows = _materialised(_readings(spark, base).select("record_id", F.col("msg_key").alias("sensor"), "event_time",
                                                       "Reading", F.hour("event_time").alias("hod")))
    med = rows.groupBy("sensor", "hod").agg(F.percentile_approx("Reading", 0.5, 10_000).alias("median"))
    dev = rows.join(med, ["sensor", "hod"]).withColumn("absdev", F.abs(F.col("Reading") - F.col("median")))
    mad = dev.groupBy("sensor", "hod").agg(F.percentile_approx("absdev", 0.5, 10_000).alias("mad"))
    scored = dev.join(mad, ["sensor", "hod"])
    score = F.col("absdev") / F.greatest(F.lit(1.4826) * F.col("mad"), F.lit(1e-9))
    return scored.select("record_id", "sensor", F.col("event_time").alias("CreatedTime"), "Reading", "median",
                         "mad", score.alias("score"), (score > cutoff).alias("is_anomaly"))


def sensor_forecast(spark: SparkSession, base: str, half_life_hours: float = 12.0) -> DataFrame:
    """Each sensor's mean reading in the hour after its last reading, from its whole history.

    A straight line is fitted to the hourly means; an hour counts half as much as one ``half_life_hours`` later.
    """
    from eventpipe.plans.sensors import _readings
    hourly = (_readings(spark, base).groupBy(F.col("msg_key").alias("sensor"),
                                             F.date_trunc("hour", "event_time").alias("hour"))
              .agg(F.avg("Reading").alias("mean_reading")))
    last = hourly.groupBy("sensor").agg(F.max("hour").alias("last_hour"))
    recent = hourly.join(last, "sensor").withColumn(
        "h", ((F.unix_seconds("hour") - F.unix_seconds("last_hour")) / 3600).cast("double")).withColumn(
        "w", F.pow(F.lit(2.0), F.col("h") / F.lit(half_life_hours)))
    fit = recent.groupBy("sensor", "last_hour").agg(
        F.count("*").alias("hours"), F.sum("w").alias("n"), F.sum(F.col("w") * F.col("h")).alias("sx"),
        F.sum(F.col("w") * F.col("mean_reading")).alias("sy"),
        F.sum(F.col("w") * F.col("h") * F.col("mean_reading")).alias("sxy"),
        F.sum(F.col("w") * F.col("h") * F.col("h")).alias("sxx"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.col("hours") > 1, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    return fit.select("sensor", (F.col("last_hour") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
                      (F.col("intercept") + F.col("slope")).alias("forecast_reading"),
                      F.col("hours").alias("history_hours"))


def click_through_model(spark: SparkSession, base: str) -> DataFrame:
    """Logistic model of an impression being clicked within 15 minutes, from campaigner and time of day.

    Trained on a hash-chosen share of impressions; every impression record is
    scored and the held-out AUC is reported on each row.
    """
    joined = clicks.attribute_clicks(feeds.impressions(spark, base), feeds.clicks(spark, base))
    per_imp = joined.groupBy("impression_record", "Campaigner", "ImpressionTime").agg(
        (F.count("ClickTime") > 0).cast("double").alias("label"))
    data = per_imp.select("impression_record", F.coalesce("Campaigner", F.lit("<none>")).alias("campaigner"),
                          F.hour("ImpressionTime").alias("hod"), F.dayofweek("ImpressionTime").alias("dow"), "label",
                          _split("impression_record").alias("split"))
    data = _materialised(data)
    pipe = Pipeline(stages=[
        FeatureHasher(inputCols=["campaigner"], outputCol="c_vec", numFeatures=1 << 14),
        OneHotEncoder(inputCols=["hod", "dow"], outputCols=["h_vec", "d_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["c_vec", "h_vec", "d_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    model = pipe.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).withColumn("click_probability", vector_to_array("probability")[1])
    test = scored.where(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    return scored.select(F.col("impression_record").alias("record_id"), "campaigner", "hod",
                         F.col("label").cast("int").alias("clicked"), "click_probability", "split",
                         F.lit(auc).alias("test_auc"))
