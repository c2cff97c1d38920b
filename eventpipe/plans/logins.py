"""User-login jobs: enrichment and write-back of last logins, activity and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.operators.joins import enrich, plain_key, spread_nulls
from eventpipe.operators.running import time_chunk, neighbour_values, running_aggregate
from eventpipe.operators.sessions import day_streaks
from eventpipe.operators.sketches import approx_distinct
from eventpipe.operators.upsert import merge_greatest
from eventpipe.session import checkpoint_root
from eventpipe.plans import feeds

ACTIVE_FROM, ACTIVE_TO = "2026-02-22 00:00:00", "2026-03-01 00:00:00"


def timed_logins(spark: SparkSession, base: str) -> DataFrame:
    """Decoded logins with a valid time."""
    return feeds.logins(spark, base).where(F.col("event_time").isNotNull())


def known_logins(spark: SparkSession, base: str) -> DataFrame:
    """Timed logins whose id matches a user exactly (no trimming), joined to the user row."""
    users = feeds.users(spark, base).select("login_id", "user_name", F.col("last_login").alias("stored_login"))
    return enrich(timed_logins(spark, base), users, "login_id")


def enrich_logins(logins: DataFrame, users: DataFrame) -> DataFrame:
    """(login_id, user_name, last_login) for each login of a known user (batch or stream)."""
    matched = enrich(logins.where(F.col("event_time").isNotNull()), users.select("login_id", "user_name"),
                     "login_id")
    return matched.select("login_id", "user_name", F.col("event_time").alias("last_login"))


def last_login(spark: SparkSession, base: str) -> DataFrame:
    """The user table after all logins: each user's latest of stored and logged times."""
    users = feeds.users(spark, base)
    logins = timed_logins(spark, base).select("login_id", F.col("event_time").alias("last_login"))
    return merge_greatest(users, logins, "login_id", "last_login")


def unknown_logins(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Decodable logins whose id is null or matches no user, with the reason."""
    ids = users.select(F.col("login_id").alias("_known"))
    decoded = logins.where(F.col(feeds.OBJECT_FLAG))
    unknown = decoded.join(ids, spread_nulls(decoded["login_id"], decoded["record_id"]) == plain_key(ids["_known"]), "left_anti")
    reason = F.when(F.col("login_id").isNull(), "null_id").otherwise("unknown_id")
    return unknown.select("record_id", "login_id", F.col("event_time").alias("created_time"), reason.alias("reason"))


def unknown_user_logins(spark: SparkSession, base: str) -> DataFrame:
    """Decodable logins of nobody in the user table, for review."""
    return unknown_logins(feeds.logins(spark, base), feeds.users(spark, base))


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct known users and login records per UTC day (exact)."""
    logins = known_logins(spark, base).withColumn("day", F.to_date("event_time"))
    per_user = logins.groupBy("day", "login_id").agg(F.count("*").alias("_n"))
    return per_user.groupBy("day").agg(F.count("*").alias("users"), F.sum("_n").alias("logins"))


def hourly_active_ids_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct login ids per hour, known or not."""
    logins = timed_logins(spark, base).where(F.col("login_id").isNotNull())
    return logins.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        approx_distinct("login_id").alias("ids"))


def login_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive login days per known user."""
    days = known_logins(spark, base).select("login_id", F.to_date("event_time").alias("day")).distinct()
    return day_streaks(days, ["login_id"]).select("login_id", "first_day", "last_day", "days")


def user_login_summary(spark: SparkSession, base: str) -> DataFrame:
    """First and last login and login count for every user, including users with none."""
    users = feeds.users(spark, base)
    stats = timed_logins(spark, base).groupBy("login_id").agg(
        F.min("event_time").alias("first_login"), F.max("event_time").alias("last_login"),
        F.count("*").alias("logins"))
    joined = users.select("login_id", "user_name").join(stats, "login_id", "left")
    return joined.select("login_id", "user_name", "first_login", "last_login",
                         F.coalesce(F.col("logins"), F.lit(0)).alias("logins"))


def inactive_users(spark: SparkSession, base: str) -> DataFrame:
    """Users with no login in the final seven days, with their latest known login."""
    users = feeds.users(spark, base)
    in_range = (F.col("event_time") >= F.to_timestamp(F.lit(ACTIVE_FROM))) & (
        F.col("event_time") < F.to_timestamp(F.lit(ACTIVE_TO)))
    stats = timed_logins(spark, base).groupBy("login_id").agg(
        F.max("event_time").alias("_logged"), F.max(F.when(in_range, 1)).alias("_active"))
    joined = users.join(stats, "login_id", "left")
    stored_active = (F.col("last_login") >= F.to_timestamp(F.lit(ACTIVE_FROM))) & (
        F.col("last_login") < F.to_timestamp(F.lit(ACTIVE_TO)))
    active = F.coalesce(F.col("_active") == 1, F.lit(False)) | F.coalesce(stored_active, F.lit(False))
    return joined.where(~active).select("login_id", F.greatest("last_login", "_logged").alias("latest"))


def first_login_versions(users: DataFrame) -> DataFrame:
    """A history that holds each user's stored last login as version 0."""
    never = F.lit(None).cast("timestamp")
    return users.select("login_id", F.lit(0).alias("version"), "last_login", never.alias("valid_from"),
                        never.alias("valid_to"))


def extend_login_history(history: DataFrame, logins: DataFrame) -> DataFrame:
    """The versions of each user's last login after more ``logins`` have arrived.

    A login makes a version when its time beats everything before it: the
    newest stored version and all earlier-arriving logins.  The running maximum,
    the version numbers and the next version's start are chunked per hour of
    arrival so very active users are spread over tasks.  The logins that make
    a version are written once to the shared checkpoint folder: numbering,
    the next-version lookup and each user's first change all read that copy
    instead of decoding the feed again for every branch.  Logins that the
    history already covers change nothing.
    """
    newest = history.where(F.col("valid_to").isNull()).select(
        "login_id", F.col("last_login").alias("stored_login"), F.col("version").alias("stored_version"))
    known = enrich(logins.where(F.col("event_time").isNotNull()), newest, "login_id").select(
        "login_id", "stored_login", "stored_version", "record_id", "logged_at", "event_time")
    order = ["logged_at", "record_id"]
    chunk = time_chunk("logged_at")
    prior = running_aggregate(known, "event_time", "_prior_max", ["login_id"], order, chunk, how="max",
                              inclusive=False)
    best_before = F.greatest(F.col("_prior_max"), F.col("stored_login"))
    changes = prior.where(best_before.isNull() | (F.col("event_time") > best_before)).select(
        "login_id", "stored_version", "record_id", "logged_at", "event_time", F.lit(1).alias("_one"))
    checkpoint_root(history.sparkSession)
    changes = changes.checkpoint(eager=True)
    numbered = running_aggregate(changes, "_one", "_nth", ["login_id"], order, chunk)
    numbered = numbered.select("login_id", (F.col("stored_version") + F.col("_nth")).cast("int").alias("version"),
                               F.col("event_time").alias("last_login"), F.col("logged_at").alias("valid_from"),
                               "record_id", "logged_at")
    versions = neighbour_values(numbered, ["login_id"], order, chunk, {"valid_to": "valid_from"}, direction="next")
    first_change = numbered.groupBy("login_id").agg(F.min("valid_from").alias("_first_from"))
    before = history.join(first_change, "login_id", "left").withColumn(
        "valid_to", F.coalesce("valid_to", "_first_from"))
    columns = ["login_id", "version", "last_login", "valid_from", "valid_to"]
    return before.select(*columns).unionByName(versions.select(*columns))


def last_login_history(spark: SparkSession, base: str) -> DataFrame:
    """Versions of each user's last-login value as logins arrive (version 0 is the stored value)."""
    return extend_login_history(first_login_versions(feeds.users(spark, base)), timed_logins(spark, base))
