"""Ready-made audience jobs over a folder of the app's tables.

Each job takes a SparkSession and the folder that holds the tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.columns import ratio
from pulseboard.operators import audience as A
from pulseboard.operators.events import completed_orders, feed_events, messages, with_values
from pulseboard.plans.defaults import ACTIVITY_END, ACTIVITY_START
from pulseboard.sources.tables import load


def active_users_by_channel(spark: SparkSession, tables: str, grain: str = "month") -> DataFrame:
    """Daily, weekly or monthly active users per acquisition channel, plus 'all'."""
    out = A.active_users_by_channel(load(spark, tables, "feed_actions"), load(spark, tables, "message_actions"),
                                    load(spark, tables, "app_users"), grain=grain)
    return out.select(F.col("period").cast("date"), "channel", F.col("active_users").cast("bigint"))


def approx_monthly_active_users(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly active users per channel from mergeable HyperLogLog sketches (about 1% error)."""
    out = A.active_users_by_channel(load(spark, tables, "feed_actions"), load(spark, tables, "message_actions"),
                                    load(spark, tables, "app_users"), grain="month", approx=True, rsd=0.01)
    return out.select(F.col("period").cast("date"), "channel", F.col("active_users").cast("bigint"))


def rolling_active_users(spark: SparkSession, tables: str) -> DataFrame:
    """DAU, WAU and MAU as trailing windows ending on each day, with stickiness."""
    out = A.rolling_active_users(load(spark, tables, "feed_actions"), load(spark, tables, "message_actions"),
                                 windows=(7, 30))
    return out.select(
        "day", "dau", F.col("w7").alias("wau"), F.col("w30").alias("mau"),
        ratio("dau", "w30").alias("stickiness"),
        (F.date_sub("day", 6) >= F.col("first_day")).alias("complete_7"),
        (F.date_sub("day", 29) >= F.col("first_day")).alias("complete_30"))


def weekly_user_status(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly new, retained, returning and gone users."""
    return A.weekly_user_status(load(spark, tables, "feed_actions"), load(spark, tables, "message_actions"))


def install_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly retention of app users by install week."""
    out = A.install_cohort_retention(load(spark, tables, "app_users"), load(spark, tables, "feed_actions"),
                                     load(spark, tables, "message_actions"))
    return out.select("cohort_week", "age", F.col("cohort_size").cast("bigint"), "active_users", "retention")


def feed_retention_by_os(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly install-cohort retention in the feed per client OS."""
    return A.feed_retention_by_os(load(spark, tables, "app_users"), load(spark, tables, "feed_actions"))


def audience_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Daily feed-only, messenger-only and both-product users."""
    return A.audience_overlap(load(spark, tables, "feed_actions"), load(spark, tables, "message_actions"))


def metric_period_comparison(spark: SparkSession, tables: str, start: str = ACTIVITY_START,
                             end: str = ACTIVITY_END) -> DataFrame:
    """Daily feed active users next to the values one and seven days earlier."""
    return A.dau_comparison(load(spark, tables, "feed_actions"), start, end)


def cohort_analysis(spark: SparkSession, tables: str, grain: str = "week") -> DataFrame:
    """Who comes back after their first purchase, feed event or message, and what they bring; by day, week or month."""
    feed, msgs, orders, lines = (load(spark, tables, t) for t in ("feed_actions", "message_actions", "shop_orders", "order_lines"))
    bought = with_values(completed_orders(orders), lines).select("user_id", F.col("purchased_at").alias("ts"), "value")
    one = F.lit(1).cast("decimal(18,2)").alias("value")
    logs = {"orders": bought, "feed": feed_events(feed).select("user_id", "ts", one), "messages": messages(msgs, cols=()).select("user_id", "ts", one)}
    parts = [df.withColumn("log", F.lit(name)) for name, df in logs.items()]
    return A.activity_cohorts(parts[0].unionByName(parts[1]).unionByName(parts[2]), grain, by=("log",))


def app_sessions(spark: SparkSession, tables: str, gap_minutes: float = 30) -> DataFrame:
    """Every user's visits to the app with their length and content."""
    return A.sessions(load(spark, tables, "feed_actions"), load(spark, tables, "message_actions"), gap_minutes)


def entry_post_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Which posts bring new readers back within a week of their first view."""
    return A.entry_posts(load(spark, tables, "feed_actions"))
