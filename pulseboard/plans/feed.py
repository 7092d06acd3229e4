"""Ready-made feed, messenger and dashboard jobs over a folder of the app's tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import dashboard as D
from pulseboard.operators import feed as FM
from pulseboard.operators import reporting as R
from pulseboard.plans.defaults import ACTIVITY_END, ACTIVITY_START, RUN_DATE
from pulseboard.session import output_dir
from pulseboard.sources.sinks import append_new, as_date, write_partitions
from pulseboard.sources.tables import load
from pulseboard.streaming.deliveries import update_user_days


def feed_metrics_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily feed metrics per client OS and for 'all'."""
    out = FM.feed_metrics(load(spark, tables, "feed_actions"))
    return out.select("day", "os", F.col("active_users").cast("bigint"), F.col("views").cast("bigint"),
                      F.col("likes").cast("bigint"), "ctr")


def messenger_metrics_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily messages, senders, receivers and messages per sender."""
    out = FM.messenger_metrics(load(spark, tables, "message_actions"))
    return out.select("day", F.col("messages").cast("bigint"), F.col("senders").cast("bigint"),
                      F.col("receivers").cast("bigint"), "messages_per_sender")


def top_posts_daily(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ten most viewed posts of each day."""
    out = FM.top_posts(load(spark, tables, "feed_actions"), k=k)
    return out.select("day", F.col("rank").cast("int"), "post_id", F.col("views").cast("bigint"),
                      F.col("likes").cast("bigint"), F.col("viewers").cast("bigint"), "ctr")


def feed_log_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Daily data-quality report of the raw feed log."""
    return FM.feed_log_quality(load(spark, tables, "feed_actions"), load(spark, tables, "app_users"))


def kpi_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Daily feed metrics for every OS and gender filter combination, totals included."""
    return FM.kpi_cube(load(spark, tables, "feed_actions"), load(spark, tables, "app_users"))


def user_day_facts(spark: SparkSession, tables: str) -> DataFrame:
    """One row per user and day with feed and messenger counts and profile attributes."""
    return FM.user_day_facts(load(spark, tables, "feed_actions"), load(spark, tables, "message_actions"),
                             load(spark, tables, "app_users"))


def new_user_activity_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Daily new users per channel and how many used the feed on their first day."""
    out = FM.new_user_activity(load(spark, tables, "app_users"), load(spark, tables, "feed_actions"))
    return out.select("day", "channel", F.col("new_users").cast("bigint"),
                      F.col("active_first_day").cast("bigint"), "share")


def installs_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """App installs per month and channel plus 'all'."""
    out = FM.installs_by_month(load(spark, tables, "app_users"))
    return out.select("month", "channel", F.col("installs").cast("bigint"))


def dashboard_daily_kpis(spark: SparkSession, tables: str, start: str = ACTIVITY_START, end: str = ACTIVITY_END,
                         out_dir: str | None = None) -> DataFrame:
    """Write the daily KPI table for [start, end), replacing those days, and return them."""
    s, e = as_date(start), as_date(end)
    kpis = D.daily_kpis(load(spark, tables, "feed_actions"), load(spark, tables, "message_actions"),
                        load(spark, tables, "app_users"), load(spark, tables, "shop_orders"), s, e)
    path = f"{out_dir or output_dir(spark, 'dashboard_daily_kpis', tables)}/daily_kpis"
    # Held while it is written: the few rows would otherwise end up in one task that writes every day's file.
    kpis = kpis.repartition("day").persist()
    write_partitions(kpis, path, "day")
    kpis.unpersist()
    back = spark.read.schema(kpis.schema).parquet(path)
    return back.where((F.col("day") >= F.lit(s)) & (F.col("day") < F.lit(e))).select(*kpis.columns)


def dashboard_period_kpis(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Key metrics per week and month for every filter combination, from a lasting table of user days.

    Each run adds only new files of the logs to that table, late rows included.
    """
    base = out_dir or output_dir(spark, "dashboard_period_kpis", tables)
    return D.period_kpis(update_user_days(spark, tables, base), load(spark, tables, "app_users"))


def _report_day(run_date) -> dt.date:
    return as_date(run_date) - dt.timedelta(days=1)


def daily_feed_messenger_report(spark: SparkSession, tables: str, run_date: str = RUN_DATE,
                                out_dir: str | None = None) -> DataFrame:
    """The daily report for the day before ``run_date``.

    Writes the eight rows into the report table's partition for that day (replacing
    an earlier run) and appends one outbox message per product unless a message with
    the same id is already there. Returns the day's report rows.
    """
    day = _report_day(run_date)
    base = out_dir or output_dir(spark, "daily_report", tables)
    feed = load(spark, tables, "feed_actions")
    msgs = load(spark, tables, "message_actions")
    report = R.daily_report(feed, msgs, day)
    write_partitions(report, f"{base}/report", "day", replace=[day])
    back = spark.read.parquet(f"{base}/report").where(F.col("day") == F.lit(day))
    append_new(R.render_report_messages(back.select(F.col("day").cast("date"), *[c for c in report.columns
                                                                                 if c != "day"])),
               f"{base}/outbox", "message_id")
    return back.select(F.col("day").cast("date"), "product", "metric", "value", "value_1d", "value_7d",
                       "change_1d", "change_7d")


def report_outbox_messages(spark: SparkSession, tables: str, run_date: str = RUN_DATE,
                           out_dir: str | None = None) -> DataFrame:
    """Render the day's report as one message per product and append new ids to the outbox."""
    day = _report_day(run_date)
    base = out_dir or output_dir(spark, "report_outbox", tables)
    report = R.daily_report(load(spark, tables, "feed_actions"), load(spark, tables, "message_actions"), day)
    msgs = R.render_report_messages(report)
    append_new(msgs, f"{base}/outbox", "message_id")
    return msgs.select("message_id", "day", "product", "text")



def messenger_graph_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, distinct receivers per sender and the share of messages to unknown accounts."""
    out = FM.messenger_reach(load(spark, tables, "message_actions"), load(spark, tables, "app_users"))
    return out.select("day", "messages", "senders", "reach_per_sender", "max_reach", "unknown_messages", "unknown_share")


def metric_change_drivers(spark: SparkSession, tables: str) -> DataFrame:
    """Which user groups caused each day's change in feed views against a week earlier."""
    out = FM.view_change_drivers(load(spark, tables, "feed_actions"), load(spark, tables, "app_users"))
    return out.select("day", "dimension", "dimension_value", "views", F.col("views_before").alias("views_7d"), "change",
                      "share_of_change", "rank")
