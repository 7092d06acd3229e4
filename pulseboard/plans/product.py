"""Ready-made product-analytics jobs: install cohorts, activation funnel, channels, monthly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import product as P
from pulseboard.plans.defaults import ACTIVITY_END, ACTIVITY_START, AS_OF, INSTALL_START
from pulseboard.sources.tables import load


def install_cohort_conversion(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Per monthly install cohort, the share of users buying within 30 days of install."""
    out = P.install_cohort_conversion(load(spark, tables, "app_users"), load(spark, tables, "shop_orders"), as_of)
    return out.select("cohort", F.col("users").cast("bigint"), F.col("converted").cast("bigint"), "conversion", "open")


def activation_funnel(spark: SparkSession, tables: str, start: str = INSTALL_START, end: str = ACTIVITY_END,
                      window_hours: int = 72) -> DataFrame:
    """Install -> view -> like -> purchase funnel of users installing in [start, end)."""
    logs = [load(spark, tables, t) for t in ("feed_actions", "message_actions", "shop_orders")]
    steps = [(name, P.step_events(event, *logs)) for name, event in (("view", "view"), ("like", "like"), ("purchase", "order"))]
    out = P.funnel(load(spark, tables, "app_users"), steps, start, end, window_hours)
    return out.select("step", "name", "users", "step_conversion", "overall_conversion")


def funnel_by_segment(spark: SparkSession, tables: str, steps: tuple[str, ...] = ("view", "message", "order"),
                      by: str = "channel", window_days: int = 30, start: str = ACTIVITY_START,
                      end: str = "2026-05-01") -> DataFrame:
    """Where each group of new users is lost on its way through ``steps``.

    ``steps`` is an ordered choice of view, like, message and order; ``by`` is channel, os,
    gender or country. The default install range leaves every user the full window.
    """
    logs = [load(spark, tables, t) for t in ("feed_actions", "message_actions", "shop_orders")]
    return P.funnel(load(spark, tables, "app_users"), [(s, P.step_events(s, *logs)) for s in steps], start, end,
                    24 * window_days, by=by)


def channel_ltv_by_cohort(spark: SparkSession, tables: str) -> DataFrame:
    """Cumulative revenue per user by install month, channel and age, next to acquisition cost."""
    return P.channel_ltv(*[load(spark, tables, t) for t in ("app_users", "shop_orders", "order_lines", "channel_costs")])


def first_purchase_by_channel(spark: SparkSession, tables: str, start: str = ACTIVITY_START,
                              end: str = ACTIVITY_END) -> DataFrame:
    """How soon, and with how large an order, new users of each channel first buy."""
    return P.first_purchases(*[load(spark, tables, t) for t in ("app_users", "shop_orders", "order_lines")], start, end)


def channel_effectiveness(spark: SparkSession, tables: str, start: str = INSTALL_START,
                          end: str = ACTIVITY_END) -> DataFrame:
    """Acquisition channels ranked by conversion, with revenue, cost per user and ROI."""
    out = P.channel_effectiveness(load(spark, tables, "app_users"), load(spark, tables, "shop_orders"),
                                  load(spark, tables, "order_lines"), load(spark, tables, "channel_costs"), start, end)
    return out.select("channel", F.col("users").cast("bigint"), F.col("buyers").cast("bigint"), "conversion",
                      "revenue", "revenue_per_user", "cost", "cost_per_user", "roi", F.col("rank").cast("int"))


def product_monthly_report(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly active users, installs, buyers, first-time buyers and buying orders."""
    return P.product_monthly_report(load(spark, tables, "feed_actions"), load(spark, tables, "message_actions"),
                                    load(spark, tables, "app_users"), load(spark, tables, "shop_orders"))
