"""Datasets a dashboard reads: the app's key metrics per day, and per week and month with filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.columns import day_of, norm_or_unknown, period_of, ratio, ts_lit
from pulseboard.operators.events import messages
from pulseboard.operators.feed import feed_user_days


def daily_kpis(feed: DataFrame, msgs: DataFrame, users: DataFrame, orders: DataFrame,
               start: dt.date, end: dt.date) -> DataFrame:
    """Key metrics for every day in [start, end), idle days included with zero counts.

    Feed and messenger activity is reduced to (user, day) rows and merged, so the
    distinct counts (feed users, senders, active users) are row counts of one
    aggregate rather than three separate distinct aggregations.
    """
    lo = ts_lit(start)
    hi = ts_lit(end)

    def in_range(c):
        return (F.col(c) >= lo) & (F.col(c) < hi)

    f = feed_user_days(feed.where(in_range("ts"))).select(
        "user_id", "day", "views", "likes", F.lit(0).cast("bigint").alias("messages"))
    m = (messages(msgs.where(in_range("ts")), cols=())
         .groupBy("user_id", day_of("ts").alias("day")).agg(F.count(F.lit(1)).alias("messages"))
         .select("user_id", "day", F.lit(0).cast("bigint").alias("views"), F.lit(0).cast("bigint").alias("likes"),
                 "messages"))
    ud = f.unionByName(m).groupBy("user_id", "day").agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes"), F.sum("messages").alias("messages"))
    act = ud.groupBy("day").agg(
        F.count_if(F.col("views") + F.col("likes") > 0).alias("feed_users"),
        F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.count_if(F.col("messages") > 0).alias("messenger_users"),
        F.sum("messages").alias("messages"),
        F.count(F.lit(1)).alias("active_users"))
    new = (users.where(in_range("registered_at")).groupBy(day_of("registered_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("new_users")))
    ords = (orders.where(in_range("purchased_at")).groupBy(day_of("purchased_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers")))
    spine = feed.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))).alias("day"))
    j = spine.join(act, "day", "left").join(new, "day", "left").join(ords, "day", "left")
    counts = ["feed_users", "views", "likes", "messenger_users", "messages", "active_users", "new_users", "orders",
              "buyers"]
    j = j.select("day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    return j.select("day", "feed_users", "views", "likes", ratio("likes", "views").alias("ctr"),
                    "messenger_users", "messages", "active_users", "new_users", "orders", "buyers")


def period_kpis(user_days: DataFrame, users: DataFrame) -> DataFrame:
    """Key metrics per week and month for every combination of os, gender and channel; NULL means all values.

    ``user_days`` has views, likes and messages by (day, user_id), in any number of rows. A user is
    reduced to one row per period first. As everyone has one os, gender and channel, nobody is
    in two of the finest groups, and totals over the filters are sums of them.
    """
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), period_of("day", g).alias("period")) for g in ("week", "month")])
    counts = ("views", "likes", "messages")
    per_user = (user_days.select("user_id", *counts, F.explode(periods).alias("p")).groupBy("user_id", "p.grain", "p.period")
                .agg(*[F.sum(c).alias(c) for c in counts]))
    filters = ("os", "gender", "channel")
    profiles = users.select("user_id", *filters)
    finest = (per_user.join(profiles, "user_id", "left")
              .groupBy("grain", "period", *[norm_or_unknown(c).alias(c) for c in filters])
              .agg(F.count(F.lit(1)).alias("active_users"), F.count_if(F.col("views") + F.col("likes") > 0).alias("feed_users"),
                   F.count_if(F.col("messages") > 0).alias("senders"), *[F.sum(c).alias(c) for c in counts]))
    sums = ("active_users", "feed_users", "senders", *counts)
    shown = F.explode(F.array(F.lit(True), F.lit(False)))
    for c in filters:
        finest = finest.select("*", shown.alias("shown")).withColumn(c, F.when(F.col("shown"), F.col(c))).drop("shown")
    out = finest.groupBy("grain", "period", *filters).agg(*[F.sum(c).alias(c) for c in sums])
    return out.select("grain", "period", *filters, "active_users", "feed_users", "senders", "views", "likes",
                      ratio("likes", "views").alias("ctr"), "messages")
