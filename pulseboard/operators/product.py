"""Product analytics: install cohorts, the activation funnel, channel ranking, monthly report.

Time-bounded conversions join users to their own events on user_id with the time
window in the join condition (a left semi join where only existence matters), so no
user-by-event pairs are materialised beyond those inside the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import day_of, month_of, norm, norm_or_unknown, ratio
from pulseboard.operators.events import buying_orders, feed_activity, order_values, with_values
from pulseboard.operators.quantiles import grouped_exact_quantiles


def install_cohort_conversion(users: DataFrame, orders: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per monthly install cohort: users, users with a buying order within ``days`` of install."""
    cutoff = F.lit(as_of).cast("timestamp")
    u = users.where(F.col("registered_at") < cutoff).select("user_id", "registered_at",
                                                             month_of("registered_at").alias("cohort"))
    o = buying_orders(orders).where(F.col("purchased_at") < cutoff).select(
        F.col("user_id").alias("o_user"), "purchased_at")
    window_end = F.col("registered_at") + F.make_interval(days=F.lit(days))
    cond = ((u["user_id"] == o["o_user"]) & (o["purchased_at"] >= u["registered_at"])
            & (o["purchased_at"] < window_end))
    converted = u.join(o, cond, "left_semi").select("user_id", F.lit(1).alias("converted"))
    j = u.join(converted, "user_id", "left")
    out = j.groupBy("cohort").agg(F.count(F.lit(1)).alias("users"),
                                  F.count(F.col("converted")).alias("converted"))
    month_end = F.add_months("cohort", 1).cast("timestamp")
    open_ = (month_end + F.make_interval(days=F.lit(days))) > cutoff
    return out.select("cohort", "users", "converted", ratio("converted", "users").alias("conversion"),
                      open_.alias("open"))


def funnel(users: DataFrame, steps: list[tuple[str, DataFrame]], start, end, hours: int, by: str | None = None) -> DataFrame:
    """How many users installing in [start, end) reach each of ``steps``, per value of ``by``.

    ``steps`` names each step in order with its events (user_id, ts). A step is the user's
    earliest such event strictly after the previous step and at most ``hours`` after
    install, so users never rise from step to step. ``largest_drop`` marks the step that
    loses most users. Events may repeat.

    Users meet their events day by day, for the days of their window only, so an account with
    a large part of the log is spread over its days and does not hold up one task.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    window = F.make_interval(hours=F.lit(hours))
    segment = norm_or_unknown(by) if by else F.lit("all")
    reached = users.where((F.col("registered_at") >= lo) & (F.col("registered_at") < hi)).select(
        "user_id", segment.alias("segment"), F.col("registered_at").alias("t0"),
        (F.col("registered_at") + window).alias("deadline"))
    for i, (_, events) in enumerate(steps):
        later = events.where((F.col("ts") > lo) & (F.col("ts") <= hi + window)).select(
            F.col("user_id").alias("e_user"), "ts", day_of("ts").alias("e_day"))
        known = reached.columns
        # Users lost earlier have nothing to look up and keep one row.
        since = F.coalesce(f"t{i}", "deadline")
        parts = reached.withColumn("day", F.explode(F.sequence(day_of(since), day_of("deadline"))))
        cond = ((F.col("user_id") == F.col("e_user")) & (F.col("day") == F.col("e_day"))
                & (F.col("ts") > F.col(f"t{i}")) & (F.col("ts") <= F.col("deadline")))
        reached = parts.join(later, cond, "left").groupBy(*known).agg(F.min("ts").alias(f"t{i + 1}"))
    names = ["install", *[name for name, _ in steps]]
    counts = reached.groupBy(*(["segment"] if by else [])).agg(
        *[F.count(f"t{i}").alias(f"n{i}") for i in range(len(names))])
    rows = [F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("name"), F.col(f"n{i}").alias("users"),
                     F.col(f"n{max(i - 1, 0)}").alias("previous"), F.col("n0").alias("installs"))
            for i, name in enumerate(names)]
    long = counts.select(F.col("segment") if by else segment.alias("segment"), F.explode(F.array(*rows)).alias("s")).select(
        "segment", "s.*")
    lost = F.col("previous") - F.col("users")
    order = F.row_number().over(Window.partitionBy("segment").orderBy(lost.desc(), "step"))
    first = F.col("step") == 1
    return long.select("segment", "step", "name", "users",
                       F.when(first, F.lit(1.0)).otherwise(ratio("users", "previous")).alias("step_conversion"),
                       ratio("users", "installs").alias("overall_conversion"),
                       ((order == 1) & (lost > 0)).alias("largest_drop"))


def step_events(name: str, feed: DataFrame, msgs: DataFrame, orders: DataFrame) -> DataFrame:
    """(user_id, ts) of a funnel step: view, like, message or order. Retries stay in, as only earliest times count."""
    if name == "message":
        return msgs.select("user_id", "ts")
    if name == "order":
        return buying_orders(orders).select("user_id", F.col("purchased_at").alias("ts"))
    if name in ("view", "like"):
        return feed.where(norm("action") == name).select("user_id", "ts")
    raise ValueError(f"unknown funnel step {name!r}")


def first_touch(activity: DataFrame, channel: str = "channel") -> DataFrame:
    """(user_id, channel): the channel of each user's earliest event, ``unknown`` if that event has none.

    ``activity`` has user_id, ts, event_id and the channel; of events at the same time, the smallest id counts.
    """
    timed = activity.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return timed.groupBy("user_id").agg(F.min_by(norm_or_unknown(channel), F.struct("ts", "event_id")).alias("channel"))


def channel_effectiveness(users: DataFrame, orders: DataFrame, lines: DataFrame, costs: DataFrame,
                          start, end) -> DataFrame:
    """Per acquisition channel of users installed in [start, end): conversion to a buying
    order, revenue per user, cost per user and return on spend; rank 1 = best conversion."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    u = users.where((F.col("registered_at") >= lo.cast("timestamp")) & (F.col("registered_at") < hi.cast("timestamp")))
    u = u.select("user_id", norm_or_unknown("channel").alias("channel"))
    vals = order_values(lines).select("order_id", "value")
    bo = (buying_orders(orders).select("order_id", "user_id").join(vals, "order_id", "left")
          .groupBy("user_id").agg(F.sum(F.coalesce("value", F.lit(0).cast("decimal(18,2)"))).alias("revenue")))
    per = (u.join(bo, "user_id", "left").groupBy("channel")
           .agg(F.count(F.lit(1)).alias("users"), F.count("revenue").alias("buyers"),
                F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue")))
    spend = (costs.where((F.col("month") >= lo) & (F.col("month") < hi))
             .groupBy(norm("channel").alias("channel")).agg(F.sum("cost").cast("decimal(18,2)").alias("cost")))
    j = per.join(spend, "channel", "left")
    rank = F.row_number().over(Window.orderBy(F.col("conversion").desc_nulls_last(), "channel"))
    out = j.select("channel", "users", "buyers", ratio("buyers", "users").alias("conversion"), "revenue",
                   ratio("revenue", "users").alias("revenue_per_user"), "cost",
                   ratio("cost", "users").alias("cost_per_user"),
                   ratio(F.col("revenue") - F.col("cost"), F.col("cost")).alias("roi"))
    return out.withColumn("rank", rank)


def product_monthly_report(feed: DataFrame, msgs: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """MAU, installs, buyers, first-time buyers and buying orders per month, gaps filled with 0."""
    act = (feed_activity(feed).select("user_id", month_of("ts").alias("month"))
           .unionByName(msgs.select("user_id", month_of("ts").alias("month")))
           .groupBy("month").agg(F.count_distinct("user_id").alias("mau")))
    inst = users.groupBy(month_of("registered_at").alias("month")).agg(F.count(F.lit(1)).alias("installs"))
    bo = buying_orders(orders).select("user_id", month_of("purchased_at").alias("month"))
    buy = bo.groupBy("month").agg(F.count_distinct("user_id").alias("buyers"), F.count(F.lit(1)).alias("orders"))
    first = (bo.groupBy("user_id").agg(F.min("month").alias("month")).groupBy("month")
             .agg(F.count(F.lit(1)).alias("first_buyers")))
    keys = ["mau", "installs", "buyers", "first_buyers", "orders"]
    parts = [act.select("month", "mau"), inst.select("month", "installs"), buy.select("month", "buyers", "orders"),
             first.select("month", "first_buyers")]
    merged = None
    for p in parts:
        merged = p if merged is None else merged.join(p, "month", "full")
    merged = merged.select("month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in keys])
    nonzero = merged.where(F.greatest(*[F.col(c) for c in keys]) > 0)
    bounds = nonzero.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (spine.join(merged, "month", "left")
            .select("month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in keys]))


def channel_ltv(users: DataFrame, orders: DataFrame, lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Revenue per user up to each month of age, by install month and channel, next to cost per user.

    ``complete`` is false for cohorts older than the order log, whose first purchases are missing.
    """
    keys = ["cohort", "channel"]
    u = users.select("user_id", month_of("registered_at").alias("cohort"), norm_or_unknown("channel").alias("channel"))
    bought = buying_orders(orders).select("order_id", "user_id", month_of("purchased_at").alias("month"))
    log = bought.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    earned = (with_values(bought, lines).groupBy("user_id", "month").agg(F.sum("value").alias("value"))
              .join(u, "user_id").where(F.col("month") >= F.col("cohort"))
              .groupBy(*keys, F.months_between("month", "cohort").cast("int").alias("age")).agg(F.sum("value").alias("value")))
    spend = costs.groupBy(month_of("month").alias("cohort"), norm("channel").alias("channel")).agg(F.sum("cost").alias("cost"))
    ages = F.sequence(F.lit(0), F.months_between("last_month", "cohort").cast("int"))
    spine = (u.groupBy(*keys).agg(F.count(F.lit(1)).alias("users")).join(spend, keys, "left")
             .crossJoin(F.broadcast(log)).where(F.col("cohort") <= F.col("last_month"))
             .select(*keys, "users", "cost", (F.col("cohort") >= F.col("first_month")).alias("complete"),
                     F.explode(ages).alias("age")))
    so_far = F.sum(F.coalesce("value", F.lit(0))).over(
        Window.partitionBy(*keys).orderBy("age").rowsBetween(Window.unboundedPreceding, 0))
    return (spine.join(earned, [*keys, "age"], "left").withColumn("revenue", so_far.cast("decimal(18,2)"))
            .select(*keys, "age", "users", "revenue", ratio("revenue", "users").alias("revenue_per_user"),
                    ratio("cost", "users").alias("cost_per_user"), "complete"))


def first_purchases(users: DataFrame, orders: DataFrame, lines: DataFrame, start, end) -> DataFrame:
    """Per channel of users installing in [start, end): buyers, median days to and median value of the first purchase."""
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    u = users.where((F.col("registered_at") >= lo) & (F.col("registered_at") < hi)).select(
        "user_id", "registered_at", norm_or_unknown("channel").alias("channel"))
    bought = buying_orders(orders).where(F.col("purchased_at") >= lo).select("user_id", "purchased_at", "order_id")
    first = (u.join(bought, "user_id").where(F.col("purchased_at") >= F.col("registered_at"))
             .groupBy("channel", "user_id", "registered_at")
             .agg(F.min(F.struct("purchased_at", "order_id")).alias("o")).select("channel", "registered_at", "o.*"))
    days = (F.unix_micros("purchased_at") - F.unix_micros("registered_at")) / F.lit(86_400_000_000.0)
    measures = F.array(F.struct(F.lit("days").alias("measure"), days.alias("x")),
                       F.struct(F.lit("value").alias("measure"), F.col("value").cast("double").alias("x")))
    long = with_values(first, lines).select("channel", F.explode(measures).alias("m")).select("channel", "m.*")
    medians = grouped_exact_quantiles(long, ["channel", "measure"], "x", [0.5]).groupBy("channel").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("q")[0])).alias(f"median_{m}") for m in ("days", "value")])
    buyers = first.groupBy("channel").agg(F.count(F.lit(1)).alias("buyers"))
    return (u.groupBy("channel").agg(F.count(F.lit(1)).alias("users")).join(buyers, "channel", "left")
            .join(medians, "channel", "left").fillna(0, subset=["buyers"])
            .select("channel", "users", "buyers", "median_days", "median_value"))
