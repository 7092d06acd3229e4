"""Audience size over time: active users, retention, rolling windows, weekly status.

All of these reduce the logs to one row per (user, period) first. That step is an
aggregate with map-side combine, so the shuffle carries at most one row per user and
period per task, however many events a hot account produces. Distinct counts are then
plain row counts at the grain they are asked for, never sums of finer counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import day_of, join_groups, norm, norm_or_unknown, period_of, ratio, week_of
from pulseboard.operators.events import dealt, feed_activity, feed_events, messages, user_days


def active_users_by_channel(feed: DataFrame, msgs: DataFrame, users: DataFrame, grain: str = "month",
                            approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct active users per (period, channel) plus one 'all' row per period.

    Active means a view, a like or a sent message. The channel is the user's
    acquisition channel; NULL or an unknown user gives 'unknown'. With ``approx``
    the per-channel counts are HyperLogLog sketches and the 'all' row is the union
    of the channel sketches, so no grain is ever recounted from raw rows.
    """
    up = user_days(feed, msgs, period=lambda ts: period_of(ts, grain))
    chan = users.select("user_id", norm_or_unknown("channel").alias("channel"))
    joined = (up.join(chan, "user_id", "left")
              .select("period", "user_id", F.coalesce("channel", F.lit("unknown")).alias("channel")))
    if not approx:
        out = (joined.groupingSets([["period", "channel"], ["period"]], "period", "channel")
               .agg(F.count(F.lit(1)).alias("active_users"),
                    F.grouping("channel").alias("g")))
        return out.select("period", F.when(F.col("g") == 1, F.lit("all")).otherwise(F.col("channel")).alias("channel"),
                          "active_users")
    lg_k = 12 if rsd >= 0.02 else 14 if rsd >= 0.01 else 16
    by_channel = joined.groupBy("period", "channel").agg(F.hll_sketch_agg("user_id", lg_k).alias("sk"))
    total = (by_channel.groupBy("period").agg(F.hll_union_agg("sk", True).alias("sk"))
             .select("period", F.lit("all").alias("channel"), "sk"))
    return (by_channel.unionByName(total)
            .select("period", "channel", F.hll_sketch_estimate("sk").cast("bigint").alias("active_users")))


def rolling_active_users(feed: DataFrame, msgs: DataFrame, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """DAU and trailing-window distinct users for each day from the first to the last active day.

    A user active on day a counts for windows ending on a .. a+W-1. Per user, each
    active day contributes the interval up to the day before its next active day,
    so intervals never overlap: +1 at the start, -1 after the end, and a running sum
    over days gives the distinct count. Only per-day deltas reach the final window,
    which runs over one row per day.
    """
    names = ["dau", *[f"w{w}" for w in windows]]
    nxt = F.lead("period").over(Window.partitionBy("user_id").orderBy("period"))
    ud = user_days(feed, msgs).select("period", nxt.alias("next_day"))

    def delta(day, name, by):
        return F.struct(day.alias("day"), *[F.lit(by if n == name else 0).alias(n) for n in names],
                        F.lit(int(name == "dau" and by > 0)).alias("active"))

    start = F.col("period")
    changes = [delta(start, n, 1) for n in names] + [delta(F.date_add(start, 1), "dau", -1)]
    changes += [delta(F.least(F.date_add(start, w), F.col("next_day")), f"w{w}", -1) for w in windows]
    per_day = (ud.select(F.explode(F.array(*changes)).alias("c")).select("c.*")
               .groupBy("day").agg(*[F.sum(n).alias(n) for n in [*names, "active"]]))
    by_day = Window.orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, 0)
    last_day = F.max(F.when(F.col("active") > 0, F.col("day"))).over(Window.partitionBy())
    totals = per_day.select("day", F.lead("day").over(by_day).alias("until"), last_day.alias("last_day"),
                            F.min("day").over(Window.partitionBy()).alias("first_day"),
                            *[F.sum(n).over(running).cast("bigint").alias(n) for n in names])
    # Nothing changes on the days up to the next change.
    same = F.sequence("day", F.least(F.date_sub("until", 1), F.col("last_day")))
    return totals.where(F.col("day") <= F.col("last_day")).select(F.explode(same).alias("day"), *names, "first_day")


def weekly_user_status(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """Per Monday week: new, retained, returning and gone users."""
    uw = user_days(feed, msgs, period=week_of).withColumnRenamed("period", "week")
    w = Window.partitionBy("user_id").orderBy("week")
    uw = (uw.withColumn("prev", F.lag("week").over(w))
            .withColumn("next", F.lead("week").over(w)))
    is_new = F.col("prev").isNull()
    after_gap = F.col("prev") != F.date_sub("week", 7)
    flags = uw.select(
        "week",
        is_new.cast("int").alias("new"),
        (~is_new & ~after_gap).cast("int").alias("retained"),
        (~is_new & after_gap).cast("int").alias("returning"),
        F.lit(0).alias("gone"))
    gone = (uw.where(F.col("next").isNull() | (F.col("next") != F.date_add("week", 7)))
            .select(F.date_add("week", 7).alias("week"), F.lit(0).alias("new"), F.lit(0).alias("retained"),
                    F.lit(0).alias("returning"), F.lit(1).alias("gone")))
    per_week = (flags.unionByName(gone).groupBy("week")
                .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("new", "retained", "returning", "gone")]))
    bounds = uw.agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", F.date_add("hi", 7), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return (spine.join(per_week, "week", "left")
            .select("week", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                              for c in ("new", "retained", "returning", "gone")]))


def weekly_retention(cohorts: DataFrame, weeks: DataFrame, by: tuple[str, ...] = (),
                     logged_only: bool = False) -> DataFrame:
    """Users of each weekly cohort who are active again, per week of age and group of ``by``.

    ``cohorts`` has user_id, cohort_week and the columns of ``by``; ``weeks`` has one row
    (user_id, week) per active user and week. Every cohort has a row for each week up to
    the last active one; ``logged_only`` leaves out weeks before the first active one, of
    which nothing is known.
    """
    keys = ["cohort_week", *by]
    log = weeks.agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"))
    sizes = cohorts.groupBy(*keys).agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (weeks.join(cohorts, "user_id")
              .where(F.col("week") >= F.col("cohort_week"))
              .select(*keys, (F.datediff("week", "cohort_week") / 7).cast("int").alias("age"))
              .groupBy(*keys, "age").agg(F.count(F.lit(1)).alias("active_users")))
    ages = F.sequence(F.lit(0), (F.datediff("last_week", "cohort_week") / 7).cast("int"))
    spine = (sizes.crossJoin(F.broadcast(log)).where(F.col("cohort_week") <= F.col("last_week"))
             .select(*keys, "cohort_size", "first_week", F.explode(ages).alias("age")))
    if logged_only:
        spine = spine.where(F.date_add("cohort_week", F.col("age") * 7) >= F.col("first_week"))
    return (join_groups(spine, active, [*keys, "age"], "left")
            .select(*keys, "age", "cohort_size",
                    F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"))
            .withColumn("retention", ratio("active_users", "cohort_size")))


def install_cohort_retention(users: DataFrame, feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """Weekly retention by install week, from feed and messenger activity."""
    cohorts = users.select("user_id", week_of("registered_at").alias("cohort_week"))
    weeks = user_days(feed, msgs, period=week_of).withColumnRenamed("period", "week")
    return weekly_retention(cohorts, weeks)


def feed_retention_by_os(users: DataFrame, feed: DataFrame) -> DataFrame:
    """Weekly retention in the feed by install week and the OS in the user's profile."""
    cohorts = users.select("user_id", week_of("registered_at").alias("cohort_week"), norm("os").alias("os"))
    weeks = feed_activity(feed).select("user_id", week_of("ts").alias("week")).distinct()
    return weekly_retention(cohorts, weeks, by=("os",), logged_only=True)


def audience_overlap(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """Per day: users of the feed only, of the messenger only (as senders), and of both."""
    f = feed_activity(feed).select(day_of("ts").alias("day"), "user_id", F.lit(1).alias("bit"))
    m = msgs.select(day_of("ts").alias("day"), "user_id", F.lit(2).alias("bit"))
    per_user = f.unionByName(m).groupBy("day", "user_id").agg(F.bit_or("bit").alias("bits"))
    out = per_user.groupBy("day").agg(
        F.count_if(F.col("bits") == 1).alias("feed_only"),
        F.count_if(F.col("bits") == 2).alias("messenger_only"),
        F.count_if(F.col("bits") == 3).alias("both"))
    return out.withColumn("total", F.col("feed_only") + F.col("messenger_only") + F.col("both"))


def dau_comparison(feed: DataFrame, start, end) -> DataFrame:
    """Daily feed active users in [start, end) next to the values 1 and 7 days earlier."""
    ev = feed_activity(feed).where((F.col("ts") >= F.date_sub(F.lit(start).cast("date"), 7).cast("timestamp"))
                                 & (F.col("ts") < F.lit(end).cast("date").cast("timestamp")))
    dau = ev.groupBy(day_of("ts").alias("day")).agg(F.count_distinct("user_id").alias("dau"))
    spine = F.explode(F.sequence(F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1)))
    days = dau.sparkSession.range(1).select(spine.alias("day"))
    d0 = dau.select("day", F.col("dau").alias("v0"))
    d1 = dau.select(F.date_add("day", 1).alias("day"), F.col("dau").alias("v1"))
    d7 = dau.select(F.date_add("day", 7).alias("day"), F.col("dau").alias("v7"))
    out = days.join(d0, "day", "left").join(d1, "day", "left").join(d7, "day", "left")
    v0, v1, v7 = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("v0", "v1", "v7"))
    return out.select("day", v0.alias("dau"), v1.alias("dau_1d"), v7.alias("dau_7d")).select(
        "day", "dau", "dau_1d", "dau_7d",
        (ratio("dau", "dau_1d") - 1).alias("change_1d"),
        (ratio("dau", "dau_7d") - 1).alias("change_7d"))


def activity_cohorts(activity: DataFrame, grain: str = "week", by: tuple[str, ...] = ()) -> DataFrame:
    """Cohorts of any activity log: who comes back after their first period, and what they bring.

    ``activity`` has user_id, ts, value and the columns of ``by``, each group of which is a log
    of its own. A user's cohort is the day, week or month of their first activity. There is a
    row for every cohort and age up to the log's latest period, with 0 where nobody was
    active; ``value_per_user`` adds up the values of this and all younger ages.
    """
    per_user = (activity.groupBy(*by, "user_id", period_of("ts", grain).alias("period")).agg(F.sum("value").alias("value"))
                .withColumn("cohort", F.min("period").over(Window.partitionBy(*by, "user_id"))))
    cells = per_user.groupBy(*by, "cohort", "period").agg(F.count(F.lit(1)).alias("active_users"), F.sum("value").alias("value"))
    last = F.max("period").over(Window.partitionBy(*by))
    step = F.expr({"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH"}[grain])
    spine = (cells.withColumn("last", last).where(F.col("period") == F.col("cohort"))
             .select(*by, "cohort", F.col("active_users").alias("cohort_size"),
                     F.posexplode(F.sequence("cohort", "last", step)).alias("age", "period")))
    younger = Window.partitionBy(*by, "cohort").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return (spine.join(cells, [*by, "cohort", "period"], "left").fillna(0, ["active_users"])
            .withColumn("value", F.coalesce("value", F.lit(0)).cast("decimal(18,2)"))
            .select(*by, "cohort", "age", "cohort_size", "active_users", ratio("active_users", "cohort_size").alias("retention"), "value",
                    ratio(F.sum("value").over(younger), F.col("cohort_size")).alias("value_per_user")))


def sessions(feed: DataFrame, msgs: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Visits: longest runs of a user's views, likes and sent messages at most ``gap_minutes`` apart.

    Runs are found within each user's days first and then joined where they meet across
    midnight, so even an account with a large part of the log is spread over its days.
    Only the posts of joined runs are looked at again, as they may recur on the next day.
    """
    gap = F.lit(int(gap_minutes * 60_000_000))
    f = feed_events(feed, cols=("post_id",)).select("user_id", "ts", "action", "post_id")
    m = messages(msgs, cols=()).select("user_id", "ts", F.lit("message").alias("action"), F.lit(None).cast("bigint").alias("post_id"))
    events = dealt(f.unionByName(m).withColumn("day", day_of("ts")), "user_id", "day")

    def numbered(df: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        """``df`` with the number of the run that each row belongs to, in order of ``start``."""
        order = Window.partitionBy(*keys).orderBy(start)
        apart = F.unix_micros(start) - F.unix_micros(F.lag(end).over(order)) > gap
        return df.withColumn("new", F.coalesce(apart.cast("int"), F.lit(0))).withColumn(
            "run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("new")

    keys = ["user_id", "day", "part"]
    posts = numbered(events, ["user_id", "day"], "ts", "ts").withColumnRenamed("run", "part").groupBy(*keys, "post_id").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        *[F.count_if(F.col("action") == a).alias(c) for a, c in (("view", "views"), ("like", "likes"), ("message", "messages"))])
    counts = ("views", "likes", "messages")
    sums = [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *[F.sum(c).alias(c) for c in counts]]
    parts = posts.groupBy(*keys).agg(*sums, F.expr("count(user_id, day, post_id)").alias("posts"))
    runs = numbered(dealt(parts, "user_id"), ["user_id"], "started_at", "ended_at")
    order = Window.partitionBy("user_id").orderBy("started_at")
    joined = (runs.withColumn("joined", F.coalesce(F.lag("run").over(order) == F.col("run"), F.lit(False))
                              | F.coalesce(F.lead("run").over(order) == F.col("run"), F.lit(False)))
              .where("joined").select(*keys, "run"))
    again = dealt(posts.where(F.col("post_id").isNotNull()).select(*keys, "post_id"), *keys).join(joined, keys)
    seen = (again.select("user_id", "run", "post_id").distinct()
            .groupBy("user_id", "run").agg(F.count(F.lit(1)).alias("distinct_posts")))
    whole = runs.groupBy("user_id", "run").agg(*sums, F.sum("posts").alias("posts"))
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1_000_000
    return dealt(whole, "user_id", "run").join(seen, ["user_id", "run"], "left").select(
        "user_id", "started_at", "ended_at", seconds.alias("seconds"), *counts, F.coalesce("distinct_posts", "posts").alias("posts"))


def entry_posts(feed: DataFrame) -> DataFrame:
    """Per post: users whose first view it was, and how many came back to the feed one to eight days later.

    The log is reduced to each user's first and last event of a day. The days looked at are
    longer than one, so that is enough to tell whether an event lies among them.
    """
    days = feed_activity(feed).groupBy("user_id", day_of("ts").alias("day")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    views = feed.where(norm("action") == "view")
    entries = views.groupBy("user_id").agg(F.min_by(F.struct("post_id", "ts"), F.struct("ts", "event_id")).alias("e")).select("user_id", "e.*")
    start, stop = F.col("ts") + F.expr("INTERVAL 24 HOURS"), F.col("ts") + F.expr("INTERVAL 192 HOURS")
    end = F.broadcast(days.agg(F.max("last").alias("log_end")))
    users = entries.join(days, "user_id").groupBy("user_id", "post_id", "ts").agg(F.max((F.col("last") >= start) & (F.col("first") < stop)).alias("back"))
    observed = stop <= F.col("log_end")
    return (users.crossJoin(end).groupBy("post_id")
            .agg(F.count(F.lit(1)).alias("new_readers"), F.count_if(observed).alias("observed"), F.count_if(observed & F.col("back")).alias("returned"))
            .withColumn("return_rate", ratio("returned", "observed")))
