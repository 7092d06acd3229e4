"""Feed and messenger metrics per period and slice.

Where a metric needs a user attribute (OS, gender, age), the log is first reduced to
one row per (user, day) with its counts, and only that table is joined to the user
profiles. A bot or a popular account then contributes one row per day to the join,
not millions, and distinct users become row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import day_of, norm, norm_or_unknown, ratio
from pulseboard.operators.events import dealt, feed_activity, feed_events, messages


def feed_metrics(feed: DataFrame, period=day_of, by_os: bool = True) -> DataFrame:
    """active_users, views, likes and ctr per day, per client OS and for 'all'."""
    ev = feed_events(feed, cols=("os",) if by_os else ()).select(
        period("ts").alias("day"), "user_id", "action",
        norm_or_unknown("os").alias("os") if by_os else F.lit(None).cast("string").alias("os"))
    metrics = [F.count_distinct("user_id").alias("active_users"),
               F.count_if(F.col("action") == "view").alias("views"),
               F.count_if(F.col("action") == "like").alias("likes")]
    if by_os:
        out = ev.groupingSets([["day", "os"], ["day"]], "day", "os").agg(*metrics, F.grouping("os").alias("g"))
        out = out.withColumn("os", F.when(F.col("g") == 1, F.lit("all")).otherwise(F.col("os"))).drop("g")
    else:
        out = ev.groupBy("day").agg(*metrics)
    return out.withColumn("ctr", ratio("likes", "views"))


def messenger_metrics(msgs: DataFrame, period=day_of) -> DataFrame:
    """messages, senders, receivers and messages_per_sender per day."""
    m = messages(msgs)
    out = m.groupBy(period("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("senders"),
        F.count_distinct("receiver_id").alias("receivers"))
    return out.withColumn("messages_per_sender", ratio("messages", "senders"))


def top_posts(feed: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed posts of each day; ties go to the smaller post_id.

    Filtering directly on the rank lets Spark insert a per-task group limit before the
    shuffle, so only k candidate posts per day and task are exchanged.
    """
    ev = feed_events(feed, cols=("post_id",)).select(day_of("ts").alias("day"), "post_id", "user_id", "action")
    per_post = ev.groupBy("day", "post_id").agg(
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_distinct(F.when(F.col("action") == "view", F.col("user_id"))).alias("viewers"))
    w = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("post_id"))
    return (per_post.where(F.col("views") > 0)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .withColumn("ctr", ratio("likes", "views")))


def feed_log_quality(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Daily quality report of the raw feed log.

    Copies share event_id, ts and user_id, so with the rows dealt by (day, user), grouping
    by (day, user, event) and then by (day, user) counts rows and distinct events without
    another shuffle; only the (day, user) table meets the user list.
    """
    a = F.col("action")
    valid = norm(a).isin("view", "like")
    rows = dealt(feed.select(day_of("ts").alias("day"), "user_id", "event_id", "action", "os"), "day", "user_id")
    per_event = rows.groupBy("day", "user_id", "event_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid & ~a.isin("view", "like")).alias("nonstandard_action"),
        F.count_if(a.isNull() | ~valid).alias("invalid_action"),
        F.count_if(F.col("os").isNull()).alias("null_os"))
    per_user = per_event.groupBy("day", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.sum(c).alias(c) for c in ("rows", "nonstandard_action", "invalid_action", "null_os")])
    known = users.select("user_id", F.lit(True).alias("known"))
    flagged = per_user.join(known, "user_id", "left")
    out = flagged.groupBy("day").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("nonstandard_action").cast("bigint").alias("nonstandard_action"),
        F.sum("invalid_action").cast("bigint").alias("invalid_action"),
        F.sum("null_os").cast("bigint").alias("null_os"),
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("rows"))), F.lit(0)).cast("bigint")
        .alias("unknown_user_rows"),
        F.max("rows").alias("top_rows"))
    return out.select("day", "rows", "events", (F.col("rows") - F.col("events")).alias("retried_rows"),
                      "nonstandard_action", "invalid_action", "null_os", "unknown_user_rows",
                      ratio("top_rows", "rows").alias("top_user_share"))


def feed_user_days(feed: DataFrame) -> DataFrame:
    """(user_id, day, views, likes) from the deduplicated feed."""
    ev = feed_events(feed)
    return ev.groupBy("user_id", day_of("ts").alias("day")).agg(
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"))


def kpi_cube(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Daily feed metrics for every combination of OS and gender values and totals."""
    ud = feed_user_days(feed)
    prof = users.select("user_id", norm("os").alias("os"), F.col("gender").alias("gender"))
    j = ud.join(prof, "user_id", "left").select(
        "day", "user_id", "views", "likes",
        F.coalesce("os", F.lit("unknown")).alias("os"), F.coalesce("gender", F.lit("unknown")).alias("gender"))
    out = j.cube("day", "os", "gender").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("views").cast("bigint").alias("views"),
        F.sum("likes").cast("bigint").alias("likes"),
        F.grouping("day").alias("gd"), F.grouping("os").alias("go"), F.grouping("gender").alias("gg"))
    return out.where(F.col("gd") == 0).select(
        "day", "os", "gender", (F.col("go") == 1).alias("os_total"), (F.col("gg") == 1).alias("gender_total"),
        "active_users", "views", "likes", ratio("likes", "views").alias("ctr"))


def user_day_facts(feed: DataFrame, msgs: DataFrame, users: DataFrame) -> DataFrame:
    """One row per (user, day) with views, likes, messages_sent and the user's attributes."""
    f = feed_user_days(feed).withColumn("messages_sent", F.lit(0).cast("bigint"))
    m = (messages(msgs, cols=()).groupBy("user_id", day_of("ts").alias("day"))
         .agg(F.count(F.lit(1)).alias("messages_sent"))
         .select("user_id", "day", F.lit(0).cast("bigint").alias("views"), F.lit(0).cast("bigint").alias("likes"),
                 "messages_sent"))
    facts = f.unionByName(m).groupBy("user_id", "day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("views", "likes", "messages_sent")])
    prof = users.select("user_id", "gender", "age", norm("os").alias("os"), norm("channel").alias("channel"))
    return facts.join(prof, "user_id", "left").select(
        "user_id", "day", "views", "likes", "messages_sent", "gender", "age", "os", "channel")


def new_user_activity(users: DataFrame, feed: DataFrame) -> DataFrame:
    """Daily new users per channel and how many used the feed on their install day."""
    last_seen = feed_activity(feed).groupBy("user_id", day_of("ts").alias("day")).agg(F.max("ts").alias("last_ts"))
    nu = users.select("user_id", "registered_at", day_of("registered_at").alias("day"),
                      norm_or_unknown("channel").alias("channel"))
    j = nu.join(last_seen, ["user_id", "day"], "left")
    out = j.groupBy("day", "channel").agg(
        F.count(F.lit(1)).alias("new_users"),
        F.count_if(F.col("last_ts") >= F.col("registered_at")).alias("active_first_day"))
    return out.withColumn("share", ratio("active_first_day", "new_users"))


def installs_by_month(users: DataFrame) -> DataFrame:
    """Installs per month and channel plus an 'all' row per month."""
    u = users.select(F.trunc("registered_at", "month").alias("month"), norm_or_unknown("channel").alias("channel"))
    out = u.groupingSets([["month", "channel"], ["month"]], "month", "channel").agg(
        F.count(F.lit(1)).alias("installs"), F.grouping("channel").alias("g"))
    return out.select("month", F.when(F.col("g") == 1, F.lit("all")).otherwise(F.col("channel")).alias("channel"),
                      "installs")


def messenger_reach(msgs: DataFrame, users: DataFrame) -> DataFrame:
    """Per day: how many distinct receivers a sender reaches, and messages to unknown accounts.

    The log is reduced to (day, sender, receiver) counts first; a receiver written to by
    everyone is then one row per day in the lookup of known users.
    """
    pairs = (messages(msgs).groupBy(day_of("ts").alias("day"), "user_id", "receiver_id")
             .agg(F.count(F.lit(1)).alias("messages")))
    senders = pairs.groupBy("day", "user_id").agg(F.count("receiver_id").alias("reach"),
                                                  F.sum("messages").alias("messages"))
    per_day = senders.groupBy("day").agg(
        F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("senders"),
        F.avg("reach").alias("reach_per_sender"), F.max("reach").alias("max_reach"))
    received = pairs.where(F.col("receiver_id").isNotNull()).groupBy("day", "receiver_id").agg(
        F.sum("messages").alias("messages"))
    unknown = (received.join(users.select(F.col("user_id").alias("receiver_id")), "receiver_id", "left_anti")
               .groupBy("day").agg(F.sum("messages").alias("unknown_messages")))
    return (per_day.join(unknown, "day", "left").fillna(0, subset=["unknown_messages"])
            .withColumn("unknown_share", ratio("unknown_messages", "messages")))


DRIVER_DIMENSIONS = ("os", "gender", "country", "channel")


def view_change_drivers(feed: DataFrame, users: DataFrame, dimensions: tuple[str, ...] = DRIVER_DIMENSIONS,
                        days: int = 7) -> DataFrame:
    """Each day's change in views against ``days`` earlier, split by the users' attributes.

    Within a day the changes of every dimension add up to the same total; rank 1 changed
    most. Each day's counts are emitted twice, for the day itself and for the day that
    compares with it, so no self-join is needed.
    """
    per_user = (feed_events(feed, ("view",)).groupBy(day_of("ts").alias("day"), "user_id")
                .agg(F.count(F.lit(1)).alias("views")))
    profiles = users.select("user_id", *[norm(d).alias(d) for d in dimensions])
    groups = (per_user.join(profiles, "user_id", "left")
              .groupBy("day", *[F.coalesce(d, F.lit("unknown")).alias(d) for d in dimensions])
              .agg(F.sum("views").alias("views")))
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("dimension_value")) for d in dimensions])
    per_value = (groups.select("day", "views", F.explode(values).alias("v"))
                 .groupBy("day", "v.dimension", "v.dimension_value").agg(F.sum("views").alias("views")))
    log = Window.partitionBy()
    both = F.array(
        F.struct(F.col("day"), F.col("views"), F.lit(0).cast("bigint").alias("before")),
        F.struct(F.date_add("day", days).alias("day"), F.lit(0).cast("bigint").alias("views"), F.col("views").alias("before")))
    change = (per_value.select("dimension", "dimension_value", F.explode(both).alias("d"),
                               F.date_add(F.min("day").over(log), days).alias("from_day"),
                               F.max("day").over(log).alias("last_day"))
              .where(F.col("d.day").between(F.col("from_day"), F.col("last_day")))
              .groupBy("d.day", "dimension", "dimension_value")
              .agg(F.sum("d.views").alias("views"), F.sum("d.before").alias("views_before"))
              .withColumn("change", F.col("views") - F.col("views_before")))
    group = Window.partitionBy("day", "dimension")
    return (change.withColumn("share_of_change", ratio(F.col("change"), F.sum("change").over(group)))
            .withColumn("rank", F.row_number().over(group.orderBy(F.abs("change").desc(), "dimension_value"))))
