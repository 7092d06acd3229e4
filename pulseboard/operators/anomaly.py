"""Gap-free metric series, anomaly bands and alert episodes.

A series is built on a time spine generated by ``spark.range`` over the bucket
indexes of [start, end), so buckets without events are present with zero counts and
an outage is visible. Bands are window aggregates over the preceding buckets of the
same series (``partitionBy`` the series keys, ``rowsBetween(-lookback, -1)``): the
current point never enters its own baseline, and the work per series is bounded by
the number of buckets, not by the number of events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import bucket_start, ratio, ts_lit
from pulseboard.operators.events import feed_events, messages

FEED_SERIES = ("feed_users", "views", "likes", "ctr")
MESSENGER_SERIES = ("messages", "senders")


def _to_dt(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value).replace("Z", ""))


def time_spine(spark, start, end, seconds: int) -> DataFrame:
    """One row per bucket start in [start, end), spaced ``seconds`` apart (UTC)."""
    s, e = _to_dt(start), _to_dt(end)
    n = int((e - s).total_seconds() // seconds)
    base = int((s - dt.datetime(1970, 1, 1)).total_seconds())
    return spark.range(n).select(F.timestamp_seconds(F.lit(base) + F.col("id") * seconds).alias("bucket_start"))


def _in_range(start, end) -> Column:
    return (F.col("ts") >= ts_lit(_to_dt(start))) & (F.col("ts") < ts_lit(_to_dt(end)))


def feed_buckets(feed: DataFrame, start, end, seconds: int) -> DataFrame:
    """feed_users, views and likes per bucket (only buckets holding events)."""
    ev = feed_events(feed.where(_in_range(start, end)))
    return ev.groupBy(bucket_start("ts", seconds).alias("bucket_start")).agg(
        F.count_distinct("user_id").alias("feed_users"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"))


def messenger_buckets(msgs: DataFrame, start, end, seconds: int) -> DataFrame:
    m = messages(msgs.where(_in_range(start, end)), cols=())
    return m.groupBy(bucket_start("ts", seconds).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("senders"))


def metric_series(feed: DataFrame, msgs: DataFrame | None, start, end, seconds: int = 900,
                  metrics: tuple[str, ...] = FEED_SERIES + MESSENGER_SERIES) -> DataFrame:
    """Long gap-free series (bucket_start, metric, value) for every bucket in [start, end).

    Counts of an empty bucket are 0; ctr is NULL whenever views is 0.
    """
    spark = feed.sparkSession
    wide = time_spine(spark, start, end, seconds).join(feed_buckets(feed, start, end, seconds), "bucket_start", "left")
    if msgs is not None and any(m in metrics for m in MESSENGER_SERIES):
        wide = wide.join(messenger_buckets(msgs, start, end, seconds), "bucket_start", "left")
    counts = [c for c in ("feed_users", "views", "likes", "messages", "senders") if c in wide.columns]
    wide = wide.select("bucket_start", *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in counts])
    wide = wide.withColumn("ctr", ratio("likes", "views"))
    parts = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    return wide.select("bucket_start", F.explode(F.array(*parts)).alias("s")).select("bucket_start", "s.*")


def hourly_views(feed: DataFrame, start, end) -> DataFrame:
    """(bucket_start, metric='views', value) for every hour in [start, end)."""
    return metric_series(feed, None, start, end, 3600, metrics=("views",))


def _series_window(keys: list[str], order: str, lo: int, hi: int):
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(lo, hi)


def iqr_band(series: DataFrame, lookback: int = 24, k: float = 1.5, keys: tuple[str, ...] = ("metric",),
             order: str = "bucket_start") -> DataFrame:
    """Band [Q1 - k IQR, Q3 + k IQR] over the ``lookback`` preceding buckets.

    A bucket is scored only when all ``lookback`` preceding buckets exist and are
    non-NULL and its own value is non-NULL; otherwise lower, upper and is_anomaly are NULL.
    """
    w = _series_window(list(keys), order, -lookback, -1)
    q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.75))).over(w)
    full = (F.count("value").over(w) == lookback) & F.col("value").isNotNull()
    out = series.withColumn("_q", F.when(full, q))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    out = out.withColumn("lower", F.col("_q")[0] - k * iqr).withColumn("upper", F.col("_q")[1] + k * iqr)
    return _flag(out.drop("_q"))


def sigma_band(series: DataFrame, lookback: int = 24, k: float = 3.0, keys: tuple[str, ...] = ("metric",),
               order: str = "bucket_start") -> DataFrame:
    """Band mean +- k sample standard deviations over the ``lookback`` preceding buckets."""
    w = _series_window(list(keys), order, -lookback, -1)
    full = (F.count("value").over(w) == lookback) & F.col("value").isNotNull()
    mean, sd = F.avg("value").over(w), F.stddev_samp("value").over(w)
    out = series.withColumn("lower", F.when(full, mean - k * sd)).withColumn("upper", F.when(full, mean + k * sd))
    return _flag(out)


def seasonal_band(series: DataFrame, days: int = 7, tolerance: float = 0.5, keys: tuple[str, ...] = ("metric",),
                  order: str = "bucket_start") -> DataFrame:
    """Band (1 +- tolerance) x median of the same time of day on the ``days`` previous days.

    Partitioning by time of day makes the preceding rows of a bucket exactly the
    same bucket on earlier days, because the spine has no gaps.
    """
    tod = F.date_format(F.col(order), "HH:mm:ss")
    w = Window.partitionBy(*keys, "_tod").orderBy(order).rowsBetween(-days, -1)
    full = (F.count("value").over(w) == days) & F.col("value").isNotNull()
    out = series.withColumn("_tod", tod)
    out = out.withColumn("baseline", F.when(full, F.percentile(F.col("value"), F.lit(0.5)).over(w)))
    out = (out.withColumn("lower", (1 - tolerance) * F.col("baseline"))
              .withColumn("upper", (1 + tolerance) * F.col("baseline")).drop("_tod"))
    return _flag(out)


def _flag(df: DataFrame) -> DataFrame:
    scored = F.col("lower").isNotNull() & F.col("upper").isNotNull()
    return df.withColumn("is_anomaly", F.when(scored, (F.col("value") < F.col("lower"))
                                             | (F.col("value") > F.col("upper"))))


def direction(df: DataFrame) -> DataFrame:
    """Adds direction 'up' / 'down' for anomalous points, NULL otherwise."""
    return df.withColumn("direction", F.when(F.col("is_anomaly") & (F.col("value") > F.col("upper")), F.lit("up"))
                         .when(F.col("is_anomaly") & (F.col("value") < F.col("lower")), F.lit("down")))


def alert_episodes(scored: DataFrame, seconds: int, keys: tuple[str, ...] = ("metric",),
                   order: str = "bucket_start") -> DataFrame:
    """Merge consecutive anomalous buckets with one direction into episodes.

    An episode starts where the direction differs from the previous bucket's; a
    running count of starts numbers the episodes within each series.
    """
    d = direction(scored)
    w = Window.partitionBy(*keys).orderBy(order)
    prev = F.lag("direction").over(w)
    starts = F.when(F.col("direction").isNotNull()
                    & (prev.isNull() | (prev != F.col("direction"))), F.lit(1)).otherwise(F.lit(0))
    d = d.withColumn("_start", starts).withColumn("_episode", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    dist = F.when(F.col("direction") == "up", F.col("value") - F.col("upper")).otherwise(
        F.col("lower") - F.col("value"))
    out = d.where(F.col("direction").isNotNull()).groupBy(*keys, "_episode", "direction").agg(
        F.min(order).alias("episode_start"), F.max(order).alias("_last"), F.count(F.lit(1)).alias("buckets"),
        F.max(dist).alias("peak_distance"))
    return out.select(*keys, "episode_start",
                      (F.col("_last") + F.make_interval(secs=F.lit(seconds))).alias("episode_end"),
                      "direction", F.col("buckets").cast("int").alias("buckets"), "peak_distance")


def render_alerts(alerts: DataFrame, key_cols: list[str], text: Column) -> DataFrame:
    """(message_id, *keys, text) with the id a SHA-256 of the keys, stable across reruns."""
    ident = F.sha2(F.concat_ws("|", F.lit("alert"), *[F.col(c).cast("string") for c in key_cols]), 256)
    return alerts.select(ident.alias("message_id"), *key_cols, text.alias("text"))
