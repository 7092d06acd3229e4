"""The daily feed and messenger report and its chat messages.

The report reads only the three days it compares (the report day, the day before
and the week before); the time filter reaches the Parquet scan, so a daily run costs
three days of log however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.columns import ratio, ts_lit
from pulseboard.operators.feed import feed_metrics, messenger_metrics

FEED_METRICS = ("active_users", "views", "likes", "ctr")
MESSENGER_METRICS = ("messages", "senders", "receivers", "messages_per_sender")
PRODUCT_METRICS = {"feed": FEED_METRICS, "messenger": MESSENGER_METRICS}


def day_metrics(feed: DataFrame, msgs: DataFrame, days: list[dt.date]) -> DataFrame:
    """Long table (day, product, metric, value) for the given days; idle days give 0 counts."""
    lo, hi = min(days), max(days) + dt.timedelta(days=1)
    in_range = (F.col("ts") >= ts_lit(lo)) & \
               (F.col("ts") < ts_lit(hi))
    fm = feed_metrics(feed.where(in_range), by_os=False)
    mm = messenger_metrics(msgs.where(in_range))
    spark = feed.sparkSession
    spine = spark.createDataFrame([(d,) for d in days], "day date")
    j = spine.join(fm, "day", "left").join(mm, "day", "left")
    counts = ["active_users", "views", "likes", "messages", "senders", "receivers"]
    j = j.select("day", *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in counts])
    j = j.withColumn("ctr", ratio("likes", "views")).withColumn(
        "messages_per_sender", ratio("messages", "senders"))
    stacks = []
    for product, metrics in PRODUCT_METRICS.items():
        for m in metrics:
            stacks.append(F.struct(F.lit(product).alias("product"), F.lit(m).alias("metric"),
                                   F.col(m).alias("value")))
    return j.select("day", F.explode(F.array(*stacks)).alias("s")).select("day", "s.*")


def daily_report(feed: DataFrame, msgs: DataFrame, day: dt.date) -> DataFrame:
    """Eight rows (product, metric) for ``day`` with the values 1 and 7 days earlier."""
    d1, d7 = day - dt.timedelta(days=1), day - dt.timedelta(days=7)
    long = day_metrics(feed, msgs, [d7, d1, day])

    def at(d):
        return F.max(F.when(F.col("day") == F.lit(d), F.col("value")))

    out = long.groupBy("product", "metric").agg(at(day).alias("value"), at(d1).alias("value_1d"),
                                                at(d7).alias("value_7d"))
    return out.select(
        F.lit(day).alias("day"), "product", "metric", "value", "value_1d", "value_7d",
        (F.try_divide("value", "value_1d") - 1).alias("change_1d"),
        (F.try_divide("value", "value_7d") - 1).alias("change_7d"))


def report_message_id(product: F.Column, day: F.Column) -> F.Column:
    """SHA-256 of 'report:<product>:<YYYY-MM-DD>': the same for every rerun of a day."""
    return F.sha2(F.concat(F.lit("report:"), product, F.lit(":"), F.date_format(day, "yyyy-MM-dd")), 256)


def render_report_messages(report: DataFrame) -> DataFrame:
    """One chat message per product naming the day and every metric with its value."""
    order = F.array_position(F.array(*[F.lit(m) for ms in PRODUCT_METRICS.values() for m in ms]), F.col("metric"))
    value = F.when(F.col("value").isNull(), F.lit("n/a")).when(
        F.col("metric").isin("ctr", "messages_per_sender"), F.format_number("value", 4)).otherwise(
        F.format_number("value", 0))

    def change(c):
        return F.when(F.col(c).isNull(), F.lit("n/a")).otherwise(
            F.concat(F.format_number(F.col(c) * 100, 1), F.lit("%")))

    piece = F.concat(F.col("metric"), F.lit(": "), value, F.lit(" (1d "), change("change_1d"),
                     F.lit(", 7d "), change("change_7d"), F.lit(")"))
    per = report.select("day", "product", F.struct(order.alias("o"), piece.alias("p")).alias("s"))
    grouped = per.groupBy("day", "product").agg(F.array_sort(F.collect_list("s")).alias("parts"))
    text = F.concat(F.lit("Daily "), F.col("product"), F.lit(" report for "), F.date_format("day", "yyyy-MM-dd"),
                    F.lit(": "), F.array_join(F.transform("parts", lambda s: s["p"]), "; "))
    return grouped.select(report_message_id(F.col("product"), F.col("day")).alias("message_id"), "day", "product",
                          text.alias("text"))


def compare_periods(series: DataFrame, day: str = "day", value: str = "value", offsets: tuple[int, ...] = (1, 7),
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Adds, for each offset k, the value k days earlier (``value_<k>d``) and the relative
    change (``change_<k>d``, NULL when the earlier value is missing or 0).

    The earlier values come from a join on the shifted day, not from ``lag``, so a
    missing day gives NULL instead of silently comparing with an older day.
    """
    out = series
    for k in offsets:
        shifted = series.select(*by, F.date_add(F.col(day), k).alias(day), F.col(value).alias(f"value_{k}d"))
        out = out.join(shifted, [*by, day], "left").withColumn(
            f"change_{k}d", F.try_divide(F.col(value).cast("double"), F.col(f"value_{k}d").cast("double")) - 1)
    return out
