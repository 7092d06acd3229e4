"""Clean views of the raw logs that every metric starts from.

The raw feed and messenger logs are delivered at least once: a retry repeats an
identical row under the same id. Every metric therefore counts one row per id.
Because copies are identical, deduplication is a ``distinct`` over the few columns a
metric needs (no sort, no per-column ``first``). Rows are dealt by id first: nearly
every id is its own group, so combining copies before the shuffle would only keep a
whole input split in memory, and the hot user or post of the log never lands in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.columns import day_of, is_buying, is_completed, norm


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one task, over all ``spark.sql.shuffle.partitions``.

    For steps that hold a task's rows in memory. Adaptive execution would merge their
    partitions by compressed size, and log rows take many times that when grouped or sorted.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def feed_events(feed: DataFrame, actions: tuple[str, ...] = ("view", "like"), cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per event_id with ``action`` trimmed and lower-cased, limited to ``actions``.

    ``cols`` names extra raw columns to keep besides event_id, ts, user_id, action.
    """
    keep = ["event_id", "ts", "user_id", *cols]
    events = feed.select(*keep, norm("action").alias("action")).where(F.col("action").isin(*actions))
    return dealt(events, "event_id").distinct()


def messages(msgs: DataFrame, cols: tuple[str, ...] = ("receiver_id",)) -> DataFrame:
    """One row per msg_id."""
    return dealt(msgs.select("msg_id", "ts", "user_id", *cols), "msg_id").distinct()


def feed_activity(feed: DataFrame) -> DataFrame:
    """(user_id, ts) of every delivered view and like, retries included.

    Enough wherever only distinct users or first and last times count, which a repeated
    row does not change, and it saves the shuffle of the log by event id.
    """
    return feed.where(norm("action").isin("view", "like")).select("user_id", "ts")


def user_days(feed: DataFrame, msgs: DataFrame, period=day_of) -> DataFrame:
    """Distinct (user_id, period) pairs with a view, a like or a sent message."""
    f = feed_activity(feed).select("user_id", period("ts").alias("period"))
    m = msgs.select("user_id", period("ts").alias("period"))
    return f.unionByName(m).distinct()


def unique_lines(lines: DataFrame) -> DataFrame:
    """Order lines with identical repeated rows counted once."""
    return lines.dropDuplicates(["order_id", "line_no"])


def order_values(lines: DataFrame) -> DataFrame:
    """(order_id, value, freight, lines) summed over unique lines."""
    return (unique_lines(lines)
            .groupBy("order_id")
            .agg(F.sum("price").cast("decimal(18,2)").alias("value"),
                 F.sum("freight").cast("decimal(18,2)").alias("freight"),
                 F.count(F.lit(1)).alias("lines")))


def buying_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is not canceled or unavailable."""
    return orders.where(is_buying("status"))


def completed_orders(orders: DataFrame) -> DataFrame:
    """Approved orders whose status is not canceled or unavailable."""
    return orders.where(is_completed("status", "approved_at"))


def with_values(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with ``value``: summed unique line prices, 0.00 for an order without lines."""
    vals = order_values(lines).select("order_id", "value")
    return (orders.join(vals, "order_id", "left")
            .withColumn("value", F.coalesce("value", F.lit(0).cast("decimal(18,2)"))))
