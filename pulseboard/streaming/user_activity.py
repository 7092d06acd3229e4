"""Lifetime activity of every user, kept up to date from each delivery of the logs.

New files are found by the streaming file source, whose checkpoint remembers what was
loaded. Each delivery is one micro-batch and can be replayed after a stop:

1. Its events that no earlier delivery brought are written to a history of events by day
   and delivery. Only the days that the delivery has rows for are read, to find retries.
2. What they add to each user (counts, new active days, first and last time) is merged with
   the previous version of the user table into the next one, ``users/version=<delivery>``.

A replay finds the same earlier deliveries and the same previous version, so it writes the
same rows again. Readers take the newest finished version; older ones can be removed once
nobody reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.columns import day_of, norm
from pulseboard.sources.sinks import existing_partitions, path_exists, read_partitions
from pulseboard.sources.streams import read_stream
from pulseboard.sources.tables import SCHEMAS

COUNTS = ("active_days", "views", "likes", "messages_sent")
SCHEMA = "user_id bigint, first_active timestamp, last_active timestamp, " + ", ".join(f"{c} bigint" for c in COUNTS)


def activity_events(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """(action, id, ts, user_id) of views, likes and sent messages as delivered."""
    f = feed.select(norm("action").alias("action"), F.col("event_id").alias("id"), "ts", "user_id")
    m = msgs.select(F.lit("message").alias("action"), F.col("msg_id").alias("id"), "ts", "user_id")
    return f.where(F.col("action").isin("view", "like")).unionByName(m)


class UserActivityBatch:
    """The ``foreachBatch`` function: takes in one delivery and writes the next version of the table."""

    def __init__(self, base: str):
        self.history, self.users = f"{base}/history", f"{base}/users"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.distinct().withColumn("day", day_of("ts")).persist()
        days = [r[0] for r in rows.select("day").distinct().collect()]
        if not days:
            rows.unpersist()
            return
        known = read_partitions(spark, self.history, "day", days)
        known = None if known is None else known.where(F.col("delivery") != batch_id)
        fresh = rows if known is None else rows.join(known.select("day", "action", "id"), ["day", "action", "id"], "left_anti")
        (fresh.withColumn("delivery", F.lit(batch_id)).repartitionByRange("day", "id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "delivery").parquet(self.history))
        user_days = fresh.groupBy("user_id", "day").agg(
            F.min("ts").alias("first_active"), F.max("ts").alias("last_active"),
            *[F.count_if(F.col("action") == a).alias(c) for a, c in zip(("view", "like", "message"), COUNTS[1:])])
        if known is None:
            user_days = user_days.withColumn("active_days", F.lit(1))
        else:
            seen = known.select("user_id", "day").distinct().withColumn("seen", F.lit(1))
            user_days = (user_days.join(seen, ["user_id", "day"], "left")
                         .withColumn("active_days", F.when(F.col("seen").isNull(), 1).otherwise(0)))
        table = user_days.select("user_id", "first_active", "last_active", *COUNTS)
        earlier = [v for v in map(int, existing_partitions(spark, self.users, "version")) if v < batch_id]
        if earlier:
            table = table.unionByName(spark.read.schema(SCHEMA).parquet(f"{self.users}/version={max(earlier)}"))
        table = table.groupBy("user_id").agg(F.min("first_active").alias("first_active"), F.max("last_active").alias("last_active"),
                                             *[F.sum(c).cast("bigint").alias(c) for c in COUNTS])
        table.write.mode("overwrite").parquet(f"{self.users}/version={batch_id}")
        rows.unpersist()


def update_user_activity(spark: SparkSession, feed_path: str, message_path: str, base: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Load all deliveries that ``base`` has not seen yet and return the table."""
    feed = read_stream(spark, feed_path, SCHEMAS["feed_actions"], files_per_batch)
    msgs = read_stream(spark, message_path, SCHEMAS["message_actions"], files_per_batch)
    query = (activity_events(feed, msgs).writeStream.foreachBatch(UserActivityBatch(base))
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return user_activity(spark, base)


def user_activity(spark: SparkSession, base: str) -> DataFrame:
    """The newest finished version of the table (empty before the first delivery)."""
    users = f"{base}/users"
    done = [v for v in map(int, existing_partitions(spark, users, "version"))
            if path_exists(spark, f"{users}/version={v}/_SUCCESS")]
    if not done:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(f"{users}/version={max(done)}")
