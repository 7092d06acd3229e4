"""Tables by day that take in a log delivery by delivery.

The streaming file source remembers which files were loaded, so a run reads new files only.
Each micro-batch writes folders of its own, ``day=<day>/delivery=<input folder>-<batch>``, and
never touches those of earlier ones: a stop in the middle of a write can only leave that batch
unfinished, and the next run does it again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseboard.functions.columns import day_of
from pulseboard.sources.sinks import path_exists, read_partitions
from pulseboard.sources.streams import read_stream
from pulseboard.sources.tables import SCHEMAS, table_path
from pulseboard.streaming.user_activity import activity_events


class DeliveredTable:
    """Rows with a column ``day``, kept under ``path`` by day and delivery."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.names
        self.schema = StructType(list(schema.fields)).add("delivery", "string")

    def write(self, rows: DataFrame, delivery: str) -> None:
        """Write the rows of one delivery; doing it again replaces them."""
        key = next(c for c in self.columns if c != "day")
        (rows.withColumn("delivery", F.lit(delivery)).repartitionByRange("day", key)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "delivery").parquet(self.path))

    def add(self, rows: DataFrame, delivery: str) -> DataFrame | None:
        """Write the distinct rows that no earlier delivery brought, and return them (None if ``rows`` is empty).

        Only the days that ``rows`` falls on are read.
        """
        rows = rows.distinct().persist()
        days = [r[0] for r in rows.select("day").distinct().collect()]
        if days:
            known = read_partitions(rows.sparkSession, self.path, "day", days, self.schema)
            fresh = rows if known is None else rows.subtract(known.where(F.col("delivery") != delivery).select(rows.columns))
            self.write(fresh, delivery)
        rows.unpersist()
        if not days:
            return None
        written = read_partitions(rows.sparkSession, self.path, "day", days, self.schema)
        return None if written is None else written.where(F.col("delivery") == delivery).select(self.columns)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows so far."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema).select(self.columns)
        return spark.read.schema(self.schema).parquet(self.path).select(self.columns)


def _drain(log: DataFrame, take_in: Callable[[DataFrame, str], None], base: str, folder: str) -> None:
    """Pass each new delivery in ``folder`` to ``take_in`` with its name; every input folder has its own checkpoint."""
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    query = (log.writeStream.foreachBatch(lambda batch, number: take_in(batch, f"{source}-{number}"))
             .option("checkpointLocation", f"{base}/checkpoint/{source}").trigger(availableNow=True).start())
    query.awaitTermination()


def ingest(spark: SparkSession, tables: str, log: str, split: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
           base: str, name: str) -> DataFrame:
    """Load the new files of ``log``: ``split`` gives the clean rows, kept as ``name``, and those for quarantine."""
    source = read_stream(spark, table_path(tables, log), SCHEMAS[log])
    clean, quarantine = split(source)
    kept, refused = DeliveredTable(f"{base}/{name}", clean.schema), DeliveredTable(f"{base}/quarantine", quarantine.schema)

    def take_in(batch: DataFrame, delivery: str) -> None:
        clean, quarantine = split(batch)
        refused.add(quarantine, delivery)
        kept.add(clean, delivery)

    _drain(source, take_in, base, tables)
    return kept.read(spark)


def update_user_days(spark: SparkSession, tables: str, base: str) -> DataFrame:
    """Load the new files of both logs into a table of user days, and return it.

    It has views, likes and messages by (day, user_id), in one row for each delivery that
    brought some, so counts are to be summed. Any range of days can be read without the logs.
    """
    feed, msgs = (read_stream(spark, table_path(tables, log), SCHEMAS[log]) for log in ("feed_actions", "message_actions"))
    source = activity_events(feed, msgs)

    def events(rows: DataFrame) -> DataFrame:
        return rows.select("id", day_of("ts").alias("day"), "user_id", "action")

    def counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id", "day").agg(*[F.count_if(F.col("action") == action).alias(name) for action, name in (
            ("view", "views"), ("like", "likes"), ("message", "messages"))])

    seen = DeliveredTable(f"{base}/events", events(source).schema)
    user_days = DeliveredTable(f"{base}/user_days", counts(events(source)).schema)

    def take_in(batch: DataFrame, delivery: str) -> None:
        fresh = seen.add(events(batch), delivery)
        if fresh is not None:
            user_days.write(counts(fresh), delivery)

    _drain(source, take_in, base, tables)
    return user_days.read(spark)
