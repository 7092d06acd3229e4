"""Continuous 15-minute feed and messenger metrics, and continuous anomaly alerts.

The stream is processed with ``foreachBatch``; every micro-batch is idempotent:

1. The batch's valid rows are compared by id with the ids that earlier batches brought for
   the same buckets, so a retry counts once even when it arrives in a later batch.
2. New rows are added up to one row per bucket and user. Raw events are not kept: these sums
   and the ids are all that a late row needs to correct its bucket, however late it arrives.
3. The metrics of the buckets that the batch touched are worked out from the sums. The
   final table equals the batch aggregate of the whole log.
4. Optionally, alerts are rescored for the buckets whose value or baseline has changed.

Ids are kept for RETRY_DAYS; rows of older days are still counted, but a retry of them would
count again. All tables grow by small pieces that are merged regularly (``pieces.py``).
Progress lives in the streaming checkpoint, so a restart resumes after the last committed
batch, and a replayed batch ignores what its first run wrote.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.columns import bucket_start, day_of, norm, ratio
from pulseboard.operators import anomaly as AN
from pulseboard.sources.sinks import date_range, table_exists, write_partitions
from pulseboard.sources.streams import read_stream
from pulseboard.sources.tables import SCHEMAS
from pulseboard.streaming.pieces import Pieces

# Days, counted back from the newest event, in which a retry is recognised.
RETRY_DAYS = 400


def _feed_rows(df: DataFrame) -> DataFrame:
    return (df.select(F.col("event_id").alias("id"), "ts", "user_id", norm("action").alias("action"))
            .where(F.col("action").isin("view", "like") & F.col("id").isNotNull() & F.col("ts").isNotNull()))


def _feed_metrics(sums: DataFrame) -> DataFrame:
    out = sums.groupBy("bucket_start").agg(
        F.count_distinct("user_id").alias("feed_users"),
        F.coalesce(F.sum(F.when(F.col("action") == "view", F.col("n"))), F.lit(0)).alias("views"),
        F.coalesce(F.sum(F.when(F.col("action") == "like", F.col("n"))), F.lit(0)).alias("likes"))
    return out.withColumn("ctr", ratio("likes", "views"))


def _message_rows(df: DataFrame) -> DataFrame:
    return (df.select(F.col("msg_id").alias("id"), "ts", "user_id", "receiver_id")
            .where(F.col("id").isNotNull() & F.col("ts").isNotNull()))


def _message_metrics(sums: DataFrame) -> DataFrame:
    return sums.groupBy("bucket_start").agg(
        F.sum("n").alias("messages"), F.count_distinct("user_id").alias("senders"),
        F.count_distinct("receiver_id").alias("receivers"))


@dataclass(frozen=True)
class LogKind:
    """How a log is counted: its valid rows, what is summed per bucket, and the metrics of these sums."""

    table: str
    rows: Callable[[DataFrame], DataFrame]
    who: dict[str, str]
    metrics: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]


FEED = LogKind("feed_actions", _feed_rows, {"user_id": "bigint", "action": "string"}, _feed_metrics, ("feed_users", "views", "likes", "ctr"))
MESSENGER = LogKind("message_actions", _message_rows, {"user_id": "bigint", "receiver_id": "bigint"}, _message_metrics, ("messages", "senders", "receivers"))
# Watched metrics; ctr follows from views and likes.
ALERT_COUNTS = ("feed_users", "views", "likes", "messages", "senders")
# Each detector with the time before a bucket that its band is built from.
DETECTORS = {
    "iqr": (AN.iqr_band, dt.timedelta(hours=6)),
    "sigma": (AN.sigma_band, dt.timedelta(hours=6)),
    "seasonal": (AN.seasonal_band, dt.timedelta(days=7)),
}


def _columns(kind: LogKind) -> str:
    """The schema of a log's bucket table."""
    return ", ".join(["bucket_start timestamp", *[f"{c} {'double' if c == 'ctr' else 'bigint'}" for c in kind.columns]])


def _latest(buckets: DataFrame) -> DataFrame:
    """The newest metrics of every bucket."""
    values = [c for c in buckets.columns if c != "bucket_start"]
    return buckets.groupBy("bucket_start").agg(F.max_by(F.struct(*values), "batch").alias("row")).select("bucket_start", "row.*")


class BucketMetricsBatch:
    """The ``foreachBatch`` function: take in new rows, recompute the buckets they touch, optionally rescore alerts.

    With ``running`` the newest bucket is still open and gets no alert yet.
    """

    def __init__(self, base: str, kind: LogKind, seconds: int = 900, alerts: bool = False, running: bool = False,
                 retry_days: int = RETRY_DAYS):
        self.base, self.kind, self.seconds, self.alerts, self.running = base, kind, seconds, alerts, running
        self.retry_days = retry_days
        self.keys = ["day", "bucket_start", *kind.who]
        who = "".join(f"{name} {kind_of}, " for name, kind_of in kind.who.items())
        self.sums = Pieces(f"{base}/sums", f"bucket_start timestamp, {who}n bigint, day date", lambda df: df.groupBy(*self.keys).agg(F.sum("n").alias("n")))
        self.ids = Pieces(f"{base}/ids", "bucket_start timestamp, id bigint, day date", self._recent)
        self.buckets = Pieces(f"{base}/buckets", _columns(kind) + ", batch bigint", _latest, by_day=False)

    def _recent(self, ids: DataFrame) -> DataFrame:
        """Ids of events that can still be delivered again."""
        newest = ids.agg(F.max("day")).first()[0]
        return ids if newest is None else ids.where(F.col("day") >= F.lit(newest - dt.timedelta(days=self.retry_days)))

    def __call__(self, batch: DataFrame, batch_id: int) -> list[dt.date]:
        """Take in one micro-batch; returns the days it has rows for."""
        spark = batch.sparkSession
        for table in (self.sums, self.ids, self.buckets):
            table.merge(spark, batch_id)
        rows = (self.kind.rows(batch).withColumn("bucket_start", bucket_start("ts", self.seconds))
                .withColumn("day", day_of("bucket_start")).drop("ts").distinct().persist())
        days = sorted(r[0] for r in rows.select("day").distinct().collect())
        if not days:
            rows.unpersist()
            return days
        before = self.bounds(spark, batch_id)
        # One row per bucket of time, so it can be sent to every task.
        touched = F.broadcast(rows.select("bucket_start").distinct())
        known, fresh = self.ids.read(spark, stop=batch_id, days=days), rows
        if known is not None:
            fresh = rows.join(known.join(touched, "bucket_start", "left_semi").select("bucket_start", "id"), ["bucket_start", "id"], "left_anti")
        # Ranges of time keep a day in few files, and let a read of some buckets skip the rest.
        self.ids.write(fresh.select("day", "bucket_start", "id").repartitionByRange("day", "bucket_start", "id").sortWithinPartitions("day", "bucket_start", "id"),
                       batch_id, batch_id + 1)
        added = fresh.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("n"))
        self.sums.write(added.repartitionByRange("day", "bucket_start", "user_id").sortWithinPartitions("day", "bucket_start"), batch_id, batch_id + 1)
        rows.unpersist()
        sums = self.sums.read(spark, stop=batch_id + 1, days=days)
        metrics = self.kind.metrics(sums.join(touched, "bucket_start", "left_semi"))
        self.buckets.write(metrics.withColumn("batch", F.lit(batch_id).cast("bigint")).coalesce(1), batch_id, batch_id + 1)
        if self.alerts:
            rescore(spark, [self], f"{self.base}/alerts", days, before, "iqr", self.running)
        return days

    def table(self, spark: SparkSession, stop: int | None = None) -> DataFrame | None:
        """The newest metrics of every bucket, or None before the first batch with rows."""
        pieces = self.buckets.read(spark, stop=stop)
        return None if pieces is None else _latest(pieces)

    def bounds(self, spark: SparkSession, stop: int | None = None) -> tuple[dt.datetime, dt.datetime] | None:
        """First and last bucket of the bucket table in UTC."""
        pieces = self.buckets.read(spark, stop=stop)
        if pieces is None:
            return None
        found = pieces.agg(F.min(F.unix_seconds("bucket_start")), F.max(F.unix_seconds("bucket_start"))).first()
        return tuple(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s) for s in found)


def _span(spark: SparkSession, logs: list[BucketMetricsBatch], stop: int | None = None) -> tuple[dt.datetime, dt.datetime] | None:
    ends = [b for b in (log.bounds(spark, stop) for log in logs) if b]
    return (min(e[0] for e in ends), max(e[1] for e in ends)) if ends else None


def affected_days(days: list[dt.date], before: tuple[dt.datetime, dt.datetime] | None, first: dt.datetime, last: dt.datetime,
                  lookback: dt.timedelta) -> list[dt.date]:
    """Days with alerts that new rows on ``days`` can change: those days and the ones whose baselines reach back to them.

    ``before`` is the span of buckets before these rows. Buckets between it and the new span
    turn from absent into empty ones, and its last bucket is no longer open.
    """
    changed = [(day, day) for day in days]
    if before:
        changed.append((before[1].date(), last.date()))
        if first < before[0]:
            changed.append((first.date(), before[0].date()))
    reach = dt.timedelta(days=-(-lookback // dt.timedelta(days=1)))
    found = {day for start, end in changed for day in date_range(start, end + reach + dt.timedelta(days=1))}
    return sorted(day for day in found if first.date() <= day <= last.date())


def rescore(spark: SparkSession, logs: list[BucketMetricsBatch], alert_path: str, days: list[dt.date],
            before: tuple[dt.datetime, dt.datetime] | None, detector: str, running: bool) -> None:
    """Replace the alerts of all days that new rows on ``days`` can change.

    While the stream is ``running`` the newest bucket is still open and gets no alert.
    """
    band, lookback = DETECTORS[detector]
    seconds = logs[0].seconds
    first, last = _span(spark, logs)
    scored = affected_days(days, before, first, last, lookback)
    from_ts = max(first, dt.datetime.combine(scored[0], dt.time()) - lookback)
    end_ts = last if running else last + dt.timedelta(seconds=seconds)
    # Every bucket to score has all buckets of its baseline right before it.
    needed = {day - dt.timedelta(days=i) for day in scored for i in range(-(-lookback // dt.timedelta(days=1)) + 1)}
    wide = AN.time_spine(spark, from_ts, end_ts, seconds).where(day_of("bucket_start").isin(sorted(needed)))
    counts = []
    for log in logs:
        cols = [c for c in ALERT_COUNTS if c in log.kind.columns]
        counts += cols
        held = log.table(spark)
        if held is None:
            wide = wide.select("*", *[F.lit(0).alias(c) for c in cols])
        else:
            wide = wide.join(held.select("bucket_start", *cols), "bucket_start", "left")
    wide = wide.select("bucket_start", *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in counts])
    if "views" in counts:
        wide = wide.withColumn("ctr", ratio("likes", "views"))
    parts = [F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in wide.columns[1:]]
    series = wide.select("bucket_start", F.explode(F.array(*parts)).alias("s")).select("bucket_start", "s.*")
    flagged = (AN.direction(band(series)).where(F.col("is_anomaly"))
               .select("bucket_start", "metric", "value", "lower", "upper", "direction")
               .withColumn("day", day_of("bucket_start")).where(F.col("day").isin(scored)))
    write_partitions(flagged.repartition("day"), alert_path, "day", replace=scored)


class MetricAlertsBatch:
    """The ``foreachBatch`` function that watches both logs: their bucket tables, then one alert table."""

    def __init__(self, base: str, detector: str = "seasonal", running: bool = False):
        if detector not in DETECTORS:
            raise ValueError(f"unknown detector {detector!r}, choose one of {sorted(DETECTORS)}")
        self.base, self.detector, self.running = base, detector, running
        self.logs = [BucketMetricsBatch(f"{base}/{kind.table}", kind) for kind in (FEED, MESSENGER)]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        before = _span(spark, self.logs, batch_id)
        days = [day for log in self.logs for day in log(batch, batch_id)]
        batch.unpersist()
        if days:
            rescore(spark, self.logs, f"{self.base}/alerts", days, before, self.detector, self.running)


def run_alerts(spark: SparkSession, feed_path: str, message_path: str, base: str, detector: str = "seasonal",
               files_per_batch: int | None = None, available_now: bool = True):
    """Start (or resume) the alert stream over both logs; see ``run_stream``.

    A table keeps the detector it was started with; give another detector its own ``base``.
    """
    logs = [read_stream(spark, path, SCHEMAS[kind.table], files_per_batch)
            for path, kind in ((feed_path, FEED), (message_path, MESSENGER))]
    # Each log's rows lack the other's id, which tells them apart.
    both = logs[0].unionByName(logs[1], allowMissingColumns=True)
    return _start(both, MetricAlertsBatch(base, detector, running=not available_now), base, available_now)


def _start(stream: DataFrame, sink: Callable[[DataFrame, int], object], base: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{base}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_stream(spark: SparkSession, source_path: str, base: str, kind: LogKind, alerts: bool = False,
               files_per_batch: int | None = None, available_now: bool = True):
    """Start (or resume) the stream over ``source_path``; state and tables live under ``base``.

    With ``available_now`` the query processes everything present, commits and stops;
    run again later (or after a crash) it resumes from the checkpoint. Otherwise it
    keeps running with a one-minute trigger. Returns the StreamingQuery.
    """
    stream = read_stream(spark, source_path, SCHEMAS[kind.table], files_per_batch)
    sink = BucketMetricsBatch(base, kind, alerts=alerts, running=not available_now)
    return _start(stream, sink, base, available_now)


def bucket_table(spark: SparkSession, base: str, kind: LogKind) -> DataFrame:
    """The maintained bucket metrics (empty before the first batch with rows)."""
    out = BucketMetricsBatch(base, kind).table(spark)
    return spark.createDataFrame([], _columns(kind)) if out is None else out.select("bucket_start", *kind.columns)


def alert_table(spark: SparkSession, base: str) -> DataFrame:
    """The maintained alerts (empty when nothing was ever flagged)."""
    path = f"{base}/alerts"
    if not table_exists(spark, path):
        return spark.createDataFrame([], "bucket_start timestamp, metric string, value double, lower double, "
                                         "upper double, direction string")
    return spark.read.parquet(path).select("bucket_start", "metric", "value", "lower", "upper", "direction")
