"""Ready-made streaming jobs: they run the stream over the log until it is drained and
return the resulting table. A scheduler would instead keep the stream running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.session import output_dir
from pulseboard.sources.tables import table_path
from pulseboard.streaming import bucket_metrics as BM
from pulseboard.streaming.user_activity import update_user_activity


def stream_feed_metrics(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """15-minute feed metrics maintained from the feed log read as a stream."""
    base = out_dir or output_dir(spark, "stream_feed_metrics", tables)
    BM.run_stream(spark, table_path(tables, "feed_actions"), base, BM.FEED)
    return BM.bucket_table(spark, base, BM.FEED)


def stream_messenger_metrics(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """15-minute messenger metrics maintained from the messenger log read as a stream."""
    base = out_dir or output_dir(spark, "stream_messenger_metrics", tables)
    BM.run_stream(spark, table_path(tables, "message_actions"), base, BM.MESSENGER)
    return BM.bucket_table(spark, base, BM.MESSENGER)


def stream_anomaly_alerts(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Alerts on closed 15-minute feed buckets, maintained from the streamed feed log."""
    base = out_dir or output_dir(spark, "stream_anomaly_alerts", tables)
    BM.run_stream(spark, table_path(tables, "feed_actions"), base, BM.FEED, alerts=True)
    return BM.alert_table(spark, base)


def stream_metric_alerts(spark: SparkSession, tables: str, detector: str = "seasonal", out_dir: str | None = None) -> DataFrame:
    """Alerts on the main metrics of both logs read as streams; ``detector`` is seasonal, sigma or iqr."""
    base = out_dir or output_dir(spark, "stream_metric_alerts", tables)
    BM.run_alerts(spark, table_path(tables, "feed_actions"), table_path(tables, "message_actions"), base, detector)
    return BM.alert_table(spark, base)


def incremental_user_activity(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Every user's lifetime activity; with a lasting ``out_dir`` each run loads only new deliveries."""
    base = out_dir or output_dir(spark, "incremental_user_activity", tables)
    return update_user_activity(spark, table_path(tables, "feed_actions"), table_path(tables, "message_actions"), base)
