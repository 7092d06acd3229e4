"""Ready-made anomaly jobs: gap-free series, band scores, episodes and alert tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import anomaly as AN
from pulseboard.plans.defaults import ACTIVITY_END, ACTIVITY_START
from pulseboard.session import output_dir
from pulseboard.sources.sinks import append_new
from pulseboard.sources.tables import load

HOUR = 3600
QUARTER_HOUR = 900


def metric_series_15min(spark: SparkSession, tables: str, start: str = ACTIVITY_START,
                        end: str = ACTIVITY_END) -> DataFrame:
    """Every 15-minute bucket in [start, end) with feed and messenger metrics, empty ones included."""
    return AN.metric_series(load(spark, tables, "feed_actions"), load(spark, tables, "message_actions"),
                            start, end, QUARTER_HOUR)


def _hourly(spark, tables, start, end):
    return AN.hourly_views(load(spark, tables, "feed_actions"), start, end)


def _hour_cols(df: DataFrame) -> DataFrame:
    return df.select(F.col("bucket_start").alias("hour_start"), F.col("value").cast("bigint").alias("value"),
                     "lower", "upper", "is_anomaly")


def iqr_band_scores(spark: SparkSession, tables: str, start: str = ACTIVITY_START, end: str = ACTIVITY_END) -> DataFrame:
    """Hourly feed views against the interquartile band of the preceding 24 hours."""
    return _hour_cols(AN.iqr_band(_hourly(spark, tables, start, end), lookback=24, k=1.5))


def sigma_band_scores(spark: SparkSession, tables: str, start: str = ACTIVITY_START,
                      end: str = ACTIVITY_END) -> DataFrame:
    """Hourly feed views against mean +- 3 standard deviations of the preceding 24 hours."""
    return _hour_cols(AN.sigma_band(_hourly(spark, tables, start, end), lookback=24, k=3.0))


def seasonal_band_scores(spark: SparkSession, tables: str, start: str = ACTIVITY_START,
                         end: str = ACTIVITY_END) -> DataFrame:
    """Hourly feed views against 0.5x..1.5x the median of the same hour on the 7 previous days."""
    out = AN.seasonal_band(_hourly(spark, tables, start, end), days=7, tolerance=0.5)
    return out.select(F.col("bucket_start").alias("hour_start"), F.col("value").cast("bigint").alias("value"),
                      "baseline", "lower", "upper", "is_anomaly")


def alert_episodes(spark: SparkSession, tables: str, start: str = ACTIVITY_START, end: str = ACTIVITY_END,
                   out_dir: str | None = None) -> DataFrame:
    """Runs of anomalous hours of feed views in one direction, with one alert message each."""
    scored = AN.iqr_band(_hourly(spark, tables, start, end), lookback=24, k=1.5)
    ep = AN.alert_episodes(scored, HOUR).select(
        "episode_start", "episode_end", "direction", F.col("buckets").alias("hours"), "peak_distance")
    text = F.format_string("Feed views %s for %d hour(s) from %s to %s UTC, up to %.1f outside the usual band",
                           F.when(F.col("direction") == "up", F.lit("spiked")).otherwise(F.lit("dropped")),
                           F.col("hours"), F.date_format("episode_start", "yyyy-MM-dd HH:mm"),
                           F.date_format("episode_end", "yyyy-MM-dd HH:mm"), F.col("peak_distance"))
    base = out_dir or output_dir(spark, "alert_episodes", tables)
    ep.write.mode("overwrite").parquet(f"{base}/episodes")
    back = spark.read.parquet(f"{base}/episodes")
    append_new(AN.render_alerts(back, ["episode_start", "direction"], text), f"{base}/outbox", "message_id")
    return back


def feed_anomaly_alerts(spark: SparkSession, tables: str, start: str = ACTIVITY_START, end: str = ACTIVITY_END,
                        out_dir: str | None = None) -> DataFrame:
    """15-minute buckets where a feed or messenger metric leaves its interquartile band.

    Writes the flagged rows to an alerts table and one message per flagged bucket and
    metric to an outbox; returns the flagged rows.
    """
    series = AN.metric_series(load(spark, tables, "feed_actions"), load(spark, tables, "message_actions"),
                              start, end, QUARTER_HOUR)
    flagged = AN.direction(AN.iqr_band(series, lookback=24, k=1.5)).where(F.col("is_anomaly"))
    flagged = flagged.select("bucket_start", "metric", "value", "lower", "upper", "direction")
    base = out_dir or output_dir(spark, "feed_anomaly_alerts", tables)
    flagged.write.mode("overwrite").parquet(f"{base}/alerts")
    back = spark.read.parquet(f"{base}/alerts")
    text = F.format_string("%s at %s UTC is %s: %.4f outside [%.4f, %.4f]", F.col("metric"),
                           F.date_format("bucket_start", "yyyy-MM-dd HH:mm"), F.col("direction"), F.col("value"),
                           F.col("lower"), F.col("upper"))
    append_new(AN.render_alerts(back, ["bucket_start", "metric"], text), f"{base}/outbox", "message_id")
    return back
