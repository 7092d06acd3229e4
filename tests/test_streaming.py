"""Streaming jobs: several micro-batches, a restart, retries across batches and replays."""

from __future__ import annotations

import os
import shutil
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from pulseboard.operators import anomaly as AN
from pulseboard.sources.tables import SCHEMAS, load
from pulseboard.streaming import bucket_metrics as BM

from conftest import SF, assert_same_rows, rows_of_spark


def _split_log(name: str, parts: int, folder: str) -> list[str]:
    pdf = pd.read_parquet(os.path.join(SF, f"{name}.parquet"), dtype_backend="pyarrow")
    # Re-deliver a slice of early rows in the last file, as a retried upload would.
    retry = pdf.iloc[: max(1, len(pdf) // 50)]
    size = -(-len(pdf) // parts)
    chunks = [pdf.iloc[i * size:(i + 1) * size] for i in range(parts)]
    chunks[-1] = pd.concat([chunks[-1], retry])
    paths = []
    for i, c in enumerate(chunks):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        c.to_parquet(p, index=False)
        paths.append(p)
    return paths


def _batch_feed_buckets(spark):
    out = AN.feed_buckets(load(spark, SF, "feed_actions"), "2000-01-01", "2100-01-01", 900)
    return out.select("bucket_start", F.col("feed_users").cast("bigint"), F.col("views").cast("bigint"),
                      F.col("likes").cast("bigint"),
                      F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")).alias("ctr"))


def test_feed_stream_survives_restart_and_counts_retries_once(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    staged = os.path.join(work, "staged")
    inbox = os.path.join(work, "inbox")
    os.makedirs(staged)
    os.makedirs(inbox)
    files = _split_log("feed_actions", 4, staged)
    base = os.path.join(work, "job")
    for f in files[:2]:
        shutil.copy(f, inbox)
    BM.run_stream(spark, inbox, base, BM.FEED, files_per_batch=1)
    for f in files[2:]:
        shutil.copy(f, inbox)
    BM.run_stream(spark, inbox, base, BM.FEED, files_per_batch=1)
    got = rows_of_spark(BM.bucket_table(spark, base, BM.FEED))
    assert_same_rows(got, rows_of_spark(_batch_feed_buckets(spark)))
    # A third run with nothing new changes nothing.
    BM.run_stream(spark, inbox, base, BM.FEED, files_per_batch=1)
    assert_same_rows(rows_of_spark(BM.bucket_table(spark, base, BM.FEED)), got)


def test_replayed_batch_changes_nothing(spark):
    base = tempfile.mkdtemp(prefix="stream-replay-")
    raw = spark.read.schema(SCHEMAS["message_actions"]).parquet(os.path.join(SF, "message_actions.parquet"))
    sink = BM.BucketMetricsBatch(base, BM.MESSENGER)
    sink(raw, 0)
    first = rows_of_spark(BM.bucket_table(spark, base, BM.MESSENGER))
    sink(raw, 0)
    assert_same_rows(rows_of_spark(BM.bucket_table(spark, base, BM.MESSENGER)), first)
    ids = sink.ids.read(spark)
    assert ids.count() == ids.select("id").distinct().count() == raw.select("msg_id").distinct().count()


def test_alert_stream_matches_batch_after_late_rows(spark):
    work = tempfile.mkdtemp(prefix="stream-alerts-")
    staged = os.path.join(work, "staged")
    inbox = os.path.join(work, "inbox")
    os.makedirs(staged)
    os.makedirs(inbox)
    files = _split_log("feed_actions", 3, staged)
    base = os.path.join(work, "job")
    # The newest file arrives first; the older ones arrive late.
    shutil.copy(files[2], inbox)
    BM.run_stream(spark, inbox, base, BM.FEED, alerts=True, files_per_batch=1)
    for f in files[:2]:
        shutil.copy(f, inbox)
    BM.run_stream(spark, inbox, base, BM.FEED, alerts=True, files_per_batch=1)
    once = os.path.join(work, "once")
    BM.run_stream(spark, os.path.join(SF, "feed_actions.parquet"), once, BM.FEED, alerts=True)
    assert_same_rows(rows_of_spark(BM.alert_table(spark, base)), rows_of_spark(BM.alert_table(spark, once)))


def test_user_activity_is_the_same_for_any_split_into_deliveries(spark, tmp_path):
    from pulseboard.plans.streams import incremental_user_activity
    from pulseboard.streaming.user_activity import UserActivityBatch, activity_events, update_user_activity, user_activity

    inboxes = {name: tmp_path / name for name in ("feed_actions", "message_actions")}
    staged = {}
    for name, inbox in inboxes.items():
        inbox.mkdir()
        (tmp_path / f"staged_{name}").mkdir()
        staged[name] = _split_log(name, 3, str(tmp_path / f"staged_{name}"))
    base = str(tmp_path / "job")
    # The newest files come first.
    for turn in (2, 0, 1):
        for name, inbox in inboxes.items():
            shutil.copy(staged[name][turn], inbox)
        got = update_user_activity(spark, str(inboxes["feed_actions"]), str(inboxes["message_actions"]), base)
    whole = rows_of_spark(incremental_user_activity(spark, SF))
    assert_same_rows(rows_of_spark(got), whole)
    # The last delivery is replayed, as after a stop before its commit; then everything comes again.
    again = activity_events(*[spark.read.schema(SCHEMAS[n]).parquet(staged[n][1]) for n in inboxes])
    UserActivityBatch(base)(again, 2)
    assert_same_rows(rows_of_spark(user_activity(spark, base)), whole)
    UserActivityBatch(base)(activity_events(*[load(spark, SF, n) for n in inboxes]), 3)
    assert_same_rows(rows_of_spark(user_activity(spark, base)), whole)


def test_metric_alerts_do_not_depend_on_arrival(spark, tmp_path):
    month = F.col("ts") < F.lit("2025-07-01").cast("timestamp")
    paths = {}
    for name in ("feed_actions", "message_actions"):
        (tmp_path / name).mkdir()
        paths[name] = _split_log(name, 2, str(tmp_path / name))
    for detector in ("sigma", "iqr"):
        sink = BM.MetricAlertsBatch(str(tmp_path / detector / "parts"), detector)
        for i, part in enumerate((1, 0, 0)):
            feed, msgs = (spark.read.schema(SCHEMAS[n]).parquet(files[part]) for n, files in paths.items())
            sink(feed.unionByName(msgs, allowMissingColumns=True).where(month), i)
        whole = load(spark, SF, "feed_actions").unionByName(load(spark, SF, "message_actions"), allowMissingColumns=True)
        BM.MetricAlertsBatch(str(tmp_path / detector / "once"), detector)(whole.where(month), 0)
        got, once = (rows_of_spark(BM.alert_table(spark, str(tmp_path / detector / run))) for run in ("parts", "once"))
        assert once
        assert_same_rows(got, once)


def test_pieces_merge_by_sixteen_and_survive_a_stop(spark, tmp_path):
    from pulseboard.streaming.pieces import Pieces

    table = Pieces(str(tmp_path / "t"), "k int, n bigint", lambda df: df.groupBy("k").agg(F.sum("n").alias("n")), by_day=False)
    total = lambda: sum(r.n for r in table.read(spark).collect())
    for batch in range(33):
        table.merge(spark, batch)
        if batch != 5:
            table.write(spark.createDataFrame([(batch % 3, 1)], "k int, n long").coalesce(1), batch, batch + 1)
    assert table.names(spark) == ["0-16", "16-32", "32-33"] and total() == 32
    assert not (tmp_path / "t" / "3-4").exists()
    # A merge that did not finish is ignored, and the pieces it was to replace are read.
    (tmp_path / "t" / "16-32" / "_SUCCESS").unlink()
    assert table.names(spark)[:3] == ["0-16", "16-17", "17-18"] and total() == 32


def test_new_rows_rescore_only_the_days_they_can_change():
    import datetime as dt

    day = lambda n: dt.date(2026, 1, n)
    first, last = dt.datetime(2026, 1, 1, 8), dt.datetime(2026, 1, 30, 9)
    found = BM.affected_days([day(5), day(30)], (first, last), first, last, dt.timedelta(hours=6))
    assert found == [day(5), day(6), day(30)]
    found = BM.affected_days([day(12)], (first, last), first, last, dt.timedelta(days=7))
    assert found == [day(n) for n in (*range(12, 20), 30)]
    # The log was known from the 10th to the 12th: the days before and after come into being.
    known = (dt.datetime(2026, 1, 10), dt.datetime(2026, 1, 12))
    assert BM.affected_days([day(1), day(30)], known, first, last, dt.timedelta(hours=6)) == [day(n) for n in range(1, 31)]
