"""Logs that arrive in several deliveries, experiments with an empty arm, and drivers outside UTC."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from pulseboard.operators import experiment as X
from pulseboard.plans import feed, shop
from pulseboard.sources.tables import load
from pulseboard.streaming import deliveries

from conftest import SF, assert_same_rows, rows_of_spark


def _deliver(rows, folder):
    """Add the rows to a log folder as one more delivery."""
    rows.coalesce(1).write.mode("append").parquet(str(folder))


def test_period_metrics_do_not_depend_on_deliveries(spark, tmp_path):
    logs = {"feed_actions": "event_id", "message_actions": "msg_id"}
    load(spark, SF, "app_users").write.parquet(str(tmp_path / "app_users.parquet"))
    for part in (1, 0, 2):
        for log, key in logs.items():
            rows = load(spark, SF, log).where("ts >= '2025-06-25' and ts < '2025-07-08'")
            # The last delivery repeats half of each of the others.
            share = F.pmod(F.xxhash64(key), F.lit(4)) % 2 == part if part < 2 else F.pmod(F.xxhash64(key), F.lit(4)) < 2
            _deliver(rows.where(share), tmp_path / f"{log}.parquet")
        got = feed.dashboard_period_kpis(spark, str(tmp_path), out_dir=str(tmp_path / "parts"))
    whole = feed.dashboard_period_kpis(spark, str(tmp_path), out_dir=str(tmp_path / "once"))
    assert_same_rows(rows_of_spark(got), rows_of_spark(whole))
    assert {r["grain"] for r in whole.select("grain").distinct().collect()} == {"week", "month"}


def test_order_ingest_rerun_keeps_quarantine(spark, tmp_path):
    for _ in range(2):
        shop.ingest_shop_orders(spark, SF, out_dir=str(tmp_path))
        lines = spark.read.parquet(str(tmp_path / "quarantine_lines"))
        assert lines.count() == lines.select("order_id", "line_no").distinct().count()


def test_empty_arm_keeps_its_row(spark):
    units = spark.createDataFrame([(i, "a", float(i), i % 2 == 0) for i in range(6)], "user_id long, arm string, v double, f boolean")
    for test in (X.welch_pairs(units, "arm", "v", [("a", "b")]), X.proportion_pairs(units, "arm", "f", [("a", "b")])):
        row = test.first()
        assert (row.n_a, row.n_b, row.diff, row.p_value) == (6, 0, None, None)
    rank = X.mann_whitney_pairs(units, "arm", "v", [("a", "b")]).first()
    assert (rank.n_a, rank.n_b, rank.u, rank.z, rank.p_value) == (6, 0, 0.0, None, None)
    ratio = X.sample_ratio(units.limit(0), "arm", ["a", "b"]).first()
    assert (ratio.users, ratio.p_value, ratio.min_share) == (0, None, None)


def test_report_is_the_same_outside_utc(spark):
    code = ("import sys; from pulseboard.session import build_session; from pulseboard.plans import feed; "
            "s = build_session(master='local[2]'); "
            "print('ROWS', sorted((r['product'], r['metric'], r['value'], r['value_7d']) for r in feed.daily_feed_messenger_report(s, sys.argv[1]).collect()))")
    ran = subprocess.run([sys.executable, "-c", code, SF], env=os.environ | {"TZ": "America/New_York"},
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))), capture_output=True, text=True, timeout=300)
    here = sorted((r["product"], r["metric"], r["value"], r["value_7d"]) for r in feed.daily_feed_messenger_report(spark, SF).collect())
    assert f"ROWS {here}" in ran.stdout, ran.stderr[-2000:]
