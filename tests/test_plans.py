"""Plan checks: time filters reach the Parquet scan, only needed columns are read, no
Python evaluation touches raw rows, and deduplication stays hash-based."""

from __future__ import annotations

import datetime as dt

from pulseboard.operators import reporting as R
from pulseboard.plans import feed
from pulseboard.sources.tables import load

from conftest import SF


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_daily_report_pushes_the_time_range_into_the_scan(spark, capsys):
    df = R.daily_report(load(spark, SF, "feed_actions"), load(spark, SF, "message_actions"), dt.date(2026, 5, 31))
    plan = _plan(df, capsys)
    assert "GreaterThanOrEqual(ts,2026-05-24" in plan and "LessThan(ts,2026-06-01" in plan
    assert "ReadSchema: struct<event_id:bigint,ts:timestamp,user_id:bigint,action:string>" in plan
    assert "post_id" not in plan


def test_feed_metrics_plan_stays_in_the_jvm_and_hashes(spark, capsys):
    plan = _plan(feed.feed_metrics_daily(spark, SF), capsys)
    for python_step in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_step not in plan
    assert "SortAggregate" not in plan
    assert "Expand" in plan


def test_top_posts_limits_before_the_shuffle(spark, capsys):
    plan = _plan(feed.top_posts_daily(spark, SF), capsys)
    assert plan.count("WindowGroupLimit") >= 2
