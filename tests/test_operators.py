"""Hand-sized cases for the building blocks, with known answers and odd rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from pulseboard.operators import anomaly as AN
from pulseboard.operators import audience as A
from pulseboard.operators import feed as FM
from pulseboard.operators import product as P
from pulseboard.operators import rfm as RFM
from pulseboard.operators import shop as S
from pulseboard.operators.events import feed_events
from pulseboard.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 6, 1)


def _feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["feed_actions"])


def test_iqr_band_hand_case(spark):
    vals = [10, 12, 11, 13, 50]
    series = spark.createDataFrame([(T0 + dt.timedelta(hours=i), "m", float(v)) for i, v in enumerate(vals)],
                                   "bucket_start timestamp, metric string, value double")
    rows = sorted(AN.iqr_band(series, lookback=4, k=1.5).collect(), key=lambda r: r["bucket_start"])
    assert [r["is_anomaly"] for r in rows[:4]] == [None] * 4
    assert (rows[4]["lower"], rows[4]["upper"], rows[4]["is_anomaly"]) == (8.5, 14.5, True)


def test_episodes_merge_runs_in_one_direction(spark):
    pts = [(0, 5.0), (1, 50.0), (2, 60.0), (3, -5.0), (4, 5.0), (5, 70.0)]
    scored = spark.createDataFrame(
        [(T0 + dt.timedelta(hours=h), "m", v, 0.0, 10.0, not (0 <= v <= 10)) for h, v in pts],
        "bucket_start timestamp, metric string, value double, lower double, upper double, is_anomaly boolean")
    ep = sorted(AN.alert_episodes(scored, 3600).collect(), key=lambda r: r["episode_start"])
    assert [(r["direction"], r["buckets"], r["peak_distance"]) for r in ep] == [
        ("up", 2, 50.0), ("down", 1, 5.0), ("up", 1, 60.0)]
    assert ep[0]["episode_end"] == T0 + dt.timedelta(hours=3)


def test_gap_free_series_shows_empty_buckets(spark):
    rows = [(1, T0 + dt.timedelta(minutes=5), 7, 1, "view", "iOS"),
            (1, T0 + dt.timedelta(minutes=5), 7, 1, "view", "iOS"),  # a retried delivery
            (2, T0 + dt.timedelta(minutes=40), 8, 1, " Like", None)]
    s = AN.metric_series(_feed(spark, rows), None, T0, T0 + dt.timedelta(hours=1), 900,
                         metrics=("views", "likes", "ctr"))
    got = {(r["bucket_start"], r["metric"]): r["value"] for r in s.collect()}
    assert len(got) == 12
    assert got[(T0, "views")] == 1.0 and got[(T0, "ctr")] == 0.0
    assert got[(T0 + dt.timedelta(minutes=15), "views")] == 0.0
    assert got[(T0 + dt.timedelta(minutes=15), "ctr")] is None
    assert got[(T0 + dt.timedelta(minutes=30), "likes")] == 1.0


def test_feed_metrics_zero_views_and_unknown_os(spark):
    rows = [(1, T0, 7, 1, "like", None), (2, T0, 8, 1, "LIKE ", "iOS"), (3, T0, 8, 1, "share", "iOS")]
    got = {r["os"]: r for r in FM.feed_metrics(_feed(spark, rows)).collect()}
    assert set(got) == {"unknown", "ios", "all"}
    assert got["all"]["likes"] == 2 and got["all"]["views"] == 0 and got["all"]["ctr"] is None


def test_funnel_requires_strictly_later_steps(spark):
    users = spark.createDataFrame(
        [(u, T0, None, None, "c", None, "Android", None, 0) for u in (1, 2, 3)], SCHEMAS["app_users"])
    h = dt.timedelta(hours=1)
    feed = _feed(spark, [
        (10, T0 + h, 1, 5, "view", None), (11, T0 + 2 * h, 1, 5, "like", None),      # view then like
        (20, T0 + 2 * h, 2, 5, "view", None), (21, T0 + h, 2, 5, "like", None),      # like before view
        (30, T0 + h, 3, 5, "view", None), (31, T0 + h, 3, 5, "like", None),          # same instant
        (32, T0 + 100 * h, 3, 5, "like", None)])                                     # outside the window
    orders = spark.createDataFrame([], SCHEMAS["shop_orders"])
    steps = [(name, P.step_events(name, feed, None, orders)) for name in ("view", "like", "order")]
    out = {r["step"]: r for r in P.funnel(users, steps, T0, T0 + h, 72).collect()}
    assert [out[i]["users"] for i in (1, 2, 3, 4)] == [3, 3, 1, 0]
    assert [i for i in out if out[i]["largest_drop"]] == [3]
    assert out[4]["step_conversion"] == 0.0 and out[1]["step_conversion"] == 1.0


def test_purchase_cohort_hand_case(spark):
    def order(i, user, month):
        t = dt.datetime(2025, month, 10)
        return (i, user, "delivered", t, t, None, None, t)
    orders = spark.createDataFrame([order(1, 1, 1), order(2, 1, 3), order(3, 2, 1)], SCHEMAS["shop_orders"])
    lines = spark.createDataFrame([], SCHEMAS["order_lines"])
    got = {r["age"]: r["retention"] for r in S.purchase_cohorts(orders, lines).collect()}
    assert got == {0: 1.0, 1: 0.0, 2: 0.5}


def test_rfm_scores_hand_case(spark):
    values = spark.createDataFrame([(i, 10, f, 100) for i, f in enumerate([1, 1, 1, 2, 5])],
                                   "user_id long, recency_days int, frequency long, monetary int")
    cuts = RFM.rfm_cuts(values)
    assert cuts.first()["frequency_cuts"] == pytest.approx([1.0, 1.0, 1.4, 2.6])
    f = [r["f"] for r in sorted(RFM.rfm_scores(values, cuts).collect(), key=lambda r: r["user_id"])]
    assert f == [1, 1, 1, 4, 5]


def test_rolling_windows_count_distinct_users(spark):
    d = dt.timedelta(days=1)
    rows = [(1, T0, 1, 1, "view", None), (2, T0 + 3 * d, 1, 1, "view", None), (3, T0 + 3 * d, 2, 1, "view", None),
            (4, T0 + 9 * d, 2, 1, "like", None)]
    msgs = spark.createDataFrame([], SCHEMAS["message_actions"])
    out = {r["day"]: r for r in A.rolling_active_users(_feed(spark, rows), msgs, windows=(7, 30)).collect()}
    assert len(out) == 10
    assert (out[T0.date() + 3 * d]["dau"], out[T0.date() + 3 * d]["w7"]) == (2, 2)
    assert (out[T0.date() + 7 * d]["dau"], out[T0.date() + 7 * d]["w7"]) == (0, 2)
    assert (out[T0.date() + 9 * d]["w7"], out[T0.date() + 9 * d]["w30"]) == (2, 2)
    assert (out[T0.date() + 2 * d]["dau"], out[T0.date() + 2 * d]["w7"]) == (0, 1)


def test_histogram_puts_maximum_in_last_bin(spark):
    def order(i, value):
        t = dt.datetime(2025, 7, 1)
        return (i, 1, "delivered", t, t, None, None, t), (i, 1, 5, 9, t, value, decimal.Decimal("0.00"))
    import decimal
    pairs = [order(i, decimal.Decimal(v)) for i, v in enumerate(["0.00", "10.00", "20.00", "20.00"])]
    orders = spark.createDataFrame([p[0] for p in pairs], SCHEMAS["shop_orders"])
    lines = spark.createDataFrame([p[1] for p in pairs], SCHEMAS["order_lines"])
    got = {r["bin"]: r["orders"] for r in S.value_histogram(orders, lines, bins=4).collect()}
    assert got == {1: 1, 2: 0, 3: 1, 4: 2}


def test_first_touch_is_the_channel_of_the_earliest_event(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [(3, T0, 1, " Ads"), (2, later, 1, "organic"), (5, T0, 2, "organic"), (4, T0, 2, "ads"),
            (6, T0, 3, None), (7, later, 3, "ads"), (8, None, 4, "ads"), (9, later, 4, "organic"), (10, T0, None, "ads")]
    activity = spark.createDataFrame(rows, "event_id long, ts timestamp, user_id long, source string")
    got = dict(map(tuple, P.first_touch(activity, "source").collect()))
    assert got == {1: "ads", 2: "ads", 3: "unknown", 4: "organic"}


def _exchanges(df):
    """(keys, origin) of each shuffle by keys that the plan of ``df`` names."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [(re.sub(r"#\d+L?", "", keys), origin)
            for keys, origin in re.findall(r"Exchange hashpartitioning\((.*?), \d+\), (\w+)", plan)]


def test_feed_metrics_spread_events_over_all_tasks(spark):
    feed = _feed(spark, [(i, T0, i, 7, "view", "ios") for i in range(100)])
    assert feed_events(feed).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [origin for keys, origin in _exchanges(FM.feed_metrics(feed)) if "event_id" in keys] == ["REPARTITION_BY_NUM"]


def test_log_quality_groups_events_where_their_user_and_day_were_dealt(spark):
    feed = _feed(spark, [(1, T0, 1, 7, "view", "ios")])
    users = spark.createDataFrame([(1,)], "user_id bigint")
    found = _exchanges(FM.feed_log_quality(feed, users))
    assert ("day, user_id", "REPARTITION_BY_NUM") in found
    assert not [keys for keys, _ in found if "event_id" in keys]


def test_sessions_across_midnight_count_a_post_once(spark):
    at = lambda day, hour, minute: dt.datetime(2026, 1, day, hour, minute, tzinfo=dt.timezone.utc)
    feed = _feed(spark, [
        (1, at(1, 23, 50), 1, 7, "view", "ios"), (2, at(1, 23, 55), 1, 8, "view", "ios"),
        (3, at(2, 0, 10), 1, 7, "like", "ios"), (3, at(2, 0, 10), 1, 7, "like", "ios"),
        (4, at(2, 12, 0), 1, 7, "view", "ios"), (5, at(2, 12, 30), 1, 7, "like", "ios"), (6, at(2, 13, 1), 1, 9, "view", "ios")])
    msgs = spark.createDataFrame([(1, at(2, 0, 40), 1, 2, "ios"), (2, at(3, 5, 0), 2, 1, "ios")], SCHEMAS["message_actions"])
    out = A.sessions(feed, msgs)
    got = sorted((r.user_id, r.started_at, r.seconds, r.views, r.likes, r.messages, r.posts) for r in out.collect())
    assert [(u, *rest) for u, _, *rest in got] == [
        (1, 3000.0, 2, 1, 1, 2), (1, 1800.0, 1, 1, 0, 1), (1, 0.0, 1, 0, 0, 1), (2, 0.0, 0, 0, 1, 0)]
    # Every step that sorts or groups the whole log has its rows dealt over all tasks.
    assert {"event_id", "user_id, day", "user_id"} <= {keys for keys, origin in _exchanges(out) if origin == "REPARTITION_BY_NUM"}
