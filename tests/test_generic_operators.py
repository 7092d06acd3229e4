"""Generic building blocks: canonical mapping, period comparison, distributions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.operators.reporting import compare_periods
from pulseboard.operators.shop import distribution
from pulseboard.sources.canonical import to_canonical
from pulseboard.sources.tables import SCHEMAS


def test_to_canonical_casts_rejects_and_keeps_one_row_per_key(spark):
    # Made-up raw export with text columns, a bad timestamp and a repeated key.
    raw = spark.createDataFrame([
        ("1", "2025-06-01 10:00:00", "7", " View"),
        ("1", "2025-06-01 10:00:00", "7", " View"),
        ("2", "not a time", "8", "like"),
        (None, "2025-06-01 11:00:00", "9", "like"),
    ], "id string, at string, who string, what string")
    valid, rejects = to_canonical(raw, SCHEMAS["feed_actions"],
                                  {"event_id": "id", "ts": "at", "user_id": "who", "action": "what"},
                                  key="event_id", required=("ts", "user_id"))
    assert [(r["event_id"], r["user_id"]) for r in valid.collect()] == [(1, 7)]
    assert sorted(r["reason"] for r in rejects.collect()) == ["missing_event_id", "missing_ts"]


def test_compare_periods_uses_calendar_days(spark):
    d = dt.date(2026, 1, 10)
    s = spark.createDataFrame([(d, 10.0), (d - dt.timedelta(days=1), 8.0), (d - dt.timedelta(days=8), 5.0)],
                              "day date, value double")
    got = {r["day"]: r for r in compare_periods(s).collect()}
    assert got[d]["value_1d"] == 8.0 and got[d]["change_1d"] == pytest.approx(0.25)
    assert got[d]["value_7d"] is None and got[d]["change_7d"] is None
    assert got[d - dt.timedelta(days=1)]["value_7d"] == 5.0


def test_distribution_by_group(spark):
    df = spark.createDataFrame([("a", float(v)) for v in range(10)] + [("b", 3.0)], "g string, x double")
    out = {(r["g"], r["bin"]): r for r in distribution(df, "x", bins=5, by=("g",)).collect()}
    assert [out[("a", b)]["count"] for b in range(1, 6)] == [2, 2, 2, 2, 2]
    assert out[("b", 1)]["count"] == 1 and out[("b", 5)]["count"] == 0
    assert out[("a", 1)]["n"] == 10 and out[("a", 1)]["mean"] == pytest.approx(4.5)


def test_missing_group_values_are_a_group(spark):
    """Made-up rows without an OS or make count like those of any other group."""
    import datetime as dt

    from pulseboard.operators.audience import weekly_retention
    from pulseboard.operators.regression import make_price_summary, one_way_anova

    monday = dt.date(2026, 1, 5)
    cohorts = spark.createDataFrame([(1, monday, None), (2, monday, None), (3, monday, "ios")], "user_id long, cohort_week date, os string")
    weeks = spark.createDataFrame([(1, monday), (3, monday)], "user_id long, week date")
    got = weekly_retention(cohorts, weeks, by=("os",)).collect()
    assert {(r.os, r.cohort_size, r.active_users) for r in got} == {(None, 2, 1), ("ios", 1, 1)}
    cars = spark.createDataFrame([(None, 1.0), (None, 3.0), ("kia", 5.0), ("kia", None)], "make string, price double")
    assert {(r.make, r.priced, r.median) for r in make_price_summary(cars).collect()} == {(None, 2, 2.0), ("kia", 1, 5.0)}
    # Twenty thousand levels of two cars each, one unit below and above the level's own price.
    many = spark.range(40_000).selectExpr("cast(id div 2 AS string) AS make", "cast(id div 2 % 7 + 2 * (id % 2) - 1 AS double) AS price")
    row = one_way_anova(many, "price", ["make"]).first()
    means = [i % 7 for i in range(20_000)]
    between = 2 * sum((m - sum(means) / 20_000) ** 2 for m in means)
    assert row.levels == 20_000 and abs(row.eta_squared - between / (between + 40_000)) < 1e-9
