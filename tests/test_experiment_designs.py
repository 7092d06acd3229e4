"""Re-split A/A tests, ratio bootstrap and pre-period adjustment against brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from pulseboard.operators import experiment as X
from pulseboard.plans import experiments

from conftest import SF
from reference_stats import salted_hash, welch


def test_resplit_check_matches_brute_force(spark, tmp_path):
    units = experiments.aa_user_units(spark, SF).toPandas()
    units = units[units["views"] > 0]
    row = experiments.aa_resplit_check(spark, SF, replicates=20, out_dir=str(tmp_path)).first()
    ps = []
    for rep in range(20):
        arm = np.array([salted_hash(f"aa{rep}", u) % 2 for u in units["user_id"]])
        ps.append(welch(units["ctr"][arm == 1], units["ctr"][arm == 0])[2])
    written = spark.read.parquet(str(tmp_path / "replicates")).toPandas().sort_values("replicate")["p_value"]
    assert list(written) == pytest.approx(ps, rel=1e-6)
    grid = np.sort(ps)
    distance = max(max((i + 1) / 20 - p, p - i / 20) for i, p in enumerate(grid))
    assert (row.replicates, row.tested) == (20, 20)
    assert row.ks_distance == pytest.approx(distance, rel=1e-6)
    rate = np.mean(grid < 0.05)
    assert row.false_positive_rate == pytest.approx(rate)
    assert row.passes == (abs(rate - 0.05) <= 3 * (0.0475 / 20) ** 0.5 and distance < 1.63 / 20 ** 0.5)


def test_verdict_without_tests_is_null(spark):
    none = spark.createDataFrame([(0, None), (1, None)], "replicate int, p_value double")
    row = X.aa_verdict(none).first()
    assert tuple(row) == (2, 0, None, None, None)


def test_ratio_bootstrap_matches_weights(spark):
    rows = [(i, i % 2, float(i % 7), float(1 + i % 3)) for i in range(60)]
    df = spark.createDataFrame(rows, "user_id long, arm int, a double, b double")
    got = X.bootstrap_ratio_diffs(df, "arm", 1, 0, {"r": (df["a"], df["b"])}, replicates=30).first()

    def weight(u: float) -> int:
        k, term, total = 0, np.exp(-1.0), np.exp(-1.0)
        while total <= u:
            k += 1
            term /= k
            total += term
        return k

    def value(arm, weights):
        part = [(w * r[2], w * r[3]) for r, w in zip(rows, weights) if r[1] == arm]
        return sum(a for a, _ in part) / sum(b for _, b in part)

    diffs = []
    for rep in range(30):
        w = [weight(salted_hash(f"boot{rep}", r[0]) / 2 ** 32) for r in rows]
        diffs.append(value(1, w) - value(0, w))
    assert got["diff"] == pytest.approx(value(1, [1] * 60) - value(0, [1] * 60))
    assert (got["lower"], got["upper"]) == pytest.approx(tuple(np.quantile(diffs, [0.025, 0.975])))
    empty = X.bootstrap_ratio_diffs(df.limit(0), "arm", 1, 0, {"r": (df["a"], df["b"])}, replicates=3).first()
    assert (empty["metric"], empty["diff"], empty["replicates"]) == ("r", None, 0)


def test_decision_has_every_metric_and_one_verdict(spark):
    rows = experiments.feed_experiment_decision(spark, SF).toPandas().set_index("metric")
    assert sorted(rows.index) == ["ctr", "messages_per_user", "order_value"]
    units = experiments.aa_user_units(spark, SF).toPandas()
    seen = units[units["views"] > 0].groupby("exp_group")["ctr"].mean()
    assert rows.loc["ctr", "value_treatment"] == pytest.approx(seen[1])
    assert rows.loc["ctr", "value_control"] == pytest.approx(seen[0])
    expected = "loss" if (rows["upper"] < 0).any() else "win" if rows.loc["ctr", "lower"] > 0 else "inconclusive"
    assert set(rows["verdict"]) == {expected}


def test_cuped_matches_pandas(spark):
    users = pd.read_parquet(f"{SF}/ranking_test_users.parquet")
    log = pd.read_parquet(f"{SF}/ranking_test_sessions.parquet").drop_duplicates("session_id")
    users = users[~users["user_id"].duplicated(keep=False)]
    log = log.merge(users, on="user_id")
    span = dt.timedelta(days=28)
    before = log[(log["started_at"] < log["assigned_at"]) & (log["started_at"] >= log["assigned_at"] - span)]
    after = log[(log["started_at"] >= log["assigned_at"]) & (log["started_at"] < log["assigned_at"] + span)]
    got = {r["metric"]: r for r in experiments.experiment_cuped_effects(spark, SF).collect()}
    assert sorted(got) == ["likes", "seconds", "sessions"]
    for metric, r in got.items():
        def total(part):
            per = part.groupby("user_id")
            sums = per.size() if metric == "sessions" else per[metric].sum()
            return sums.reindex(users["user_id"]).fillna(0).to_numpy(float)

        x, y, treated = total(before), total(after), (users["variant"] == "treatment").to_numpy()
        theta = np.cov(x, y)[0, 1] / np.var(x, ddof=1)
        adjusted = y - theta * (x - x.mean())
        assert r["theta"] == pytest.approx(theta)
        assert r["diff_raw"] == pytest.approx(y[treated].mean() - y[~treated].mean())
        assert r["diff"] == pytest.approx(adjusted[treated].mean() - adjusted[~treated].mean())
        assert r["p_value"] == pytest.approx(welch(adjusted[treated], adjusted[~treated])[2], rel=1e-6)
        assert r["variance_reduction"] == pytest.approx(1 - r["se"] ** 2 / r["se_raw"] ** 2)
        assert (r["n_control"], r["n_treatment"]) == ((~treated).sum(), treated.sum())


def test_cuped_with_an_empty_variant(spark):
    units = spark.createDataFrame([(1, "control", 2, 3), (2, "control", 2, 5)], "user_id long, variant string, x_m int, y_m int")
    r = X.cuped_effects(units, ("m",)).first()
    assert (r["n_control"], r["n_treatment"], r["theta"]) == (2, 0, 0.0)
    assert (r["diff"], r["se"], r["p_value"], r["variance_reduction"]) == (None, None, None, None)
