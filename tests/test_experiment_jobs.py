"""Experiment and sketch jobs without reference SQL, against brute force in numpy/pandas."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from pulseboard.plans import audience, experiments, feed, shop
from pulseboard.operators import rfm as RFM
from pulseboard.sources.tables import load

from conftest import SF
from reference_stats import f_upper, normal_two_sided, salted_hash, t_two_sided, welch


def _units(spark):
    u = experiments.aa_user_units(spark, SF).toPandas()
    return u[u["views"] > 0]


def test_welch_helper_matches_hand_case():
    t, df, p = welch([2, 4, 6, 8, 10], [1, 2, 3, 4, 5])
    assert (t, df, p) == pytest.approx((1.897367, 5.882353, 0.107531), abs=1e-6)
    assert f_upper(4.0, 1, 10) == pytest.approx(t_two_sided(2.0, 10), rel=1e-9)


def test_aa_replicates_match_brute_force(spark):
    units = _units(spark)
    units = units[units["exp_group"].isin([2, 3])]
    got = {r["replicate"]: r for r in experiments.aa_replicate_tests(spark, SF).collect()}
    assert sorted(got) == list(range(200))
    for rep in (0, 1, 57, 199):
        keep = units[[salted_hash(f"aa{rep}", u) % 10 == 0 for u in units["user_id"]]]
        g2, g3 = keep[keep["exp_group"] == 2]["ctr"], keep[keep["exp_group"] == 3]["ctr"]
        r = got[rep]
        assert (r["n_2"], r["n_3"]) == (len(g2), len(g3))
        w = welch(g3, g2)
        if w is None:
            assert r["p_value"] is None
        else:
            assert (r["t"], r["df"], r["p_value"]) == pytest.approx(w, rel=1e-7)
    check = experiments.aa_split_check(spark, SF).first()
    ps = [r["p_value"] for r in got.values() if r["p_value"] is not None]
    assert check["tested"] == len(ps)
    assert check["false_positive_rate"] == pytest.approx(sum(p < 0.05 for p in ps) / len(ps))


def test_feed_ctr_ab_test_matches_brute_force(spark):
    units = _units(spark)
    c, t = units[units["exp_group"] == 0], units[units["exp_group"] == 1]
    r = experiments.feed_ctr_ab_test(spark, SF).first()
    assert (r["n_control"], r["n_treatment"]) == (len(c), len(t))
    assert (r["t"], r["df"], r["p_value"]) == pytest.approx(welch(t["ctr"], c["ctr"]), rel=1e-7)
    assert r["pooled_ctr_control"] == pytest.approx(c["likes"].sum() / c["views"].sum())


def test_sample_ratio_matches_closed_form(spark):
    users = load(spark, SF, "app_users").toPandas()
    counts = np.array([(users["exp_group"] == g).sum() for g in range(5)], float)
    exp = counts.sum() / 5
    chi = ((counts - exp) ** 2 / exp).sum()
    r = experiments.exp_group_sample_ratio(spark, SF).first()
    assert r["chi_square"] == pytest.approx(chi)
    # Chi-square upper tail with 4 degrees of freedom: exp(-x/2) (1 + x/2).
    assert r["p_value"] == pytest.approx(math.exp(-chi / 2) * (1 + chi / 2), rel=1e-9)


def _members(spark):
    m = load(spark, SF, "dating_members").toPandas()
    p = load(spark, SF, "dating_payments").toPandas().drop_duplicates("txn_id")
    p = p[p["user_id"].isin(m["user_id"])]
    rev = p.groupby("user_id")["revenue"].sum()
    prem = p[p["product_type"].isin(["premium_no_trial", "trial_premium"])].groupby("user_id").size()
    m["revenue"] = m["user_id"].map(rev).fillna(0).astype(float)
    m["premium"] = m["user_id"].isin(prem.index)
    return m


def test_mann_whitney_matches_pairwise_count(spark):
    m = _members(spark)
    got = {r["comparison"]: r for r in experiments.premium_revenue_mann_whitney(spark, SF).collect()}
    for a, b in experiments.PRICE_COMPARISONS:
        x = m[m["test_group"] == a]["revenue"].to_numpy()
        y = m[m["test_group"] == b]["revenue"].to_numpy()
        u = (x[:, None] > y[None, :]).sum() + 0.5 * (x[:, None] == y[None, :]).sum()
        n = len(x) + len(y)
        _, t = np.unique(np.concatenate([x, y]), return_counts=True)
        sigma = math.sqrt(len(x) * len(y) / 12 * ((n + 1) - (t ** 3 - t).sum() / (n * (n - 1))))
        z = (u - len(x) * len(y) / 2) / sigma
        r = got[f"{a} vs {b}"]
        assert r["u"] == pytest.approx(u)
        assert r["z"] == pytest.approx(z, rel=1e-9)
        assert r["p_value"] == pytest.approx(normal_two_sided(z), rel=1e-9)


def _poisson_weight(u: float) -> int:
    k, term, total = 0, math.exp(-1), math.exp(-1)
    while total <= u:
        k += 1
        term /= k
        total += term
    return k


def test_bootstrap_matches_replicated_weights(spark):
    m = _members(spark)
    m = m[m["test_group"].isin(["test", "control_1"])]
    diffs = []
    for b in range(200):
        w = np.array([_poisson_weight(salted_hash(f"boot{b}", u) / 2 ** 32) for u in m["user_id"]])
        means = {}
        for g in ("test", "control_1"):
            sel = (m["test_group"] == g).to_numpy()
            means[g] = (w[sel] * m["revenue"].to_numpy()[sel]).sum() / w[sel].sum() if w[sel].sum() else None
        if None not in means.values():
            diffs.append(means["test"] - means["control_1"])
    r = experiments.premium_arpu_bootstrap(spark, SF).first()
    assert r["replicates"] == len(diffs)
    assert r["lower"] == pytest.approx(np.percentile(diffs, 2.5), rel=1e-9)
    assert r["upper"] == pytest.approx(np.percentile(diffs, 97.5), rel=1e-9)
    point = m[m["test_group"] == "test"]["revenue"].mean() - m[m["test_group"] == "control_1"]["revenue"].mean()
    assert r["diff"] == pytest.approx(point)


def test_segment_effects_and_holm(spark):
    m = _members(spark)
    rows = experiments.premium_segment_effects(spark, SF).collect()
    ps = []
    for r in rows:
        seg = m[m["country"] == r["country"]]
        t, c = seg[seg["test_group"] == "test"], seg[seg["test_group"] == "control_1"]
        assert (r["n_test"], r["n_control"]) == (len(t), len(c))
        if r["metric"] == "arpu":
            w = welch(t["revenue"], c["revenue"])
            assert (r["p_value"] is None) == (w is None)
            if w:
                assert r["p_value"] == pytest.approx(w[2], rel=1e-7)
        if r["p_value"] is not None:
            ps.append((r["p_value"], r["p_holm"]))
    ps.sort()
    running = 0.0
    for i, (p, holm) in enumerate(ps):
        running = max(running, min(1.0, (len(ps) - i) * p))
        assert holm == pytest.approx(running, rel=1e-9)


def test_verdict_follows_rules(spark):
    for r in experiments.premium_experiment_verdict(spark, SF).collect():
        if r["srm_p"] < 0.001:
            assert r["verdict"] == "invalid"
        elif r["p_value"] is not None and r["p_value"] < 0.05:
            assert r["verdict"] == ("loss" if r["arpu_diff"] < 0 else "win")
        else:
            assert r["verdict"] == "inconclusive"


def test_report_rows_match_welch(spark):
    m = _members(spark)
    got = {(r["comparison"], r["metric"]): r for r in experiments.premium_experiment_report(spark, SF).collect()}
    assert len(got) == 9
    for a, b in experiments.PRICE_COMPARISONS:
        x, y = m[m["test_group"] == a], m[m["test_group"] == b]
        r = got[(f"{a} vs {b}", "arppu")]
        xa, yb = x[x["revenue"] > 0]["revenue"], y[y["revenue"] > 0]["revenue"]
        assert (r["n_a"], r["n_b"]) == (len(xa), len(yb))
        w = welch(xa, yb)
        assert r["p_value"] == pytest.approx(w[2], rel=1e-7)


def test_approx_mau_within_five_percent(spark):
    exact = {(r["period"], r["channel"]): r["active_users"]
             for r in audience.active_users_by_channel(spark, SF).collect()}
    approx = {(r["period"], r["channel"]): r["active_users"]
              for r in audience.approx_monthly_active_users(spark, SF).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_approx_rfm_cuts_within_rank_bound(spark):
    values = RFM.rfm_values(load(spark, SF, "shop_orders"), load(spark, SF, "order_lines"), "2026-06-01").toPandas()
    cuts = shop.approx_rfm_cuts(spark, SF).collect()
    assert len(cuts) == 12
    names = {"recency": "recency_days", "frequency": "frequency", "monetary": "monetary"}
    n = len(values)
    for r in cuts:
        col = np.sort(values[names[r["measure"]]].astype(float).to_numpy())
        target = r["pct"] / 100 * n
        ranks = np.nonzero(np.isclose(col, r["cut"]))[0]
        assert len(ranks) > 0
        assert np.min(np.abs(ranks + 1 - target)) <= 0.01 * n + 1


def test_outbox_ids_are_stable_and_texts_complete(spark):
    rows = feed.report_outbox_messages(spark, SF).collect()
    assert sorted(r["product"] for r in rows) == ["feed", "messenger"]
    for r in rows:
        ident = hashlib.sha256(f"report:{r['product']}:{r['day'].isoformat()}".encode()).hexdigest()
        assert r["message_id"] == ident
        names = ["active_users", "views", "likes", "ctr"] if r["product"] == "feed" else \
            ["messages", "senders", "receivers", "messages_per_sender"]
        assert all(n in r["text"] for n in names)


def test_kmeans_assigns_every_buyer(spark):
    out = shop.rfm_kmeans_clusters(spark, SF).toPandas()
    values = RFM.rfm_values(load(spark, SF, "shop_orders"), load(spark, SF, "order_lines"), "2026-06-01")
    assert len(out) == values.count() == out["user_id"].nunique()
    assert set(out["cluster"]) == set(range(4))


def test_funnel_never_rises_and_cohort_age_zero_is_one(spark):
    from pulseboard.plans import product

    users = [r["users"] for r in sorted(product.activation_funnel(spark, SF).collect(), key=lambda r: r["step"])]
    assert users == sorted(users, reverse=True)
    ret = [r["retention"] for r in shop.purchase_cohort_retention(spark, SF).collect() if r["age"] == 0]
    assert ret and all(x == 1.0 for x in ret)
    df = pd.DataFrame([r.asDict() for r in feed.kpi_cube(spark, SF).collect()])
    tot = df[df["os_total"] & df["gender_total"]].set_index("day")["views"]
    per_os = df[~df["os_total"] & df["gender_total"]].groupby("day")["views"].sum()
    assert (per_os.reindex(tot.index) == tot).all()
