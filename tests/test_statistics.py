"""Statistical operators on small hand-made inputs with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pulseboard.functions.hashing import poisson1_cdf, poisson1_weight, salted_hash
from pulseboard.operators import experiment as X


def _units(spark, a, b):
    rows = [(i, "control", float(v)) for i, v in enumerate(a)] + [(100 + i, "treatment", float(v)) for i, v in enumerate(b)]
    return spark.createDataFrame(rows, "user_id long, arm string, v double")


def test_welch_known_values(spark):
    u = _units(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10])
    r = X.welch_pairs(u, "arm", "v", [("treatment", "control")]).first()
    assert r["t"] == pytest.approx(1.897367, abs=1e-6)
    assert r["df"] == pytest.approx(5.882353, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.107531, abs=1e-6)
    swapped = X.welch_pairs(u, "arm", "v", [("control", "treatment")]).first()
    assert swapped["t"] == pytest.approx(-r["t"])


def test_welch_undefined_on_zero_variance_and_single_unit(spark):
    u = _units(spark, [3, 3, 3], [3, 3])
    assert X.welch_pairs(u, "arm", "v", [("treatment", "control")]).first()["p_value"] is None
    one = _units(spark, [1, 2, 3], [7])
    r = X.welch_pairs(one, "arm", "v", [("treatment", "control")]).first()
    assert r["t"] is None and r["p_value"] is None


def test_mann_whitney_u(spark):
    u = _units(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10])
    r = X.mann_whitney_pairs(u, "arm", "v", [("treatment", "control")]).first()
    assert r["u"] == pytest.approx(20.0)
    brute = sum(1.0 if b > a else 0.5 if b == a else 0.0 for a in [1, 2, 3, 4, 5] for b in [2, 4, 6, 8, 10])
    assert r["u"] == pytest.approx(brute)
    assert 0 < r["p_value"] < 1


def test_two_proportion_z(spark):
    rows = [(i, "c", i < 10) for i in range(100)] + [(1000 + i, "t", i < 20) for i in range(100)]
    u = spark.createDataFrame(rows, "user_id long, arm string, flag boolean")
    r = X.proportion_pairs(u, "arm", "flag", [("t", "c")]).first()
    assert r["z"] == pytest.approx(1.980295, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.047670, abs=1e-6)


def test_holm_adjustment(spark):
    df = spark.createDataFrame([("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", None)], "k string, p_value double")
    got = {r["k"]: r["p_holm"] for r in X.holm(df, "p_value", ["k"]).collect()}
    assert got["a"] == pytest.approx(0.03)
    assert got["c"] == pytest.approx(0.06)
    assert got["b"] == pytest.approx(0.06)
    assert got["d"] is None


def test_sample_ratio_chi_square(spark):
    rows = [(i, 0) for i in range(60)] + [(100 + i, 1) for i in range(40)]
    u = spark.createDataFrame(rows, "user_id long, g int")
    r = X.sample_ratio(u, "g", [0, 1]).first()
    assert r["chi_square"] == pytest.approx(4.0)
    assert r["p_value"] == pytest.approx(0.045500, abs=1e-6)


def test_salted_hash_matches_md5_prefix(spark):
    import hashlib
    ids = [0, 1, 2, 3, 123456789]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "id long")
           .select(salted_hash("exp1", "id")).collect()]
    want = [int(hashlib.md5(f"exp1:{i}".encode()).hexdigest()[:8], 16) for i in ids]
    assert got == want
    assert want[:4] == [124065438, 3682827670, 2066428042, 3550382789]


def test_poisson_weights_have_unit_mean(spark):
    cdf = poisson1_cdf()
    assert cdf[0] == pytest.approx(math.exp(-1))
    n = 20000
    df = spark.range(n).select(poisson1_weight((F.col("id") + 0.5) / n).alias("k"))
    mean, var = df.agg(F.avg("k"), F.var_samp("k")).first()
    assert mean == pytest.approx(1.0, abs=0.01)
    assert var == pytest.approx(1.0, abs=0.05)


def test_assign_variant_respects_weights(spark):
    users = spark.range(4000).withColumnRenamed("id", "user_id")
    out = X.assign_variant(users, "s", (1, 3)).groupBy("variant").count().collect()
    shares = {r["variant"]: r["count"] / 4000 for r in out}
    assert set(shares) == {0, 1}
    assert shares[0] == pytest.approx(0.25, abs=0.03)


def test_bootstrap_interval_contains_difference(spark):
    rows = [(i, "a" if i % 2 else "b", float(i % 7)) for i in range(400)]
    u = spark.createDataFrame(rows, "user_id long, arm string, v double")
    r = X.bootstrap_mean_diff(u, "arm", "v", "a", "b", replicates=100).first()
    assert r["replicates"] == 100
    assert r["lower"] <= r["diff"] <= r["upper"]
