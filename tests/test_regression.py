"""Least squares, driver ranking, ANOVA and the price model against brute-force numpy."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.operators import least_squares as LS
from pulseboard.operators import pricing as PR
from pulseboard.operators import regression as RG
from pulseboard.plans import cars as C
from pulseboard.sources.tables import load

from conftest import DATA_ROOT, SF


def test_ols_hand_case(spark):
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5]))],
                               "listing_id long, x double, price double")
    rows = {r["term"]: r for r in RG.ols_table(spark, df, "price", ("x",), ()).collect()}
    assert rows["x"]["estimate"] == pytest.approx(0.6)
    assert rows["intercept"]["estimate"] == pytest.approx(2.2)
    assert rows["x"]["r2"] == pytest.approx(0.6)


def test_ols_collinear_gives_no_rows(spark):
    df = spark.createDataFrame([(i, float(i), float(2 * i), float(i * i % 7)) for i in range(20)],
                               "listing_id long, a double, b double, price double")
    assert RG.ols_table(spark, df, "price", ("a", "b"), ()).count() == 0


def _design(spark):
    cars = load(spark, SF, "car_listings")
    rows = RG.complete_rows(cars, "price", RG.MODEL_NUMERIC, RG.MODEL_CATEGORICAL)
    levels = {c: sorted(r[0] for r in rows.select(c).distinct().collect()) for c in RG.MODEL_CATEGORICAL}
    terms = LS.design_terms(RG.MODEL_NUMERIC, levels)
    pdf = rows.select("price", *[e.alias(t) for t, _, e in terms]).toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[t].to_numpy(float) for t, _, _ in terms])
    return terms, x, pdf["price"].to_numpy(float)


def _r2(x, y):
    b, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ b
    return b, 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))


def test_ols_matches_numpy_on_cars(spark):
    terms, x, y = _design(spark)
    b, r2 = _r2(x, y)
    got = {r["term"]: r for r in C.car_price_ols(spark, SF).collect()}
    assert set(got) == {"intercept", *[t for t, _, _ in terms]}
    assert got["intercept"]["estimate"] == pytest.approx(b[0], rel=1e-6, abs=1e-4)
    for i, (t, _, _) in enumerate(terms, start=1):
        assert got[t]["estimate"] == pytest.approx(b[i], rel=1e-6, abs=1e-6)
    assert got["intercept"]["r2"] == pytest.approx(r2, rel=1e-9)
    n, p = x.shape
    resid = y - x @ b
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (resid @ resid) / (n - p))
    for t, error in zip(["intercept", *[t for t, _, _ in terms]], se):
        assert got[t]["std_error"] == pytest.approx(error, rel=1e-6)


@pytest.fixture(scope="module")
def many_makes(spark):
    """20,000 makes with three cars each; the price is a plain function of the columns, plus or minus one."""
    i = F.col("id")
    return spark.range(60000).select(
        i.alias("listing_id"), F.format_string("m%05d", i % 20000).alias("make"),
        F.when(i % 7 < 3, "gas").otherwise("diesel").alias("fuel"), (F.xxhash64("id") % 100).cast("double").alias("power"),
        (i % 20000).cast("double").alias("effect"), (F.floor(i / 20000) - 1).cast("double").alias("off"))


def test_ols_with_20000_levels_finds_planted_effects(spark, many_makes):
    price = 500 + F.col("effect") + 3 * F.col("power") + F.when(F.col("fuel") == "gas", 40).otherwise(0)
    out = RG.ols_table(spark, many_makes.withColumn("price", price), "price", ("power",), ("make", "fuel"))
    got = {r["term"]: r["estimate"] for r in out.collect()}
    assert len(got) == 20002
    assert got["intercept"] == pytest.approx(500, abs=1e-5)
    assert got["power"] == pytest.approx(3, abs=1e-6)
    assert got["fuel=gas"] == pytest.approx(40, abs=1e-5)
    assert all(got[f"make=m{m:05d}"] == pytest.approx(m, abs=1e-4) for m in range(1, 20000))


def test_ols_with_20000_levels_gives_textbook_errors(spark, many_makes):
    """With makes alone, a coefficient is a difference of two means of three prices."""
    df = many_makes.withColumn("price", F.col("effect") + F.col("off"))
    rows = RG.ols_table(spark, df, "price", (), ("make",)).collect()
    variance = 20000 * 2 / (60000 - 20000)
    assert len(rows) == 20000
    for r in rows:
        assert r["std_error"] == pytest.approx(np.sqrt(variance * (1 if r["term"] == "intercept" else 2) / 3), rel=1e-6)


def test_drivers_with_20000_levels(spark, many_makes):
    df = many_makes.withColumn("price", F.col("effect") + 3 * F.col("power") + F.col("off"))
    got = {r["characteristic"]: r for r in RG.driver_ranking(spark, df, "price", ("power",), ("make", "fuel")).collect()}
    assert got["make"]["rank"] == 1 and got["make"]["df_num"] == 19999 and got["fuel"]["df_num"] == 1
    assert got["fuel"]["r2_drop"] == pytest.approx(0, abs=1e-6)
    assert got["make"]["df_den"] == 60000 - 20002


def test_too_many_terms_beside_the_largest_characteristic(spark, many_makes, monkeypatch):
    monkeypatch.setattr(LS, "MAX_TERMS", 2)
    df = many_makes.withColumn("price", F.col("off"))
    with pytest.raises(ValueError, match="3 terms beside the levels of make"):
        RG.ols_table(spark, df, "price", ("power",), ("make", "fuel"))


def test_constant_column_and_empty_table_give_no_rows(spark, many_makes):
    df = many_makes.withColumn("price", F.col("off")).withColumn("same", F.lit(1.0))
    assert RG.ols_table(spark, df, "price", ("same",), ("fuel",)).count() == 0
    assert RG.ols_table(spark, df.limit(0), "price", ("power",), ("make", "fuel")).count() == 0
    assert RG.driver_ranking(spark, df.limit(0), "price", ("power",), ("make", "fuel")).count() == 0


def test_drivers_match_numpy_submodels(spark):
    terms, x, y = _design(spark)
    _, r2_full = _r2(x, y)
    got = {r["characteristic"]: r for r in C.car_price_drivers(spark, SF).collect()}
    for ch in [*RG.MODEL_NUMERIC, *RG.MODEL_CATEGORICAL]:
        keep = [0] + [i + 1 for i, (_, g, _) in enumerate(terms) if g != ch]
        _, r2_sub = _r2(x[:, keep], y)
        assert got[ch]["r2_drop"] == pytest.approx(r2_full - r2_sub, rel=1e-6, abs=1e-9)
        assert got[ch]["df_num"] == x.shape[1] - len(keep)
    ranks = sorted(got.values(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranks] == list(range(1, len(ranks) + 1))
    assert all(a["r2_drop"] >= b["r2_drop"] for a, b in zip(ranks, ranks[1:]))


def test_anova_matches_numpy(spark):
    pdf = load(spark, SF, "car_listings").select(F.lower(F.trim("body_style")).alias("g"), "price").toPandas()
    pdf = pdf.dropna()
    groups = [g["price"].to_numpy() for _, g in pdf.groupby("g")]
    grand = pdf["price"].mean()
    ssb = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    k, n = len(groups), len(pdf)
    f = (ssb / (k - 1)) / (ssw / (n - k))
    row = [r for r in C.car_price_anova(spark, SF).collect() if r["factor"] == "body_style"][0]
    assert row["f_stat"] == pytest.approx(f, rel=1e-9)
    assert row["eta_squared"] == pytest.approx(ssb / (ssb + ssw), rel=1e-9)
    assert 0 <= row["p_value"] <= 1


def test_price_model_quality_on_holdout(spark):
    tables = os.path.join(DATA_ROOT, "sf0.1")
    cars = load(spark, tables, "car_listings")
    pred = C.car_price_prediction(spark, tables)
    q = PR.holdout_quality(cars, pred).first()
    assert q["n"] >= 50
    assert q["r2"] >= 0.85
    assert q["mdape"] <= 0.15
    assert pred.where(F.col("predicted_price") <= 0).count() == 0
    expected = PR.with_holdout(cars).where(F.col("holdout") | F.col("price").isNull()).count()
    assert pred.count() == expected
