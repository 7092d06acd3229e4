"""Exact distributed quantiles against numpy, with heavy ties, NULLs and tiny inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.operators.quantiles import exact_quantiles, grouped_exact_quantiles

PROBS = [0.0, 0.2, 0.25, 0.4, 0.5, 0.6, 0.75, 0.8, 1.0]


@pytest.mark.parametrize("n", [1, 2, 7, 5000, 20_000, 50_000])
def test_matches_numpy_linear(spark, n):
    rng = np.random.default_rng(n)
    x = np.round(rng.lognormal(3, 1, n), 2)
    # A third of the rows share one value.
    x[: n // 3] = 17.0
    y = rng.integers(0, 5, n).astype(float)
    rows = [(float(a), float(b) if i % 11 else None) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x double, y double")
    got = exact_quantiles(df, {"x": F.col("x"), "y": F.col("y")}, PROBS).first()
    ys = np.array([r[1] for r in rows if r[1] is not None])
    for j, p in enumerate(PROBS):
        assert got["x"][j] == pytest.approx(np.quantile(x, p), rel=1e-12, abs=1e-12)
        if len(ys):
            assert got["y"][j] == pytest.approx(np.quantile(ys, p), rel=1e-12, abs=1e-12)


def test_hand_case_frequencies(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (2.0,), (5.0,)], "f double")
    got = exact_quantiles(df, {"f": F.col("f")}, [0.2, 0.4, 0.6, 0.8]).first()["f"]
    assert got == pytest.approx([1.0, 1.0, 1.4, 2.6])


def test_empty_column(spark):
    df = spark.createDataFrame([(None,)], "f double")
    assert exact_quantiles(df, {"f": F.col("f")}, [0.5]).first()["f"] is None


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, n in (("hot", 3000), ("small", 5), ("one", 1)):
        vals = np.round(rng.normal(100, 20, n), 1)
        vals[: n // 3] = 90.0
        rows += [(g, float(v)) for v in vals]
    rows += [("empty", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.25, 0.5, 0.75]
    got = {r["g"]: r["q"] for r in grouped_exact_quantiles(df, ["g"], "x", probs, ranges=16).collect()}
    assert len(got) == 4
    assert got["empty"] is None
    for g in ("hot", "small", "one"):
        xs = np.array([v for k, v in rows if k == g])
        assert got[g] == pytest.approx([np.quantile(xs, p) for p in probs], rel=1e-12)
