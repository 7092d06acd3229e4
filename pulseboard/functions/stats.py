"""Statistical tests as Spark column expressions.

Tail probabilities come from Apache Commons Math, which ships with Spark, through
``try_reflect``; they run on the executors inside the query like any other
expression. Every helper returns NULL, never NaN or an error, when a statistic is
undefined (too few units, zero variance).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL = "org.apache.commons.math3.special"


def _d(c: Column | str | float | int) -> Column:
    if isinstance(c, Column):
        return c.cast("double")
    if isinstance(c, str):
        return F.col(c).cast("double")
    return F.lit(float(c))


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("try_reflect", F.lit(f"{_SPECIAL}.{cls}"), F.lit(method), *args).cast("double")


def normal_two_sided_p(z: Column | str) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    z = _d(z)
    return F.when(z.isNotNull(), _call("Erf", "erfc", F.abs(z) / F.sqrt(F.lit(2.0))))


def t_two_sided_p(t: Column | str, df: Column | str) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom (df may be fractional)."""
    t, df = _d(t), _d(df)
    ok = t.isNotNull() & df.isNotNull() & (df > 0)
    return F.when(ok, _call("Beta", "regularizedBeta", df / (df + t * t), df / 2.0, F.lit(0.5)))


def chi2_upper_p(x: Column | str, df: Column | str | int) -> Column:
    """P(X >= x) for a chi-square variable with ``df`` degrees of freedom."""
    x, df = _d(x), _d(df)
    ok = x.isNotNull() & df.isNotNull() & (df > 0)
    return F.when(ok, _call("Gamma", "regularizedGammaQ", df / 2.0, F.greatest(x, F.lit(0.0)) / 2.0))


def f_upper_p(f: Column | str, d1: Column | str | int, d2: Column | str | int) -> Column:
    """P(F >= f) for an F variable with (d1, d2) degrees of freedom."""
    f, d1, d2 = _d(f), _d(d1), _d(d2)
    ok = f.isNotNull() & (d1 > 0) & (d2 > 0)
    return F.when(ok, _call("Beta", "regularizedBeta", d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0))


def welch(n_a: str | Column, mean_a: str | Column, var_a: str | Column,
          n_b: str | Column, mean_b: str | Column, var_b: str | Column) -> dict[str, Column]:
    """Welch's t-test of mean_a - mean_b from per-arm counts, means and sample variances.

    Undefined (NULL) when an arm has fewer than 2 units or both variances are 0.
    """
    na, ma, va, nb, mb, vb = (_d(c) for c in (n_a, mean_a, var_a, n_b, mean_b, var_b))
    sa, sb = va / na, vb / nb
    se2 = sa + sb
    defined = (na >= 2) & (nb >= 2) & va.isNotNull() & vb.isNotNull() & (se2 > 0)
    t = F.when(defined, (ma - mb) / F.sqrt(se2))
    df = F.when(defined, se2 * se2 / (sa * sa / (na - 1) + sb * sb / (nb - 1)))
    return {"diff": F.when(na.isNotNull() & (na > 0) & (nb > 0), ma - mb), "t": t, "df": df,
            "p_value": t_two_sided_p(t, df)}


def two_proportion_z(x_a: str | Column, n_a: str | Column, x_b: str | Column, n_b: str | Column) -> dict[str, Column]:
    """Pooled two-proportion z test of p_a - p_b, without continuity correction."""
    xa, na, xb, nb = (_d(c) for c in (x_a, n_a, x_b, n_b))
    pa, pb = F.try_divide(xa, na), F.try_divide(xb, nb)
    pooled = F.try_divide(xa + xb, na + nb)
    se = F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / na + F.lit(1.0) / nb))
    defined = (na > 0) & (nb > 0) & (se > 0)
    z = F.when(defined, (pa - pb) / se)
    return {"diff": pa - pb, "z": z, "p_value": normal_two_sided_p(z)}
