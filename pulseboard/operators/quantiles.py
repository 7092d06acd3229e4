"""Exact quantiles (linear interpolation) without gathering a column into one task.

Spark's exact ``percentile`` aggregate merges a map of every distinct value in one task,
which does not scale to a column with billions of distinct values. Here equal values
collapse to (value, count), an approximate sketch cuts each group into value ranges, and
exact counts per range tell which ranges hold the wanted ranks; only those are ordered.
The sketch decides how evenly the ranges are filled, never the result, so groups of any
size take the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import join_groups


def grouped_exact_quantiles(df: DataFrame, keys: list[str], col: str, probs: list[float],
                            ranges: int = 256) -> DataFrame:
    """Quantiles of the non-NULL values of ``col`` per group of ``keys``.

    Returns (keys..., q) with ``q`` an array aligned with ``probs``, NULL for a group
    without values. A quantile interpolates between order statistics at (n - 1) * p.
    """
    x = F.col(col).cast("double")
    rows = df.select(*keys, F.nanvl(x, F.lit(None)).alias("x"))
    # A missing value counts 0, so a group without values keeps a row.
    counts = rows.groupBy(*keys, "x").agg(F.count("x").alias("c"))
    cuts = [i / ranges for i in range(1, ranges)]
    edges = rows.groupBy(*keys).agg(F.percentile_approx("x", cuts, 10 * ranges).alias("edges"))
    above = F.size(F.filter("edges", lambda e: e < F.col("x")))
    placed = join_groups(counts, edges, keys).select(
        *keys, "x", "c", F.when(F.col("edges").isNotNull(), above).otherwise(0).alias("range"))
    upto = F.sum("size").over(Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, 0))
    sizes = (placed.groupBy(*keys, "range").agg(F.sum("c").alias("size"))
             .select(*keys, "range", (upto - F.col("size")).alias("first"), upto.alias("past"),
                     F.sum("size").over(Window.partitionBy(*keys)).alias("n")))
    places = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    ranks = [r.cast("bigint") for place in places for r in (F.floor(place), F.ceil(place))]
    wanted = F.exists(F.array(*ranks), lambda r: (r >= F.col("first")) & (r < F.col("past")))
    end = F.col("first") + F.sum("c").over(
        Window.partitionBy(*keys, "range").orderBy("x").rowsBetween(Window.unboundedPreceding, 0))
    ranked = join_groups(placed, sizes.where(wanted | (F.col("n") == 0)), [*keys, "range"]).withColumn("end", end)
    at = [F.max(F.when((r >= F.col("end") - F.col("c")) & (r < F.col("end")), F.col("x"))).alias(f"x{i}")
          for i, r in enumerate(ranks)]
    found = ranked.groupBy(*keys, "n").agg(*at)
    between = [F.col(f"x{2 * i}") + (place - F.floor(place)) * (F.col(f"x{2 * i + 1}") - F.col(f"x{2 * i}"))
               for i, place in enumerate(places)]
    return found.select(*keys, F.when(F.col("n") > 0, F.array(*between)).alias("q"))


def exact_quantiles(df: DataFrame, cols: dict[str, Column], probs: list[float], suffix: str = "") -> DataFrame:
    """One row with an array column ``<name><suffix>`` of quantiles per column, NULL without values."""
    values = F.array(*[F.struct(F.lit(name).alias("name"), c.cast("double").alias("value")) for name, c in cols.items()])
    long = df.select(F.explode(values).alias("v")).select("v.*")
    q = grouped_exact_quantiles(long, ["name"], "value", probs)
    return q.agg(*[F.max(F.when(F.col("name") == name, F.col("q"))).alias(f"{name}{suffix}") for name in cols])
