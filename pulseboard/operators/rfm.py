"""Recency, frequency and monetary (RFM) scoring, segments and clusters of shop buyers.

Scores are quantile-based: a buyer's score is 1 plus the number of quintile cuts
strictly below their value, so equal values always share a score. The cuts are one
row of four numbers per measure and join every buyer through a broadcast of that
single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.columns import is_completed, ratio
from pulseboard.operators.events import with_values
from pulseboard.operators.quantiles import exact_quantiles

MEASURES = ("recency_days", "frequency", "monetary")
PCTS = (20, 40, 60, 80)

# Segment rules in priority order; the first match wins.
SEGMENT_RULES = (
    ("champions", "r >= 4 AND f >= 4 AND m >= 4"),
    ("loyal", "r >= 3 AND f >= 3"),
    ("promising", "r >= 4"),
    ("at_risk", "r <= 2 AND (f >= 3 OR m >= 3)"),
    ("lost", "r <= 2"),
)
DEFAULT_SEGMENT = "needs_attention"


def rfm_values(orders: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """Per buyer with a completed order before ``as_of``: recency_days, frequency, monetary."""
    cutoff = F.lit(as_of).cast("timestamp")
    co = with_values(orders.where(is_completed() & (F.col("purchased_at") < cutoff)), lines)
    per = co.groupBy("user_id").agg(F.max("purchased_at").alias("last"), F.count(F.lit(1)).alias("frequency"),
                                    F.sum("value").cast("decimal(18,2)").alias("monetary"))
    micros_per_day = 86_400_000_000
    recency = F.floor((F.unix_micros(cutoff) - F.unix_micros("last")) / micros_per_day).cast("int")
    return per.select("user_id", recency.alias("recency_days"), "frequency", "monetary")


def rfm_cuts(values: DataFrame, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """One row with arrays ``<measure>_cuts`` of the 20th..80th percentiles of each measure."""
    probs = [p / 100 for p in PCTS]
    if approx:
        return values.agg(*[F.percentile_approx(F.col(m).cast("double"), probs, accuracy).alias(f"{m}_cuts")
                            for m in MEASURES])
    return exact_quantiles(values, {m: F.col(m).cast("double") for m in MEASURES}, probs, suffix="_cuts")


def _score(value: str, cuts: str) -> F.Column:
    return (F.lit(1) + F.size(F.filter(F.col(cuts), lambda c: c < F.col(value).cast("double")))).cast("int")


def rfm_scores(values: DataFrame, cuts: DataFrame) -> DataFrame:
    """Adds r (6 minus the recency score), f, m and the segment."""
    j = values.crossJoin(F.broadcast(cuts))
    scored = j.select("user_id", "recency_days", "frequency", "monetary",
                      (F.lit(6) - _score("recency_days", "recency_days_cuts")).alias("r"),
                      _score("frequency", "frequency_cuts").alias("f"),
                      _score("monetary", "monetary_cuts").alias("m"))
    seg = None
    for name, rule in SEGMENT_RULES:
        seg = F.when(F.expr(rule), F.lit(name)) if seg is None else seg.when(F.expr(rule), F.lit(name))
    return scored.withColumn("segment", seg.otherwise(F.lit(DEFAULT_SEGMENT)))


def segment_profile(scored: DataFrame) -> DataFrame:
    """Buyers, revenue, revenue share and mean scores per segment."""
    per = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("monetary").cast("decimal(18,2)").alias("revenue"),
        F.avg("r").alias("mean_r"), F.avg("f").alias("mean_f"), F.avg("m").alias("mean_m"))
    total = per.agg(F.sum("revenue").alias("total"))
    return (per.crossJoin(F.broadcast(total))
            .select("segment", "buyers", "revenue", ratio("revenue", "total").alias("revenue_share"),
                    "mean_r", "mean_f", "mean_m"))


def long_cuts(cuts: DataFrame) -> DataFrame:
    """(measure, pct, cut) rows from the one-row cut arrays."""
    parts = []
    for m in MEASURES:
        for i, p in enumerate(PCTS):
            parts.append(F.struct(F.lit(m if m != "recency_days" else "recency").alias("measure"),
                                  F.lit(p).alias("pct"), F.col(f"{m}_cuts")[i].alias("cut")))
    return cuts.select(F.explode(F.array(*parts)).alias("c")).select("c.*")


def kmeans_clusters(values: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """k-means on standardised (recency, frequency, monetary); MLlib's k-means|| runs on executors."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    data = values.select("user_id", "recency_days", "frequency", "monetary",
                         *[F.col(m).cast("double").alias(f"_{m}") for m in MEASURES])
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_{m}" for m in MEASURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipe.fit(data)
    return model.transform(data).select("user_id", "recency_days", "frequency", "monetary",
                                        F.col("cluster").cast("int").alias("cluster"))
