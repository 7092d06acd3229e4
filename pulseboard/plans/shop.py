"""Ready-made shop jobs: order ingest, monthly summaries, rankings, cohorts and RFM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import rfm as RFM
from pulseboard.operators import shop as S
from pulseboard.plans.defaults import AS_OF
from pulseboard.session import output_dir, shared_dir
from pulseboard.sources.sinks import append_new, write_partitions
from pulseboard.sources.tables import load


def _orders(spark, tables):
    return load(spark, tables, "shop_orders")


def _lines(spark, tables):
    return load(spark, tables, "order_lines")


def ingest_shop_orders(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Publish one clean row per order with status, purchase month and order totals.

    Lines whose order is missing go to a quarantine table; the order table is
    partitioned by purchase month and a rerun replaces the months it touches.
    """
    base = out_dir or output_dir(spark, "ingest_shop_orders", tables)
    orders, lines = _orders(spark, tables), _lines(spark, tables)
    append_new(S.orphan_lines(orders, lines).dropDuplicates(["order_id", "line_no"]), f"{base}/quarantine_lines",
               ["order_id", "line_no"])
    clean = S.orders_with_lines(orders, lines)
    write_partitions(clean.repartitionByRange("purchase_month", "order_id"), f"{base}/orders", "purchase_month")
    back = spark.read.parquet(f"{base}/orders")
    return back.select("order_id", "user_id", "status", "purchased_at", "approved_at", "shipped_at", "delivered_at",
                       "estimated_delivery_at", F.col("purchase_month").cast("date"), "lines", "items_value",
                       "freight_value")


def monthly_purchase_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly orders, buyers, revenue, average order value and repeat buyers."""
    return S.monthly_summary(_orders(spark, tables), _lines(spark, tables))


def top_products(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ten products with the highest revenue in each category."""
    out = S.top_products(_orders(spark, tables), _lines(spark, tables), load(spark, tables, "shop_products"), k)
    return out.select("category", F.col("rank").cast("int"), "product_id", "revenue",
                      F.col("units").cast("bigint"), F.col("orders").cast("bigint"))


def category_monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly revenue, freight, orders and buyers per product category."""
    out = S.category_monthly_revenue(_orders(spark, tables), _lines(spark, tables),
                                     load(spark, tables, "shop_products"))
    return out.select("month", "category", "revenue", "freight", F.col("orders").cast("bigint"),
                      F.col("buyers").cast("bigint"), "share")


def purchase_cohort_retention(spark: SparkSession, tables: str, as_of_month: str | None = None) -> DataFrame:
    """Monthly purchase cohorts by month of age: size, active buyers, retention, revenue."""
    return S.purchase_cohorts(_orders(spark, tables), _lines(spark, tables), as_of_month)


def cohort_retention_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Cohort-by-age retention grid, columns m0..m12."""
    return S.cohort_matrix(S.purchase_cohorts(_orders(spark, tables), _lines(spark, tables)), max_age=12)


def one_time_buyers(spark: SparkSession, tables: str) -> DataFrame:
    """Buyers with exactly one completed order and their share of all buyers."""
    return S.one_time_buyers(_orders(spark, tables)).select(
        F.col("buyers").cast("bigint"), F.col("one_time_buyers").cast("bigint"), "share")


def undelivered_orders_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Undelivered orders per purchase month and status, with each status's monthly average."""
    return S.undelivered_by_month(_orders(spark, tables)).select(
        "month", "status", F.col("orders").cast("bigint"), "avg_per_month")


def product_peak_weekday(spark: SparkSession, tables: str) -> DataFrame:
    """For each product, the weekday on which it is bought most often."""
    return S.peak_weekday(_orders(spark, tables), _lines(spark, tables))


def weekly_purchases_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """Average completed orders per week for each buyer in each month they bought."""
    return S.weekly_purchases(_orders(spark, tables)).select(
        "user_id", "month", F.col("orders").cast("bigint"), "weekly_rate")


def order_value_distribution(spark: SparkSession, tables: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of completed order values."""
    return S.value_histogram(_orders(spark, tables), _lines(spark, tables), bins)


def _buyer_values(spark, tables, as_of):
    """Per-buyer recency, frequency and monetary value, checkpointed to the shared folder:
    the quantile passes and the scoring then read one small table instead of
    re-joining orders and lines each time, and a lost executor does not recompute it."""
    shared_dir(spark)
    return RFM.rfm_values(_orders(spark, tables), _lines(spark, tables), as_of).checkpoint()


def _scored(spark, tables, as_of):
    values = _buyer_values(spark, tables, as_of)
    return RFM.rfm_scores(values, RFM.rfm_cuts(values))


def purchase_rfm_job(spark: SparkSession, tables: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Score every buyer by recency, frequency and monetary value and assign a segment.

    Writes the per-buyer segment table and the segment profile; returns the buyers.
    """
    base = out_dir or output_dir(spark, "purchase_rfm", tables)
    scored = _scored(spark, tables, as_of)
    scored.write.mode("overwrite").parquet(f"{base}/segments")
    back = spark.read.parquet(f"{base}/segments")
    RFM.segment_profile(back).write.mode("overwrite").parquet(f"{base}/segment_profile")
    return back.select("user_id", "recency_days", F.col("frequency").cast("bigint"), "monetary",
                       F.col("r").cast("int"), F.col("f").cast("int"), F.col("m").cast("int"), "segment")


def rfm_segment_profile(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Buyers, revenue share and mean R, F and M scores per RFM segment."""
    return RFM.segment_profile(_scored(spark, tables, as_of)).select(
        "segment", F.col("buyers").cast("bigint"), "revenue", "revenue_share", "mean_r", "mean_f", "mean_m")


def approx_rfm_cuts(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Approximate quintile cuts of recency, frequency and monetary value (rank error 1e-4)."""
    values = RFM.rfm_values(_orders(spark, tables), _lines(spark, tables), as_of)
    return RFM.long_cuts(RFM.rfm_cuts(values, approx=True)).select(
        "measure", F.col("pct").cast("int"), F.col("cut").cast("double"))


def rfm_kmeans_clusters(spark: SparkSession, tables: str, as_of: str = AS_OF, k: int = 4) -> DataFrame:
    """k-means clusters of buyers on standardised recency, frequency and monetary value."""
    return RFM.kmeans_clusters(_buyer_values(spark, tables, as_of), k=k)
