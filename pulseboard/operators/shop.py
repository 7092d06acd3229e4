"""Shop analytics: order values, monthly summaries, product rankings, cohorts, histograms.

Order values are computed once per order from the unique order lines (an aggregate
keyed by order_id) and joined to the orders table on that key; every later step works
at order or buyer grain. Skewed product popularity only touches per-product
aggregates, which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import month_of, norm, ratio
from pulseboard.operators.events import (buying_orders, completed_orders, order_values, unique_lines,
                                         with_values)

DEC = "decimal(18,2)"


def orders_with_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order with normalised status, purchase month, line count, item and freight value."""
    vals = order_values(lines)
    zero = F.lit(0).cast(DEC)
    return (orders.join(vals, "order_id", "left")
            .select("order_id", "user_id", norm("status").alias("status"), "purchased_at", "approved_at",
                    "shipped_at", "delivered_at", "estimated_delivery_at",
                    month_of("purchased_at").alias("purchase_month"),
                    F.coalesce("lines", F.lit(0)).cast("int").alias("lines"),
                    F.coalesce("value", zero).alias("items_value"),
                    F.coalesce("freight", zero).alias("freight_value")))


def orphan_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines whose order is missing, with a reason, for a quarantine table."""
    return (lines.join(orders.select("order_id"), "order_id", "left_anti")
            .withColumn("reason", F.lit("order_missing")))


def monthly_summary(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """orders, buyers, revenue, aov and repeat_buyers per month of buying orders."""
    o = with_values(buying_orders(orders), lines).select(month_of("purchased_at").alias("month"), "user_id", "value")
    per_user = o.groupBy("month", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"))
    out = per_user.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("orders"), F.count(F.lit(1)).alias("buyers"),
        F.sum("value").cast(DEC).alias("revenue"), F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
    return out.select("month", "orders", "buyers", "revenue", ratio("revenue", "orders").alias("aov"),
                      "repeat_buyers")


def _buying_lines(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    o = buying_orders(orders).select("order_id", "user_id", "purchased_at")
    cat = products.select("product_id", "category")
    return (unique_lines(lines).join(o, "order_id")
            .join(cat, "product_id", "left")
            .withColumn("category", F.coalesce("category", F.lit("unknown"))))


def top_products(orders: DataFrame, lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest revenue per category; ties go to the smaller id."""
    bl = _buying_lines(orders, lines, products)
    per = bl.groupBy("category", "product_id").agg(
        F.sum("price").cast(DEC).alias("revenue"), F.count(F.lit(1)).alias("units"),
        F.count_distinct("order_id").alias("orders"))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), "product_id")
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def category_monthly_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, freight, orders and buyers per (month, category) with the month's share."""
    bl = _buying_lines(orders, lines, products).withColumn("month", month_of("purchased_at"))
    per = bl.groupBy("month", "category").agg(
        F.sum("price").cast(DEC).alias("revenue"), F.sum("freight").cast(DEC).alias("freight"),
        F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("buyers"))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return per.withColumn("share", ratio(F.col("revenue"), month_total))


def purchase_cohorts(orders: DataFrame, lines: DataFrame, as_of_month=None) -> DataFrame:
    """Monthly purchase cohorts: size, active buyers, retention and revenue per month of age.

    ``as_of_month`` defaults to the latest month with a completed order; cohorts and
    ages run up to it, and elapsed months without buyers give 0.
    """
    co = with_values(completed_orders(orders), lines).select(
        "user_id", month_of("purchased_at").alias("month"), "value")
    first = co.groupBy("user_id").agg(F.min("month").alias("cohort"))
    limit = (co.agg(F.max("month").alias("as_of_month")) if as_of_month is None
             else co.sparkSession.range(1).select(F.trunc(F.lit(as_of_month).cast("date"), "month")
                                                  .alias("as_of_month")))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    act = (co.join(first, "user_id")
           .select("cohort", "user_id", F.months_between("month", "cohort").cast("int").alias("age"), "value")
           .groupBy("cohort", "age")
           .agg(F.count_distinct("user_id").alias("active_users"), F.sum("value").cast(DEC).alias("revenue")))
    spine = (sizes.crossJoin(F.broadcast(limit)).where(F.col("cohort") <= F.col("as_of_month"))
             .select("cohort", "cohort_size",
                     F.explode(F.sequence(F.lit(0), F.months_between("as_of_month", "cohort").cast("int")))
                     .alias("age")))
    return (spine.join(act, ["cohort", "age"], "left")
            .select("cohort", "age", F.col("cohort_size").cast("bigint"),
                    F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
                    ratio(F.coalesce("active_users", F.lit(0)), "cohort_size").alias("retention"),
                    F.coalesce("revenue", F.lit(0).cast(DEC)).alias("revenue")))


def cohort_matrix(cohorts: DataFrame, max_age: int = 12, measure: str = "retention") -> DataFrame:
    """One row per cohort, one column m0..m<max_age> per month of age; future cells are NULL."""
    ages = list(range(max_age + 1))
    wide = (cohorts.where(F.col("age") <= max_age)
            .groupBy("cohort", "cohort_size").pivot("age", ages).agg(F.first(measure)))
    return wide.select("cohort", "cohort_size", *[F.col(str(a)).cast("double").alias(f"m{a}") for a in ages])


def one_time_buyers(orders: DataFrame) -> DataFrame:
    per_user = completed_orders(orders).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_user.agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") == 1).alias("one_time_buyers"))
    return out.withColumn("share", ratio("one_time_buyers", "buyers"))


def undelivered_by_month(orders: DataFrame) -> DataFrame:
    """Undelivered orders per (month, status) and each status's average per month."""
    months = orders.select(F.count_distinct(month_of("purchased_at")).alias("months"))
    und = (orders.where(F.col("delivered_at").isNull())
           .groupBy(month_of("purchased_at").alias("month"), norm("status").alias("status"))
           .agg(F.count(F.lit(1)).alias("orders")))
    per_status = F.sum("orders").over(Window.partitionBy("status"))
    return (und.crossJoin(F.broadcast(months))
            .select("month", "status", "orders", ratio(per_status, F.col("months")).alias("avg_per_month")))


def peak_weekday(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product, the ISO weekday (1 = Monday) with the most purchased lines; ties to the smaller day."""
    o = orders.select("order_id", (F.weekday(F.to_date("purchased_at")) + 1).alias("weekday"))
    per = (unique_lines(lines).select("order_id", "product_id").join(o, "order_id")
           .groupBy("product_id", "weekday").agg(F.count(F.lit(1)).alias("purchases")))
    best = per.groupBy("product_id").agg(F.max(F.struct("purchases", (-F.col("weekday")).alias("nw"))).alias("b"))
    return best.select("product_id", (-F.col("b.nw")).cast("int").alias("weekday"),
                       F.col("b.purchases").cast("bigint").alias("purchases"))


def weekly_purchases(orders: DataFrame) -> DataFrame:
    """Completed orders per buyer and month, and the average per week of that month."""
    per = (completed_orders(orders).groupBy("user_id", month_of("purchased_at").alias("month"))
           .agg(F.count(F.lit(1)).alias("orders")))
    days = F.datediff(F.last_day("month"), F.col("month")) + 1
    return per.withColumn("weekly_rate", F.col("orders") / (days / 7.0))


def value_histogram(orders: DataFrame, lines: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of completed order values; the maximum goes into the last bin."""
    v = with_values(completed_orders(orders), lines).select(F.col("value").cast("double").alias("v"))
    bounds = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    raw_bin = F.floor((F.col("v") - F.col("lo")) / width) + 1
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    counts = v.crossJoin(F.broadcast(bounds)).select(b.alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("orders"))
    spine = bounds.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (spine.join(counts, "bin", "left")
            .select("bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


def distribution(df: DataFrame, column: str, bins: int = 20, by: tuple[str, ...] = ()) -> DataFrame:
    """Equal-width histogram of ``column`` per ``by`` group (maximum in the last bin), with the
    group's count, mean and approximate quartiles (sketch-based, mergeable across tasks)."""
    v = df.select(*by, F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = v.groupBy(*by).agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], 10_000).alias("q"))
    width = (F.col("hi") - F.col("lo")) / bins
    raw = F.floor((F.col("v") - F.col("lo")) / width) + 1
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")
    joined = v.join(stats.select(*by, "lo", "hi"), list(by)) if by else v.crossJoin(
        F.broadcast(stats.select("lo", "hi")))
    counts = joined.select(*by, b.alias("bin")).groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    spine = stats.select(*by, "lo", "hi", "n", "mean", "q", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (spine.join(counts, [*by, "bin"], "left")
            .select(*by, "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "n", "mean", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")))
