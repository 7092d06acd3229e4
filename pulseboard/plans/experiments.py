"""Ready-made experiment jobs: the app's splitter checks and the dating-app price test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.operators import experiment as X
from pulseboard.plans.defaults import ACTIVITY_END, ACTIVITY_START
from pulseboard.session import output_dir
from pulseboard.sources.tables import load

# Comparisons of the price experiment: (a, b), reported as a minus b.
PRICE_COMPARISONS = [("test", "control_1"), ("test", "control_2"), ("control_2", "control_1")]
PRICE_GROUPS = ["test", "control_1", "control_2"]


def assign_variant(spark: SparkSession, tables: str, salt: str = "exp1",
                   weights: tuple[int, ...] = (1, 1)) -> DataFrame:
    """Stable salted split of app users into weighted arms."""
    return X.assign_variant(load(spark, tables, "app_users"), salt, weights)


def aa_user_units(spark: SparkSession, tables: str, start: str = ACTIVITY_START, end: str = ACTIVITY_END) -> DataFrame:
    """One row per app user with views, likes and CTR in [start, end)."""
    return X.ctr_units(load(spark, tables, "app_users"), load(spark, tables, "feed_actions"), start, end)


def exp_group_sample_ratio(spark: SparkSession, tables: str) -> DataFrame:
    """Chi-square test that the five experiment groups have equal shares."""
    out = X.sample_ratio(load(spark, tables, "app_users"), "exp_group", [0, 1, 2, 3, 4])
    return out.select("users", "chi_square", F.col("df").cast("int"), "p_value", "min_share", "max_share",
                      (F.col("p_value") >= 0.001).alias("passes"))


def _aa(spark, tables, start, end):
    units = X.ctr_units(load(spark, tables, "app_users"), load(spark, tables, "feed_actions"), start, end)
    units = units.where(F.col("views") > 0)
    return X.aa_replicates(units, "ctr", "exp_group", 2, 3, replicates=200, salt="aa", modulus=10)


def aa_replicate_tests(spark: SparkSession, tables: str, start: str = ACTIVITY_START,
                       end: str = ACTIVITY_END) -> DataFrame:
    """Per-replicate Welch tests of per-user CTR between groups 3 and 2 on hashed subsamples."""
    r = _aa(spark, tables, start, end)
    return r.select("replicate", F.col("n_a").alias("n_2"), F.col("n_b").alias("n_3"),
                    F.col("mean_a").alias("mean_2"), F.col("mean_b").alias("mean_3"), "diff", "t", "df", "p_value")


def aa_split_check(spark: SparkSession, tables: str, start: str = ACTIVITY_START, end: str = ACTIVITY_END) -> DataFrame:
    """Share of the 200 A/A replicate tests that reject at 5%, and whether it is near 5%."""
    return X.aa_verdict(_aa(spark, tables, start, end)).drop("ks_distance")


def aa_resplit_check(spark: SparkSession, tables: str, start: str = ACTIVITY_START, end: str = ACTIVITY_END,
                     replicates: int = 200, out_dir: str | None = None) -> DataFrame:
    """Split all active users afresh ``replicates`` times and judge whether the splitter can be trusted.

    The p-value of every replicate is written to a table. The check passes when about 5% of
    the tests reject and the p-values are spread evenly (Kolmogorov-Smirnov test at 1%).
    """
    units = X.ctr_units(load(spark, tables, "app_users"), load(spark, tables, "feed_actions"), start, end)
    path = f"{out_dir or output_dir(spark, 'aa_resplit_check', tables)}/replicates"
    X.aa_resplits(units.where(F.col("views") > 0), "ctr", replicates).write.mode("overwrite").parquet(path)
    even = F.col("ks_distance") < 1.63 / F.sqrt(F.col("tested"))
    return X.aa_verdict(spark.read.parquet(path)).withColumn("passes", F.col("passes") & even)


def feed_experiment_decision(spark: SparkSession, tables: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Ship the new feed? Click-through must rise while messages and order value do not fall.

    Group 1 has the new feed and group 0 the old one. The verdict is a loss as soon as any
    metric is surely lower, and a win if click-through is surely higher.
    """
    names = ("app_users", "feed_actions", "message_actions", "shop_orders", "order_lines")
    units = X.app_units(*[load(spark, tables, t) for t in names], start, end)
    ctr = F.coalesce(F.try_divide(F.col("likes"), F.col("views")), F.lit(0.0))
    out = X.bootstrap_ratio_diffs(units, "exp_group", 1, 0, {
        "ctr": (ctr, (F.col("views") > 0).cast("int")),
        "messages_per_user": (F.col("messages"), F.lit(1)),
        "order_value": (F.col("order_value"), F.col("orders"))})
    metrics = Window.partitionBy()
    verdict = (F.when(F.max(F.col("upper") < 0).over(metrics), F.lit("loss"))
               .when(F.max((F.col("metric") == "ctr") & (F.col("lower") > 0)).over(metrics), F.lit("win"))
               .otherwise(F.lit("inconclusive")))
    return out.select("metric", F.col("value_b").alias("value_control"), F.col("value_a").alias("value_treatment"), "diff",
                      "lower", "upper", verdict.alias("verdict"))


def experiment_cuped_effects(spark: SparkSession, tables: str) -> DataFrame:
    """Effects of the new feed ranking on sessions, seconds and likes, adjusted for each user's own past."""
    units = X.before_after_units(load(spark, tables, "ranking_test_users"), load(spark, tables, "ranking_test_sessions"))
    return X.cuped_effects(units, ("sessions", "seconds", "likes"))


def feed_ctr_ab_test(spark: SparkSession, tables: str, start: str = ACTIVITY_START, end: str = ACTIVITY_END) -> DataFrame:
    """Welch test of per-user CTR, group 1 (new feed) minus group 0, with pooled CTRs."""
    units = X.ctr_units(load(spark, tables, "app_users"), load(spark, tables, "feed_actions"), start, end)
    units = units.where(F.col("views") > 0).withColumn("arm", F.col("exp_group").cast("string"))
    w = X.welch_pairs(units, "arm", "ctr", [("1", "0")])
    pooled = units.groupBy("arm").agg((F.sum("likes") / F.sum("views")).alias("pooled"))
    pc = pooled.agg(F.max(F.when(F.col("arm") == "0", F.col("pooled"))).alias("pooled_ctr_control"),
                    F.max(F.when(F.col("arm") == "1", F.col("pooled"))).alias("pooled_ctr_treatment"))
    spark_ = units.sparkSession
    one = spark_.range(1).join(w, how="left").join(pc, how="left")
    return one.select(
        F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_control"),
        F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_treatment"),
        F.col("value_b").alias("mean_control"), F.col("value_a").alias("mean_treatment"), "diff", "t", "df",
        "p_value", "pooled_ctr_control", "pooled_ctr_treatment", (F.col("p_value") < 0.05).alias("significant"))


def _members(spark, tables):
    return X.member_units(load(spark, tables, "dating_members"), load(spark, tables, "dating_payments"))


def premium_experiment_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Members, payers, conversions, revenue, ARPU and ARPPU per test group."""
    out = X.group_metrics(_members(spark, tables))
    return out.select("test_group", F.col("members").cast("bigint"), F.col("payers").cast("bigint"),
                      F.col("premium_payers").cast("bigint"), "conversion", "premium_conversion", "revenue",
                      "arpu", "arppu")


def premium_revenue_mann_whitney(spark: SparkSession, tables: str) -> DataFrame:
    """Mann-Whitney test of per-member revenue for each comparison of the price experiment."""
    return X.mann_whitney_pairs(_members(spark, tables), "test_group", "revenue", PRICE_COMPARISONS)


def premium_arpu_bootstrap(spark: SparkSession, tables: str, replicates: int = 200) -> DataFrame:
    """Bootstrap 95% interval of ARPU, test minus control_1."""
    return X.bootstrap_mean_diff(_members(spark, tables), "test_group", "revenue", "test", "control_1",
                                 replicates=replicates, salt="boot")


def premium_segment_effects(spark: SparkSession, tables: str) -> DataFrame:
    """ARPU and premium-conversion effects per country with Holm-adjusted p-values."""
    units = _members(spark, tables)
    pair = [("test", "control_1")]
    arpu = X.welch_pairs(units, "test_group", "revenue", pair, by=["country"]).select(
        "country", F.lit("arpu").alias("metric"), "n_a", "n_b", "value_a", "value_b", "p_value")
    conv = X.proportion_pairs(units, "test_group", "premium", pair, by=["country"]).select(
        "country", F.lit("premium_conversion").alias("metric"), "n_a", "n_b", "value_a", "value_b", "p_value")
    both = arpu.unionByName(conv)
    adj = X.holm(both, "p_value", ["country", "metric"])
    return adj.select(
        "country", "metric", F.col("n_a").cast("bigint").alias("n_test"), F.col("n_b").cast("bigint").alias("n_control"),
        F.col("value_a").cast("double").alias("value_test"), F.col("value_b").cast("double").alias("value_control"),
        (F.try_divide(F.col("value_a").cast("double"), F.col("value_b").cast("double")) - 1).alias("lift"),
        "p_value", "p_holm", (F.col("p_holm") < 0.05).alias("significant"))


def premium_experiment_verdict(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid split, loss, win or inconclusive for test vs each control, driven by ARPU."""
    units = _members(spark, tables)
    srm = X.sample_ratio(units, "test_group", PRICE_GROUPS).select(F.col("p_value").alias("srm_p"))
    w = X.welch_pairs(units, "test_group", "revenue", PRICE_COMPARISONS[:2])
    j = w.crossJoin(F.broadcast(srm))
    verdict = (F.when(F.col("srm_p") < 0.001, F.lit("invalid"))
               .when((F.col("p_value") < 0.05) & (F.col("diff") < 0), F.lit("loss"))
               .when((F.col("p_value") < 0.05) & (F.col("diff") > 0), F.lit("win"))
               .otherwise(F.lit("inconclusive")))
    return j.select("comparison", "srm_p", F.col("diff").alias("arpu_diff"), "p_value", verdict.alias("verdict"))


def premium_experiment_report(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """ARPU, ARPPU and premium conversion of the test group against each control.

    Writes the comparison table and returns it.
    """
    units = _members(spark, tables)
    cols = ["comparison", "metric", "n_a", "n_b", "value_a", "value_b", "diff", "p_value"]
    arpu = X.welch_pairs(units, "test_group", "revenue", PRICE_COMPARISONS).withColumn("metric", F.lit("arpu"))
    arppu = X.welch_pairs(units, "test_group", "revenue", PRICE_COMPARISONS,
                          where=F.col("revenue") > 0).withColumn("metric", F.lit("arppu"))
    conv = X.proportion_pairs(units, "test_group", "premium", PRICE_COMPARISONS).withColumn(
        "metric", F.lit("premium_conversion"))
    table = arpu.select(*cols).unionByName(arppu.select(*cols)).unionByName(conv.select(*cols))
    table = table.select("comparison", "metric", F.col("n_a").cast("bigint"), F.col("n_b").cast("bigint"),
                         F.col("value_a").cast("double"), F.col("value_b").cast("double"),
                         F.col("diff").cast("double"), "p_value", (F.col("p_value") < 0.05).alias("significant"))
    path = f"{out_dir or output_dir(spark, 'premium_experiment_report', tables)}/comparisons"
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def premium_revenue_by_page(spark: SparkSession, tables: str) -> DataFrame:
    """Payments, payers and revenue per test group, product type and starting screen."""
    out = X.payments_by_page(load(spark, tables, "dating_members"), load(spark, tables, "dating_payments"))
    return out.select("test_group", "product_type", "from_page", F.col("payments").cast("bigint"),
                      F.col("payers").cast("bigint"), "revenue", "revenue_share")

