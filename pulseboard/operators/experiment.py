"""Experiment statistics: splits, unit tables, A/A replicates, t, z, rank and bootstrap tests.

Every test reduces the unit table (one row per user) to sufficient statistics per
arm (count, mean, sample variance, or counts per distinct value) with one aggregate,
and computes the statistic on those few rows. Replicated designs (A/A subsamples,
bootstrap) explode each unit into its replicates and aggregate immediately, so only
per-replicate partial sums cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import PREMIUM_PRODUCTS, ratio
from pulseboard.functions.hashing import poisson1_weight, salted_hash, salted_uniform, weighted_arm
from pulseboard.functions.stats import chi2_upper_p, normal_two_sided_p, two_proportion_z, welch
from pulseboard.operators.events import buying_orders, feed_events, messages, with_values


def assign_variant(users: DataFrame, salt: str = "exp1", weights: tuple[int, ...] = (1, 1)) -> DataFrame:
    """Stable weighted split: variant i for h(salt, user_id) mod sum(weights) in arm i's range."""
    return users.select("user_id", weighted_arm(salted_hash(salt, "user_id"), weights).cast("int").alias("variant"))


def ctr_units(users: DataFrame, feed: DataFrame, start, end) -> DataFrame:
    """One row per user: exp_group, views, likes and ctr over feed events in [start, end)."""
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    ev = feed_events(feed.where((F.col("ts") >= lo) & (F.col("ts") < hi)))
    per = ev.groupBy("user_id").agg(F.count_if(F.col("action") == "view").alias("views"),
                                    F.count_if(F.col("action") == "like").alias("likes"))
    out = users.select("user_id", "exp_group").join(per, "user_id", "left")
    return out.select("user_id", "exp_group", F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
                      F.coalesce("likes", F.lit(0)).cast("bigint").alias("likes")).withColumn(
        "ctr", ratio("likes", "views"))


def sample_ratio(units: DataFrame, arm_col: str, arms: list, weights: list[float] | None = None) -> DataFrame:
    """Chi-square goodness of fit of arm sizes to planned weights (equal by default).

    Arms without units count 0; values outside ``arms`` are ignored.
    """
    weights = weights or [1.0] * len(arms)
    total_w = float(sum(weights))
    spark = units.sparkSession
    plan = spark.createDataFrame([(a, w / total_w) for a, w in zip(arms, weights)], ["arm", "share_planned"])
    counts = units.where(F.col(arm_col).isin(*arms)).groupBy(F.col(arm_col).alias("arm")).agg(
        F.count(F.lit(1)).alias("observed"))
    j = plan.join(counts, "arm", "left").select("arm", "share_planned",
                                                F.coalesce("observed", F.lit(0)).alias("observed"))
    total = F.sum("observed").over(Window.partitionBy())
    j = j.withColumn("n", total).withColumn("expected", F.col("n") * F.col("share_planned"))
    out = j.agg(F.first("n").alias("users"),
                F.sum(F.try_divide((F.col("observed") - F.col("expected")) ** 2, F.col("expected"))).alias("chi_square"),
                F.min(ratio("observed", "n")).alias("min_share"), F.max(ratio("observed", "n")).alias("max_share"))
    dof = len(arms) - 1
    return out.select(F.col("users").cast("bigint"), "chi_square", F.lit(dof).alias("df"),
                      chi2_upper_p("chi_square", F.lit(dof)).alias("p_value"), "min_share", "max_share")


def moments(units: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """n, mean and sample variance of ``value`` per group."""
    return units.groupBy(*group_cols).agg(
        F.count(F.col(value)).alias("n"), F.avg(value).alias("mean"), F.var_samp(value).alias("var"))


def _spread(units: DataFrame) -> DataFrame:
    """Units over all tasks: their table is small, but each unit becomes hundreds of replicates."""
    return units.repartition(int(units.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user_id")


def aa_replicates(units: DataFrame, metric: str, arm_col: str, arm_a, arm_b, replicates: int = 200,
                  salt: str = "aa", modulus: int = 10) -> DataFrame:
    """Welch t-test of ``metric`` (arm_b minus arm_a) on hashed subsamples.

    Replicate r holds the units with h(salt + r, user_id) mod ``modulus`` = 0.
    """
    u = _spread(units.where(F.col(arm_col).isin(arm_a, arm_b)).select("user_id", F.col(arm_col).alias("arm"), metric))
    rep = u.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"))
    rep = rep.where(F.pmod(salted_hash(F.concat(F.lit(salt), F.col("replicate").cast("string")), "user_id"),
                           F.lit(modulus)) == 0)
    return _replicate_tests(rep, metric, arm_a, arm_b, replicates)


def aa_resplits(units: DataFrame, metric: str, replicates: int = 200, salt: str = "aa") -> DataFrame:
    """Welch t-test of ``metric`` between two arms into which each replicate splits all units afresh.

    In replicate r a unit's arm is h(salt + r, user_id) mod 2.
    """
    rep = _spread(units.select("user_id", metric)).select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"))
    draw = salted_hash(F.concat(F.lit(salt), F.col("replicate").cast("string")), "user_id")
    return _replicate_tests(rep.withColumn("arm", F.pmod(draw, F.lit(2))), metric, 0, 1, replicates)


def _replicate_tests(rep: DataFrame, metric: str, arm_a, arm_b, replicates: int) -> DataFrame:
    """One Welch test per replicate from rows (replicate, arm, metric); replicates without units have a row too."""
    spark = rep.sparkSession
    m = moments(rep, ["replicate", "arm"], metric)

    def pick(c, arm):
        return F.max(F.when(F.col("arm") == arm, F.col(c)))

    wide = m.groupBy("replicate").agg(pick("n", arm_a).alias("n_a"), pick("mean", arm_a).alias("mean_a"),
                                      pick("var", arm_a).alias("var_a"), pick("n", arm_b).alias("n_b"),
                                      pick("mean", arm_b).alias("mean_b"), pick("var", arm_b).alias("var_b"))
    spine = spark.range(replicates).select(F.col("id").cast("int").alias("replicate"))
    j = spine.join(wide, "replicate", "left").select(
        "replicate", F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"), "mean_a", "var_a",
        F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"), "mean_b", "var_b")
    w = welch("n_b", "mean_b", "var_b", "n_a", "mean_a", "var_a")
    return j.select("replicate", "n_a", "n_b", "mean_a", "mean_b", (F.col("mean_b") - F.col("mean_a")).alias("diff"),
                    w["t"].alias("t"), w["df"].alias("df"), w["p_value"].alias("p_value"))


def aa_verdict(replicates: DataFrame, alpha: float = 0.05) -> DataFrame:
    """False-positive rate of the replicate tests and whether it is within 3 binomial SEs of alpha.

    ``ks_distance`` is the largest distance between the distribution of the p-values and the
    uniform one they follow when the arms do not differ. Undefined values are NULL.
    """
    p, n = F.col("p_value"), F.count("p_value").over(Window.partitionBy())
    place = F.row_number().over(Window.orderBy(p.asc_nulls_last()))
    gap = F.greatest(ratio(place, n) - p, p - ratio(place - 1, n))
    out = replicates.select("p_value", gap.alias("gap")).agg(
        F.count(F.lit(1)).cast("int").alias("replicates"), F.count("p_value").cast("int").alias("tested"),
        F.count_if(p < alpha).alias("rejected"), F.max("gap").alias("ks_distance"))
    rate = ratio("rejected", "tested")
    band = F.lit(3.0) * F.sqrt(ratio(F.lit(alpha * (1 - alpha)), F.col("tested")))
    return out.select("replicates", "tested", rate.alias("false_positive_rate"), "ks_distance",
                      (F.abs(rate - alpha) <= band).alias("passes"))


def member_units(members: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per member: test_group, country, revenue (0 without payments), payer and premium flags."""
    pay = payments.select("txn_id", "user_id", "revenue", "product_type").distinct().groupBy("user_id").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("payments"),
        F.bool_or(F.col("product_type").isin(*PREMIUM_PRODUCTS)).alias("premium"))
    return (members.select("user_id", "test_group", "country").join(pay, "user_id", "left")
            .select("user_id", "test_group", "country",
                    F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"),
                    F.col("payments").isNotNull().alias("payer"),
                    F.coalesce("premium", F.lit(False)).alias("premium")))


def group_metrics(units: DataFrame) -> DataFrame:
    """Members, payers, premium payers, conversions, revenue, ARPU and ARPPU per test group."""
    out = units.groupBy("test_group").agg(
        F.count(F.lit(1)).alias("members"), F.count_if("payer").alias("payers"),
        F.count_if("premium").alias("premium_payers"), F.sum("revenue").cast("bigint").alias("revenue"))
    return out.select("test_group", "members", "payers", "premium_payers",
                      ratio("payers", "members").alias("conversion"),
                      ratio("premium_payers", "members").alias("premium_conversion"), "revenue",
                      ratio("revenue", "members").alias("arpu"), ratio("revenue", "payers").alias("arppu"))


def _pairs_df(spark, pairs: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame([(f"{a} vs {b}", a, b) for a, b in pairs], ["comparison", "arm_a", "arm_b"])


def _with_empty_arms(pairs: DataFrame, a: DataFrame, b: DataFrame, by: list[str]) -> DataFrame:
    """Both arms' statistics for every pair, an arm without units counting 0.

    With ``by``, a pair has a row for each group that has units in both arms.
    """
    if by:
        return pairs.join(a, "arm_a").join(b, [*by, "arm_b"])
    return pairs.join(a, "arm_a", "left").join(b, "arm_b", "left").fillna(0, subset=["n_a", "n_b"])


def welch_pairs(units: DataFrame, arm_col: str, value: str, pairs: list[tuple[str, str]],
                by: list[str] | None = None, where=None) -> DataFrame:
    """Welch t-test of mean ``value`` for each (arm_a, arm_b) pair, a minus b, per ``by`` group."""
    by = by or []
    u = units if where is None else units.where(where)
    m = moments(u, [*by, arm_col], value)
    a = m.select(*by, F.col(arm_col).alias("arm_a"), F.col("n").alias("n_a"), F.col("mean").alias("value_a"),
                 F.col("var").alias("var_a"))
    b = m.select(*by, F.col(arm_col).alias("arm_b"), F.col("n").alias("n_b"), F.col("mean").alias("value_b"),
                 F.col("var").alias("var_b"))
    j = _with_empty_arms(_pairs_df(units.sparkSession, pairs), a, b, by)
    w = welch("n_a", "value_a", "var_a", "n_b", "value_b", "var_b")
    return j.select("comparison", *by, "n_a", "n_b", "value_a", "value_b",
                    (F.col("value_a") - F.col("value_b")).alias("diff"), w["t"].alias("t"), w["df"].alias("df"),
                    w["p_value"].alias("p_value"))


def proportion_pairs(units: DataFrame, arm_col: str, flag: str, pairs: list[tuple[str, str]],
                     by: list[str] | None = None) -> DataFrame:
    """Pooled two-proportion z test of ``flag`` for each (arm_a, arm_b) pair, a minus b."""
    by = by or []
    c = units.groupBy(*by, arm_col).agg(F.count(F.lit(1)).alias("n"), F.count_if(flag).alias("x"))
    a = c.select(*by, F.col(arm_col).alias("arm_a"), F.col("n").alias("n_a"), F.col("x").alias("x_a"))
    b = c.select(*by, F.col(arm_col).alias("arm_b"), F.col("n").alias("n_b"), F.col("x").alias("x_b"))
    j = _with_empty_arms(_pairs_df(units.sparkSession, pairs), a, b, by)
    z = two_proportion_z("x_a", "n_a", "x_b", "n_b")
    return j.select("comparison", *by, "n_a", "n_b", ratio("x_a", "n_a").alias("value_a"),
                    ratio("x_b", "n_b").alias("value_b"), z["diff"].alias("diff"), z["z"].alias("z"),
                    z["p_value"].alias("p_value"))


def mann_whitney_pairs(units: DataFrame, arm_col: str, value: str, pairs: list[tuple[str, str]],
                       buckets: int = 256) -> DataFrame:
    """Mann-Whitney U of arm a over arm b (ties count half), tie-corrected normal z and p.

    Units collapse to counts per (pair, distinct value). The count of smaller b values
    for each distinct value is a two-level prefix sum: distinct values fall into
    ``buckets`` value ranges cut by the approximate-quantile sketch, a tiny window over
    the per-range totals gives each range's offset, and a running sum inside each range
    finishes the job, so no task orders all distinct values of a comparison.
    """
    spark = units.sparkSession
    pdf = _pairs_df(spark, pairs)
    c = units.groupBy(F.col(arm_col).alias("arm"), F.col(value).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    ca = pdf.join(c.withColumnRenamed("arm", "arm_a"), "arm_a").select("comparison", "v", F.col("c").alias("ca"),
                                                                        F.lit(0).cast("bigint").alias("cb"))
    cb = pdf.join(c.withColumnRenamed("arm", "arm_b"), "arm_b").select("comparison", "v",
                                                                        F.lit(0).cast("bigint").alias("ca"),
                                                                        F.col("c").alias("cb"))
    per_v = ca.unionByName(cb).groupBy("comparison", "v").agg(F.sum("ca").alias("ca"), F.sum("cb").alias("cb"))
    edges = per_v.agg(F.percentile_approx("v", [i / buckets for i in range(1, buckets)], 10 * buckets)
                      .alias("edges"))
    per_v = per_v.crossJoin(F.broadcast(edges)).select(
        "comparison", "v", "ca", "cb", F.size(F.filter("edges", lambda e: e < F.col("v"))).alias("bucket"))
    totals = per_v.groupBy("comparison", "bucket").agg(F.sum("cb").alias("bucket_b"))
    offsets = totals.select("comparison", "bucket", (F.sum("bucket_b").over(
        Window.partitionBy("comparison").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
        - F.col("bucket_b")).alias("offset"))
    inner = F.sum("cb").over(Window.partitionBy("comparison", "bucket").orderBy("v")
                             .rowsBetween(Window.unboundedPreceding, -1))
    per_v = (per_v.join(offsets, ["comparison", "bucket"])
             .withColumn("b_below", F.col("offset") + F.coalesce(inner, F.lit(0))))
    t = F.col("ca") + F.col("cb")
    agg = per_v.groupBy("comparison").agg(
        F.sum("ca").alias("n_a"), F.sum("cb").alias("n_b"),
        F.sum(F.col("ca") * (F.col("b_below") + 0.5 * F.col("cb"))).alias("u"),
        F.sum(t.cast("double") ** 3 - t).alias("ties"))
    out = pdf.select("comparison").join(agg, "comparison", "left").select(
        "comparison", F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"), F.col("u").cast("double").alias("u"), "ties")
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = na + nb
    var = na * nb / 12.0 * ((n + 1) - F.col("ties") / (n * (n - 1)))
    ok = (na > 0) & (nb > 0) & (var > 0)
    z = F.when(ok, (F.col("u") - na * nb / 2.0) / F.sqrt(var))
    return out.select("comparison", "n_a", "n_b", F.coalesce("u", F.lit(0.0)).alias("u"), z.alias("z"),
                      normal_two_sided_p(z).alias("p_value"))


def bootstrap_ratio_diffs(units: DataFrame, arm_col: str, arm_a, arm_b, metrics: dict[str, tuple[Column, Column]],
                          replicates: int = 200, salt: str = "boot", level: float = 0.95) -> DataFrame:
    """Percentile intervals of the difference a - b in sum(numerator) / sum(denominator).

    ``metrics`` maps a name to its numerator and denominator per unit. Replicate r weighs a
    unit by a Poisson(1) draw from h(salt + r, user_id), the same for every metric. One row
    per metric, whatever units there are.
    """
    names = list(metrics)
    sides = [c.cast("double").alias(f"{side}{i}") for i, pair in enumerate(metrics.values()) for side, c in zip("nd", pair)]
    u = _spread(units.where(F.col(arm_col).isin(arm_a, arm_b)).select("user_id", F.col(arm_col).alias("arm"), *sides))
    sums = [c for i in range(len(names)) for c in (f"n{i}", f"d{i}")]
    # Replicate -1 weighs every unit once: the observed value.
    rep = u.select("*", F.explode(F.sequence(F.lit(-1), F.lit(replicates - 1))).alias("r"))
    draw = salted_uniform(F.concat(F.lit(salt), F.col("r").cast("string")), "user_id")
    rep = rep.select("r", "arm", *sums, F.when(F.col("r") >= 0, draw).alias("draw"))
    rep = rep.select("r", "arm", *sums, F.when(F.col("r") < 0, F.lit(1)).otherwise(poisson1_weight(F.col("draw"))).alias("k"))
    per_arm = rep.groupBy("r", "arm").agg(*[F.sum(F.col("k") * F.col(c)).alias(c) for c in sums])
    values = F.array(*[F.struct(F.lit(name).alias("metric"), ratio(f"n{i}", f"d{i}").alias("v"))
                       for i, name in enumerate(names)])
    long = per_arm.select("r", "arm", F.explode(values).alias("m")).select("r", "arm", "m.*")
    diffs = long.groupBy("metric", "r").agg(F.max(F.when(F.col("arm") == arm_a, F.col("v"))).alias("a"),
                                            F.max(F.when(F.col("arm") == arm_b, F.col("v"))).alias("b"))
    observed, d = F.col("r") < 0, F.col("a") - F.col("b")
    tail = (1 - level) / 2
    drawn = F.when(~observed, d)
    out = diffs.groupBy("metric").agg(
        F.max(F.when(observed, F.col("a"))).alias("value_a"), F.max(F.when(observed, F.col("b"))).alias("value_b"),
        F.max(F.when(observed, d)).alias("diff"), F.percentile(drawn, F.array(F.lit(tail), F.lit(1 - tail))).alias("q"),
        F.count(drawn).cast("int").alias("replicates"))
    every = units.sparkSession.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias("metric"))
    return every.join(out, "metric", "left").fillna(0, subset=["replicates"]).select(
        "metric", "value_a", "value_b", "diff", F.col("q")[0].alias("lower"), F.col("q")[1].alias("upper"), "replicates")


def bootstrap_mean_diff(units: DataFrame, arm_col: str, value: str, arm_a, arm_b, replicates: int = 200,
                        salt: str = "boot", level: float = 0.95) -> DataFrame:
    """Percentile interval of mean(a) - mean(b)."""
    mean = (F.col(value), F.col(value).isNotNull().cast("int"))
    out = bootstrap_ratio_diffs(units, arm_col, arm_a, arm_b, {value: mean}, replicates, salt, level)
    return out.select("diff", "lower", "upper", "replicates",
                      ((F.col("lower") > 0) | (F.col("upper") < 0)).alias("excludes_zero"))


def app_units(users: DataFrame, feed: DataFrame, msgs: DataFrame, orders: DataFrame, lines: DataFrame,
              start=None, end=None) -> DataFrame:
    """One row per user: exp_group and their views, likes, messages, buying orders and order value in [start, end)."""
    def within(df: DataFrame, ts: str) -> DataFrame:
        df = df if start is None else df.where(F.col(ts) >= F.lit(start).cast("timestamp"))
        return df if end is None else df.where(F.col(ts) < F.lit(end).cast("timestamp"))

    seen = feed_events(within(feed, "ts")).groupBy("user_id").agg(
        F.count_if(F.col("action") == "view").alias("views"), F.count_if(F.col("action") == "like").alias("likes"))
    sent = messages(within(msgs, "ts"), cols=()).groupBy("user_id").agg(F.count(F.lit(1)).alias("messages"))
    bought = with_values(buying_orders(within(orders, "purchased_at")).select("order_id", "user_id"), lines)
    bought = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("order_value"))
    out = users.select("user_id", "exp_group")
    for part in (seen, sent, bought):
        out = out.join(part, "user_id", "left")
    return out.fillna(0, subset=["views", "likes", "messages", "orders", "order_value"])


def before_after_units(enrolled: DataFrame, sessions: DataFrame, days: int = 28) -> DataFrame:
    """Per enrolled user: sessions, seconds and likes in the ``days`` before (x_) and after (y_) enrolment.

    Users enrolled in more than one variant are left out; a repeated session counts once.
    """
    users = (enrolled.groupBy("user_id").agg(F.min("variant").alias("variant"), F.max("variant").alias("other"),
                                             F.min("assigned_at").alias("assigned_at"))
             .where(F.col("variant") == F.col("other")).drop("other"))
    span = F.make_interval(days=F.lit(days))
    since = F.col("assigned_at")
    logged = sessions.select("session_id", "user_id", "started_at", "seconds", "likes").distinct().join(users, "user_id")
    near = logged.where((F.col("started_at") >= since - span) & (F.col("started_at") < since + span))
    measures = {"sessions": F.lit(1), "seconds": F.col("seconds"), "likes": F.col("likes")}
    sums = [F.sum(F.when(when, v)).alias(f"{side}_{m}") for m, v in measures.items()
            for side, when in (("x", F.col("started_at") < since), ("y", F.col("started_at") >= since))]
    per_user = near.groupBy("user_id").agg(*sums)
    return users.select("user_id", "variant").join(per_user, "user_id", "left").fillna(0)


def cuped_effects(units: DataFrame, metrics: tuple[str, ...], control: str = "control",
                  treatment: str = "treatment") -> DataFrame:
    """Effect of ``treatment`` on each metric, with and without the pre-period value as covariate.

    The covariate explains part of the differences between users: y - theta * (x - mean x)
    has the same expected effect as y and a smaller variance. All of it follows from the
    means, variances and covariances per variant, so the units are read once.
    """
    def moments_of(m: str) -> Column:
        x, y = F.col(f"x_{m}").cast("double"), F.col(f"y_{m}").cast("double")
        parts = [F.lit(m).alias("metric"), F.avg(x).alias("mx"), F.var_samp(x).alias("vx"), F.covar_samp(x, y).alias("cxy")]
        for side, arm in (("0", control), ("1", treatment)):
            xa, ya = (F.when(F.col("variant") == arm, v) for v in (x, y))
            parts += [F.count(ya).alias(f"n{side}"), F.avg(xa).alias(f"mx{side}"), F.avg(ya).alias(f"my{side}"),
                      F.var_samp(xa).alias(f"vx{side}"), F.var_samp(ya).alias(f"vy{side}"),
                      F.covar_samp(xa, ya).alias(f"c{side}")]
        return F.struct(*parts)

    both = units.where(F.col("variant").isin(control, treatment))
    m = both.agg(F.array(*[moments_of(name) for name in metrics]).alias("m")).select(F.explode("m").alias("m")).select("m.*")
    m = m.withColumn("theta", F.coalesce(F.try_divide("cxy", "vx"), F.lit(0.0)))
    theta = F.col("theta")
    for side in "01":
        left = F.col(f"vy{side}") + theta * theta * F.col(f"vx{side}") - 2 * theta * F.col(f"c{side}")
        m = (m.withColumn(f"mean{side}", F.col(f"my{side}") - theta * (F.col(f"mx{side}") - F.col("mx")))
             .withColumn(f"var{side}", F.when(F.col(f"vy{side}").isNotNull(), F.greatest(left, F.lit(0.0)))))

    def se(v: str) -> Column:
        return F.sqrt(F.try_divide(F.col(f"{v}0"), F.col("n0")) + F.try_divide(F.col(f"{v}1"), F.col("n1")))

    test = welch("n1", "mean1", "var1", "n0", "mean0", "var0")
    return (m.withColumn("se_raw", se("vy")).withColumn("se", se("var")).select(
        "metric", F.col("n0").alias("n_control"), F.col("n1").alias("n_treatment"), "theta",
        (F.col("my1") - F.col("my0")).alias("diff_raw"), "se_raw", (F.col("mean1") - F.col("mean0")).alias("diff"), "se",
        test["p_value"].alias("p_value"),
        (1 - F.try_divide(F.col("se") * F.col("se"), F.col("se_raw") * F.col("se_raw"))).alias("variance_reduction")))


def holm(df: DataFrame, p_col: str = "p_value", order_cols: list[str] | None = None) -> DataFrame:
    """Adds p_holm: Holm step-down adjusted p-values across all rows of ``df``.

    The rows are test results (a handful per segment), so the global window is small.
    """
    order_cols = order_cols or []
    w_all = Window.partitionBy()
    ordered = Window.orderBy(F.col(p_col).asc_nulls_last(), *order_cols)
    m = F.count(F.col(p_col)).over(w_all)
    i = F.row_number().over(ordered)
    step = F.when(F.col(p_col).isNotNull(), (m - i + 1) * F.col(p_col))
    running = Window.orderBy(F.col(p_col).asc_nulls_last(), *order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn("_step", step)
            .withColumn("p_holm", F.when(F.col(p_col).isNotNull(),
                                         F.least(F.lit(1.0), F.max("_step").over(running))))
            .drop("_step"))


def payments_by_page(members: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments, payers and revenue per (test_group, product_type, from_page) with the group's share."""
    p = (payments.select("txn_id", "user_id", "revenue", "product_type", "from_page").distinct()
         .join(members.select("user_id", "test_group"), "user_id"))
    per = p.groupBy("test_group", "product_type", "from_page").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("user_id").alias("payers"),
        F.sum("revenue").cast("bigint").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("test_group"))
    return per.withColumn("revenue_share", ratio(F.col("revenue"), total))
