"""Car price drivers: design tables, correlations, ANOVA, least squares and price summaries.

Least squares (``least_squares.py``) takes any number of makes. The sub-models of the driver
ranking reuse the products of the full model, so they cost no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import join_groups, norm, ratio
from pulseboard.functions.stats import f_upper_p, t_two_sided_p
from pulseboard.operators.least_squares import LeastSquares
from pulseboard.operators.quantiles import grouped_exact_quantiles

TEXT_COLUMNS = ("make", "fuel_type", "aspiration", "door_number", "body_style", "drive_wheel", "engine_location",
                "cylinders")
NUMERIC_COLUMNS = ("wheelbase", "car_length", "car_width", "car_height", "curb_weight", "engine_size", "horsepower",
                   "peak_rpm", "city_mpg", "highway_mpg")
MODEL_NUMERIC = ("engine_size", "curb_weight", "horsepower", "car_width", "highway_mpg")
MODEL_CATEGORICAL = ("make", "fuel_type", "aspiration", "body_style", "drive_wheel", "engine_location")


def normalise_text(cars: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Trim and lower-case the text characteristics so case and spaces do not split levels."""
    return cars.select(*[norm(c).alias(c) if c in columns else F.col(c) for c in cars.columns])


def complete_rows(cars: DataFrame, target: str, numeric, categorical) -> DataFrame:
    cols = [target, *numeric, *categorical]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return normalise_text(cars, categorical).where(cond)


def encode_long(cars: DataFrame, target: str = "price", numeric=MODEL_NUMERIC, categorical=MODEL_CATEGORICAL,
                key: str = "listing_id") -> DataFrame:
    """Long design table (key, feature, value): the target, numeric values and 0/1 indicators."""
    rows = complete_rows(cars, target, numeric, categorical)
    numbers = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in (target, *numeric)])
    long = rows.select(key, F.explode(numbers).alias("s")).select(key, "s.*")
    if not categorical:
        return long
    texts = F.array(*[F.struct(F.lit(c).alias("characteristic"), F.col(c).alias("own")) for c in categorical])
    stated = rows.select(key, F.explode(texts).alias("s")).select(key, "s.*")
    levels = stated.select("characteristic", F.col("own").alias("level")).distinct()
    first = levels.groupBy("characteristic").agg(F.min("level").alias("first"))
    coded = levels.join(first, "characteristic").where(F.col("level") > F.col("first")).select("characteristic", "level")
    flags = stated.join(coded, "characteristic").select(
        key, F.concat_ws("=", "characteristic", "level").alias("feature"),
        (F.col("own") == F.col("level")).cast("double").alias("value"))
    return long.unionByName(flags)


def pairwise_correlations(df: DataFrame, columns) -> DataFrame:
    """Pearson r and pairwise-complete row count for each unordered pair.

    Each row is unpivoted into one (pair, x, y) row per pair with both values
    present, and one grouped aggregate (combined map-side) gives count, covariance
    and the two standard deviations per pair.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    arr = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"),
                             F.col(b).cast("double").alias("y")) for a, b in pairs])
    long = (df.select(F.explode(arr).alias("p")).select("p.*")
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    per = long.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("c"),
                                     F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    names = df.sparkSession.createDataFrame(pairs, "a string, b string")
    r = F.when(F.col("n") >= 2, F.try_divide(F.col("c"), F.col("sx") * F.col("sy")))
    return names.join(per, ["a", "b"], "left").select(
        "a", "b", F.coalesce("n", F.lit(0)).alias("n"), r.alias("r"))


def one_way_anova(df: DataFrame, target: str, factors) -> DataFrame:
    """One-way ANOVA of ``target`` across the levels of each factor (text trimmed, lower-cased)."""
    y = F.col(target).cast("double")
    parts = F.array(*[F.struct(F.lit(f).alias("factor"), norm(f).alias("level")) for f in factors])
    x = df.where(F.col(target).isNotNull()).select(y.alias("y"), F.explode(parts).alias("p")).select("p.*", "y")
    g = x.where(F.col("level").isNotNull()).groupBy("factor", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.coalesce(F.var_samp("y"), F.lit(0.0)).alias("var"))
    per = g.groupBy("factor").agg(
        F.count(F.lit(1)).alias("levels"), F.sum("n").alias("n"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"),
        F.sum((F.col("n") - 1) * F.col("var")).alias("ssw"))
    # One row per factor goes back to its levels, of which there can be any number.
    between = (g.join(F.broadcast(per.select("factor", "grand")), "factor").groupBy("factor")
               .agg(F.sum(F.col("n") * (F.col("mean") - F.col("grand")) ** 2).alias("ssb")))
    per = per.join(between, "factor")
    dfb, dfw = F.col("levels") - 1, F.col("n") - F.col("levels")
    ok = (F.col("levels") >= 2) & (dfw >= 1) & (F.col("ssw") > 0)
    fstat = F.when(ok, (F.col("ssb") / dfb) / (F.col("ssw") / dfw))
    spark = df.sparkSession
    names = spark.createDataFrame([(f,) for f in factors], "factor string")
    out = names.join(per, "factor", "left").select(
        "factor", F.coalesce("levels", F.lit(0)).cast("int").alias("levels"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), (F.coalesce("levels", F.lit(0)) - 1).cast("int")
        .alias("df_between"), F.coalesce(dfw, F.lit(0)).cast("bigint").alias("df_within"), fstat.alias("f_stat"),
        ratio("ssb", F.col("ssb") + F.col("ssw")).alias("eta_squared"))
    return out.select("factor", "levels", "n", "df_between", "df_within", "f_stat",
                      f_upper_p("f_stat", "df_between", "df_within").alias("p_value"), "eta_squared")


def ols_table(spark, cars: DataFrame, target: str = "price", numeric=MODEL_NUMERIC,
              categorical=MODEL_CATEGORICAL) -> DataFrame:
    """Coefficients, standard errors, t, p, n, R² and adjusted R²; no rows without full rank."""
    model = LeastSquares(complete_rows(cars, target, numeric, categorical), target, numeric, categorical)
    r2 = adjusted = None
    dof = model.n - model.n_terms
    if model.solvable:
        terms = model.coefficients()
        if model.total_squares > 0:
            r2 = 1 - model.residual_squares() / model.total_squares
            adjusted = 1 - (1 - r2) * (model.n - 1) / dof
    else:
        terms = spark.createDataFrame([], "term string, estimate double, std_error double")
    t = F.try_divide(F.col("estimate"), F.col("std_error"))
    return terms.select("term", "estimate", "std_error", t.alias("t"),
                        t_two_sided_p(t, F.lit(float(dof))).alias("p_value"), F.lit(model.n).cast("bigint").alias("n"),
                        F.lit(r2).cast("double").alias("r2"), F.lit(adjusted).cast("double").alias("adj_r2"))


def driver_ranking(spark, cars: DataFrame, target: str = "price", numeric=MODEL_NUMERIC,
                   categorical=MODEL_CATEGORICAL) -> DataFrame:
    """R² lost when each characteristic (all its indicators) is removed, with a partial F test."""
    model = LeastSquares(complete_rows(cars, target, numeric, categorical), target, numeric, categorical)
    data = []
    if model.solvable and model.total_squares > 0:
        full = model.residual_squares()
        for characteristic in [*numeric, *categorical]:
            lost = (model.residual_squares(without=characteristic) - full) / model.total_squares
            data.append((characteristic, 1 - full / model.total_squares, lost, model.parameters(characteristic),
                         model.n - model.n_terms))
    df = spark.createDataFrame(data, "characteristic string, r2_full double, r2_drop double, df_num int, df_den int")
    f = F.when(F.col("df_num") > 0, F.try_divide(F.col("r2_drop") / F.col("df_num"),
                                                 (1 - F.col("r2_full")) / F.col("df_den")))
    rank = F.row_number().over(Window.orderBy(F.col("r2_drop").desc(), "characteristic"))
    return df.select("characteristic", "r2_full", "r2_drop", "df_num", "df_den", f.alias("f_stat"),
                     f_upper_p(f, F.col("df_num"), F.col("df_den")).alias("p_value"), rank.alias("rank"))


def make_price_summary(cars: DataFrame) -> DataFrame:
    """Listings, priced listings, mean and quartiles of price per normalised make, ranked by median."""
    c = cars.select(norm("make").alias("make"), F.col("price"))
    quartiles = grouped_exact_quantiles(c, ["make"], "price", [0.25, 0.5, 0.75])
    per = join_groups(c.groupBy("make").agg(
        F.count(F.lit(1)).alias("listings"), F.count("price").alias("priced"),
        F.avg("price").alias("mean_price")), quartiles, ["make"], "left")
    rank = F.row_number().over(Window.orderBy(F.col("q")[1].desc_nulls_last(), "make"))
    return per.select("make", "listings", "priced", "mean_price", F.col("q")[0].alias("q1"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), rank.alias("rank"))
