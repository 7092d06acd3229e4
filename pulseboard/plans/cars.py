"""Ready-made car-price jobs: design table, correlations, ANOVA, OLS, drivers, prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import pricing as PR
from pulseboard.operators import regression as RG
from pulseboard.sources.tables import load

CORRELATION_COLUMNS = ("price", "wheelbase", "car_length", "car_width", "car_height", "curb_weight", "engine_size",
                       "horsepower", "peak_rpm", "city_mpg", "highway_mpg")
ANOVA_FACTORS = ("make", "fuel_type", "aspiration", "door_number", "body_style", "drive_wheel", "engine_location",
                 "cylinders")


def _cars(spark, tables):
    return load(spark, tables, "car_listings")


def encode_car_features(spark: SparkSession, tables: str) -> DataFrame:
    """Long numeric design table of complete listings with indicator-coded categories."""
    return RG.encode_long(_cars(spark, tables))


def car_feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of every pair of numeric characteristics and price."""
    return RG.pairwise_correlations(_cars(spark, tables), list(CORRELATION_COLUMNS)).select(
        "a", "b", F.col("n").cast("bigint"), "r")


def car_price_anova(spark: SparkSession, tables: str) -> DataFrame:
    """One-way ANOVA of price across each categorical characteristic."""
    return RG.one_way_anova(_cars(spark, tables), "price", list(ANOVA_FACTORS))


def car_price_ols(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares regression of price on the main characteristics."""
    return RG.ols_table(spark, _cars(spark, tables))


def car_price_drivers(spark: SparkSession, tables: str) -> DataFrame:
    """Characteristics ranked by the R² lost without them, with partial F tests."""
    return RG.driver_ranking(spark, _cars(spark, tables))


def car_make_price_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Price profile and median rank of each car make."""
    out = RG.make_price_summary(_cars(spark, tables))
    return out.select("make", F.col("listings").cast("bigint"), F.col("priced").cast("bigint"), "mean_price", "q1",
                      "median", "q3", F.col("rank").cast("int"))


def car_price_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted asking prices for held-out and unpriced listings from a model of priced ones."""
    return PR.predict_prices(_cars(spark, tables))
