"""Declared schemas of the app's raw tables and a reader that applies them.

Reading with a declared schema means a file with a missing or retyped column fails
loudly at the scan instead of silently changing a metric, and Spark skips schema
inference. Each table is one Parquet dataset named ``<name>.parquet`` in a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulseboard.session import use_utc

_TS = T.TimestampType()
_DEC = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "app_users": _schema(
        ("user_id", T.LongType()), ("registered_at", _TS), ("gender", T.StringType()),
        ("age", T.IntegerType()), ("country", T.StringType()), ("city", T.StringType()),
        ("os", T.StringType()), ("channel", T.StringType()), ("exp_group", T.IntegerType()),
    ),
    "feed_actions": _schema(
        ("event_id", T.LongType()), ("ts", _TS), ("user_id", T.LongType()),
        ("post_id", T.LongType()), ("action", T.StringType()), ("os", T.StringType()),
    ),
    "message_actions": _schema(
        ("msg_id", T.LongType()), ("ts", _TS), ("user_id", T.LongType()),
        ("receiver_id", T.LongType()), ("os", T.StringType()),
    ),
    "shop_orders": _schema(
        ("order_id", T.LongType()), ("user_id", T.LongType()), ("status", T.StringType()),
        ("purchased_at", _TS), ("approved_at", _TS), ("shipped_at", _TS),
        ("delivered_at", _TS), ("estimated_delivery_at", _TS),
    ),
    "order_lines": _schema(
        ("order_id", T.LongType()), ("line_no", T.IntegerType()), ("product_id", T.LongType()),
        ("seller_id", T.LongType()), ("shipping_limit_at", _TS), ("price", _DEC), ("freight", _DEC),
    ),
    "shop_products": _schema(
        ("product_id", T.LongType()), ("category", T.StringType()), ("title", T.StringType()),
        ("seller_id", T.LongType()), ("weight_g", T.IntegerType()), ("listed_at", _TS),
    ),
    "channel_costs": _schema(
        ("month", T.DateType()), ("channel", T.StringType()), ("cost", T.DecimalType(14, 2)),
    ),
    "ranking_test_users": _schema(
        ("user_id", T.LongType()), ("variant", T.StringType()), ("assigned_at", _TS),
    ),
    "ranking_test_sessions": _schema(
        ("session_id", T.LongType()), ("user_id", T.LongType()), ("started_at", _TS), ("seconds", T.IntegerType()),
        ("posts_viewed", T.IntegerType()), ("likes", T.IntegerType()),
    ),
    "dating_members": _schema(
        ("user_id", T.LongType()), ("test_group", T.StringType()), ("age", T.IntegerType()),
        ("gender", T.IntegerType()), ("country", T.StringType()), ("coins", T.IntegerType()),
        ("visit_days", T.ArrayType(T.IntegerType())), ("views_count", T.IntegerType()),
        ("attraction_coeff", T.IntegerType()), ("age_filter_start", T.IntegerType()),
        ("age_filter_end", T.IntegerType()), ("was_premium", T.BooleanType()),
        ("is_premium", T.BooleanType()),
    ),
    "dating_payments": _schema(
        ("txn_id", T.LongType()), ("user_id", T.LongType()), ("country", T.StringType()),
        ("joined_at", _TS), ("paid_at", _TS), ("revenue", T.LongType()), ("method", T.IntegerType()),
        ("from_page", T.StringType()), ("product_type", T.StringType()),
    ),
    "car_listings": _schema(
        ("listing_id", T.LongType()), ("listed_at", _TS), ("make", T.StringType()),
        ("fuel_type", T.StringType()), ("aspiration", T.StringType()), ("door_number", T.StringType()),
        ("body_style", T.StringType()), ("drive_wheel", T.StringType()),
        ("engine_location", T.StringType()), ("wheelbase", T.DoubleType()),
        ("car_length", T.DoubleType()), ("car_width", T.DoubleType()), ("car_height", T.DoubleType()),
        ("curb_weight", T.IntegerType()), ("cylinders", T.StringType()), ("engine_size", T.IntegerType()),
        ("horsepower", T.IntegerType()), ("peak_rpm", T.IntegerType()), ("city_mpg", T.IntegerType()),
        ("highway_mpg", T.IntegerType()), ("price", T.DoubleType()),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None,
               **options: str) -> DataFrame:
    """Load a file-backed table. CSV and JSON need a schema; Parquet may take one."""
    if fmt in ("csv", "json") and schema is None:
        raise ValueError(f"a schema is required to read {fmt}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the app's tables from ``tables_dir`` with its declared schema."""
    use_utc(spark)
    return read_table(spark, table_path(tables_dir, name), schema=SCHEMAS[name])
