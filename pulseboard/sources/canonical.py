"""Map any source table onto one of the app's table layouts, with a reject table.

A mapping names, for each target column, the source column or expression to read.
Values are converted with ``try_cast`` (a value that does not convert becomes NULL
instead of failing the job); rows whose key, user or time is missing after the
conversion are rejected with a reason, and the remaining rows keep one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def to_canonical(df: DataFrame, schema: StructType, mapping: dict[str, str | Column], key: str,
                 required: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(valid, rejects) of ``df`` in the layout ``schema``.

    ``mapping`` gives each target column's source (a column name or a Column);
    unmapped target columns are NULL. ``key`` must be unique in the result: when
    several rows share it, the row that sorts first on all columns is kept, so the
    choice does not depend on partitioning. ``required`` columns (besides ``key``)
    must be non-NULL after conversion.
    """
    cols = []
    for field in schema.fields:
        src = mapping.get(field.name)
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            c = F.col(src) if isinstance(src, str) else src
            cols.append(c.try_cast(field.dataType).alias(field.name))
    shaped = df.select(*cols)
    reason = None
    for name in (key, *required):
        cond = F.col(name).isNull()
        reason = F.when(cond, F.lit(f"missing_{name}")) if reason is None else reason.when(
            cond, F.lit(f"missing_{name}"))
    tagged = shaped.withColumn("reason", reason)
    rejects = tagged.where(F.col("reason").isNotNull())
    names = [f.name for f in schema.fields]
    first = F.min(F.struct(*[F.col(n) for n in names])).alias("row")
    valid = (tagged.where(F.col("reason").isNull()).drop("reason")
             .groupBy(key).agg(first).select("row.*"))
    return valid, rejects
