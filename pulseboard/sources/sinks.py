"""Writers that make reruns safe.

- ``write_partitions`` replaces exactly the partitions a run covers: partitions with
  new rows are swapped in by Spark's dynamic partition overwrite, and partitions of the
  run's range that now have no rows are overwritten with an empty file, so a rerun or
  a backfill never leaves stale or duplicate rows behind.
- ``append_new`` appends rows whose key is not already in the table (an outbox a
  sender reads can then be refilled without sending a message twice).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.utils import AnalysisException


def _fmt(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()[:10] if isinstance(value, dt.date) and not isinstance(value, dt.datetime) \
            else value.isoformat()
    return str(value)


def table_exists(spark, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def path_exists(spark, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_partitions(df: DataFrame, path: str, partition_col: str, replace: list | None = None) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    ``replace`` lists every partition value the run is responsible for (for example
    each day of a backfill range). Partitions of ``replace`` that exist from an
    earlier run but have no rows now are overwritten with an empty file. The check
    collects only the distinct partition values, a list bounded by the run's range,
    and lists the table's folders; ``df`` is persisted while it is written so the
    check does not recompute it.
    """
    owned = bool(replace) and not df.is_cached
    if owned:
        df = df.persist()
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))
    if not replace:
        return
    present = {_fmt(r[0]) for r in df.select(partition_col).distinct().collect()}
    stale = (existing_partitions(df.sparkSession, path, partition_col) & {_fmt(v) for v in replace}) - present
    empty = df.drop(partition_col).limit(0)
    for value in sorted(stale):
        empty.coalesce(1).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")
    if owned:
        df.unpersist()


def existing_partitions(spark, path: str, partition_col: str) -> set[str]:
    """Values of ``partition_col`` that have a folder under ``path`` (a listing, no data read)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return set()
    prefix = f"{partition_col}="
    out = set()
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.add(name[len(prefix):])
    return out


def read_partitions(spark, path: str, partition_col: str, values, schema=None) -> DataFrame | None:
    """The named partitions of the table at ``path`` that exist, or None; no other folder is listed or read."""
    names = {"__HIVE_DEFAULT_PARTITION__" if v is None else _fmt(v) for v in values}
    have = sorted(existing_partitions(spark, path, partition_col) & names)
    if not have:
        return None
    reader = spark.read.option("basePath", path)
    return (reader.schema(schema) if schema else reader).parquet(*[f"{path}/{partition_col}={v}" for v in have])


def append_new(df: DataFrame, path: str, key: str | list[str]) -> None:
    """Append the rows of ``df`` whose ``key`` is not yet in the table at ``path``."""
    spark = df.sparkSession
    if table_exists(spark, path):
        existing = spark.read.parquet(path).select(key)
        df = df.join(existing, key, "left_anti")
    df.write.mode("append").parquet(path)


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Days in [start, end)."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days)]


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])
