"""Streaming sources over the app's log tables.

A table stored as one Parquet file is read as a stream by watching its folder with a
file-name filter; a table stored as a folder of files is watched directly, so new
files dropped into it are picked up as they arrive, oldest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulseboard.session import use_utc


# A backlog is taken in steps of this many files, so one micro-batch stays bounded.
FILES_PER_BATCH = 1000


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet table at ``path`` (a file or a folder of files) with a declared schema."""
    use_utc(spark)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)
