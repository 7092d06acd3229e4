"""What the text operators share: their view of a table of documents, and saved intermediates."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.session import shared_dir

# ASCII white space: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text) with one row per id, whatever other columns ``docs`` has.

    A null text counts as empty and rows without an id are left out. Where an id is
    repeated, the largest of its texts stands for it.
    """
    return one_per_id(docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")))


def one_per_id(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that have a doc_id, one for each: that with the largest text."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    largest = F.max_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row")
    return docs.groupBy("doc_id").agg(largest).select("row.*")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, safe from lost executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


class SavedTable:
    """A large intermediate result kept as compressed Parquet in the shared folder until ``drop``."""

    def __init__(self, df: DataFrame):
        self.spark = df.sparkSession
        self.path = f"{shared_dir(self.spark)}/table-{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(self.path)
        self.df = self.spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        """Remove the files this object wrote."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def digest_pair(text: Column, seed: int = 0) -> list[Column]:
    """Two independent 64-bit hashes of a column."""
    return [F.xxhash64(F.lit(2 * seed), text), F.xxhash64(F.lit(2 * seed + 1), text)]
