"""A table that every micro-batch adds a piece to, with old pieces merged now and then.

Piece ``a-b`` holds what the micro-batches from a up to, but not including, b added. When
16 pieces of one width are there they are merged into one, so a table of n batches has at most
15 pieces of each width, and a row is rewritten once for every power of 16. A piece counts
once its write is finished. Until then, and after a stop in between, the narrower pieces
still hold its rows, so none is lost or read twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WIDTH = 16


class Pieces:
    """Pieces of a table with ``schema`` under ``path``; ``combine`` merges the rows of several pieces into fewer.

    With ``by_day`` a piece is partitioned by its column ``day``, so that a read of some days
    lists and scans only those.
    """

    def __init__(self, path: str, schema: str, combine: Callable[[DataFrame], DataFrame], by_day: bool = True):
        self.path, self.schema, self.combine, self.by_day = path, schema, combine, by_day
        self.made: set[str] = set()
        self.replaced: list[str] = []

    def _folder(self, spark: SparkSession, name: str = ""):
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}".rstrip("/"))
        return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

    def write(self, rows: DataFrame, first: int, stop: int) -> None:
        """Write the piece of the batches from ``first`` up to ``stop``; writing it again replaces it."""
        # A dynamic overwrite would leave no mark that the write is finished.
        out = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (out.partitionBy("day") if self.by_day else out).parquet(f"{self.path}/{first}-{stop}")
        self.made.add(f"{first}-{stop}")

    def names(self, spark: SparkSession, first: int = 0, stop: int | None = None) -> list[str]:
        """The fewest finished pieces that hold the batches from ``first`` up to ``stop``."""
        files, root = self._folder(spark)
        found = [s.getPath().getName() for s in files.listStatus(root)] if files.exists(root) else []
        spans = sorted((tuple(map(int, name.split("-"))) for name in found), key=lambda s: (s[0], -s[1]))
        out, at = [], first
        for a, b in spans:
            name = f"{a}-{b}"
            if a >= at and (stop is None or b <= stop) and files.exists(self._folder(spark, f"{name}/_SUCCESS")[1]):
                out.append(name)
                at = b
        return out

    def read(self, spark: SparkSession, first: int = 0, stop: int | None = None, days: list[dt.date] | None = None) -> DataFrame | None:
        """Rows of the batches from ``first`` up to ``stop``, or None if there are none; ``days`` picks partitions."""
        parts = [spark.read.schema(self.schema).parquet(f"{self.path}/{name}") for name in self.names(spark, first, stop)]
        if not parts:
            return None
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows if days is None else rows.where(F.col("day").isin(days))

    def merge(self, spark: SparkSession, batch: int) -> None:
        """Before batch number ``batch``: merge earlier pieces where a set of 16 is full.

        Pieces that this object wrote are removed one merge after they were replaced, when
        nobody reads them any more; those of earlier runs stay and can be removed by hand.
        """
        width = WIDTH
        while batch and batch % width == 0:
            names = self.names(spark, batch - width, batch)
            if len(names) > 1:
                self.write(self.combine(self.read(spark, batch - width, batch)), batch - width, batch)
                for name in self.replaced:
                    files, path = self._folder(spark, name)
                    files.delete(path, True)
                self.replaced = [name for name in names if name in self.made]
            width *= WIDTH
