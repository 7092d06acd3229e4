"""Splitting a table into shards of shuffled rows, in two passes.

The first pass scatters the rows by seeded hashes of their ids: into a shard, and within
it into a bucket small enough for memory. The second pass shuffles each bucket by the
Fisher-Yates method and numbers its rows on from the buckets before it. A shard is chosen
by the largest of one hash per shard, so one shard more only takes rows into itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard whose hash with ``key`` is largest."""
    draws = [F.struct(F.xxhash64(F.lit(seed), key, F.lit(s)).alias("draw"), F.lit(s).alias("shard"))
             for s in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def shuffled_shards(df: DataFrame, key: str, size: Column, shards: int, seed: int = 0,
                    bucket_bytes: int = 8 << 20) -> DataFrame:
    """All rows and columns of ``df`` with ``shard``, ``bucket`` and ``slot``, in shuffled order.

    ``size`` is a row's size in bytes, by which the number of buckets is set; slots run
    from 0 without gaps in each shard. ``key`` should be unique: rows that share a key
    (null is a key like any other) share a bucket, and among them the order is by their
    content. Columns of ``df`` named like the three new ones are replaced. An empty table
    gives an empty result.
    """
    total = df.agg(F.sum(size).alias("bytes")).first()["bytes"] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    columns = [c for c in df.columns if c not in ("shard", "bucket", "slot")]
    placed = df.select(F.struct(*columns).alias("row"), shard_of(F.col(key), shards, seed).alias("shard"),
                       F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), F.col(key)), F.lit(buckets)).alias("bucket"))
    counts = placed.groupBy("shard", "bucket").count()
    earlier = F.expr("coalesce(sum(count) OVER (PARTITION BY shard ORDER BY bucket "
                     "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    offsets = counts.select("shard", "bucket", earlier.alias("first"))
    order = F.struct(F.xxhash64(F.lit(seed), F.col(f"row.{key}")).alias("a"), F.xxhash64("row").alias("b"))
    # Spark's shuffle() draws from one generator per partition, so rows and buckets are put
    # in a fixed order first: a task that runs again deals the same cards.
    gathered = (placed.groupBy("shard", "bucket").agg(F.collect_list(F.struct(order.alias("order"), "row")).alias("rows"))
                .sortWithinPartitions("shard", "bucket")
                .select("shard", "bucket", F.shuffle(F.sort_array("rows"), seed).alias("rows")))
    return (gathered.join(offsets, ["shard", "bucket"])
            .select("shard", "bucket", "first", F.posexplode("rows").alias("pos", "item"))
            .select("item.row.*", "shard", "bucket", (F.col("first") + F.col("pos")).alias("slot")))


def write_shards(shuffled: DataFrame, path: str) -> DataFrame:
    """Write the result of ``shuffled_shards`` as one folder per shard and bucket, each in slot order.

    Returns the table as it was written.
    """
    (shuffled.sortWithinPartitions("shard", "bucket", "slot")
     .write.partitionBy("shard", "bucket").parquet(path))
    return shuffled.sparkSession.read.schema(shuffled.schema).parquet(path)
