"""Exact duplicates by naming blocks of text.

Every text is cut into blocks of a fixed size. The distinct blocks are sorted and
numbered, so that two blocks have one name only if they are equal. Adjacent names are
then paired and the distinct pairs numbered in the same way, until each document is down
to one name: its identity. No comparison of hashes decides whether two texts are equal.

The text itself is shuffled once, with copies combined before. Documents find the names
of their blocks by a 128-bit digest, which is checked to be different for all blocks of
the corpus and replaced by one with another seed if it is not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.common import WHITE_SPACE, checkpointed, digest_pair, texts


def normalised(text: Column) -> Column:
    """Runs of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _numbered(distinct: DataFrame, sort_by: list[str]) -> DataFrame:
    """Each row of ``distinct`` with an integer ``name`` of its own."""
    return distinct.sortWithinPartitions(*sort_by).withColumn("name", F.monotonically_increasing_id())


def _named_blocks(docs: DataFrame, block_chars: int, digest: Callable[[Column, int], list[Column]]) -> DataFrame:
    """(doc_id, pos, name) for every block of every document."""
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = docs.select("doc_id", F.posexplode(F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(pieces))
                         .alias("pos", "block"))
    seed = 0
    while True:
        d1, d2 = digest(F.col("block"), seed)
        keyed = blocks.withColumns({"d1": d1, "d2": d2})
        names = _numbered(keyed.select("d1", "d2", "block").distinct(), ["block"]).select("d1", "d2", "name")
        names = checkpointed(names)
        if names.groupBy("d1", "d2").count().filter("count > 1").isEmpty():
            return keyed.select("doc_id", "pos", "d1", "d2").join(names, ["d1", "d2"]).select("doc_id", "pos", "name")
        seed += 1


def identities(docs: DataFrame, block_chars: int = 2048,
               digest: Callable[[Column, int], list[Column]] = digest_pair) -> DataFrame:
    """(doc_id, level, name): two documents share (level, name) exactly if their texts are equal.

    ``docs`` has one row per doc_id and no null texts.
    """
    names = checkpointed(_named_blocks(docs, block_chars, digest))
    done, level = [], 0
    while True:
        # A document is down to one name when it has nothing beyond position 0.
        last = names.groupBy("doc_id").agg(F.max("pos").alias("last"), F.max_by("name", "pos").alias("name"))
        done.append(last.filter("last = 0").select("doc_id", F.lit(level).alias("level"), "name"))
        longer = last.filter("last > 0")
        if longer.isEmpty():
            break
        left = F.min(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left")
        right = F.min(F.when(F.col("pos") % 2 == 1, F.col("name"))).alias("right")
        pairs = (names.join(longer.select("doc_id"), "doc_id", "left_semi")
                 .groupBy("doc_id", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(left, right)
                 .withColumn("right", F.coalesce("right", F.lit(-1))))
        pairs = checkpointed(pairs)
        table = checkpointed(_numbered(pairs.select("left", "right").distinct(), ["left", "right"]))
        names = checkpointed(pairs.join(table, ["left", "right"]).select("doc_id", "pos", "name"))
        level += 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 2048,
                     digest: Callable[[Column, int], list[Column]] = digest_pair) -> DataFrame:
    """Groups of documents with equal texts, white space aside.

    Returns (doc_id, keep_id, group_size, kept), one row per document; the smallest id of a
    group stays. A null text equals an empty one, rows without an id are left out, a
    repeated id counts once (see ``texts``), and an empty table gives an empty result.
    """
    plain = texts(docs, id_col, text_col).select("doc_id", normalised(F.col("text")).alias("text"))
    named = identities(plain, block_chars, digest)
    groups = named.groupBy("level", "name").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Kept apart, so that Spark can split a group with very many copies in the join.
    return (named.join(checkpointed(groups), ["level", "name"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept")))
