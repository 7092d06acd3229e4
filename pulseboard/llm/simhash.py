"""Near duplicates by SimHash fingerprints that differ in few bits.

Two fingerprints at most two bits apart meet in the middle: flipping one bit or none in
each leads both to a common value. Every distinct fingerprint therefore emits itself and
its 64 one-bit variants, and fingerprints that share a variant are linked once their
distance is verified. At most 65 distinct fingerprints share a variant, so a group stays
small however many documents are alike, and is held in one row of fixed size: a mask of
the flipped bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.common import checkpointed, texts
from pulseboard.llm.components import components

SEED = 42
# Shingles whose hashes are expanded to bits at one time.
CHUNK = 1 << 16


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The text's 64-bit SimHash as a signed integer; 0 without words.

    A-Z are lower-cased and ASCII white space separates words. A text of fewer words than
    a shingle is one shingle. A bit is set if over half of all shingles' hashes set it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(e + 1 for e in ends)]
    joined, digest, reach = b" ".join(words), xxhash.xxh64_intdigest, min(shingle_words, len(words)) - 1
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[reach:])], dtype=">u8")
    counts = sum(np.unpackbits(hashes[i:i + CHUNK].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
                 for i in range(0, len(hashes), CHUNK))
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for a table of (doc_id, text)."""
    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            values = np.array([fingerprint(t, shingle_words) for t in part["text"]], dtype=np.int64)
            yield pd.DataFrame({"doc_id": part["doc_id"], "fingerprint": values})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(batches, f"doc_id {id_type}, fingerprint long")


def links(values: DataFrame, max_distance: int = 2) -> DataFrame:
    """(a, b): pairs of the distinct ``fingerprint`` values that connect all within ``max_distance`` (1 or 2) bits."""
    if max_distance not in (1, 2):
        raise ValueError("one flipped bit on each side reaches distances of 1 and 2 only")
    flips = F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("bit")
    # The values are few bytes each, which would go to few tasks, but every one becomes 65 rows.
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = values.repartition(tasks, F.xxhash64("fingerprint")).select("fingerprint", flips).select(
        F.expr("CASE WHEN bit < 0 THEN fingerprint ELSE fingerprint ^ shiftleft(1L, bit) END").alias("variant"), "bit")
    balls = near.groupBy("variant").agg(
        F.expr("bit_or(CASE WHEN bit < 0 THEN 0L ELSE shiftleft(1L, bit) END)").alias("flipped"),
        F.expr("max(bit < 0)").alias("itself"))
    # The centre is the variant if some document has it, else the member with the lowest flipped bit.
    shared = balls.filter("bit_count(flipped) + int(itself) > 1").withColumn(
        "a", F.expr("CASE WHEN itself THEN variant ELSE variant ^ (flipped & -flipped) END"))
    pairs = (shared.select("a", "variant", "flipped", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
             .filter("flipped & shiftleft(1L, bit) <> 0")
             .select("a", F.expr("variant ^ shiftleft(1L, bit)").alias("b")))
    return pairs.filter(f"a <> b AND bit_count(a ^ b) <= {max_distance}")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by fingerprints ``max_distance`` bits apart or closer.

    ``component_id`` is the smallest doc_id that can be reached over links, the document
    itself included. Documents without words have fingerprint 0 and are linked like any
    other. Nulls, repeated ids and empty tables are treated as in ``texts``.
    """
    prints = checkpointed(fingerprints(texts(docs, id_col, text_col), shingle_words))
    nodes = components(links(prints.select("fingerprint").distinct(), max_distance))
    rooted = (prints.join(nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = rooted.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    # Kept apart, so that Spark can split a component with very many documents in the join.
    return rooted.join(checkpointed(smallest), "component").select("doc_id", "fingerprint", "component_id")
