"""Drawing documents that resemble a target collection (importance resampling).

Documents and target texts are described by hashed runs of one to three words. How much more
common a bucket of runs is in the target than in the documents is its gain, and the gains of a
document's runs add up to its weight. With a random number of the Gumbel distribution added
to every weight, taking the highest scores is the same as drawing without replacement in
proportion to the exponential of the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.common import SavedTable, checkpointed
from pulseboard.llm.divergence import LETTERS, located

BUCKETS = 10_000
# Bytes of words: as in terms, and digits too.
WORD_BYTES = LETTERS.copy()
WORD_BYTES[0x30:0x3A] = np.arange(0x30, 0x3A)
# The CRC-32 of each single byte without the inversions at the start and the end.
CRC_STEPS = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)
# Longer words leave the loop over places, which would run once per byte for them.
LONG_WORD = 64
# Bytes of text that are worked on together, and thresholds counted in one pass: four halvings at once.
CHUNK = 4 << 20
CUTS = 16


def _extended(crcs: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each CRC-32 continued by the bytes from ``starts`` on."""
    state = ~crcs
    by_size = np.argsort(-sizes, kind="stable")
    long = int(np.count_nonzero(sizes > LONG_WORD))
    for i in by_size[:long]:
        state[i] = ~np.uint32(zlib.crc32(data[starts[i]:starts[i] + sizes[i]], int(crcs[i])))
    short = by_size[long:]
    left, begin = state[short], starts[short]
    # Of words in order of size, those with a byte at a place come first.
    reach = np.searchsorted(-sizes[short], -np.arange(LONG_WORD), side="left")
    for place, count in enumerate(reach):
        if not count:
            break
        left[:count] = CRC_STEPS[(left[:count] ^ data[begin[:count] + place]) & 0xFF] ^ left[:count] >> 8
    state[short] = left
    return ~state


def run_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and bucket of every run of one to three words, and the number of words in each text."""
    data, starts, sizes, owner = located(texts, WORD_BYTES)
    crcs = _extended(np.zeros(len(starts), np.uint32), data, starts, sizes)
    owners, buckets = [owner], [crcs % BUCKETS]
    for words in (1, 2):
        # Runs that have another word of their text behind them go on with a space and that word.
        more = np.flatnonzero(owner[words:] == owner[:-words])
        state = ~crcs[more]
        spaced = ~(CRC_STEPS[(state ^ 0x20) & 0xFF] ^ state >> 8)
        longer = np.zeros(len(starts), np.uint32)
        longer[more] = _extended(spaced, data, starts[more + words], sizes[more + words])
        crcs = longer
        owners.append(owner[more])
        buckets.append(crcs[more] % BUCKETS)
    return np.concatenate(owners), np.concatenate(buckets), np.bincount(owner, minlength=len(texts))


def _chunks(part: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows with their texts in UTF-8, some megabytes at a time; one text is never split."""
    texts = [(text or "").encode() for text in part["text"]]
    chunk = np.cumsum([len(text) for text in texts]) // CHUNK
    cuts = [0, *np.flatnonzero(np.diff(chunk)) + 1, len(texts)]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield part[start:stop], texts[start:stop]


def bucket_counts(df: DataFrame) -> list[int]:
    """How many runs of words in all of ``df.text`` fall into each bucket."""
    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS, np.int64)
        for part in parts:
            for _, texts in _chunks(part):
                counts += np.bincount(run_buckets(texts)[1], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS, dtype=np.int32), "n": counts})

    totals = [0] * BUCKETS
    for bucket, n in df.select("text").mapInPandas(batches, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def gains(source: list[int], target: list[int]) -> list[int]:
    """A thousand times the logarithm of how much more common each bucket is in the target, rounded down."""
    in_source, in_target = float(sum(source) + BUCKETS), float(sum(target) + BUCKETS)
    return [math.floor(1000 * math.log((t + 1) * in_source / ((s + 1) * in_target))) for s, t in zip(source, target)]


def scored(docs: DataFrame, target: DataFrame, seed: int = 42) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) for every row of ``docs`` (doc_id, text).

    ``target`` has a column ``text``. Null texts have no words, and a document without words
    has weight 0. An empty target only favours buckets that are rare in the documents.
    """
    table = np.array(gains(bucket_counts(docs), bucket_counts(target)))

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for rows, texts in _chunks(part):
                owner, bucket, words = run_buckets(texts)
                # Sums of whole numbers below 2^53 are exact in doubles.
                weight = np.bincount(owner, table[bucket], len(texts)).astype(np.int64)
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "n_words": words, "n_features": np.bincount(owner, minlength=len(texts)), "weight": weight})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0**32)))
    return (docs.select("doc_id", "text").mapInPandas(batches, f"doc_id {id_type}, n_words int, n_features long, weight long")
            .withColumn("score", F.col("weight") + noise))


def threshold(df: DataFrame, value: Column, wanted: int) -> int:
    """The largest number that at least ``wanted`` rows of ``df`` reach in a column of whole numbers.

    Found by bisection: every pass over ``df`` counts the rows above some thresholds exactly.
    There must be that many rows.
    """
    low, high = df.agg(F.min(value), F.max(value)).first()
    while low < high:
        cuts = sorted({low + (high - low) * i // CUTS for i in range(1, CUTS)} - {low} | {high})
        counts = df.agg(*[F.count_if(value >= F.lit(cut)) for cut in cuts]).first()
        reached = [cut for cut, count in zip(cuts, counts) if count >= wanted]
        missed = [cut for cut, count in zip(cuts, counts) if count < wanted]
        low, high = max(reached, default=low), min(missed, default=high + 1) - 1
    return low


def drawn(scores: DataFrame, share: float, min_words: int) -> DataFrame:
    """``scores`` with ``rank``: 1, 2, 3 and so on for the rows drawn, highest score first, null for all others.

    Of the documents with at least ``min_words`` words, ``share`` percent are drawn, rounded
    down; of equal scores the smaller ``doc_id``, a whole number, comes first.
    """
    saved = SavedTable(scores).df
    able = saved.filter(F.col("n_words") >= min_words)
    wanted = math.floor(share * able.count() / 100)
    if not wanted:
        return saved.withColumn("rank", F.lit(None).cast("long"))
    cut = threshold(able, F.col("score"), wanted)
    tied = able.filter(F.col("score") == cut)
    last = -threshold(tied, -F.col("doc_id"), wanted - able.filter(F.col("score") > cut).count())
    chosen = able.filter((F.col("score") > cut) | (F.col("score") == cut) & (F.col("doc_id") <= last))
    # Sorting deals ranges of scores to the tasks; a row's rank is its place in its range after all ranges before.
    placed = checkpointed(chosen.select("doc_id", "score").sort(F.desc("score"), "doc_id")
                          .select("doc_id", F.monotonically_increasing_id().alias("place")))
    part, place = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("part")).count()
    before = sizes.selectExpr("part", "sum(count) OVER (ORDER BY part) - count AS before")
    ranks = placed.withColumn("part", part).join(before, "part").select("doc_id", (F.col("before") + place + 1).alias("rank"))
    return saved.join(ranks, "doc_id", "left")
