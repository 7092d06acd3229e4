"""Packing documents into token sequences with a grouping genetic algorithm.

A document longer than a sequence is cut so that all pieces but the first fill one each;
what has to be packed is one rest per document. Documents are dealt at random into groups
of some thousands, and each group is packed by several islands, each with a population of
packings of its own. Crossover takes well-filled sequences whole from one parent into the
other, drops the sequences that share documents with them and puts the displaced documents
where they fit best. After each epoch the islands of a group send their best packing to a
neighbour. An island rests once it needs no more sequences than the sum of lengths demands.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.common import checkpointed

POPULATION = 4
CROSSOVERS = 12


def best_fit(sizes: np.ndarray, items: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Put ``items`` in the given order into the fullest bin with room for them, or a new one.

    ``bins`` has the bin of every item, -1 for those without; the completed array is returned.
    """
    bins = bins.copy()
    placed = bins >= 0
    free = capacity - np.bincount(bins[placed], weights=sizes[placed]).astype(np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    for b, room in enumerate(free.tolist()):
        with_room[room].append(b)
    # Bit r is set if some bin has exactly r free; the lowest bit from a size on is the best fit.
    rooms = sum(1 << r for r in range(1, capacity + 1) if with_room[r])
    following = len(free)
    for item, size in zip(items.tolist(), sizes[items].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            b, room, following = following, capacity, following + 1
        bins[item] = b
        left = room - size
        if left:
            if not with_room[left]:
                rooms |= 1 << left
            with_room[left].append(b)
    return bins


def fitness(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> float:
    """Mean square of how full the sequences are: fewer and fuller ones are better."""
    return float(np.mean((np.bincount(bins, weights=sizes) / capacity) ** 2))


def crossover(sizes: np.ndarray, base: np.ndarray, donor: np.ndarray, capacity: int,
              random: np.random.Generator) -> np.ndarray:
    """``base`` with a random half of the donor's better-filled sequences taken in whole."""
    fill = np.bincount(donor, weights=sizes)
    given = (fill >= np.median(fill)) & (random.random(len(fill)) < 0.5)
    injected = given[donor]
    hit = np.zeros(base.max() + 1, bool)
    hit[base[injected]] = True
    child = np.where(injected, donor + len(hit), np.where(hit[base], -1, base))
    kept = child >= 0
    child[kept] = np.unique(child[kept], return_inverse=True)[1]
    displaced = np.flatnonzero(~kept)
    return best_fit(sizes, displaced[np.argsort(-sizes[displaced], kind="stable")], child, capacity)


def evolve(sizes: np.ndarray, elites: list[np.ndarray], capacity: int, random: np.random.Generator) -> np.ndarray:
    """The best packing after one epoch that starts from ``elites`` and noisy best-fit-decreasing packings."""
    least = math.ceil(sizes.sum() / capacity)
    population = list(elites)
    while len(population) < POPULATION and not any(p.max() < least for p in population):
        noise = random.normal(0, capacity / 50, len(sizes)) if len(population) > len(elites) else 0
        population.append(best_fit(sizes, np.argsort(-(sizes + noise), kind="stable"),
                                   np.full(len(sizes), -1, np.int64), capacity))
    scores = [fitness(sizes, p, capacity) for p in population]
    for _ in range(CROSSOVERS):
        best = int(np.argmax(scores))
        if population[best].max() < least or len(population) < 2:
            break
        other = (best + int(random.integers(1, len(population)))) % len(population)
        child = crossover(sizes, population[best], population[other], capacity, random)
        score, worst = fitness(sizes, child, capacity), int(np.argmin(scores))
        if score > scores[worst]:
            population[worst], scores[worst] = child, score
    return min(population, key=lambda p: (p.max(), -fitness(sizes, p, capacity)))


def packed(lengths: DataFrame, capacity: int = 2048, group_documents: int = 5000, islands: int = 3,
           epochs: int = 2, seed: int = 0) -> DataFrame:
    """Place documents of known length in sequences of at most ``capacity`` tokens.

    ``lengths`` has a unique ``doc_id`` and ``n_tokens``; documents without tokens, or with a
    null in either column, need no place and are left out. Returns one row per piece: doc_id,
    piece, start (tokens of the document before it), length, sequence_id and offset.
    """
    items = (lengths.select("doc_id", F.col("n_tokens").cast("long").alias("n")).filter("n > 0 AND doc_id IS NOT NULL")
             .select("doc_id", F.expr(f"int((n - 1) % {capacity} + 1)").alias("rest"),
                     F.expr(f"(n - 1) div {capacity}").alias("full")))
    spark = lengths.sparkSession
    groups = max(1, math.ceil(items.count() / group_documents))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    gathered = items.groupBy(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(groups)).alias("pack")).agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "rest", "full"))).alias("docs"))
    state = gathered.select("pack", "docs", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                            F.lit(None).cast("array<array<int>>").alias("elites"))
    for epoch in range(epochs):
        def run(parts: Iterator[pd.DataFrame], epoch: int = epoch) -> Iterator[pd.DataFrame]:
            for part in parts:
                best = []
                for pack, island, sizes, elites in zip(part["pack"], part["island"], part["rest"], part["elites"]):
                    random = np.random.default_rng([seed, epoch, int(pack), int(island)])
                    elites = [np.asarray(e, np.int64) for e in elites] if elites is not None else []
                    best.append(evolve(np.asarray(sizes, np.int64), elites, capacity, random))
                yield pd.DataFrame({"pack": part["pack"], "island": part["island"], "best": best,
                                    "used": [int(b.max()) + 1 for b in best]})

        evolved = (state.select("pack", "island", F.col("docs.rest").alias("rest"), "elites")
                   .repartition(tasks, "pack", "island")
                   .mapInPandas(run, "pack long, island int, best array<int>, used int"))
        evolved = checkpointed(evolved)
        if epoch + 1 < epochs:
            # Each island goes on with its own best packing and its neighbour's.
            guests = evolved.select("pack", F.expr(f"(island + 1) % {islands}").alias("island"), F.col("best").alias("guest"))
            state = (state.drop("elites").join(evolved, ["pack", "island"]).join(guests, ["pack", "island"])
                     .select("pack", "docs", "island", F.array("best", "guest").alias("elites")))
    chosen = evolved.groupBy("pack").agg(F.min(F.struct("used", "island", "best")).alias("won"))

    def offsets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for pack, ids, rest, full, best, used in part.itertuples(index=False):
                order = np.argsort(best, kind="stable")
                ends = np.cumsum(rest[order])
                firsts = np.flatnonzero(np.diff(best[order], prepend=-1))
                before = ends - rest[order]
                offset = np.empty(len(order), np.int64)
                offset[order] = before - np.repeat(before[firsts], np.diff(firsts, append=len(order)))
                # Whole sequences of cut documents are numbered after the packed ones.
                whole = used + np.cumsum(full) - full
                yield pd.DataFrame({"doc_id": ids, "rest": rest, "full": full, "packed_in": (int(pack) << 32) + best.astype(np.int64),
                                    "offset": offset, "whole_from": (int(pack) << 32) + whole})

    id_type = items.schema["doc_id"].dataType.simpleString()
    placed = (gathered.join(chosen, "pack")
              .select("pack", "docs.doc_id", "docs.rest", "docs.full", "won.best", "won.used")
              .mapInPandas(offsets, f"doc_id {id_type}, rest int, full long, packed_in long, offset int, whole_from long"))
    return placed.select("*", F.explode(F.sequence(F.lit(0), F.col("full").cast("int"))).alias("piece")).selectExpr(
        "doc_id", "piece", f"if(piece = 0, 0L, rest + (piece - 1L) * {capacity}) AS start",
        f"bigint(if(piece = 0, rest, {capacity})) AS length",
        "if(piece = 0, packed_in, whole_from + piece - 1) AS sequence_id", "bigint(if(piece = 0, offset, 0)) AS offset")


def token_counts(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """(doc_id, n_tokens, crcs) of (doc_id, text): tokens with a closing id 0, and a CRC-32 of each piece's ids.

    Pieces are cut as ``packed`` cuts them; ids are read as little-endian unsigned 32-bit numbers.
    """
    import zlib

    from pulseboard.llm.tokens import token_ids

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            counts, crcs = [], []
            for text in part["text"]:
                ids = token_ids(text, vocabulary)
                ids.append(0)
                data, first = memoryview(array("I", ids)).cast("B"), 4 * ((len(ids) - 1) % capacity + 1)
                counts.append(len(ids))
                crcs.append([zlib.crc32(data[:first])] + [zlib.crc32(data[a:a + 4 * capacity])
                                                          for a in range(first, len(data), 4 * capacity)])
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_tokens": counts, "crcs": crcs})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(batches, f"doc_id {id_type}, n_tokens long, crcs array<long>")
