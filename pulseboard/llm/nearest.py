"""Approximate nearest neighbours with cross-polytope hashing.

A fast pseudo-rotation, random signs and a Hadamard transform three times over, turns a
vector; its hash is the axis it then lies nearest to, with a sign. The hashes of one or more
rotations together name a place in a table. Larger tables have more places, so the share of
vectors that a query is compared with falls as they grow. Every vector is filed in each of
several tables, and a query looks at the places it lies nearest to in each. A long vector has
large inner products with queries at wide angles too, so it is filed at more places.
Candidates are ranked by exact inner products in blocks of neighbouring places: a block with
many vectors or queries is split, so no task holds more than a bounded number of each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.common import checkpointed

# Vectors and queries in one block of inner products.
BLOCK = 4096
# Pairs whose exact scores are computed at one time.
PAIRS = 1 << 16


@cache
def _signs(size: int, tables: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, size))


def rotated(vectors: np.ndarray, table: int, tables: int, seed: int) -> np.ndarray:
    """The table's pseudo-rotation of each row, padded to a power of two; lengths grow alike."""
    size = 1 << (vectors.shape[1] - 1).bit_length()
    out = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    for signs in _signs(size, tables, seed)[table]:
        out = out * signs
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
    return out


@dataclass(frozen=True)
class Places:
    """How many signed axes each rotation of a table tells apart, and how many places make a block."""

    axes: tuple[int, ...]
    block: int

    @property
    def count(self) -> int:
        return math.prod(self.axes)


def places_for(vectors: int, components: int) -> Places:
    """All signed axes of one rotation, times a number that grows with the square root of the table.

    A block holds the places that share their first axis, or fewer where those have too many vectors.
    """
    every = 2 << (components - 1).bit_length()
    axes, times = [every], math.sqrt(vectors) / 10
    while times >= 2:
        axes.append(min(every, 1 << int(math.log2(times))))
        times /= every
    return Places(tuple(axes), min(math.prod(axes[1:]), max(1, math.prod(axes) * BLOCK // max(1, vectors))))


def nearest_places(turned: list[np.ndarray], axes: tuple[int, ...], wanted: int) -> np.ndarray:
    """The ``wanted`` places of each row whose axes lie nearest to it, by the sum over the table's rotations."""
    places, sums = np.zeros((len(turned[0]), 1), np.int64), np.zeros((len(turned[0]), 1))
    for rows, count in zip(turned, axes):
        near = np.hstack([rows, -rows])[:, :count]
        sums = (sums[:, :, None] + near[:, None, :]).reshape(len(rows), -1)
        places = (places[:, :, None] * count + np.arange(count)).reshape(len(rows), -1)
        # A place among the nearest has its first axes among the nearest of those.
        if sums.shape[1] > wanted:
            best = np.argpartition(-sums, wanted - 1, axis=1)[:, :wanted]
            places, sums = np.take_along_axis(places, best, 1), np.take_along_axis(sums, best, 1)
    return places


def _filed(vectors: DataFrame, at: Places, tables: int, probes: int, seed: int, usual: float | None = None) -> DataFrame:
    """Each (id, vector) at the ``probes`` nearest places of every table, one row for each block.

    With ``usual``, a vector that is n times as long as that is filed at n times as many places or more.
    """
    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if not len(part):
                continue
            rows = np.stack(part["vector"].to_numpy()).astype(np.float64)
            times = np.ones(len(rows)) if usual is None else np.fmax(1, np.linalg.norm(rows, axis=1) / usual)
            wanted = np.minimum(at.count, probes * np.exp2(np.ceil(np.log2(times) - 0.5))).astype(np.int64)
            for many in np.unique(wanted).tolist():
                alike = np.flatnonzero(wanted == many)
                # Sums held at one time are bounded.
                step = max(1, (1 << 22) // (many * max(at.axes)))
                for some in (alike[i:i + step] for i in range(0, len(alike), step)):
                    for table in range(tables):
                        turned = [rotated(rows[some], table * len(at.axes) + i, tables * len(at.axes), seed) for i in range(len(at.axes))]
                        places = np.sort(nearest_places(turned, at.axes, many), axis=1)
                        blocks = places // at.block
                        first = np.flatnonzero(np.diff(blocks, axis=1, prepend=-1).ravel())
                        row = some[first // places.shape[1]]
                        yield pd.DataFrame({"table": table, "block": blocks.ravel()[first], "places": np.split(places.ravel(), first[1:]),
                                            "id": part["id"].to_numpy()[row], "vector": part["vector"].to_numpy()[row]})

    return vectors.mapInPandas(batches, "table int, block long, places array<long>, id long, vector array<double>")


def _ranked(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of the vectors that each query shares a place with."""
    def parts_of(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("table", "block").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    sizes = checkpointed(parts_of(queries, "q_parts").join(parts_of(vectors, "v_parts"), ["table", "block"]))
    own = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    left = queries.join(sizes, ["table", "block"]).withColumn("q", own("q_parts")).withColumn("v", every("v_parts"))
    right = vectors.join(sizes, ["table", "block"]).withColumn("v", own("v_parts")).withColumn("q", every("q_parts"))

    def by_place(rows: pd.DataFrame) -> dict[int, np.ndarray]:
        places = np.concatenate(rows["places"].to_numpy())
        row = np.repeat(np.arange(len(rows)), rows["places"].map(len))
        order = np.argsort(places, kind="stable")
        names, first = np.unique(places[order], return_index=True)
        return dict(zip(names.tolist(), np.split(row[order], first[1:])))

    def rank(asked: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(filed):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        a, b = np.stack(asked["vector"].to_numpy()), np.stack(filed["vector"].to_numpy())
        query_ids, ids = asked["id"].to_numpy(), filed["id"].to_numpy()
        held, pairs = by_place(filed), [np.zeros(0, np.int64)]
        for place, rows in by_place(asked).items():
            columns = held.get(place)
            if columns is None:
                continue
            near = a[rows] @ b[columns].T
            near[query_ids[rows][:, None] == ids[columns]] = -np.inf
            # A product's last digits depend on its place in the matrix: take in near ties, then
            # compute scores row by row, which gives equal vectors equal scores.
            bound = np.partition(near, -k, axis=1)[:, -k:-k + 1 or None] if len(columns) > k else np.full((len(rows), 1), -np.inf)
            row, column = np.nonzero((near > -np.inf) & (near >= bound - 1e-9 * (1 + np.abs(bound))))
            pairs.append(rows[row] * len(b) + columns[column])
        row, column = np.divmod(np.unique(np.concatenate(pairs)), len(b))
        score = np.concatenate([(a[row[i:i + PAIRS]] * b[column[i:i + PAIRS]]).sum(axis=1) for i in range(0, len(row) or 1, PAIRS)])
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        first = np.flatnonzero(np.diff(row, prepend=-1))
        kept = np.arange(len(row)) - np.repeat(first, np.diff(first, append=len(row))) < k
        return pd.DataFrame({"query_id": query_ids[row[kept]], "vec_id": ids[column[kept]], "score": score[kept]})

    keys = ["table", "block", "q", "v"]
    found = (left.select(*keys, "places", "id", "vector").groupBy(*keys)
             .cogroup(right.select(*keys, "places", "id", "vector").groupBy(*keys))
             .applyInPandas(rank, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Callable[[Column], Column], id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
            tables: int = 8, probes: int = 64, seed: int = 0) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest inner product for each query.

    ``is_query`` tells from a row's id whether it is a query. A row is never its own neighbour; ties go to the
    smaller id. Rows take no part whose id or vector is null, or whose vector is empty, all
    zero or holds a null or non-finite component; a repeated row counts once. More tables
    or probes find more of the true neighbours. A query that finds fewer than ``k`` looks at
    all places of one table, and so at every vector.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    rows = rows.filter(f"id IS NOT NULL AND {finite} AND exists(vector, x -> x <> 0)").distinct()
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    # The mean length without the longest few, so that one huge vector does not make all others seem short.
    spread = F.percentile_approx(norm, [(i + 0.5) / 100 for i in range(100)])
    lengths, count, components = rows.agg(spread, F.count("*"), F.max(F.size("vector"))).first()
    usual = sum(lengths) / len(lengths) if lengths else None
    at = places_for(count, components or 1)
    queries = rows.filter(is_query(F.col("id")))
    # Of equal vectors only the smallest ids can be among the nearest: one more than k, as a query skips itself.
    same = Window.partitionBy("vector").orderBy("id")
    distinct = rows.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1).select("id", "vector")
    filed = checkpointed(_filed(distinct, at, tables, 1, seed, usual))
    found = checkpointed(_ranked(_filed(queries, at, tables, probes, seed), filed, k))
    short = queries.join(found.filter(F.col("rank") == k), F.col("id") == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        rest = _ranked(_filed(short, at, 1, at.count, seed), filed, k)
        found = found.join(short, F.col("id") == F.col("query_id"), "left_anti").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")
