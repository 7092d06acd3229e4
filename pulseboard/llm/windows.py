"""Passages of a fixed length that occur more than once in a corpus.

A text is a sequence of units, words or bytes, and a window is a fixed number of them. To
compare all windows without bringing all texts together, each window names an anchor: the
short run of units inside it with the smallest hash. Equal windows have equal anchors, so

1. runs of windows with one anchor are found where the text is, and only a row per run is shuffled;
2. runs whose anchor occurs once hold no repeated window and are dropped;
3. the text under the other runs, copies combined, is dealt by anchor to indexes that each
   see every place where their windows could occur.

The index is a parameter: it finds the repeated windows among the texts it is given. An
anchor inside a very common phrase can have more different texts around it than one index
may hold. Its windows are then dealt again, by where the anchor lies in them: windows with the
anchor at nearly the same place share nearly all their units, which name a second, longer
anchor. This repeats with ever longer anchors, up to whole windows, until every group fits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.common import SavedTable, checkpointed

# Windows looked at together, which bounds memory for very long texts; places fit in PLACE.
PIECE = 1 << 18
PLACE = np.uint64((1 << 20) - 1)
FACTOR, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
# Bytes of text that one index takes in, and that leave a task at one time.
INDEX_BYTES = 3 << 19
# Different texts around one anchor that an index takes in.
INDEX_PASSAGES = 1 << 12
# Into how many ranges the places of an anchor in its windows are split at a time.
RANGES = 4
SENT_BYTES = 16 << 20


@dataclass(frozen=True)
class Windows:
    """What counts as a unit and how many make a window and an anchor."""

    words: bool
    window: int
    anchor: int

    def units(self, data: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The text, and where each unit starts and ends in it. Words are joined by one space."""
        if not self.words:
            return data, (places := np.arange(len(data) + 1))[:-1], places[1:]
        words = data.split()
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        return b" ".join(words), np.concatenate([[0], ends[:-1] + 1]) if words else ends, ends


@cache
def _powers(factor: int, size: int) -> np.ndarray:
    steps = np.full(size, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end], equal for equal bytes wherever they stand."""
    size = 1 << max(16, int(len(data)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers(FACTOR, size)[:len(data)])])
    value = (sums[ends] - sums[starts]) * _powers(INVERSE, size)[starts]
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(32)
    return value


def _leftmost_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the place of the smallest; the first of equal ones."""
    packed = (values & ~PLACE) | np.arange(len(values), dtype=np.uint64)
    blocks = np.pad(packed, (0, -len(packed) % width), constant_values=np.uint64(2**64 - 1)).reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    windows = len(values) - width + 1
    return (np.minimum(to_end[:windows], from_start[width - 1:width - 1 + windows]) & PLACE).astype(np.int64)


def _anchors(data: bytes, starts: np.ndarray, ends: np.ndarray, kind: Windows) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``kind.anchor`` of these units, and which of them each window has as its anchor."""
    low, grams = starts[0], len(starts) - kind.anchor + 1
    values = _hashes(np.frombuffer(data, np.uint8)[low:ends[-1]].astype(np.uint64), starts[:grams] - low, ends[kind.anchor - 1:] - low)
    return values, _leftmost_smallest(values, kind.window - kind.anchor + 1)


def anchored_runs(text: str, kind: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor's hash, the first window and how many there are."""
    data, starts, ends = kind.units(text.encode())
    keys, firsts, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(starts) - kind.window + 1, PIECE):
        stop = min(len(starts), at + PIECE + kind.window - 1)
        values, places = _anchors(data, starts[at:stop], ends[at:stop], kind)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        keys.append(values[places[first]].view(np.int64))
        firsts.append(first + at)
        counts.append(np.diff(first, append=len(places)))
    return np.concatenate(keys), np.concatenate(firsts), np.concatenate(counts)


def _runs(docs: DataFrame, kind: Windows) -> DataFrame:
    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [anchored_runs(text, kind) for text in part["text"]]
            sizes = [len(f[0]) for f in found]
            key, first, count = (np.concatenate(column) for column in zip(*found)) if found else ([], [], [])
            yield pd.DataFrame({"key": key, "doc_id": part["doc_id"].repeat(sizes).to_numpy(), "first": first, "count": count})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(batches, f"key long, doc_id {id_type}, first int, count int")


def _passages(rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    """(key, doc_id, first, passage) with a 128-bit digest of the passage, a bounded size at a time."""
    held, size = [], 0
    frame = lambda: pd.DataFrame(held, columns=["key", "doc_id", "first", "digest", "passage"])
    for *place, passage in rows:
        held.append((*place, xxhash.xxh3_128_digest(passage), passage))
        size += len(passage)
        if size >= SENT_BYTES:
            yield frame()
            held, size = [], 0
    if held:
        yield frame()


def _cut(docs: DataFrame, kind: Windows) -> DataFrame:
    """The text under each run of (doc_id, text, runs)."""
    def rows(parts: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for part in parts:
            for doc_id, text, runs in zip(part["doc_id"], part["text"], part["runs"]):
                data, starts, ends = kind.units(text.encode())
                for run in runs:
                    yield run["key"], doc_id, run["first"], data[starts[run["first"]]:ends[run["first"] + run["count"] + kind.window - 2]]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(lambda parts: _passages(rows(parts)), f"key long, doc_id {id_type}, first int, digest binary, passage binary")


def _crowded(passages: DataFrame) -> DataFrame:
    """The keys with more different passages than an index takes in."""
    # Saved tables have a known size, so Spark sends these few keys to all tasks and leaves the texts in place.
    common = SavedTable(passages.groupBy("key").count().filter(F.col("count") > INDEX_PASSAGES).select("key"))
    different = passages.join(common.df, "key", "left_semi").select("key", "digest").distinct().groupBy("key").count()
    crowded = SavedTable(different.filter(F.col("count") > INDEX_PASSAGES).select("key")).df
    common.drop()
    return crowded


def narrowed(passage: bytes, kind: Windows, width: int) -> Iterator[tuple[int, int, bytes]]:
    """A passage cut by where its anchor lies in each window, in ranges of ``width`` places: new key, first window, text.

    All windows of a range share ``window - width + 1`` units around the anchor. Their hash is
    the new key, so equal windows still have equal keys.
    """
    data, starts, ends = kind.units(passage)
    anchor = int(_anchors(data, starts[:kind.window], ends[:kind.window], kind)[1][0])
    ranges = (anchor - np.arange(len(starts) - kind.window + 1)) // width
    firsts = np.flatnonzero(np.diff(ranges, prepend=-1)).tolist()
    for first, stop in zip(firsts, [*firsts[1:], len(ranges)]):
        number = int(ranges[first])
        begin = anchor - number * width
        shared = data[starts[begin]:ends[begin + kind.window - width]]
        key = int.from_bytes(xxhash.xxh3_64_digest(shared, number), "big", signed=True)
        yield key, first, data[starts[first]:ends[stop + kind.window - 2]]


def _narrowed(passages: DataFrame, kind: Windows, width: int) -> DataFrame:
    def rows(parts: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for part in parts:
            for doc_id, first, passage in zip(part["doc_id"], part["first"], part["passage"]):
                for key, at, text in narrowed(passage, kind, width):
                    yield key, doc_id, first + at, text

    return passages.mapInPandas(lambda parts: _passages(rows(parts)), passages.schema)


Index = Callable[[list[bytes], np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _indexed(passages: DataFrame, find: Index) -> DataFrame:
    """Spans of repeated windows in each distinct passage, by one index for some anchors at a time."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        passage, begin, end = find(rows["passage"].tolist(), rows["copies"].to_numpy())
        digests = rows["passage"].map(xxhash.xxh3_128_digest).to_numpy()
        return pd.DataFrame({"digest": digests[passage], "begin": begin, "end": end})

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for part in parts:
            held.append(part)
            size += int(part["passage"].str.len().sum())
            if size < INDEX_BYTES:
                continue
            rows = pd.concat(held, ignore_index=True)
            sizes = rows["passage"].str.len().cumsum().to_numpy()
            # An index ends only where an anchor does: it must see all passages of an anchor.
            cuts = [0]
            for border in np.flatnonzero(np.diff(rows["key"].to_numpy())) + 1:
                if sizes[border - 1] - (sizes[cuts[-1] - 1] if cuts[-1] else 0) >= INDEX_BYTES:
                    cuts.append(border)
            for start, end in zip(cuts, cuts[1:]):
                yield search(rows[start:end])
            held, size = [rows[cuts[-1]:]], int(sizes[-1] - (sizes[cuts[-1] - 1] if cuts[-1] else 0))
        if held:
            yield search(pd.concat(held, ignore_index=True))

    return passages.mapInPandas(batches, "digest binary, begin int, end int")


def repeated_spans(docs: DataFrame, kind: Windows, find: Index) -> DataFrame:
    """(doc_id, spans): the units covered by windows that also start elsewhere in ``docs`` (doc_id, text).

    Spans are {begin, end} in units, unordered, and may overlap. Documents without any are left out.
    """
    runs = SavedTable(_runs(docs, kind))
    # Kept apart, so that Spark can split an anchor with very many runs in the join.
    shared = checkpointed(runs.df.groupBy("key").count().filter("count > 1"))
    wanted = runs.df.join(shared, "key", "left_semi").groupBy("doc_id").agg(F.collect_list(F.struct("key", "first", "count")).alias("runs"))
    passages, fitting, width = SavedTable(_cut(docs.join(wanted, "doc_id"), kind)).df, [], kind.window - kind.anchor + 1
    runs.drop()
    # With a width of 1 all windows of a key are equal.
    while width > 1 and not (crowded := _crowded(passages)).isEmpty():
        fitting.append(passages.join(crowded, "key", "left_anti"))
        width = math.ceil(width / RANGES)
        passages = SavedTable(_narrowed(passages.join(crowded, "key", "left_semi"), kind, width)).df
    passages = reduce(DataFrame.unionByName, fitting, passages)
    total = passages.agg(F.sum(F.octet_length("passage"))).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / (8 * INDEX_BYTES)))
    combined = passages.groupBy("key", "passage").agg(F.count("*").alias("copies"))
    found = _indexed(combined.repartition(tasks, "key").sortWithinPartitions("key"), find)
    placed = passages.select("digest", "doc_id", "first").join(found, "digest")
    span = F.struct((F.col("first") + F.col("begin")).alias("begin"), (F.col("first") + F.col("end")).alias("end"))
    return placed.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))


def without_spans(docs: DataFrame, spans: DataFrame, kind: Windows, whole_characters: bool = False) -> DataFrame:
    """(doc_id, kept, n_units, n_removed, n_spans): every document's text without the units in its spans.

    ``kept`` is binary, since cutting bytes can split a character; words are joined by one space.
    With ``whole_characters``, what is left of a split character goes too; it does not count as removed.
    """
    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for doc_id, text, found in zip(part["doc_id"], part["text"], part["spans"]):
                data, starts, ends = kind.units(text.encode())
                if found is None:
                    rows.append((doc_id, data, len(starts), 0, 0))
                    continue
                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, [s["begin"] for s in found], 1)
                np.add.at(change, [s["end"] for s in found], -1)
                gone = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                keeps = zip([0, *edges[:, 1]], [*edges[:, 0], len(starts)])
                parts_kept = [data[starts[a]:ends[b - 1]] for a, b in keeps if a < b]
                if whole_characters:
                    # The text is valid, so only the edges of its parts can be broken.
                    parts_kept = [p.decode(errors="ignore").encode() for p in parts_kept]
                kept = (b" " if kind.words else b"").join(parts_kept)
                rows.append((doc_id, kept, len(starts), int(gone.sum()), len(edges)))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_units", "n_removed", "n_spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInPandas(
        batches, f"doc_id {id_type}, kept binary, n_units long, n_removed long, n_spans long")
