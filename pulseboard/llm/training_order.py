"""Token ids written in training order: fixed-stride binary shards in shuffled order.

Documents laid end to end are cut into sequences, and a keyed Feistel network gives every
sequence its slot.
The network permutes a power of four; a slot beyond the number of sequences is sent through
again until it falls inside, which leaves a permutation of exactly the sequences. Each shard
holds a range of slots at a fixed number of bytes each, so a reader can start or resume at
any slot with one seek.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.common import SavedTable
from pulseboard.llm.tokens import END_OF_TEXT, token_ids

ROUNDS = 4
# Sequences that a task packs at a time, 64 MB of ids at the usual length.
PACKED = 1 << 16
PADDING = END_OF_TEXT["<|endoftext|>"]


def slots(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The permutation of 0 to size - 1 that ``key`` stands for, at ``numbers``."""
    half = max(1, math.ceil((size - 1).bit_length() / 2))
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.default_rng(key).integers(0, 2**63, ROUNDS).astype(np.uint64)
    out = np.asarray(numbers).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for round_key in keys:
            mixed = (right ^ round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[walking] = left << shift | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def _sequences(docs: DataFrame, vocabulary: str, length: int) -> DataFrame:
    """Sequences of ``length`` ids cut from each task's documents laid end to end, and which documents lie in them."""
    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["task", "number", "ids", "doc_ids", "pieces", "starts"]
        task, number = TaskContext.get().partitionId(), 0
        held, inside = array("H"), []
        for part in parts:
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                ids, at, piece = array("H", token_ids(text, vocabulary) + [PADDING]), 0, 0
                while at < len(ids):
                    inside.append((doc_id, piece, len(held)))
                    taken = ids[at:at + length - len(held)]
                    held, at, piece = held + taken, at + len(taken), piece + 1
                    if len(held) == length:
                        rows.append((task, number, held.tobytes(), *map(list, zip(*inside))))
                        number, held, inside = number + 1, array("H"), []
            yield pd.DataFrame(rows, columns=columns)
        if held:
            yield pd.DataFrame([(task, number, held.tobytes(), *map(list, zip(*inside)))], columns=columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(batches, f"task int, number long, ids binary, doc_ids array<{id_type}>, pieces array<int>, starts array<int>")


def _by_shard(sequences: DataFrame, slots_of: Callable[[np.ndarray], np.ndarray], shard_sequences: int) -> DataFrame:
    """The sequences of each shard packed and compressed together, with their slots and documents.

    Together they take a fifth less room in the shuffle than one by one. A task packs
    PACKED sequences at a time.
    """
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(slot=slots_of(rows["number"].to_numpy()))
        out = []
        for shard, group in rows.groupby(rows["slot"] // shard_sequences):
            flat = [np.concatenate(group[c].to_list()) for c in ("doc_ids", "pieces", "starts")]
            out.append((shard, group["slot"].to_list(), group["ids"].map(len).to_list(), group["starts"].map(len).to_list(),
                        zlib.compress(b"".join(group["ids"])), *flat))
        return pd.DataFrame(out, columns=["shard", "slots", "sizes", "parts", "ids", "doc_ids", "pieces", "starts"])

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for part in parts:
            held.append(part)
            if sum(map(len, held)) >= PACKED:
                yield pack(pd.concat(held))
                held = []
        if held:
            yield pack(pd.concat(held))

    ids = sequences.schema["doc_ids"].dataType.simpleString()
    return sequences.mapInPandas(batches, "shard long, slots array<long>, sizes array<int>, parts array<int>, ids binary, "
                                          f"doc_ids {ids}, pieces array<int>, starts array<int>")


def write_shards(docs: DataFrame, folder: str, vocabulary: str, length: int = 512, shard_sequences: int = 1 << 14,
                 key: int = 0) -> DataFrame:
    """Write the tokens of (doc_id, text) to ``folder`` and return where each document is.

    Documents, each closed by an end-of-text token, are laid end to end and cut into sequences
    of ``length``; only the last sequence of a task is padded, with that token. Ids are
    little-endian unsigned 16-bit numbers. Returns (doc_id, piece, slot, shard, byte_offset,
    n_tokens, ids_crc32), one row for each part of a document in a sequence: its pieces in
    order, from 0, are the whole document. ``folder`` is a path or URI that all executors
    share; a task holds one shard in memory. A file appears under its name only when complete.
    An empty table writes no file.
    """
    saved = SavedTable(_sequences(docs, vocabulary, length))
    # One row per task that wrote a part of the table.
    tasks = saved.df.groupBy("task").agg(F.count("*").alias("n"))
    starts = tasks.selectExpr("task", "sum(n) OVER (ORDER BY task) - n AS before")
    total = saved.df.count()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Spark's default file system, not each executor's own disk, is meant by a path without a scheme.
    path = docs.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
    shared = path.getFileSystem(docs.sparkSession._jsc.hadoopConfiguration())
    uri = shared.makeQualified(path).toString()
    if total:
        shared.mkdirs(path)

    def write(packed: pd.DataFrame) -> pd.DataFrame:
        shard, rows = int(packed["shard"].iloc[0]), []
        content = np.full((min(shard_sequences, total - shard * shard_sequences), length), PADDING, "<u2")
        for _, slots, sizes, parts, ids, doc_ids, pieces, starts in packed.itertuples(index=False):
            ids, at, part = zlib.decompress(ids), 0, 0
            for slot, size, n in zip(slots, sizes, parts):
                place, sequence, inside = slot - shard * shard_sequences, ids[at:at + size], slice(part, part + n)
                content[place, :size // 2] = np.frombuffer(sequence, "<u2")
                for doc_id, piece, begin, end in zip(doc_ids[inside], pieces[inside], starts[inside], [*starts[inside][1:], size // 2]):
                    rows.append((doc_id, piece, slot, shard, 2 * (place * length + begin), end - begin, zlib.crc32(sequence[2 * begin:2 * end])))
                at, part = at + size, part + n
        files, root = fs.FileSystem.from_uri(uri)
        name = f"{root}/shard-{shard:06d}.bin"
        unfinished = f"{name}.{TaskContext.get().taskAttemptId()}"
        with files.open_output_stream(unfinished) as out:
            out.write(content.tobytes())
        files.move(unfinished, name)
        return pd.DataFrame(rows, columns=["doc_id", "piece", "slot", "shard", "byte_offset", "n_tokens", "ids_crc32"])

    numbered = saved.df.join(F.broadcast(starts), "task").select((F.col("before") + F.col("number")).alias("number"), "ids", "doc_ids",
                                                                 "pieces", "starts")
    index = SavedTable(
        _by_shard(numbered, lambda numbers: slots(numbers, total, key), shard_sequences)
        .repartition(max(1, math.ceil(total / shard_sequences)), "shard").groupBy("shard")
        .applyInPandas(write, f"doc_id {id_type}, piece int, slot long, shard int, byte_offset long, n_tokens int, ids_crc32 long"))
    saved.drop()
    return index.df


def read_slots(path: str, start: int, count: int, length: int = 512) -> np.ndarray:
    """Sequences ``start`` to ``start + count`` of one shard file, read with one seek."""
    with open(path, "rb") as shard:
        shard.seek(2 * length * start)
        return np.frombuffer(shard.read(2 * length * count), "<u2").reshape(-1, length)
