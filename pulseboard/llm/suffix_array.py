"""Removing repeated byte strings with suffix arrays built by bucket-pointer refinement."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from pulseboard.llm.common import texts
from pulseboard.llm.windows import Windows, repeated_spans, without_spans


def suffix_buckets(symbols: np.ndarray, depth: int, room: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by their first ``depth`` symbols: their order, and each suffix's bucket.

    A bucket's identifier is the place of its first suffix in the order. Buckets start as
    groups of equal q-grams. Each is then refined by sorting its suffixes on the bucket
    identifiers found further on in the text, which earlier refinements have already made
    finer, so the compared length doubles every time. Symbols are small integers from 0, and
    the text is taken to end in smaller ones. With ``room``, the symbols that count from each
    place on, suffixes are refined no further than that, and only buckets of those with room
    for ``depth`` are complete.
    """
    n = len(symbols)
    place = max(1, n.bit_length())
    width = int(symbols.max(initial=0) + 1).bit_length()
    q = min(depth, max(1, (63 - place) // width))
    grams = np.zeros(n + q, np.uint64)
    grams[:n] = symbols + 1
    packed = grams[:n].copy()
    for i in range(1, q):
        packed = packed << np.uint64(width) | grams[i:n + i]
    low = np.uint64((1 << place) - 1)
    ranked = np.sort(packed << np.uint64(place) | np.arange(n, dtype=np.uint64))
    order = (ranked & low).astype(np.int64)
    # The end of the text has identifier 0, so those of suffixes are kept one higher.
    bucket = np.zeros(n + 1, np.int64)
    fresh = np.diff(ranked >> np.uint64(place), prepend=np.uint64(2**64 - 1)) != 0
    heads = np.flatnonzero(fresh)
    bucket[order] = np.repeat(heads, np.diff(heads, append=n)) + 1
    open_ = np.flatnonzero(np.repeat(np.diff(heads, append=n) > 1, np.diff(heads, append=n)))
    length = q
    while length < depth and len(open_):
        step = min(length, depth - length)
        if room is not None:
            open_ = open_[room[order[open_]] >= length + step]
        suffixes = order[open_]
        old, later = bucket[suffixes], bucket[np.minimum(suffixes + step, n)]
        if 3 * place < 64:
            key = np.sort(old.astype(np.uint64) << np.uint64(2 * place) | later.astype(np.uint64) << np.uint64(place)
                          | np.arange(len(old), dtype=np.uint64))
            by = (key & low).astype(np.int64)
        else:
            by = np.lexsort((later, old))
        suffixes, old, later = suffixes[by], old[by], later[by]
        order[open_] = suffixes
        fresh = np.ones(len(by), bool)
        fresh[1:] = (np.diff(old) != 0) | (np.diff(later) != 0)
        heads = np.flatnonzero(fresh)
        sizes = np.diff(heads, append=len(by))
        bucket[suffixes] = np.repeat(open_[heads], sizes) + 1
        open_ = open_[np.repeat(sizes > 1, sizes)]
        length += step
    return order, bucket[:n] - 1


def joined(passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages of symbols from 1 in one text with a 0 after each; the passage of each place; where they start."""
    sizes = np.array([len(p) + 1 for p in passages])
    text = np.zeros(sizes.sum(), np.int64)
    owner = np.repeat(np.arange(len(passages)), sizes)
    starts = np.cumsum(sizes) - sizes
    inside = np.ones(len(text), bool)
    inside[starts + sizes - 1] = False
    text[inside] = np.concatenate(passages)
    return text, owner, starts


def covered(repeated: np.ndarray, window: int, owner: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal spans covered by windows that start at ``repeated`` places: passage, begin and end in it."""
    change = np.bincount(repeated, minlength=len(owner) + 1) - np.bincount(repeated + window, minlength=len(owner) + 1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).reshape(-1, 2)
    passage = owner[edges[:, 0]]
    return passage, edges[:, 0] - starts[passage], edges[:, 1] - starts[passage]


def repeated_bytes(window: int):
    """An index that finds repeated strings of ``window`` bytes among passages."""
    def find(passages: list[bytes], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text, owner, starts = joined([np.frombuffer(p, np.uint8).astype(np.int64) + 1 for p in passages])
        room = (starts + np.array([len(p) for p in passages]))[owner] - np.arange(len(text))
        _, bucket = suffix_buckets(text, window, room)
        whole = room >= window
        occurrences = np.bincount(bucket[whole], weights=copies[owner[whole]], minlength=len(text))
        return covered(np.flatnonzero(whole & (occurrences[bucket] > 1)), window, owner, starts)

    return find


def without_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 200,
                           anchor: int = 48, whole_characters: bool = False) -> DataFrame:
    """Every document without the bytes covered by a ``window``-byte string that also starts elsewhere.

    Returns (doc_id, kept, n_units, n_removed, n_spans), where ``kept`` is what is left of
    the UTF-8 text and spans are maximal removed runs. All occurrences go, the first too.
    Nulls, repeated ids and empty tables are treated as in ``texts``. ``anchor`` sets the
    length of the strings by which windows are brought together; it does not change the result.
    With ``whole_characters``, ``kept`` has no remains of characters that a cut split.
    """
    kind, plain = Windows(False, window, min(anchor, window)), texts(docs, id_col, text_col)
    return without_spans(plain, repeated_spans(plain, kind, repeated_bytes(window)), kind, whole_characters)
