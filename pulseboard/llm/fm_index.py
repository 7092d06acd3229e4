"""Removing repeated word sequences with compressed FM-indexes searched backwards.

An index holds the Burrows-Wheeler transform of its passages in a wavelet tree of packed
bits. Streamed passages are matched from right to left: each step extends a match by one
word and narrows the range of suffixes that start with it. A match is given up once fewer
than two occurrences are left, which tells how far left a repeat reaches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pulseboard.llm.common import texts
from pulseboard.llm.suffix_array import covered, joined, suffix_buckets
from pulseboard.llm.windows import Windows, repeated_spans, without_spans


class WaveletTree:
    """Counts of any symbol before any place of a sequence, from one row of bits per binary digit."""

    def __init__(self, symbols: np.ndarray):
        self.digits = range(max(1, int(symbols.max(initial=0)).bit_length()) - 1, -1, -1)
        self.bits, self.before, self.zeros = [], [], []
        for digit in self.digits:
            ones = (symbols >> digit & 1).astype(bool)
            words = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view("<u8")
            self.bits.append(words)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))
            self.zeros.append(len(ones) - int(ones.sum()))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the symbols before ``places`` end in the tree's last row; minus the same for place 0 it is their count."""
        for digit, words, before, zeros in zip(self.digits, self.bits, self.before, self.zeros):
            word = places >> 6
            inside = words[word] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[word] + np.bitwise_count(inside)
            places = np.where(symbols >> digit & 1, zeros + ones, places - ones)
        return places


class FMIndex:
    """Backward search in a text of symbols; matches may be up to ``depth`` symbols long.

    ``weight`` says how many occurrences each place of the text stands for.
    """

    def __init__(self, text: np.ndarray, weight: np.ndarray, depth: int):
        order, _ = suffix_buckets(text, depth)
        self.size = len(text)
        self.tree = WaveletTree(text[order - 1])
        self.weights = np.concatenate([[0], np.cumsum(weight[order])])
        counts = np.bincount(text)
        every = np.arange(len(counts))
        self.first = np.cumsum(counts) - counts - self.tree.descend(every, np.zeros_like(every))

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the matches with one more symbol on their left."""
        both = np.concatenate([symbols, symbols])
        ends = self.first[both] + self.tree.descend(both, np.concatenate([low, high]))
        return ends[:len(symbols)], ends[len(symbols):]

    def occurrences(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return self.weights[high] - self.weights[low]


def repeated_windows(index: FMIndex, text: np.ndarray, first: np.ndarray, last: np.ndarray, window: int) -> np.ndarray:
    """Places between each ``first`` and ``last`` where a window starts that occurs at least twice.

    All passages are searched in step. A search covers either the open windows of a passage
    as one long match or, after that failed, the leftmost of them alone; where a match
    breaks, all windows across the break are settled at once.
    """
    change = np.zeros(len(text) + 1, np.int64)
    first, last = first.copy(), last.copy()
    wide = np.ones(len(first), bool)
    lane = np.flatnonzero(first <= last)
    at = last + window
    low, high = np.zeros(len(first), np.int64), np.full(len(first), index.size)
    while len(lane):
        at[lane] -= 1
        low[lane], high[lane] = index.extend(text[at[lane]], low[lane], high[lane])
        broken = index.occurrences(low[lane], high[lane]) < 2
        ended = broken | (at[lane] == first[lane])
        done, broken = lane[ended], broken[ended]
        if not len(done):
            continue
        for some, start, stop in (
            # A whole match: all its windows repeat. A broken one: those right of the break do.
            (wide[done] & ~broken, first[done], last[done] + 1),
            (wide[done] & broken, at[done] + 1, last[done] + 1),
            (~wide[done] & ~broken, first[done], first[done] + 1),
        ):
            some = some & (start < stop)
            np.add.at(change, start[some], 1)
            np.add.at(change, stop[some], -1)
        was_wide = wide[done]
        last[done] = np.where(was_wide, np.where(broken, np.minimum(at[done], last[done] - 1), first[done] - 1), last[done])
        first[done] = np.where(was_wide, first[done], np.where(broken, at[done], first[done]) + 1)
        # A window found alone may be the start of a longer repeat.
        wide[done] = ~was_wide & ~broken
        at[done] = np.where(wide[done], last[done], first[done]) + window
        low[done], high[done] = 0, index.size
        lane = lane[first[lane] <= last[lane]]
    return np.flatnonzero(np.cumsum(change)[:-1] > 0)


def repeated_words(window: int):
    """An index that finds repeated sequences of ``window`` words among passages."""
    def find(passages: list[bytes], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = [p.split(b" ") for p in passages]
        sizes = np.array([len(w) for w in words])
        codes = pd.factorize(np.array([w for passage in words for w in passage], dtype=object))[0] + 1
        text, owner, starts = joined(np.split(codes, np.cumsum(sizes)[:-1]))
        index = FMIndex(text, copies[owner], int(sizes.max()) + 1)
        return covered(repeated_windows(index, text, starts, starts + sizes - window, window), window, owner, starts)

    return find


def without_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35,
                           anchor: int = 10) -> DataFrame:
    """Every document without the words covered by a ``window``-word sequence that also starts elsewhere.

    Words are runs of anything but ASCII white space, and those that stay are joined by one
    space. Returns (doc_id, kept, n_units, n_removed, n_spans). All occurrences go, the first
    too. Nulls, repeated ids and empty tables are treated as in ``texts``. ``anchor`` sets the
    number of words by which windows are brought together; it does not change the result.
    """
    kind, plain = Windows(True, window, min(anchor, window)), texts(docs, id_col, text_col)
    return without_spans(plain, repeated_spans(plain, kind, repeated_words(window)), kind)
