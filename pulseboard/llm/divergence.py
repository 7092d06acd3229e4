"""How much the vocabulary of one source differs from that of others in its language.

Counting every term of a corpus is the costly part. Each task counts the terms of its texts
with numpy: a term of up to eight bytes is packed into one 64-bit number and one of up to
sixteen into two, which are put in order by radix sorting and counted in runs. Longer terms
are sorted as bytes, apart from the rest and by length, so that one very long term does not
widen all others. Spark adds up the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.common import SavedTable

# What each byte of a term becomes: A-Z lower-cased, a-z and all but ASCII as they are, 0 for separators.
LETTERS = np.zeros(256, np.uint8)
LETTERS[0x61:0x7B] = LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
LETTERS[0x80:] = np.arange(0x80, 0x100)
# Bytes of text that are counted together.
CHUNK = 16 << 20
SCALE = 1_000_000_000


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The order of rows by one or more unsigned 64-bit columns, the least significant first; equal rows stay in order."""
    order = np.arange(len(words[0]))
    for word in words:
        for shift in (0, 16, 32, 48):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                # A stable sort of 16-bit numbers is a radix sort in numpy.
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _packed(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each start as one number that sorts as they do."""
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)[starts].view(">u8").ravel().astype(np.uint64)
    kept = np.clip(sizes, 1, 8).astype(np.uint64)
    return eight & ~np.uint64(0) << (np.uint64(64) - np.uint64(8) * kept)


def located(texts: list[bytes], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one array of ``letters``, and the start, size and text of every run without a 0 in it."""
    data = letters[np.frombuffer(b"\0".join(texts) + bytes(1), np.uint8)]
    edges = np.flatnonzero(np.diff(data != 0, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    return data, starts, sizes, np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")


def term_counts(texts: list[bytes], groups: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """Group, term, occurrences and documents for every term in each group of texts.

    ``groups`` has a number for each text, in ascending order.
    """
    data, starts, sizes, owner = located(texts, LETTERS)
    data = np.concatenate([data, np.zeros(2 * int(sizes.max(initial=0)) + 16, np.uint8)])
    out = []
    width = 8
    while width // 2 < sizes.max(initial=0):
        some = np.flatnonzero((sizes <= width) & ((sizes > width // 2) | (width == 8)))
        begin, size, doc = starts[some], sizes[some], owner[some]
        if width == 8:
            columns = [_packed(data, begin, size)]
            order = radix_order(columns)
        elif width == 16:
            columns = [_packed(data, begin + 8, size - 8), _packed(data, begin, size)]
            order = radix_order(columns)
        else:
            rows = np.lib.stride_tricks.sliding_window_view(data, width)[begin]
            rows[np.arange(width) >= size[:, None]] = 0
            columns = [rows.view(f"S{width}").ravel()]
            order = np.argsort(columns[0], kind="stable")
        width *= 2
        if not len(some):
            continue
        doc = doc[order]
        group = groups[doc]
        changes = lambda column: np.concatenate([[True], column[1:] != column[:-1]])
        fresh = np.logical_or.reduce([changes(group), *[changes(c[order]) for c in columns]])
        heads = np.flatnonzero(fresh)
        first = order[heads]
        out.append((group[heads], [data[a:b].tobytes() for a, b in zip(begin[first], begin[first] + size[first])],
                    np.diff(heads, append=len(doc)), np.add.reduceat((fresh | changes(doc)).astype(np.int64), heads)))
    if not out:
        return np.zeros(0, np.int64), [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    group, term, n, docs = zip(*out)
    return np.concatenate(group), [t for some in term for t in some], np.concatenate(n), np.concatenate(docs)


def counted_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs) of all terms in ``docs`` (lang, source, text)."""
    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part = part.sort_values(["lang", "source"], ignore_index=True)
            names = part.groupby(["lang", "source"], sort=False).ngroup().to_numpy()
            texts = [text.encode() for text in part["text"]]
            chunk = np.cumsum([len(text) for text in texts]) // CHUNK
            cuts = [0, *np.flatnonzero(np.diff(chunk)) + 1, len(part)]
            for start, stop in zip(cuts, cuts[1:]):
                group, term, n, n_docs = term_counts(texts[start:stop], names[start:stop])
                if term:
                    first = np.searchsorted(names, group)
                    yield pd.DataFrame({"lang": part["lang"].to_numpy()[first], "source": part["source"].to_numpy()[first],
                                        "term": [t.decode() for t in term], "n": n, "n_docs": n_docs})

    counts = docs.select("lang", "source", "text").mapInPandas(batches, "lang string, source string, term string, n long, n_docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _share(n: str, total: str, terms: str) -> str:
    """SQL for a smoothed share in billionths; decimals keep it exact for any count."""
    return f"1 + (cast({SCALE} AS decimal(10, 0)) * ({n} + 2)) div ({total} + 2 * {terms})"


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})"


def _pair_sums(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): distances of all pairs of sources, summed over the terms that either has.

    The number of groups is bounded by the root of the result's size, so each task holds them
    all, and one sum for every pair; no pair of rows is ever built.
    """
    sources: dict[str, dict[str, int]] = {}
    for row in groups.select("lang", "source", "unseen").orderBy("lang", "source").collect():
        sources.setdefault(row["lang"], {})[row["source"]] = row["unseen"]

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for part in parts:
            for lang, rows in part.groupby("lang"):
                names, unseen = list(sources[lang]), np.array(list(sources[lang].values()))
                number = {name: i for i, name in enumerate(names)}
                total = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                apart = lambda p, q: (p - q) * (p - q) // (p + q)
                step = max(1, (1 << 22) // len(names))
                for at in range(0, len(rows), step):
                    uses = rows["uses"].iloc[at:at + step]
                    p = np.tile(unseen, (len(uses), 1))
                    for line, found in zip(p, uses):
                        line[[number[use["source"]] for use in found]] = [use["p"] for use in found]
                    for i in range(len(names)):
                        total[i] += apart(p, p[:, i:i + 1]).sum(0)
        for lang, total in sums.items():
            names = np.array(list(sources[lang]), object)
            for i, name in enumerate(names):
                yield pd.DataFrame({"lang": lang, "source": name, "item": names, "value": total[i]})

    rows = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("uses"))
    sums = rows.select("lang", "uses").mapInPandas(batches, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How far each source of a language is from every other, and the terms that set it apart.

    Needs lang, source and text; null counts as ''. Terms are runs of letters, with all
    characters but ASCII counted as letters, and only those in at least ``min_docs`` documents
    of a language are compared. Each has a smoothed share p of the terms in a source, in
    billionths, and two shares are (p - q)^2 / (p + q) apart. Returns (lang, source, part,
    item, value, rank): with part ``pair`` the summed distance to the source ``item``, with
    part ``term`` the ``top`` terms that the source uses more than its language does. An
    empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = SavedTable(counted_terms(docs).groupBy("lang", "term")
                      .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
                      .filter(F.col("n_docs") >= min_docs).drop("n_docs")).df
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    uses = kept.select("lang", "term", F.col("n").alias("lang_n"), F.explode("uses").alias("use")).select("*", "use.*").drop("use")
    groups = SavedTable(
        docs.select("lang", "source").distinct()
        .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["total", "lang_total", "terms"])
        .withColumn("unseen", F.expr(f"if(terms = 0, 1, {_share('0', 'total', 'greatest(terms, 1)')})"))).df
    shares = SavedTable(uses.join(groups, ["lang", "source"])
                        .select("lang", "source", "term", F.expr(_share("n", "total", "terms")).alias("p"),
                                F.expr(_share("lang_n", "lang_total", "terms")).alias("q"))).df
    terms = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                          F.expr(_distance("p", "q")).alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").filter("source <> item")
             .join(_pair_sums(shares, groups), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).filter(F.col("rank") <= top))
