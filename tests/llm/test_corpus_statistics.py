"""Fingerprints by term sets, importance resampling and vocabulary divergence against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from pulseboard.llm import divergence, resampling, term_sets

SCHEMA = "doc_id long, text string, lang string, source string, rank string, score string, term string"


def invented_documents() -> list[tuple]:
    """Made-up documents in two languages, with copies, nulls, empty texts and very long terms."""
    draw = random.Random(3)
    words = [f"{draw.choice(['the', 'Käse', 'abcdefgh', 'ninechars', 'x' * 17, 'Y' * 40, 'mid'])}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    texts = [None, "", "  ,;", "one", "One ONE one", "é" * 300, "a1b2 c3"]
    texts += [" ".join(draw.choices(words, k=draw.randint(5, 90))) for _ in range(90)]
    texts += [texts[-1], texts[-1], " ".join(draw.choices(words, k=4000)), "word " * 30]
    return [(i * 2, t, draw.choice(["en", "en", "de", None]), draw.choice(["web", "web", "books", "news", None]), "r", "s", "t")
            for i, t in enumerate(texts)] + [(999, "lonely", "fi", "web", "r", "s", "t")]


@pytest.fixture(scope="module")
def rows():
    return invented_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lexicon_keeps_the_band_and_deals_subsets(docs, rows):
    counts = Counter(t for r in rows for t in set(re.findall(r"[^\W_]+", (r[1] or "").lower())))
    found = term_sets.lexicon(docs, band=(1.0, 3.0)).collect()
    assert {r.term for r in found} == {t for t, n in counts.items() if 1.0 <= math.log(len(rows) / n) <= 3.0}
    sizes = Counter(k for r in found for k in r.subsets)
    assert sum(sizes[k] for k in range(0, 64, 8)) > 2 * sum(sizes[k] for k in range(2, 64, 8)) > 0


def test_fingerprints_depend_on_the_lexicon_terms_in_each_subset(docs, rows, none):
    lexicon = term_sets.lexicon(docs, band=(1.0, 3.0)).cache()
    subsets = {r.term: r.subsets for r in lexicon.collect()}
    prints = {r.doc_id: r.fingerprint for r in term_sets.fingerprints(docs, lexicon, ["doc_id"]).collect()}
    assert len(prints) == len(rows)
    seen = {}
    for doc_id, text, *_ in rows:
        inside = defaultdict(set)
        for term in set(re.findall(r"[^\W_]+", (text or "").lower())):
            for k in subsets.get(term, []):
                inside[k].add(term)
        assert [h >> 32 for h in prints[doc_id]] == sorted(inside)
        for h in prints[doc_id]:
            assert seen.setdefault(frozenset(inside[h >> 32]), h & 0xFFFFFFFF) == h & 0xFFFFFFFF
    assert len(set(seen.values())) == len(seen) > 100
    assert term_sets.fingerprints(none, term_sets.lexicon(none), ["doc_id"]).count() == 0


def test_likeness(spark):
    df = spark.createDataFrame([([1 << 32 | 7, 2 << 32 | 5], [1 << 32 | 7, 2 << 32 | 4, 3 << 32 | 5]), ([], [])], "a array<long>, b array<long>")
    assert [r[0] for r in df.select(term_sets.likeness(df.a, df.b)).collect()] == [1 / 3, 1.0]
    assert df.select(term_sets.as_text(df.a)).first()[0] == "01000000070200000005"


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("share", [5, 60, 100])
def test_resampling(spark, docs, rows, share):
    target = spark.createDataFrame([("the theaa mid",), (None,), ("Käse " * 9,)], "text string")
    count = lambda texts: Counter(b for t in texts for b in runs(t)[1])
    s, t = count(r[1] for r in rows), count(["the theaa mid", "Käse " * 9])
    S, T = sum(s.values()), sum(t.values())
    want = {}
    for doc_id, text, *_ in rows:
        words, buckets = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        want[doc_id] = [words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((-w[3], doc_id) for doc_id, w in want.items() if w[0] >= 20)
    for rank, (_, doc_id) in enumerate(able[:share * len(able) // 100], 1):
        want[doc_id][4] = rank
    got = resampling.drawn(resampling.scored(docs, target), share, min_words=20)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert {r[0]: list(r[1:]) for r in got.collect()} == want


def test_draws_settle_equal_scores_by_id(spark, none):
    scores = [(i, 20, 0, 0, [7, 7, 7, 3, -9][i % 5]) for i in range(-40, 60)]
    df = spark.createDataFrame(scores, "doc_id long, n_words int, n_features long, weight long, score long").repartition(4)
    for share in (0, 1, 33, 60, 61, 99):
        order = sorted(scores, key=lambda r: (-r[4], r[0]))[:share]
        got = resampling.drawn(df, share, min_words=20).filter("rank IS NOT NULL").collect()
        assert {r["rank"]: r["doc_id"] for r in got} == {i: r[0] for i, r in enumerate(order, 1)}
    assert resampling.drawn(resampling.scored(none, none), 50, 20).count() == 0


def compared(rows, min_docs, top):
    """What ``source_divergence`` returns, with plain loops."""
    uses, in_docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [t.translate({c: c + 32 for c in range(65, 91)}) for t in found]
        uses[lang, source].update(found)
        in_docs[lang].update(set(found))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        share = lambda c: {t: 1 + 1_000_000_000 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        p = {s: share(uses[lang, s]) for s in names}
        q = share(sum((uses[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in names - {s}]
            terms = [(apart(p[s][t], q[t]), t) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, items, last in (("pair", pairs, None), ("term", terms, top)):
                for rank, (value, item) in enumerate(sorted(items, key=lambda i: (-i[0], i[1].encode()))[:last], 1):
                    out.add((lang, s, part, item, value, rank))
    return out


@pytest.mark.parametrize("chunk", [1 << 24, 500])
def test_source_divergence(docs, rows, none, chunk, monkeypatch):
    monkeypatch.setattr(divergence, "CHUNK", chunk)
    got = divergence.source_divergence(docs, min_docs=3)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = list(map(tuple, got.collect()))
    assert len(got) == len(set(got)) and set(got) == compared(rows, 3, 10)
    assert divergence.source_divergence(none).count() == 0


def test_shares_stay_exact_for_counts_beyond_long_products(spark):
    df = spark.createDataFrame([(5 * 10**12, 7 * 10**13, 10**6)], "n long, total long, terms long")
    assert df.selectExpr(divergence._share("n", "total", "terms")).first()[0] == 1 + 10**9 * (5 * 10**12 + 2) // (7 * 10**13 + 2 * 10**6)
