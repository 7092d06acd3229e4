"""Text operators against brute force on small tables with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from pulseboard.llm import block_naming, components, fm_index, jobs, packing, quality, shuffling, simhash, suffix_array, tokens
from pulseboard.llm.common import digest_pair, one_per_id, texts
from pulseboard.llm.windows import Windows, anchored_runs, narrowed

SCHEMA = "doc_id long, text string, keep_id string, score string, shard string"


def invented_texts() -> list[str | None]:
    """Made-up documents: copies, near copies, shared passages, nothing at all and a very long one."""
    draw = random.Random(7)
    words = [f"w{i}é" if i % 9 == 0 else f"w{i}" for i in range(300)]
    write = lambda n: " ".join(draw.choices(words, k=n))
    passage, long_text = write(60), write(6000)
    out = [None, "", "", " ", "\t\n", "one", "two words", passage, passage.replace(" ", "\n\t"), write(34), write(35)]
    out += [write(20) + " " + passage + " " + write(20) for _ in range(6)]
    out += [write(120) for _ in range(20)] + [long_text, long_text + " end", "na " * 400, "a" * 900, "Ab 😀" * 200]
    base = write(400)
    return out + [base, base, base.upper(), base.replace("w7 ", "changed ")]


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, t, "x", None, "y") for i, t in enumerate(invented_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # One row is repeated and one has no id.
    return spark.createDataFrame([*rows, rows[9], (None, "no id", "x", None, "y")], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_ids_keep_the_largest_text(spark):
    df = spark.createDataFrame([(1, "a", "x"), (1, "b", "y"), (1, None, "z"), (2, None, "x")], "doc_id long, text string, source string")
    assert sorted(map(tuple, texts(df).collect())) == [(1, "b"), (2, "")]
    assert sorted(map(tuple, one_per_id(df).collect())) == [(1, "b", "y"), (2, None, "x")]


def clashing_digest(column, seed):
    """All blocks of one length clash under seed 0."""
    return [F.length(column), F.lit(0)] if seed == 0 else digest_pair(column, seed)


@pytest.mark.parametrize("digest", [digest_pair, clashing_digest])
def test_exact_duplicates(docs, rows, digest):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {i: (ids[0], len(ids), i == ids[0]) for ids in groups.values() for i in ids}
    got = block_naming.exact_duplicates(docs, block_chars=100, digest=digest).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want


def simple_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates(docs, rows):
    prints = {i: simple_fingerprint(text) for i, text, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == group


def test_links_reach_every_pair_within_two_bits(spark):
    draw = random.Random(3)
    seeds = [draw.getrandbits(64) for _ in range(20)]
    values = {s ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for s in seeds for _ in range(5)} | set(seeds)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for distance in (1, 2):
        got = {frozenset((r.a, r.b)) for r in simhash.links(df, distance).collect()}
        near = {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= distance}
        assert got <= near
        assert roots(got, signed) == roots(near, signed)


def roots(pairs, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in map(tuple, pairs):
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 1)]
    got = components.components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_shuffled_shards(docs, rows):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    dealt = shuffling.shuffled_shards(docs.dropDuplicates(), "doc_id", size, 3, bucket_bytes=20_000)
    got = dealt.collect()
    assert len(got) == len(rows) + 1 and len({r.bucket for r in got}) > 1
    assert Counter((r.doc_id, r.text) for r in got) == Counter([(r[0], r[1]) for r in rows] + [(None, "no id")])
    for shard in range(3):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert [tuple(r) for r in got] != sorted((tuple(r) for r in got), key=str)
    grown = dealt.select("shard", shuffling.shard_of(F.col("doc_id"), 4).alias("grown")).collect()
    assert all(r.grown in (r.shard, 3) for r in grown)


def test_shuffled_documents_are_written(spark, docs, rows, tmp_path, monkeypatch):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(jobs, "job_dir", lambda _, job: f"{tmp_path}/{job}")
    places = {(r.shard, r.slot): r.doc_id for r in jobs.shuffled_document_shards(spark, str(tmp_path)).collect()}
    found = {}
    for shard in range(jobs.SHARDS):
        files = sorted((tmp_path / "shuffled_shards" / f"shard={shard}").glob("bucket=*/*.parquet"))
        held = [r for file in files for r in pq.ParquetFile(file).read().to_pylist()]
        assert [r["slot"] for r in held] == list(range(len(held)))
        assert all(places[shard, r["slot"]] == r["doc_id"] for r in held)
        found |= {r["doc_id"]: r["text"] for r in held}
    assert found == {i: text or "" for i, text, *_ in rows} and len(places) == len(rows)


def cut(units, window, places):
    gone = np.zeros(len(units), bool)
    for at in range(len(units) - window + 1):
        if places[tuple(units[at:at + window])] > 1:
            gone[at:at + window] = True
    return gone


@pytest.mark.parametrize("passages", [1 << 12, 1])
@pytest.mark.parametrize("operator, split, join, window", [
    (fm_index.without_repeated_words, lambda t: t.encode().split(), b" ".join, 35),
    (suffix_array.without_repeated_bytes, lambda t: list(t.encode()), bytes, 200),
])
def test_repeats_are_removed(docs, rows, monkeypatch, operator, split, join, window, passages):
    monkeypatch.setattr("pulseboard.llm.windows.INDEX_PASSAGES", passages)
    units = {i: split(text or "") for i, text, *_ in rows}
    places = Counter(tuple(u[a:a + window]) for u in units.values() for a in range(len(u) - window + 1))
    got = {r.doc_id: r for r in operator(docs).collect()}
    assert len(got) == len(rows)
    for i, u in units.items():
        gone = cut(u, window, places)
        want = (join([x for x, g in zip(u, gone) if not g]), len(u), int(gone.sum()))
        assert (bytes(got[i].kept), got[i].n_units, got[i].n_removed) == want
        assert got[i].n_spans == int((np.diff(gone, prepend=False) & gone).sum())


def test_equal_windows_have_equal_anchors_across_pieces(monkeypatch):
    monkeypatch.setattr("pulseboard.llm.windows.PIECE", 50)
    kind, text = Windows(False, 20, 5), "abcdefghijklmnopqrstuvwxyz" * 8 + "0123456789" * 9
    keys, firsts, counts = anchored_runs(text, kind)
    anchors = np.repeat(keys, counts)
    assert firsts.tolist() == (np.cumsum(counts) - counts).tolist() and len(anchors) == len(text) - 19
    by_window = defaultdict(set)
    for at, anchor in enumerate(anchors):
        by_window[text[at:at + 20]].add(anchor)
    assert all(len(found) == 1 for found in by_window.values())


@pytest.mark.parametrize("width", [4, 1])
def test_narrowed_passages_keep_equal_windows_together(width):
    kind, keys, texts_of = Windows(False, 20, 5), defaultdict(set), defaultdict(set)
    draw = random.Random(3)
    phrase = "".join(draw.choices("abcdefgh", k=40))
    for text in ("".join(draw.choices("xyz", k=15)) + phrase + "".join(draw.choices("xyz", k=15)) for _ in range(50)):
        for _, first, count in zip(*anchored_runs(text, kind)):
            found = list(narrowed(text[first:first + count + 19].encode(), kind, width))
            assert [at for _, at, _ in found] == np.cumsum([0, *(len(t) - 19 for _, _, t in found)])[:-1].tolist()
            assert sum(len(t) - 19 for *_, t in found) == count
            for key, _, part in found:
                texts_of[key].add(part)
                for at in range(len(part) - 19):
                    keys[part[at:at + 20]].add(key)
    assert all(len(found) == 1 for found in keys.values())
    assert width > 1 or all(len(found) == 1 for found in texts_of.values())


def test_packing(docs, rows):
    path = tokens.vocabulary()
    counted = packing.token_counts(texts(docs), path)
    ids = {i: [*tokens.token_ids(text or "", path), 0] for i, text, *_ in rows}
    crcs = {r.doc_id: r.crcs for r in counted.collect()}
    placed = packing.packed(counted, capacity=2048, group_documents=20).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert zlib.crc32(np.array(piece, "<u4").tobytes()) == crcs[r.doc_id][r.piece]
        pieces[r.doc_id] += piece
        assert r.piece == 0 or r.length == 2048
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces == ids
    for filled in sequences.values():
        end = 0
        for offset, length in sorted(filled):
            assert offset == end
            end += length
        assert end <= 2048


def test_crossover_keeps_every_document_once():
    random_ = np.random.default_rng(0)
    sizes = random_.integers(200, 900, 300)
    pack = lambda order: packing.best_fit(sizes, order, np.full(300, -1), 2048)
    a, b = pack(np.argsort(-sizes)), pack(random_.permutation(300))
    child = packing.crossover(sizes, a, b, 2048, random_)
    assert child.min() == 0 and np.bincount(child, weights=sizes).max() <= 2048
    best = packing.evolve(sizes, [b], 2048, random_)
    assert best.max() <= min(a.max(), b.max())


def test_token_ids_equal_the_tokenizers_library(rows):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in [*(r[1] or "" for r in rows), "a <|endoftext|> b", "\r\n  x 　y​ 12٣½ I'LL it's 中文字 \x00\x7f ' 's"]:
        assert tokens.token_ids(text, tokens.vocabulary()) == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("space", [" ", "\t", "\n", " \n\u3000"])
def test_long_white_space_is_encoded(space):
    """Over a million characters of white space at the start, in the middle and at the end of made-up texts."""
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    run = space * (1_200_000 // len(space))
    for text in (run, run + "end", f"start {run}", f"a{run}b {run}, c", f"x{run}<|endoftext|>{run}"):
        assert tokens.token_ids(text, tokens.vocabulary()) == reference.encode(text, add_special_tokens=False).ids


def test_quality_scores_on_held_out_rows(spark):
    draw = random.Random(5)
    good, bad = [f"word{i}" for i in range(200)], [f"junk{i}" for i in range(200)]
    # Made-up texts: good ones use one set of words, bad ones mostly the other.
    made = [(i, " ".join(draw.choices(bad if i % 3 == 0 else good, k=40) + draw.choices(good, k=5)), int(i % 3 > 0)) for i in range(900)]
    df = spark.createDataFrame([*made, (900, "", None), (901, None, None)], "doc_id long, text string, label int")
    model = quality.fit(texts(df), df.filter("doc_id < 600").select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in quality.scored(df, model).collect()}
    assert np.mean([(scores[i] > 0.5) == bool(label) for i, _, label in made[600:]]) > 0.97
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1


def test_quality_without_labels_is_undecided(spark, docs, none):
    model = quality.fit(texts(docs), spark.createDataFrame([(0, None), (-1, 1)], "doc_id long, label int"))
    assert not model.trained and {r.score for r in quality.scored(docs, model).collect()} == {0.5}
    assert quality.scored(none, quality.fit(texts(none), none.selectExpr("doc_id", "0 AS label"))).count() == 0


def test_empty_tables(none):
    assert block_naming.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert suffix_array.without_repeated_bytes(none).count() == 0
    assert fm_index.without_repeated_words(none).count() == 0
    assert shuffling.shuffled_shards(none, "doc_id", F.lit(1), 3).count() == 0
    assert packing.packed(packing.token_counts(texts(none), tokens.vocabulary())).count() == 0
