"""SentencePiece spans, training-order shards and nearest vectors."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
import sentencepiece

from pulseboard.llm import nearest, pieces, tokens, training_order
from pulseboard.llm.common import texts

# Made-up texts with odd characters and white space.
TEXTS = ["", " ", "a", "  two  spaces ", "Ünï̈cöde ﬁne ½ Ⅳ", "tab\tand\nline\r\n", "😀😀 中文 한국어", "\x00\x01 ​", "▁mark ▁", "x" * 3000]


def test_pieces_equal_the_library_and_span_the_source():
    model = pieces.model_file()
    library, own = sentencepiece.SentencePieceProcessor(model_file=model), pieces.encoder(model)
    for text in TEXTS:
        ids, places = own.encode(text)
        assert ids == library.encode(text) and own.decode(ids) == library.decode(ids)
        data = text.encode()
        assert len(places) == len(ids) + 1 and places[-1] == len(data) and (np.diff(places) >= 0).all()
        for i, (a, b) in enumerate(zip(places, places[1:])):
            if i and not library.is_byte(ids[i]) and "▁" not in text:
                assert data[a:b].decode() == library.id_to_piece(ids[i]).replace("▁", " ")


def test_character_map_takes_the_longest_prefix():
    normaliser = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=False, escape_whitespaces=False, remove_extra_whitespaces=False)
    from sentencepiece import sentencepiece_model_pb2
    spec = sentencepiece_model_pb2.ModelProto.FromString(normaliser.serialized_model_proto()).normalizer_spec
    own = pieces.CharacterMap(spec.precompiled_charsmap)
    for text in ["ﬁne", "Über", "Ⅳ½", "ｱﾞ x", "plain", "ẹ́", "㌀"]:
        mapped, source = own.apply(text.encode())
        assert mapped.decode() == normaliser.normalize(text)
        assert len(source) == len(mapped) and source[0] == 0 and (np.diff(source) >= 0).all()


def test_encoded_documents(spark):
    df = spark.createDataFrame(list(enumerate([*TEXTS, None])), "doc_id long, text string")
    got = {r.doc_id: r for r in pieces.encoded(texts(df), pieces.model_file()).collect()}
    assert len(got) == len(TEXTS) + 1 and got[0].ids == [] and got[0].places == [0]
    assert all(got[i].places[-1] == len(t.encode()) for i, t in enumerate(TEXTS))


@pytest.mark.parametrize("size", [1, 2, 3, 100, 4097])
def test_slots_are_a_permutation(size):
    order = training_order.slots(np.arange(size), size, key=5)
    assert sorted(order.tolist()) == list(range(size))
    if size > 10:
        assert order.tolist() != training_order.slots(np.arange(size), size, key=6).tolist()


def test_shards_hold_every_token_once(spark, tmp_path):
    made = [(i, text * (1 + i)) for i, text in enumerate([*TEXTS, "some words here "])]
    df = spark.createDataFrame([*made, (99, None)], "doc_id long, text string").repartition(3)
    index = training_order.write_shards(texts(df), str(tmp_path / "out"), tokens.vocabulary(), length=16, shard_sequences=10).collect()
    assert {r.slot for r in index} == set(range(1 + max(r.slot for r in index)))
    found, tokens_in = {}, {}
    for r in sorted(index, key=lambda r: (r.doc_id, r.piece)):
        row = training_order.read_slots(str(tmp_path / "out" / f"shard-{r.shard:06d}.bin"), r.slot % 10, 1, length=16)[0]
        begin = r.byte_offset % 32 // 2
        assert r.byte_offset // 32 == r.slot % 10 and r.shard == r.slot // 10
        assert zlib.crc32(row[begin:begin + r.n_tokens].tobytes()) == r.ids_crc32
        assert r.piece == 0 or begin == 0
        found.setdefault(r.doc_id, []).extend(row[begin:begin + r.n_tokens].tolist())
        tokens_in[r.slot] = tokens_in.get(r.slot, 0) + r.n_tokens
    # Only the last sequence of each of the three tasks can have room left.
    assert max(tokens_in.values()) == 16 and sum(n < 16 for n in tokens_in.values()) <= 3
    assert found == {i: [*tokens.token_ids(t, tokens.vocabulary()), training_order.PADDING] for i, t in [*made, (99, "")]}
    none = training_order.write_shards(texts(df.limit(0)), str(tmp_path / "none"), tokens.vocabulary())
    assert none.count() == 0


def brute(vectors, k):
    out = set()
    for q, a in vectors.items():
        if q % 5 == 0:
            near = sorted((-float((np.array(a) * np.array(b)).sum()), v) for v, b in vectors.items() if v != q)[:k]
            out |= {(q, rank, v) for rank, (_, v) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("lengths", ["unit", "mixed"])
def test_nearest_vectors(spark, lengths):
    random = np.random.default_rng(2)
    rows = random.normal(size=(600, 24))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[100:400] = rows[100]
    if lengths == "mixed":
        rows *= random.uniform(0.5, 2, (600, 1)).repeat(24, 1)
    vectors = {i: row.tolist() for i, row in enumerate(rows)}
    odd = [(1000, None), (1005, [0.0] * 24), (1010, [float("nan")] * 24), (1015, [None] * 24), (None, rows[0].tolist()), (0, vectors[0])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"], r.vec_id) for r in nearest.nearest(df, lambda i: i % 5 == 0, k=10).collect()}
    want = brute(vectors, 10)
    assert len(found) == len(want)
    neighbours = lambda rows: {(q, v) for q, _, v in rows}
    assert len(neighbours(found) & neighbours(want)) >= 0.9 * len(want)


@pytest.mark.parametrize("lengths", ["one long", "spread", "spread and one long"])
def test_neighbours_are_found_whatever_the_lengths(spark, lengths):
    random = np.random.default_rng(3)
    rows = random.normal(size=(2000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    if lengths != "one long":
        rows *= random.lognormal(sigma=1, size=(2000, 1))
    if lengths != "spread":
        rows[7] *= 3 if lengths == "one long" else 1e4
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest.nearest(df, lambda i: i % 20 == 0).collect()}
    products = rows[::20] @ rows.T
    products[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    want = {(20 * q, v) for q, near in enumerate(np.argsort(-products, axis=1)[:, :20].tolist()) for v in near}
    recall = len(found & want) / len(want)
    assert len(found) == len(want) and recall >= 0.9, recall


def test_places_grow_with_the_table():
    counts = [nearest.places_for(n, 64).count for n in (100, 2_000, 50_000, 10**7, 10**10)]
    assert counts == [128, 128 * 4, 128 * 16, 128 * 128 * 2, 128 * 128 * 64]
    turned = list(np.random.default_rng(1).normal(size=(3, 5, 4)))
    near = [np.hstack([t, -t])[:, :n] for t, n in zip(turned, (8, 8, 2))]
    sums = (near[0][:, :, None, None] + near[1][:, None, :, None] + near[2][:, None, None, :]).reshape(5, -1)
    found = nearest.nearest_places(turned, (8, 8, 2), 10)
    assert [set(row) for row in found.tolist()] == [set(row) for row in np.argsort(-sums, axis=1)[:, :10].tolist()]


def test_few_vectors_are_all_found(spark):
    df = spark.createDataFrame([(i, [1.0, float(i), -float(i % 3)]) for i in range(8)], "vec_id long, embedding array<float>")
    got = nearest.nearest(df, lambda i: i % 5 == 0, tables=1, probes=1).collect()
    assert {(r.query_id, r.vec_id) for r in got} == {(q, v) for q in (0, 5) for v in range(8) if q != v}
    assert nearest.nearest(df.limit(0), lambda i: i % 5 == 0).count() == 0
