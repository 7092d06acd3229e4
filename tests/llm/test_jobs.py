"""What the ready-made text jobs return, column by column, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from pulseboard.llm import jobs, tokens


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: no text, copies, a near copy and a passage that three documents share."""
    draw = random.Random(11)
    write = lambda n: " ".join(f"é{draw.randrange(900)}x" for _ in range(n))
    passage, copied = write(60), write(80)
    found = [None, "", " \t", "One", copied, copied.replace(" ", "\n "), copied.upper(), write(200)]
    found += [f"{write(30)} {passage} {write(30)}" for _ in range(3)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(enumerate(found, 5)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder, {i: text or "" for i, text in enumerate(found, 5)}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_exact_duplicate_columns(spark, corpus):
    folder, texts = corpus
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text) for i, text in texts.items()}
    sizes = Counter(plain.values())
    keep = {text: min(i for i in plain if plain[i] == text) for text in sizes}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in jobs.exact_duplicate_groups(spark, folder).collect()}
    assert got == {i: (keep[t], sizes[t], keep[t] == i, sha256(t.encode())) for i, t in plain.items()}


def test_fingerprint_column(spark, corpus):
    folder, texts = corpus

    def fingerprint(text: str) -> str:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"

    got = {r.doc_id: r.fingerprint for r in jobs.near_duplicate_groups(spark, folder).collect()}
    assert got == {i: fingerprint(text) for i, text in texts.items()}


@pytest.mark.parametrize("job, split, join, window, size", [
    (jobs.repeated_words_removed, lambda t: re.findall(rb"[^\x20\x09-\x0D]+", t), b" ".join, 35, "n_words"),
    (jobs.repeated_bytes_removed, lambda t: [t[i:i + 1] for i in range(len(t))], b"".join, 200, "n_bytes"),
])
def test_repeats_removed_columns(spark, corpus, job, split, join, window, size):
    folder, texts = corpus
    units = {i: split(text.encode()) for i, text in texts.items()}
    seen = Counter(tuple(u[at:at + window]) for u in units.values() for at in range(len(u) - window + 1))
    want = {}
    for i, u in units.items():
        covered = {at + k for at in range(len(u) - window + 1) if seen[tuple(u[at:at + window])] > 1 for k in range(window)}
        want[i] = (len(u), len(covered), sha256(join([x for at, x in enumerate(u) if at not in covered])))
    assert any(removed for _, removed, _ in want.values())
    assert {r.doc_id: (r[size], r.n_removed, r.kept_sha256) for r in job(spark, folder).collect()} == want


def test_packed_columns(spark, corpus):
    folder, texts = corpus
    ids = {i: [*tokens.token_ids(text, tokens.vocabulary()), 0] for i, text in texts.items()}
    got = jobs.packed_sequences(spark, folder).collect()
    assert {r.doc_id for r in got} == set(ids)
    for r in got:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert (len(part), zlib.crc32(part.tobytes())) == (r.length, r.ids_crc32)
    assert sum(r.length for r in got) == sum(map(len, ids.values()))
