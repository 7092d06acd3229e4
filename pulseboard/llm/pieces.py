"""SentencePiece ids of whole texts, each piece traced back to bytes of the original.

Normalisation applies the longest entry of the model's compiled character map that starts
at each place, then the model's white-space rules, and keeps for every byte of the result
the place in the source it came from. The pieces partition the normalised text, so their
lengths give each piece's span there and, through that record, in the original.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

SPACE_MARK = "▁".encode()


class CharacterMap:
    """A compiled character map: a double-array trie of UTF-8 keys, then their zero-ended replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key that ``data`` has at ``start``."""
        found, node = None, self._children(self.units[0])
        for end in range(start, len(data)):
            node ^= data[end]
            unit = self.units[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= self._children(unit)
            if unit >> 8 & 1:
                found = end + 1 - start, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]

    @staticmethod
    def _children(unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)

    def apply(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The mapped text, and for each of its bytes the place of its source."""
        if not self.units:
            return data, np.arange(len(data))
        out, sources, at = [], [], 0
        while at < len(data):
            # Without an entry, one character stays as it is.
            lead = data[at]
            size = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            size, new = self.longest(data, at) or (size, data[at:at + size])
            out.append(new)
            sources.append(np.full(len(new), at))
            at += size
        return b"".join(out), np.concatenate(sources) if sources else np.arange(0)


class PieceEncoder:
    """Encoder of a model with byte fallback, which gives every piece a span of source bytes."""

    def __init__(self, model_file: str):
        with open(model_file, "rb") as f:
            model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
        self.rules = model.normalizer_spec
        if not (model.trainer_spec.byte_fallback and self.rules.escape_whitespaces):
            raise ValueError("only models with byte fallback and marked spaces give every piece a known length")
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in model.pieces])

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised UTF-8 text and the source place of each of its bytes, with the source's end last."""
        data = text.encode()
        mapped, source = self.map.apply(data)
        space = np.frombuffer(mapped, np.uint8) == 32
        if self.rules.remove_extra_whitespaces:
            keep = ~(space & np.concatenate([[True], space[:-1]])) if len(space) else space
            if keep.any() and space[last := np.flatnonzero(keep)[-1]]:
                keep[last] = False
            mapped, source, space = np.frombuffer(mapped, np.uint8)[keep].tobytes(), source[keep], space[keep]
        source = np.repeat(source, np.where(space, len(SPACE_MARK), 1))
        mapped = mapped.replace(b" ", SPACE_MARK)
        if self.rules.add_dummy_prefix and mapped:
            mapped, source = SPACE_MARK + mapped, np.concatenate([np.repeat(source[:1], len(SPACE_MARK)), source])
        return mapped, np.append(source, len(data))

    def encode(self, text: str) -> tuple[list[int], np.ndarray]:
        """Ids, and places in the UTF-8 text: piece i spans bytes places[i] to places[i + 1]."""
        ids = self.processor.encode(text)
        ends = np.cumsum(self.lengths[np.array(ids, dtype=np.int64)])
        normal, source = self.normalise(text)
        if (ends[-1] if ids else 0) != len(normal):
            raise ValueError("the pieces don't add up to the normalised text")
        return ids, source[np.concatenate([[0], ends])]

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


@cache
def encoder(model_file: str) -> PieceEncoder:
    """The encoder of a model file, built once per process."""
    return PieceEncoder(model_file)


def model_file(folder: str | None = None) -> str:
    """Path of the model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, places) of (doc_id, text); piece i spans bytes places[i] to places[i + 1] of the text.

    An empty text has no ids and the single place 0.
    """
    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            both = [encoder(model).encode(text) for text in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"], "ids": [b[0] for b in both], "places": [b[1] for b in both]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(batches, f"doc_id {id_type}, ids array<int>, places array<long>")


def round_trip_digests(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_tokens, n_bytes, ids_sha256, decoded_sha256): what encoding and decoding each text gives.

    ``n_bytes`` counts the source bytes that the pieces' spans cover. Digests are of the
    decimal ids joined by commas and of the decoded text. They are taken where the text is
    encoded, so that ids need not leave the task.
    """
    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                ids, places = encoder(model).encode(text)
                listed = str(ids)[1:-1].replace(" ", "")
                rows.append((doc_id, len(ids), int(places[-1] - places[0]), hashlib.sha256(listed.encode()).hexdigest(),
                             hashlib.sha256(encoder(model).decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "n_bytes", "ids_sha256", "decoded_sha256"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(batches, f"doc_id {id_type}, n_tokens long, n_bytes long, ids_sha256 string, decoded_sha256 string")
