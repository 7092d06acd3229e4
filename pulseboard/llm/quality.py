"""A quality classifier on word vectors learnt by random indexing.

Every word gets a fixed random vector with few non-zero places. A word's meaning vector is
the sum of the random vectors of the words around it, over all documents. Words share a
fixed number of hashed places, so the table of vectors has one size for any corpus and no
word is left out. A document is the weighted mean of its words' vectors, and a network of
two layers turns that into a probability, calibrated by a temperature on rows kept aside.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 15
SIZE = 64
NON_ZERO = 2
AROUND = 2
# Rows of the vector table that are summed together, and words counted at one time.
BLOCK = 256
CHUNK = 1 << 20
# Runs of letters, and runs of anything else but white space.
TOKEN = re.compile(rb"[A-Za-z\x80-\xff]+|[^A-Za-z\x80-\xff\s]+")


class Places(dict):
    """The hashed place of each word, from 1; place 0 stands between documents."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = 1 + zlib.crc32(word) % (WORDS - 1)
        return place

    def of(self, text: str) -> np.ndarray:
        return np.array([self[word] for word in TOKEN.findall(text.encode())], dtype=np.int32)


def random_vectors(seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The non-zero places of every word's random vector and the signs there."""
    random = np.random.default_rng(seed)
    signs = random.choice([-1.0, 1.0], (WORDS, NON_ZERO))
    signs[0] = 0
    return random.integers(0, SIZE, (WORDS, NON_ZERO)), signs


def word_vectors(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """Meaning vectors of all places over all of ``docs``, with each place's count in the last column.

    Tasks sum their own words first; what reaches the driver is one table of fixed size.
    """
    def gather(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dims, signs = random_vectors(seed)
        table, places = np.zeros((WORDS, SIZE + 1)), Places()
        gap = np.zeros(AROUND, np.int32)

        def add(words: list[np.ndarray]) -> None:
            row = np.concatenate(words)
            table[:, SIZE] += np.bincount(row, minlength=WORDS)
            for step in range(1, AROUND + 1):
                for word, near in ((row[step:], row[:-step]), (row[:-step], row[step:])):
                    for k in range(NON_ZERO):
                        cells = word.astype(np.int64) * SIZE + dims[near, k]
                        table[:, :SIZE] += np.bincount(cells, signs[near, k], WORDS * SIZE).reshape(WORDS, SIZE)

        held, size = [], 0
        for part in parts:
            for text in part["text"]:
                held += [places.of(text), gap]
                size += len(held[-2])
                if size >= CHUNK:
                    add(held)
                    held, size = [], 0
        if held:
            add(held)
        blocks = table.astype(np.float32).reshape(-1, BLOCK * (SIZE + 1))
        seen = np.flatnonzero(blocks.any(axis=1))
        yield pd.DataFrame({"block": seen, "sums": [blocks[b].tobytes() for b in seen]})

    def total(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for part in parts:
            for block, data in zip(part["block"], part["sums"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(data, np.float32).astype(np.float64)
        yield pd.DataFrame({"block": list(sums), "sums": [s.astype(np.float32).tobytes() for s in sums.values()]})

    schema = "block int, sums binary"
    rows = docs.select("text").mapInPandas(gather, schema).repartition("block").mapInPandas(total, schema).collect()
    table = np.zeros((WORDS // BLOCK, BLOCK * (SIZE + 1)), np.float32)
    for row in rows:
        table[row["block"]] = np.frombuffer(row["sums"], np.float32)
    return table.reshape(WORDS, SIZE + 1)


@dataclass
class Model:
    """Word vectors with their weights, and the network on top of their mean."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    @property
    def trained(self) -> bool:
        """Whether there were labels to learn from; without, every score is 0.5."""
        return bool(self.layers)

    def pooled(self, places: np.ndarray) -> np.ndarray:
        """Mean vector of a document's words; zero without words."""
        total = sum((self.vectors[places[i:i + CHUNK]].sum(0, dtype=np.float64) for i in range(0, len(places), CHUNK)),
                    np.zeros(SIZE + 1))
        return total[:SIZE] / max(total[SIZE], 1e-9)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        if not self.trained:
            return np.zeros(len(pooled))
        first, bias, second, offset = self.layers
        hidden = np.maximum((pooled - self.centre) / self.scale @ first + bias, 0)
        return (hidden @ second + offset)[:, 0] / self.temperature

    def scores(self, texts: pd.Series, places: Places) -> np.ndarray:
        pooled = np.array([self.pooled(places.of(text)) for text in texts]).reshape(-1, SIZE)
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled), -50, 50)))


def weighted_vectors(table: np.ndarray) -> np.ndarray:
    """Unit meaning vectors times a weight that falls with a word's frequency; the weight is the last column."""
    counts = table[:, SIZE:]
    length = np.linalg.norm(table[:, :SIZE], axis=1, keepdims=True)
    weight = 1e-3 / (1e-3 + counts / max(counts.sum(), 1))
    return np.hstack([table[:, :SIZE] / np.maximum(length, 1e-9) * weight, weight]).astype(np.float32)


def train_network(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, hidden: int = 32, steps: int = 1500,
                  seed: int = 0) -> Model:
    """Two layers fitted by Adam on four fifths of the rows, and a temperature fitted on the rest."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(x))
    aside, used = order[:len(x) // 5], order[len(x) // 5:]
    model = Model(vectors, x[used].mean(0), x[used].std(0) + 1e-6,
                  [random.normal(0, SIZE ** -0.5, (SIZE, hidden)), np.zeros(hidden),
                   random.normal(0, hidden ** -0.5, (hidden, 1)), np.zeros(1)])
    mean, spread = [[np.zeros_like(w) for w in model.layers] for _ in range(2)]
    for step in range(1, steps + 1):
        rows = used[random.integers(0, len(used), 256)]
        inputs = (x[rows] - model.centre) / model.scale
        first, bias, second, offset = model.layers
        active = np.maximum(inputs @ first + bias, 0)
        error = (1 / (1 + np.exp(-np.clip(active @ second + offset, -50, 50))) - y[rows, None]) / len(rows)
        back = error @ second.T * (active > 0)
        slopes = [inputs.T @ back + 1e-4 * first, back.sum(0), active.T @ error + 1e-4 * second, error.sum(0)]
        for w, m, s, g in zip(model.layers, mean, spread, slopes):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    if len(aside):
        raw, truth = model.logits(x[aside]), y[aside]
        choices = np.geomspace(0.25, 8, 60)
        losses = [np.mean(np.logaddexp(0, raw / t) - truth * raw / t) for t in choices]
        model.temperature = float(choices[int(np.argmin(losses))])
    return model


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, seed: int = 0) -> Model:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    Word vectors come from all documents, the network from at most ``max_labelled`` labelled
    ones, picked by a hash of their id. Labels that are null or have no document are ignored.
    Without any other the model is not ``trained`` and gives every text 0.5.
    """
    vectors = weighted_vectors(word_vectors(docs, seed))
    sample = (labels.filter("label IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(max_labelled))
    pool = Model(vectors, np.zeros(SIZE), np.ones(SIZE), [])

    def features(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = Places()
        for part in parts:
            yield pd.DataFrame({"doc_id": part["doc_id"], "label": part["label"],
                                "x": [pool.pooled(places.of(text)) for text in part["text"]]})

    # The sample has a fixed bound, so it can be sent to every task.
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = (docs.join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text")
            .mapInPandas(features, f"doc_id {id_type}, label int, x array<double>").orderBy("doc_id").collect())
    if not rows:
        return pool
    return train_network(np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows], float), vectors, seed=seed)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``score``, the probability that a document has label 1.

    Needs a ``text`` column; null counts as empty, and a document without words gets the
    score of the zero vector. An existing ``score`` column is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        places = Places()
        for part in parts:
            yield pd.Series(sent.value.scores(part, places))

    return docs.withColumn("score", score(F.coalesce("text", F.lit(""))))
