"""A text quality classifier over learned subword embeddings.

Every word, pair of neighbouring words and character n-gram of a text has a hashed
id. Each id has a learned vector; a text is the average of its vectors, and a
softmax layer turns it into class probabilities. Vectors and layer are trained
together by stochastic gradient descent.

Because the layer is linear in the average, a trained model needs one number per
id to score a text: the id's share in the difference of the two classes.

A null or empty text has no ids and scores by the bias alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

import panelcast
from panelcast.session import ship_to_workers

BUCKET_BITS = 17
DIMENSIONS = 8
CHAR_NGRAMS = (3, 5)
EPOCHS = 4
LEARNING_RATE = 2.0
#: Training takes at most this many labelled documents, the first by a hash of their id.
MAX_TRAINING_DOCUMENTS = 6000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(64, 0x100000001B3, np.uint64))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _MIX) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def features(text: str | None) -> np.ndarray:
    """The ids of all words, word pairs and character n-grams of a whole text, repeats included."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.empty(0, np.int32)
    chars = data.astype(np.uint64) + np.uint64(1)
    found = []
    for n in CHAR_NGRAMS:
        if len(chars) >= n:
            last = len(chars) - n + 1
            found.append(_bucket(sum(chars[k:k + last] * _POWERS[k] for k in range(n)) + np.uint64(n)))
    inside = data > 32
    starts = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1])))
    if len(starts):
        ends = np.flatnonzero(inside & np.concatenate((~inside[1:], [True]))) + 1
        bounds = np.concatenate(([0], starts, [len(data)]))
        place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(chars * _POWERS[place % 64])))
        words = sums[ends] - sums[starts]
        found += [_bucket(words), _bucket(words[:-1] * np.uint64(31) + words[1:])]
    return np.concatenate(found)


@dataclass
class QualityModel:
    """``weights`` by id and ``bias``: their mean and sum are the log odds of class 1."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        ids = features(text)
        odds = self.bias + (float(self.weights[ids].mean(dtype=np.float64)) if len(ids) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def train(texts: list[str | None], labels: list[int], epochs: int = EPOCHS, seed: int = 7) -> QualityModel:
    """Vectors and softmax layer by stochastic gradient descent, one document a step."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-0.5, 0.5, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    documents = []
    for text in texts:
        ids, counts = np.unique(features(text), return_counts=True)
        documents.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    steps, step = epochs * len(documents), 0
    for _ in range(epochs):
        for k in rng.permutation(len(documents)):
            ids, shares = documents[k]
            rate = LEARNING_RATE * (1 - step / steps)
            step += 1
            rows = vectors[ids]
            mean = shares @ rows
            odds = layer @ mean + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[k]] -= 1
            back = error @ layer
            layer -= rate * np.outer(error, mean)
            bias -= 0.1 * rate * error
            # An id's gradient is its share of the text; the rate makes up for the many ids that share it.
            vectors[ids] = rows - rate * 50 * np.outer(shares, back)
    return QualityModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_DOCUMENTS) -> QualityModel:
    """A model of ``labels`` (id, label 0 or 1) for ``docs`` (id, text), from ``limit`` documents at most."""
    chosen = (labels.filter(F.col("label").isin(0, 1)).dropDuplicates(["id"])
              .orderBy(F.xxhash64("id"), "id").limit(limit))
    rows = docs.join(F.broadcast(chosen), "id").select("id", "text", "label").toPandas()
    rows = rows.sort_values(["id", "text"], kind="stable", na_position="first")
    if rows.empty:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    return train(rows["text"].tolist(), rows["label"].astype(int).tolist())


def score_documents(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of class 1."""
    ship_to_workers(docs.sparkSession, panelcast)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn("score", score(F.col(text)))
