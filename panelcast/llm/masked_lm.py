"""Scoring documents with a masked language model.

A small network predicts a token from the tokens on both sides of it. A document's
score is its pseudo log-likelihood: the sum, over all its tokens, of the log of the
probability that the network gives the token when only its neighbours are seen.

Tokens are words. The most frequent ones of the whole corpus have an id each, all
others share hashed ids. The network adds up a vector per neighbour and place,
applies tanh, and predicts first a token's group and then the token in its group,
which is much cheaper than one softmax over all tokens. The probability of a hashed
id is then shared out among its words by how often the whole corpus has them. Words
with counts of their own get more as the corpus grows; the rest of an id is divided
evenly among its other words.

Training covers every document. It runs in rounds, each over its own part of the
documents: every partition continues from the shared weights, masking a fixed share
of its tokens, and the partitions' weights are averaged by Spark, weighted by tokens.
A partition sends half a megabyte for that, a small part of the text it has read.

Null and blank texts have no tokens, a sum of 0 and no mean. Repeated rows are scored
alike, and count as often as they occur in training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

import panelcast
from panelcast.llm.text import WHITE_SPACE, spaced_words
from panelcast.session import materialize, ship_to_workers

GROUPS, GROUP_SIZE = 32, 64
IDS = GROUPS * GROUP_SIZE
#: Ids of hashed words, after one for "no token"; all others belong to frequent words.
HASHED = 512
FREQUENT = IDS - HASHED - 1
#: A corpus of n words has counts for words seen at least sqrt(n) / COUNTED times, so for at most COUNTED * sqrt(n).
COUNTED = 32
PLACES = (-2, -1, 1, 2)
DIMENSIONS = 16
MASKED_SHARE = 0.15
ROUNDS = 3
BATCH, LEARNING_RATE = 1024, 0.1
#: Tokens scored together.
BLOCK = 1 << 14
#: Parts of the weights that are averaged side by side.
PARTS = 32

_WORD = re.compile(f"[^{WHITE_SPACE}]+")

SHAPES = {"context": (len(PLACES), IDS, DIMENSIONS), "group": (DIMENSIONS, GROUPS), "group_bias": (GROUPS,),
          "member": (DIMENSIONS, GROUP_SIZE), "member_bias": (GROUPS, GROUP_SIZE)}


def initial_weights(seed: int = 11) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(0, 0.1, sum(int(np.prod(s)) for s in SHAPES.values())).astype(np.float32)


def layers(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the flat weight vector by layer."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        out[name] = weights[at:at + size].reshape(shape)
        at += size
    return out


class Vocabulary(NamedTuple):
    """Words with an entry each, followed by an entry per hashed id for all other words."""

    words: list[str]
    #: By entry: the network's id, and the log of the entry's share of that id (of one word, for other words).
    ids: np.ndarray
    log_shares: np.ndarray


class Entries(dict):
    """Vocabulary entries of words; those of other words are kept while there is room."""

    def __init__(self, words: list[str]):
        super().__init__(zip(words, range(len(words))))
        self.known, self.room = len(words), len(words) + 200_000

    def __missing__(self, word: str) -> int:
        value = self.known + xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"), 42) % HASHED
        if len(self) < self.room:
            self[word] = value
        return value

    def of(self, text: str | None) -> np.ndarray:
        words = _WORD.findall(text or "")
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def neighbours(tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The tokens around each position, one row per place; 0 beyond the text."""
    reach = max(map(abs, PLACES))
    padded = np.concatenate((np.zeros(reach, np.int64), tokens, np.zeros(reach, np.int64)))
    return np.stack([padded[at + reach + p] for p in PLACES])


def _softmax(logits: np.ndarray) -> np.ndarray:
    out = np.exp(logits - logits.max(axis=1, keepdims=True))
    out /= out.sum(axis=1, keepdims=True)
    return out


def predict(net: dict, around: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hidden values and the distributions over groups and over the members of the tokens' groups."""
    hidden = net["context"][0][around[0]]
    for k in range(1, len(PLACES)):
        hidden = hidden + net["context"][k][around[k]]
    hidden = np.tanh(hidden)
    groups = _softmax(hidden @ net["group"] + net["group_bias"])
    return hidden, groups, _softmax(hidden @ net["member"] + net["member_bias"][tokens // GROUP_SIZE])


def log_probabilities(net: dict, tokens: np.ndarray) -> float:
    """The sum of log probabilities of all tokens of a text, each given its neighbours."""
    total = 0.0
    for at in range(0, len(tokens), BLOCK):
        place = np.arange(at, min(at + BLOCK, len(tokens)))
        own, row = tokens[place], np.arange(len(place))
        _, groups, members = predict(net, neighbours(tokens, place), own)
        total += float(np.log(np.maximum(
            groups[row, own // GROUP_SIZE] * members[row, own % GROUP_SIZE], 1e-30)).sum(dtype=np.float64))
    return total


def gradients(net: dict, around: np.ndarray, tokens: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean negative log probability of ``tokens``."""
    hidden, groups, members = predict(net, around, tokens)
    row, group = np.arange(len(tokens)), tokens // GROUP_SIZE
    groups[row, group] -= 1
    members[row, tokens % GROUP_SIZE] -= 1
    back = (groups @ net["group"].T + members @ net["member"].T) * (1 - hidden * hidden) / len(tokens)
    context = np.zeros(SHAPES["context"], np.float32)
    for k in range(len(PLACES)):
        for d in range(DIMENSIONS):
            context[k, :, d] = np.bincount(around[k], back[:, d], IDS)
    member_bias = np.zeros(SHAPES["member_bias"], np.float32)
    np.add.at(member_bias, group, members)
    return {"context": context, "group": hidden.T @ groups / len(tokens), "group_bias": groups.mean(axis=0),
            "member": hidden.T @ members / len(tokens), "member_bias": member_bias / len(tokens)}


def train_on(texts: Iterator[str | None], vocabulary: Vocabulary, weights: np.ndarray) -> tuple[np.ndarray, int]:
    """One pass over ``texts`` by adaptive gradient steps; the new weights and the tokens masked."""
    weights = weights.copy()
    net, entries = layers(weights), Entries(vocabulary.words)
    squares = {name: np.full(shape, 1e-6, np.float32) for name, shape in SHAPES.items()}
    waiting, held, seen = [], 0, 0

    def step() -> None:
        around, tokens = np.concatenate([a for a, _ in waiting], axis=1), np.concatenate([t for _, t in waiting])
        for at in range(0, len(tokens), BATCH):
            for name, slope in gradients(net, around[:, at:at + BATCH], tokens[at:at + BATCH]).items():
                squares[name] += slope * slope
                net[name] -= LEARNING_RATE * slope / np.sqrt(squares[name])

    for text in texts:
        tokens = vocabulary.ids[entries.of(text)]
        # The masked places depend on the text alone, so a task that runs again learns the same.
        masked = np.random.default_rng(len(tokens)).random(len(tokens)) < MASKED_SHARE
        at = np.flatnonzero(masked)
        if len(at):
            waiting.append((neighbours(tokens, at), tokens[at]))
            held, seen = held + len(at), seen + len(at)
        if held >= 16 * BATCH:
            step()
            waiting, held = [], 0
    if waiting:
        step()
    return weights, seen


def learn_words(docs: DataFrame, text: str = "text") -> Vocabulary:
    """The vocabulary of all documents: the most frequent words (ties go by the word) have ids of their own."""
    counts = materialize(docs.select(F.explode(spaced_words(F.col(text))).alias("word")).groupBy("word").count())
    frequent = [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(FREQUENT).collect()]
    least = (counts.agg(F.sum("count")).first()[0] or 0) ** 0.5 / COUNTED
    own_id = F.broadcast(docs.sparkSession.createDataFrame([(w,) for w in frequent], "word string"))
    hashed = (counts.join(own_id, "word", "left_anti")
              .withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(HASHED)).cast("int")))
    counted = hashed.filter(F.col("count") >= least).toPandas()
    rare = F.col("count") < least
    sums = hashed.groupBy("bucket").agg(F.sum("count").alias("all"), F.sum(F.when(rare, F.col("count"))).alias("rest"),
                                        F.count(F.when(rare, 1)).alias("others")).toPandas().fillna(0)
    # One more word seen once stands for those that the corpus lacks.
    total, rest = np.ones(HASHED), np.ones(HASHED)
    total[sums["bucket"]] = sums["all"] + 1
    rest[sums["bucket"]] = (sums["rest"] + 1) / (sums["others"] + 1)
    bucket = counted["bucket"].to_numpy(np.int64)
    return Vocabulary(
        frequent + counted["word"].tolist(),
        np.concatenate((1 + HASHED + np.arange(len(frequent)), 1 + bucket, 1 + np.arange(HASHED))),
        np.log(np.concatenate((np.ones(len(frequent)), counted["count"].to_numpy(float) / total[bucket], rest / total))))


def _average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The mean weights of each part, from rows (part, weights, seen)."""
    sums: dict[int, np.ndarray] = {}
    seen: dict[int, int] = {}
    for batch in batches:
        for part, weights, count in zip(batch["part"], batch["weights"], batch["seen"]):
            sums[part] = sums.get(part, 0) + np.asarray(weights, np.float64) * count
            seen[part] = seen.get(part, 0) + count
    if sums:
        yield pd.DataFrame({"part": list(sums), "weights": [sums[p] / seen[p] for p in sums], "seen": list(seen.values())})


def train(docs: DataFrame, text: str = "text", rounds: int = ROUNDS) -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary and network weights learned from all of ``docs``."""
    spark = docs.sparkSession
    ship_to_workers(spark, panelcast)
    vocabulary, weights = learn_words(docs, text), initial_weights()
    turn = F.pmod(F.xxhash64(text), F.lit(rounds))
    schema = "part int, weights array<float>, seen long"
    for number in range(rounds):
        shared = spark.sparkContext.broadcast((vocabulary, weights))

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            new, seen = train_on((t for b in batches for t in b["text"]), *shared.value)
            if seen:
                yield pd.DataFrame({"part": range(PARTS), "weights": np.array_split(new, PARTS), "seen": seen})

        learned = docs.filter(turn == number).select(F.col(text).alias("text")).mapInPandas(learn, schema)
        means = learned.repartition(PARTS, "part").mapInPandas(_average, schema).toPandas()
        if len(means):  # the weights of one network, whatever the corpus
            weights = np.concatenate(means.sort_values("part")["weights"].tolist()).astype(np.float32)
    return vocabulary, weights


def score_documents(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with n_tokens, log_likelihood and mean_log_likelihood, in place of columns that have these names."""
    spark = docs.sparkSession
    ship_to_workers(spark, panelcast)
    shared = spark.sparkContext.broadcast((vocabulary, weights))

    @F.pandas_udf("n_tokens long, log_likelihood double, mean_log_likelihood double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        (words, ids, log_shares), net = shared.value[0], layers(shared.value[1])
        entries = Entries(words)
        for texts in batches:
            rows = []
            for found in map(entries.of, texts):
                total = log_probabilities(net, ids[found]) + float(log_shares[found].sum())
                rows.append((len(found), total, total / len(found) if len(found) else None))
            yield pd.DataFrame(rows, columns=["n_tokens", "log_likelihood", "mean_log_likelihood"])

    new = ("n_tokens", "log_likelihood", "mean_log_likelihood")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    return docs.select(F.struct(*kept).alias("doc"), score(F.col(text)).alias("scored")).select("doc.*", "scored.*")
