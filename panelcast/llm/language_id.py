"""Which language every part of a text is in, and which one the whole text is.

A word is a run of letters of one script. The script leaves only the languages that are
written in it; among these, character n-grams and the whole word tell how likely the word
is in each language. The most likely labelling of all words of a text, where each change
of language costs ``SWITCH_COST``, is found with Viterbi's algorithm: single odd words
take the language around them, and longer parts in another language get their own label.

The text's language is the one that labels most letters, and the score is its share of
them. Texts without a letter (null and empty ones too) are ``und`` with score 0.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

import panelcast
from panelcast.operators.joins import lookup_join
from panelcast.session import materialize, ship_to_workers

UNKNOWN = "und"
#: The model learns from at most so many documents of each language, the first by a hash of their id.
#: Up to 1000, Spark ranks them before the shuffle already, so a common language costs no task more.
MAX_TRAINING_DOCUMENTS = 1000
BUCKET_BITS = 16
NGRAMS = (2, 3, 4)
SWITCH_COST = 12.0
#: A language is written in the scripts that at least this share of its words is in.
SCRIPT_SHARE = 0.01
#: Log likelihood taken from a language that isn't written in a word's script.
WRONG_SCRIPT = 30.0
#: Texts are labelled together in groups of about so many characters.
GROUP_CHARS = 6_000_000

#: First and last code point of the blocks of each script.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x250, 0x2FF), (0x300, 0x36F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F), (0xA8E0, 0xA8FF)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Mongolian": [(0x1800, 0x18AF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9D)],
    "Han": [(0x2E80, 0x2FDF), (0x3005, 0x3007), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
#: Number of the script of letters outside all blocks above.
OTHER_SCRIPT = len(SCRIPTS) + 1

_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWER = 0x100000001B3


@lru_cache
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every code point: its script's number (0 outside words), its lower case, and whether it is a letter."""
    kinds = np.array([unicodedata.category(chr(c))[0] for c in range(0x110000)])
    letter, script = kinds == "L", np.zeros(0x110000, np.uint8)
    script[letter] = OTHER_SCRIPT
    for number, blocks in enumerate(SCRIPTS.values(), 1):
        for first, last in blocks:
            block = slice(first, last + 1)
            script[block] = np.where(letter[block] | (kinds[block] == "M"), number, 0)
    lower = np.arange(0x110000, dtype=np.uint32)
    for c in np.flatnonzero(letter):
        small = chr(c).lower()
        if len(small) == 1:
            lower[c] = ord(small)
    return script, lower, letter


@dataclass
class Words:
    """The words of some texts: ``start``, ``end`` (characters), ``script`` and ``kind``, the number of the distinct word.

    ``ids`` holds the n-grams of all distinct words, those of word k from row ``first_id[k]`` on;
    ``letters`` counts each distinct word's letters.
    """

    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    kind: np.ndarray
    first_id: np.ndarray
    ids: np.ndarray
    letters: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def split_words(chars: np.ndarray, bounds: np.ndarray) -> Words:
    """The words in the code points ``chars``; none reaches over one of ``bounds``."""
    script, lower, letter = _characters()
    scripts = script[chars]
    new = np.ones(len(chars) + 1, bool)
    new[1:-1] = scripts[1:] != scripts[:-1]
    new[bounds] = True
    edges = np.flatnonzero(new)
    inside = scripts[edges[:-1]] > 0
    start, end = edges[:-1][inside], edges[1:][inside]
    codes = lower[chars].astype(np.uint64) + np.uint64(1)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(codes * _powers(_POWER, len(codes)), dtype=np.uint64)))
    # Dividing by the power of a word's first place makes equal words equal wherever they stand.
    hashes = (sums[end] - sums[start]) * _powers(pow(_POWER, -1, 1 << 64), len(codes) + 1)[start]
    hashes, example, kind = np.unique(hashes, return_index=True, return_inverse=True)
    # The letters of a distinct word follow a zero, which marks its beginning.
    sizes = end[example] - start[example] + 1
    first = np.concatenate(([0], np.cumsum(sizes)))
    place = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
    source = np.maximum(np.repeat(start[example], sizes) + place - 1, 0)
    letters = codes[source]
    letters[first[:-1]] = 0
    n_letters = np.add.reduceat(letter[chars[source]] & (letters > 0), first[:-1], dtype=np.int64) if len(start) else sizes
    ids = np.full((len(letters), len(NGRAMS) + 1), 1 << BUCKET_BITS, np.uint32)
    grams = letters.copy()
    for column, n in enumerate(NGRAMS):  # each adds one more letter before
        grams[n - 1:] += letters[:len(letters) - n + 1] * np.uint64(pow(_POWER, n, 1 << 64))
        # An n-gram that would begin before the word counts for nothing.
        ids[:, column] = np.where(place >= n - 1, _bucket(grams + np.uint64(n)), 1 << BUCKET_BITS)
    ids[first[:-1], -1] = _bucket(hashes)
    return Words(start, end, scripts[start], kind, first[:-1], ids, n_letters)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _MIX) >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32)


def _code_points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, one after another, and where each text begins and the last one ends."""
    chars = np.frombuffer("".join(t or "" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return chars, np.concatenate(([0], np.cumsum([len(t or "") for t in texts], dtype=np.int64)))


@dataclass
class LanguageModel:
    """Log likelihoods of n-gram ids by language; the last row is 0, for no n-gram."""

    languages: list[str]
    weights: np.ndarray
    written: np.ndarray  # by script and language: what a word in the script takes from the language

    def label(self, texts: list[str | None]) -> list[tuple[str, float, list[tuple[int, int, str]]]]:
        """Language, score and labelled spans (first character, end, language) of each text."""
        chars, bounds = _code_points(texts)
        words = split_words(chars, bounds)
        if not self.languages or not len(words.start):
            return [(UNKNOWN, 0.0, [])] * len(texts)
        likely = self.weights[words.ids[:, 0]]
        for column in range(1, words.ids.shape[1]):
            likely += self.weights[words.ids[:, column]]
        scores = np.add.reduceat(likely, words.first_id)[words.kind] - self.written[words.script]
        of_text = np.searchsorted(words.start, bounds)
        labels = best_labels(scores, of_text, SWITCH_COST)
        weight = words.letters[words.kind].astype(float)
        text = np.repeat(np.arange(len(texts)), np.diff(of_text))
        shares = np.zeros((len(texts), len(self.languages)))
        np.add.at(shares, (text, labels), weight)
        total, best = shares.sum(axis=1), shares.argmax(axis=1)
        opens = np.flatnonzero(np.concatenate(([True], (labels[1:] != labels[:-1]) | (text[1:] != text[:-1]))))
        closes = np.append(opens[1:], len(labels)) - 1
        spans: list[list] = [[] for _ in texts]
        for t, a, b, k in zip(text[opens], words.start[opens], words.end[closes], labels[opens]):
            spans[t].append((int(a - bounds[t]), int(b - bounds[t]), self.languages[k]))
        return [(self.languages[best[t]], float(shares[t, best[t]] / total[t]), spans[t]) if total[t] else (UNKNOWN, 0.0, [])
                for t in range(len(texts))]


def best_labels(scores: np.ndarray, bounds: np.ndarray, switch_cost: float) -> np.ndarray:
    """The labels of the rows of ``scores`` with the highest sum less ``switch_cost`` per change.

    Sequence i has the rows ``bounds[i]`` to ``bounds[i + 1]``. All sequences advance together,
    longest first, so that step t reads the t-th rows of those that have one from one block.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    alive = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")  # have more than t rows
    block = np.concatenate(([0], np.cumsum(alive)))
    rank = np.empty(len(sizes), np.int64)
    rank[order] = np.arange(len(sizes))
    at = block[np.arange(len(scores)) - np.repeat(bounds[:-1], sizes)] + np.repeat(rank, sizes)
    best = np.empty(scores.shape[::-1])  # of all labellings up to a row that end in each label
    best[:, at] = scores.T
    for t in range(1, len(alive)):
        n, here = alive[t], best[:, block[t]:block[t + 1]]
        before = best[:, block[t - 1]:block[t - 1] + n]
        here += np.maximum(before, before.max(axis=0) - switch_cost)
    leader = best.argmax(axis=0)
    before = np.where(best >= best.max(axis=0) - switch_cost, np.arange(len(best))[:, None], leader)
    found = leader.copy()  # right for each sequence's last row
    for t in range(len(alive) - 1, 0, -1):
        n, row = alive[t], block[t - 1]
        found[row:row + n] = before[found[block[t]:block[t + 1]], np.arange(row, row + n)]
    return found[at]


def _groups(texts: pd.Series) -> Iterator[list[str | None]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= GROUP_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def fit(docs: DataFrame, limit: int = MAX_TRAINING_DOCUMENTS) -> LanguageModel:
    """A model of the languages in ``docs`` (id, text, lang), from ``limit`` documents of each at most.

    Rows without a language are left out. A repeated row counts once for each time that it occurs
    if its id is chosen.
    """
    ship_to_workers(docs.sparkSession, panelcast)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = known.select("lang", "id").withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= limit)
    sample = lookup_join(known.select("lang", "id", "text"), chosen.select("lang", "id").distinct(), ["lang", "id"],
                         "left_semi", derived=True)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n_ids = 1 << BUCKET_BITS
        counts: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, part in frame.groupby("lang"):
                total = counts.setdefault(lang, np.zeros(n_ids + 1 + OTHER_SCRIPT + 1, np.int64))
                for texts in _groups(part["text"]):
                    words = split_words(*_code_points(texts))
                    times = np.bincount(words.kind, minlength=len(words.first_id))
                    times = np.repeat(times, np.diff(np.append(words.first_id, len(words.ids))))
                    for column in words.ids.T:
                        total[:n_ids + 1] += np.bincount(column, times, n_ids + 1).astype(np.int64)
                    total[n_ids + 1:] += np.bincount(words.script, minlength=OTHER_SCRIPT + 1)
        for lang, total in counts.items():
            total[n_ids] = 0
            found = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "id": found, "n": total[found]})

    rows = (sample.mapInPandas(count, "lang string, id int, n long").groupBy("lang", "id").agg(F.sum("n").alias("n"))).toPandas()
    languages = sorted(rows["lang"].unique())
    n_ids = 1 << BUCKET_BITS
    table = np.zeros((n_ids + 1 + OTHER_SCRIPT + 1, len(languages)))
    table[rows["id"], rows["lang"].map({lang: k for k, lang in enumerate(languages)})] = rows["n"]
    seen, scripts = table[:n_ids] + 0.5, table[n_ids + 1:]
    weights = np.zeros((n_ids + 1, len(languages)), np.float32)
    if languages:
        weights[:n_ids] = np.log(seen / seen.sum(axis=0))
        weights[:n_ids] -= weights[:n_ids].mean(axis=1, keepdims=True)
    uses = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    uses |= ~(uses & (scripts > 0)).any(axis=1, keepdims=True)  # a script of no language rules out none
    return LanguageModel(languages, weights, np.where(uses, 0, WRONG_SCRIPT).astype(np.float32))


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``language``: lang, score and the labelled spans of each text."""
    ship_to_workers(docs.sparkSession, panelcast)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, spans array<struct<start: int, end: int, lang: string>>")
    def label(texts: pd.Series) -> pd.DataFrame:
        found = [row for group in _groups(texts) for row in shared.value.label(group)]
        return pd.DataFrame(found, columns=["lang", "score", "spans"])

    return docs.withColumn("language", label(F.col(text).cast("string")))
