"""Stretches of a text that repeat the same words over and over, and texts without the repeats.

A run is a stretch of words in which every word equals the one ``period`` words before it,
at least two periods and ``min_length`` words long, as long as possible, and with the
smallest such period. Runs are found while the words arrive: as soon as a block of 1, 2, 4 ...
words is complete, a catcher waits for its words to come back at the distances that belong to
its size. Each new word is the end of a suffix that is compared with the waiting blocks. Where
one matches, the comparison goes on to the left, and to the right with all words to come, until
a word differs. If it has covered a whole period, there are squares, and the run they merge
into is complete.

Null and blank texts have no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

import panelcast
from panelcast.session import ship_to_workers

MIN_LENGTH = 12
#: Words that are appended at once.
PIECE = 1 << 16
_MIX, _TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class SquareCatcher:
    """Collects the runs of a sequence of words (any 64-bit numbers) that arrives in pieces.

    ``blocks[k][i]`` is a hash of the 2**k words from word i on. The catchers of that size stand
    at the multiples of 2**k and wait for periods from 2 * 2**k - 1 to 4 * 2**k - 2: a stretch
    as long as such a period covers a whole block, so no run is missed, and every suffix meets
    just two catchers of each size.

    A repetition is kept as three numbers: from its first word to before its ``stop``, each word
    equals the one ``period`` words later.
    """

    def __init__(self, min_length: int = MIN_LENGTH, max_period: int | None = None):
        self.min_length, self.max_period = min_length, max_period
        self.size = 0
        self.blocks = [np.empty(0, np.uint64)]
        nothing = np.empty(0, np.int64)
        self.open = nothing, nothing, nothing  # repetitions that the next word may prolong
        self.closed = [self.open]

    def append(self, words: np.ndarray) -> None:
        """Advances all comparisons by ``words``; the result doesn't depend on how words are dealt to calls."""
        known = [len(level) for level in self.blocks]
        self.blocks[0] = np.concatenate((self.blocks[0], words.astype(np.uint64)))
        self.size += len(words)
        longest = self.size if self.max_period is None else min(self.size, (self.max_period + 1) // 2)
        for k in range(1, longest.bit_length()):
            if k == len(self.blocks):
                self.blocks.append(np.empty(0, np.uint64))
                known.append(0)
            half = 1 << (k - 1)
            left, right = self.blocks[k - 1][known[k]:-half], self.blocks[k - 1][known[k] + half:]
            mixed = (left * _MIX) ^ ((right + (left >> np.uint64(31))) * _TURN)
            self.blocks[k] = np.concatenate((self.blocks[k], mixed ^ (mixed >> np.uint64(29))))
        caught = [self.open] + [self._caught(k, known[k]) for k in range(len(self.blocks))]
        start, stop, period = (np.concatenate(part) for part in zip(*caught))
        start = self._extend(start, period, -1)
        _, first = np.unique(start * (self.size + 1) + period, return_index=True)
        start, stop, period = start[first], stop[first], period[first]
        stop = self._extend(stop, period, 1)
        going = stop + period == self.size
        done = ~going & self._is_run(start, stop, period)
        self.open = start[going], stop[going], period[going]
        self.closed.append((start[done], stop[done], period[done]))

    def _caught(self, k: int, known: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The blocks of 2**k words that equal a suffix of as many words, for each new last word."""
        level, size = self.blocks[k], 1 << k
        suffix = np.arange(max(known, 2 * size - 1), len(level))
        nearest = (suffix - (2 * size - 1)) // size * size
        suffix, block = np.concatenate((suffix, suffix)), np.concatenate((nearest, nearest - size))
        same = np.flatnonzero((level[block] == level[suffix]) & (block >= 0))
        return block[same], block[same] + size, suffix[same] - block[same]

    def _extend(self, place: np.ndarray, period: np.ndarray, way: int) -> np.ndarray:
        """Moves each place left (-1) or right (1) over all words that equal the one a period later."""
        for k in range(len(self.blocks) - 1, -1, -1):
            level, size = self.blocks[k], 1 << k
            moving = np.arange(len(place))
            while len(moving):
                at = place[moving] - size if way < 0 else place[moving]
                after = at + period[moving]
                inside = (at >= 0) & (after < len(level))
                moving, at, after = moving[inside], at[inside], after[inside]
                moving = moving[level[at] == level[after]]
                place[moving] += way * size
                if k < len(self.blocks) - 1:  # two blocks would have been one of the next size
                    break
        return place

    def _is_run(self, start: np.ndarray, stop: np.ndarray, period: np.ndarray) -> np.ndarray:
        return (stop - start >= period) & (stop - start + period >= self.min_length)

    def runs(self) -> np.ndarray:
        """Start, length and period of every run so far, in this order."""
        start, stop, period = (np.concatenate(part) for part in zip(*self.closed, self.open))
        run = self._is_run(start, stop, period)
        start, period, length = start[run], period[run], (stop - start + period)[run]
        order = np.lexsort((period, length, start))
        start, length, period = start[order], length[order], period[order]
        # Multiples of a period cover the same words as the period itself.
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
        start, length, period = start[new], length[new], period[new]
        order = np.lexsort((period, start))
        return np.column_stack((start, length, period))[order]


def find_runs(texts: list[list[bytes]], min_length: int = MIN_LENGTH) -> list[np.ndarray]:
    """The runs of each list of words; all are read as one sequence, with a word of its own after each list."""
    sizes = np.array([len(words) + 1 for words in texts], np.int64)
    first = np.concatenate(([0], np.cumsum(sizes)))
    numbers = np.empty(first[-1], np.int64)
    for k, words in enumerate(texts):
        numbers[first[k]:first[k + 1] - 1] = np.fromiter(map(hash, words), np.int64, len(words))
    numbers[first[1:] - 1] = np.arange(len(texts)) - (1 << 62)
    catcher = SquareCatcher(min_length, int(sizes.max(initial=1)) // 2)
    for at in range(0, len(numbers), PIECE):
        catcher.append(numbers[at:at + PIECE])
    runs = catcher.runs()
    bounds = np.searchsorted(runs[:, 0], first)
    return [runs[bounds[k]:bounds[k + 1]] - (first[k], 0, 0) for k in range(len(texts))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that a run repeats: of each run, the first period stays."""
    if not len(runs):
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return list(compress(words, np.cumsum(depth[:-1]) == 0))


def _groups(texts: Iterable[bytes]) -> Iterator[list[list[bytes]]]:
    """The words of all texts, some texts at a time."""
    held, size = [], 0
    for data in texts:
        held.append(data.split())  # bytes are split at space and \x09 to \x0D only
        size += len(held[-1])
        if size >= PIECE:
            yield held
            held, size = [], 0
    if held:
        yield held


def collapse_runs(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` as struct column ``doc``, with all ``runs`` of the text and the ``collapsed`` text.

    ``runs`` holds start, length and period in words, by start and period. The collapsed text
    has one space between words, whether it lost any or not.
    """
    ship_to_workers(docs.sparkSession, panelcast)

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for group in _groups(texts):
            for words, runs in zip(group, find_runs(group, min_length)):
                rows.append(([tuple(run) for run in runs.tolist()], b" ".join(collapse(words, runs))))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    body = F.coalesce(F.col("doc")[text].cast("string"), F.lit("")).cast("binary")
    return named.withColumn("found", find(body)).select("doc", "found.runs", F.col("found.collapsed").cast("string").alias("collapsed"))
