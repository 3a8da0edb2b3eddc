"""Removal of byte strings that occur more than once in the corpus.

A byte goes when it lies in any string of ``LENGTH`` bytes that also starts
somewhere else, in the same text or another one. Strings are judged on the input.

Strings are compared by prefix polynomial hashes, from which the hash of any
stretch of a text takes constant time. To compare few of them, starts are put
into cells: each start belongs to the place with the smallest local hash among
the bytes that follow it, so equal strings belong to equal places. Counts of
hashes by Spark narrow the search:

1. a cell whose place is unique holds no repeated string;
2. a cell that occurs elsewhere as a whole holds only repeated strings;
3. the cells left, at the edges of repeated passages, are cut into steps of ``STEP``
   starts, counted from the place, and steps are compared in the same two ways: by the
   bytes that all their strings have in common, and as a whole;
4. in the steps left, single strings are compared. They differ only in the few bytes on
   either side of what is common, which each step carries, so texts are not read again.

What looks equal by these hashes counts as repeated only if a second, unrelated hash of
the bytes themselves is equal too: 64 bits alone would confuse some strings of a large corpus.

Counts are summed map-side first, so a passage that a third of all texts share
loads no task more than others. Null texts are empty; texts shorter than
``LENGTH`` lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_64_intdigest

import panelcast
from panelcast.llm.text import WorkTables, as_frames, document_key
from panelcast.session import ship_to_workers

LENGTH = 400
#: Starts look this far ahead for their place, and this many bytes from it make its hash.
REACH = LENGTH // 2
#: Starts of one step at the edges of repeated passages.
STEP = 16
#: Long texts are hashed in pieces of this many bytes, which overlap.
PIECE = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_TABLE = np.random.default_rng(2024).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % (1 << 64), np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP = _powers(_BASE, PIECE + 4 * LENGTH)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), PIECE + 4 * LENGTH)


class PrefixHashes:
    """Hashes of any stretch of one piece of text."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_TABLE[data] * _UP[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * _DOWN[start]
        value ^= value >> np.uint64(32)
        return value * np.uint64(0xD6E8FEB86659FD93)


def _places(hashes: PrefixHashes, n: int) -> np.ndarray:
    """For each start of a string the position with the smallest 8-byte hash within ``REACH``."""
    at = np.arange(n + REACH - 1)
    keys = (hashes.of(at, at + 8) & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64)
    pad = -len(keys) % REACH
    blocks = np.concatenate((keys, np.full(pad, ~np.uint64(0)))).reshape(-1, REACH)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(after[:n], before[REACH - 1:REACH - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _pieces(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(first start, bytes) of the pieces of a text; each start is in one, with its string whole."""
    for at in range(0, max(len(data) - LENGTH + 1, 0), PIECE):
        yield at, data[at:at + PIECE + LENGTH - 1]


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Second hashes of stretches, which confirm that equal polynomial hashes mean equal bytes."""
    raw = data.tobytes()
    return np.fromiter((xxh3_64_intdigest(raw[a:b]) for a, b in zip(start.tolist(), end.tolist())), np.uint64, len(start))


def cells(text: str | None) -> tuple[np.ndarray, ...]:
    """Cells of a text: first and last start, place, the hash at the place and both hashes of all their strings."""
    found = [[np.empty(0, np.int64)] * 3 + [np.empty(0, np.uint64)] * 3]
    for at, data in _pieces(text_bytes(text)):
        hashes, n = PrefixHashes(data), len(data) - LENGTH + 1
        place = _places(hashes, n)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        last = np.append(first[1:], n) - 1
        found.append([first + at, last + at, place[first] + at, hashes.of(place[first], place[first] + REACH),
                      hashes.of(first, last + LENGTH), byte_hashes(data, first, last + LENGTH)])
    return tuple(np.concatenate(x) for x in zip(*found))


def steps(text: str | None, spans: list[tuple[int, int, int]]) -> tuple[np.ndarray, ...]:
    """Steps that the starts of ``spans`` (first, last, place) lie in.

    Gives their first and last start within the text, both hashes of the bytes common to all
    their strings, and the bytes ``before`` and ``after`` these that some strings have.
    """
    data = text_bytes(text)
    begin = np.unique(np.concatenate([np.arange(a - (a - place) % STEP, b + 1, STEP) for a, b, place in spans]))
    common = np.empty(len(begin), np.uint64)
    inner = begin + STEP - 1
    last = np.minimum(inner, len(data) - LENGTH)
    for at, piece in _pieces(data):
        here = np.flatnonzero((last >= at) & (last < at + PIECE))
        if len(here):
            common[here] = PrefixHashes(piece).of(inner[here] - at, begin[here] + LENGTH - at)
    raw, first = data.tobytes(), np.maximum(begin, 0)
    before, after = np.empty(len(begin), object), np.empty(len(begin), object)
    before[:] = [raw[a:b] for a, b in zip(first, inner)]
    after[:] = [raw[a:a + STEP - 1] for a in begin + LENGTH]
    return first, last, common, byte_hashes(data, inner, begin + LENGTH), before, after


def covered_runs(firsts: np.ndarray, lasts: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs [start, end) of bytes in strings that begin in any span first..last."""
    runs: list[list[int]] = []
    for k in np.argsort(firsts, kind="stable"):
        start, end = int(firsts[k]), int(lasts[k]) + LENGTH
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [(a, b) for a, b in runs]


def without_runs(data: np.ndarray, runs: list[tuple[int, int]]) -> bytes:
    keep = np.ones(len(data), bool)
    for start, end in runs:
        keep[start:end] = False
    return data[keep].tobytes()


def _seen_again(table: DataFrame, *columns: str) -> DataFrame:
    return table.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(*columns)


def _compared(spans: DataFrame, work: WorkTables, name: str) -> tuple[DataFrame, DataFrame]:
    """The ``spans`` (common, whole, check, key, first, last, ...) that occur again as a whole, and those to look into.

    A span is looked into if others have its common bytes but none is like it. Its strings may
    also lie in spans that repeat, of which one copy each is enough.
    """
    # Hashes seen again are written first: Spark can split a join with a frequent one only if both sides are plain tables.
    found = work.write(spans, name)
    common = work.write(_seen_again(found, "common"), f"common_{name}")
    shared = work.write(found.join(common, "common"), f"shared_{name}", name)
    whole = work.write(_seen_again(shared, "whole", "check"), f"whole_{name}")
    judged = work.write(shared.join(whole.withColumn("repeated", F.lit(True)), ["whole", "check"], "left")
                        .withColumn("repeated", F.col("repeated").isNotNull()), f"judged_{name}", f"shared_{name}")
    repeated, single = judged.filter("repeated").drop("repeated"), judged.filter("not repeated").drop("repeated")
    partners = (repeated.groupBy("whole", "check").agg(F.min(F.struct(*single.columns)).alias("span")).select("span.*")
                .join(single.select("common").distinct(), "common", "left_semi").select(*single.columns))
    return repeated.select("key", "first", "last"), single.union(partners)


def _repeated_strings(open_steps: DataFrame, work: WorkTables) -> DataFrame:
    """The single strings of steps that occur in more than one of them."""
    n_before, n_after, i = F.length("before"), F.length("after"), F.col("i")
    rest = F.lit(STEP - 1) - i
    ends = [F.substring("before", n_before - rest + 1, rest), F.substring("after", F.lit(1), i), i]
    strings = work.write(
        open_steps.withColumn("i", F.explode(F.sequence(F.lit(STEP - 1) - n_before, n_after))).select(
            "key", (F.col("first") + n_before + i - (STEP - 1)).alias("first"),
            F.xxhash64("common", *ends).alias("hash"), F.xxhash64("common_check", *ends).alias("check")), "strings")
    return (strings.join(_seen_again(strings, "hash", "check"), ["hash", "check"])
            .select("key", "first", F.col("first").alias("last")))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Per ``key`` of ``docs`` (key, text) the ``spans`` (first, last) of starts of repeated strings."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found() -> Iterator[dict[str, np.ndarray]]:
            for batch in batches:
                for key, text in zip(batch["key"], batch["text"]):
                    first, last, place, common, whole, check = cells(text)
                    if len(first):
                        yield {"key": np.full(len(first), key), "first": first, "last": last, "place": place,
                               "common": common.view(np.int64), "whole": whole.view(np.int64),
                               "check": check.view(np.int64)}
        return as_frames(found())

    def cut_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found() -> Iterator[dict[str, np.ndarray]]:
            for batch in batches:
                for key, text, spans in zip(batch["key"], batch["text"], batch["open"]):
                    first, last, common, check, before, after = steps(
                        text, [(s["first"], s["last"], s["place"]) for s in spans])
                    yield {"key": np.full(len(first), key), "first": first, "last": last,
                           "common": common.view(np.int64), "common_check": check.view(np.int64),
                           "before": before, "after": after}
        return as_frames(found())

    work = WorkTables(docs.sparkSession)
    whole_cells, open_cells = _compared(docs.select("key", "text").mapInPandas(
        cut, "key long, first int, last int, place int, common long, whole long, check long"), work, "cells")
    edges = open_cells.groupBy("key").agg(F.collect_set(F.struct("first", "last", "place")).alias("open"))
    found = docs.join(edges, "key").select("key", "text", "open").mapInPandas(
        cut_steps, "key long, first int, last int, common long, common_check long, before binary, after binary")
    whole_steps, open_steps = _compared(
        found.withColumn("whole", F.xxhash64("common", "before", "after"))
        .withColumn("check", F.xxhash64("common_check", "before", "after")), work, "steps")
    return (whole_cells.union(whole_steps).union(_repeated_strings(open_steps, work))
            .groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans")))


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, n_bytes, the removed ``runs`` (start, end) and the remaining bytes ``kept``."""
    ship_to_workers(docs.sparkSession, panelcast)
    named = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"),
                        document_key(F.col(id_column), F.col(text)).alias("key"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, spans in zip(batch["id"], batch["text"], batch["spans"]):
                data = text_bytes(text)
                spans = [] if spans is None else spans
                runs = covered_runs(np.array([s["first"] for s in spans], np.int64),
                                    np.array([s["last"] for s in spans], np.int64))
                rows.append((key, len(data), [{"start": a, "end": b} for a, b in runs], without_runs(data, runs)))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "runs", "kept"])

    return (named.join(repeated_spans(named), "key", "left").select("id", "text", "spans")
            .mapInPandas(remove, "id long, n_bytes long, runs array<struct<start: long, end: long>>, kept binary")
            .withColumnRenamed("id", id_column))
