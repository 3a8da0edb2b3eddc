"""Column expressions for words, lines and hashes, and helpers that all text operators share.

Every expression treats a null text as an empty one and reads whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelcast.session import new_run_dir
from panelcast.sources.snapshots import read_parquet, write_parquet

#: The characters between space-separated words: space and \\x09 to \\x0D.
WHITE_SPACE = " \t\n\x0b\f\r"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder, by the reader of the session (any file system)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also inside nested lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_of(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; pure ASCII texts take the faster built-in way to the same result."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ASCII_UPPER, ASCII_UPPER.lower()))


def spaced_words(text: Column) -> Column:
    """The runs of characters other than white space, in order."""
    trimmed = F.btrim(text_of(text), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[ \x09-\x0D]+"))


def plain_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters, in order."""
    return F.array_remove(F.split(lower_ascii(text_of(text)), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def window_hashes(words: Column, n: int) -> Column:
    """A 64-bit hash of every ``n`` consecutive words; empty for fewer words.

    Hashes of 1, 2, 4 ... words are built from one another; two overlapping
    ones of the largest such length make up each window.
    """
    def paired(hashes: Column, apart: int) -> Column:
        return let(hashes, lambda all_: F.transform(all_, lambda h, i: F.xxhash64(h, F.get(all_, i + apart))))

    hashes, length = F.transform(words, lambda w: F.xxhash64(w)), 1
    while 2 * length <= n:
        hashes, length = paired(hashes, length), 2 * length
    if length < n:
        hashes = paired(hashes, n - length)
    return let(hashes, lambda all_: F.slice(all_, F.lit(1), F.greatest(F.size(all_) - (n - 1), F.lit(0))))


def document_key(doc_id: Column, text: Column) -> Column:
    """Names a row by id and content, so that repeated ids with other texts stay apart."""
    return F.xxhash64(doc_id, text_of(text))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back; compact for large tables."""
    folder = f"{new_run_dir(df.sparkSession, 'corpus')}/{name}"
    return read_parquet(df.sparkSession, write_parquet(df, folder))


class WorkTables:
    """Intermediate tables of one run, in a folder of its own; each can go when the next one is written."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folder, self._written = spark, new_run_dir(spark, "corpus"), set()

    def write(self, df: DataFrame, name: str, instead_of: str | None = None) -> DataFrame:
        """``df`` written and read back; removes the table ``instead_of`` of this run, which only ``df`` still needed."""
        table = read_parquet(self._spark, write_parquet(df, f"{self._folder}/{name}"))
        self._written.add(name)
        if instead_of in self._written:
            self._written.remove(instead_of)
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{instead_of}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
        return table


def as_frames(parts: Iterable[dict[str, np.ndarray]], rows: int = 1 << 18) -> Iterator[pd.DataFrame]:
    """The columns found in single texts as frames of about ``rows`` rows.

    Handing over a frame for each text would cost more than finding what is in it.
    """
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(next(iter(part.values())))
        if size >= rows:
            yield pd.DataFrame({name: np.concatenate([p[name] for p in held]) for name in part})
            held, size = [], 0
    if held:
        yield pd.DataFrame({name: np.concatenate([p[name] for p in held]) for name in held[0]})
