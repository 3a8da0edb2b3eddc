"""Fill-in-the-middle training texts (Bavarian et al. 2022): a middle part moves to the end.

Two cuts split a text into prefix, middle and suffix, at whole code points. Where the
k-th code point ends is found on eight UTF-8 bytes at a time: a word of eight bytes gets
a mark in every byte that ends a code point, the marks of all words are counted, a search
in the running counts finds the word, and one multiplication finds the byte in it. Only
the places of the cuts come from Python; Spark cuts and joins the texts.

A text stays as it is (``plain``) if it is null or empty, if it holds one of the marks
that separate the parts, or if its draw says so. All draws hash the seed and the id, so
repeated rows get the same cuts, and a null id counts as an empty one.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

import panelcast
from panelcast.llm.text import text_of
from panelcast.session import ship_to_workers

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, so many stay plain, and so many of the others begin with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

_EACH_BYTE = np.uint64(0x0101010101010101)
_TOP_BITS = np.uint64(0x8080808080808080)
_BYTE, _SEVEN, _SIX, _LAST = np.uint64(8), np.uint64(7), np.uint64(6), np.uint64(56)


class UnitIndex:
    """Counts and finds the ends of code points in the UTF-8 bytes of texts that follow one another.

    ``starts`` names the first byte of each text; a code point never reaches over it.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        padded = np.zeros((len(data) // 8 + 2) * 8, np.uint8)
        padded[:len(data)] = data
        words = padded.view("<u8")
        # 10xxxxxx continues a code point; every other byte begins one.
        begins = ((words >> _SEVEN) & ~(words >> _SIX) & _EACH_BYTE) ^ _EACH_BYTE
        begins.view(np.uint8)[starts] = 1
        # A byte ends a code point if the next one, perhaps in the next word, begins one.
        self.ends = (begins[:-1] >> _BYTE) | (begins[1:] << _LAST)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)))

    def count(self, places: np.ndarray) -> np.ndarray:
        """How many code points end before each byte of ``places``."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        below = (np.uint64(1) << (_BYTE * byte)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.ends[word] & below)

    def place(self, number: np.ndarray) -> np.ndarray:
        """The byte after the end of each code point of ``number``, counted from 1."""
        word = np.searchsorted(self.before, number) - 1
        rank = (number - self.before[word]).astype(np.uint64)
        # Byte i of the product counts the marks up to byte i; its top bit is set once they reach the rank.
        reached = ((self.ends[word] * _EACH_BYTE | _TOP_BITS) - rank * _EACH_BYTE) & _TOP_BITS
        return 8 * word + 9 - np.bitwise_count(reached)


def cut_places(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code points of each text, and those before its two cuts with the bytes before them.

    Text i has the bytes ``bounds[i]`` to ``bounds[i + 1]``; each row of ``draws`` picks two
    cuts from all places between code points, both ends included.
    """
    starts = bounds[:-1]
    index = UnitIndex(data, starts)
    first = index.count(bounds)
    n = np.diff(first)
    units = np.sort(draws % (n + 1)[:, None], axis=1)
    places = np.where(units > 0, index.place(np.maximum(first[:-1, None] + units, 1)), starts[:, None]) - starts[:, None]
    return n, units, places


def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    text = text.cast(pa.large_binary())
    _, offsets, data = text.buffers()
    bounds = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    draws = np.column_stack([first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)])
    n, units, places = cut_places(data, bounds - bounds[0], draws)
    columns = {"n": n, "prefix_units": units[:, 0], "middle_units": units[:, 1] - units[:, 0],
               "prefix_bytes": places[:, 0].astype(np.int32), "middle_bytes": (places[:, 1] - places[:, 0]).astype(np.int32)}
    return pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _draw(digest: Column, k: int) -> Column:
    """The ``k``-th group of eight hexadecimal digits as a number."""
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """``docs`` as struct column ``doc``, with ``n`` code points, the ``form`` and the training text ``output``.

    ``form`` is ``plain``, ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle).
    ``prefix_chars`` and ``middle_chars`` are code points, null for plain texts.
    """
    ship_to_workers(docs.sparkSession, panelcast)
    cuts = F.arrow_udf(_cuts, "n long, prefix_units long, middle_units long, prefix_bytes int, middle_bytes int")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).cast("binary"), 256)
    body = text_of(F.col(text).cast("string"))
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), digest.alias("digest"), body.alias("body"))
    cut = named.withColumn("cut", cuts(F.col("body").cast("binary"), _draw(F.col("digest"), 0), _draw(F.col("digest"), 1)))
    marked = F.contains("body", F.lit(PREFIX)) | F.contains("body", F.lit(SUFFIX)) | F.contains("body", F.lit(MIDDLE))
    stays = (F.col("body") == "") | marked | (_draw(F.col("digest"), 2) % 100 >= 100 - plain_percent)
    form = F.when(stays, "plain").when(_draw(F.col("digest"), 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    data, start, length = F.col("body").cast("binary"), F.col("cut.prefix_bytes"), F.col("cut.middle_bytes")
    prefix = F.concat(F.lit(PREFIX), F.substring(data, F.lit(1), start).cast("string"))
    middle = F.concat(F.lit(MIDDLE), F.substring(data, start + 1, length).cast("string"))
    suffix = F.concat(F.lit(SUFFIX), F.substring(data, start + length + 1, F.octet_length("body")).cast("string"))
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc", "cut.n", "form", F.when(moved, F.col("cut.prefix_units")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle_units")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
         .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("body")).alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join(re.escape(mark) for mark in (PREFIX, SUFFIX, MIDDLE)))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
