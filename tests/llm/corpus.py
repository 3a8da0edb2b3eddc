"""Small corpora that the tests build; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, id string, doc string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    out = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9))) for _ in range(words)]
    return " ".join(w + "." if k % 12 == 11 else w for k, w in enumerate(out)).replace(". ", ".\n")


def corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text, source), with further columns whose names operators use inside."""
    return spark.createDataFrame(
        [(i, t, "en", s, None if t is None else len(t), "k", "i", "d") for i, t, s in rows], SCHEMA)


def odd_rows() -> list[tuple]:
    """Nulls, blanks, repeated rows and ids, one very long text, and non-ASCII letters."""
    return [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one", None), (5, prose(5, 60), "b"),
            (5, prose(5, 60), "b"), (6, "É " + prose(6, 40).upper(), "b"), (7, prose(7, 30_000), "c"),
            (8, prose(5, 60), "c"), (9, "#*$ " * 30, "c")]
