"""Joins of a large table to a lookup table, safe under key skew.

A lookup side is broadcast only after a bounded count proves it small. Past
that bound the join shuffles both sides, with the large side salted so that a
hot key (one region or one upload holding a third of all rows) is spread over
several tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from panelcast.config import BROADCAST_MAX_ROWS
from panelcast.session import materialize


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(large: DataFrame, small: DataFrame, on: list[str], how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS, salt_buckets: int = 16,
                derived: bool = False) -> DataFrame:
    """Join ``large`` to ``small`` on equal ``on`` columns.

    ``how`` is one of ``inner``, ``left``, ``left_semi`` or ``left_anti``; the
    large side is always the preserved one. Set ``derived`` when ``small`` is
    computed rather than scanned: it is then materialised once, so the size
    check and the join do not both compute it.
    """
    if derived:
        small = materialize(small)
    keep = list(large.columns)
    if how not in ("left_semi", "left_anti"):
        keep += [c for c in small.columns if c not in on]
    if has_at_most(small, max_rows):
        return large.join(F.broadcast(small), on, how).select(*keep)
    # The salt is a hash of the whole row, so a retried task gets the same salt.
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), F.lit(salt_buckets))
    salted_large = large.withColumn("_salt", salt.cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_large.join(salted_small, on + ["_salt"], how).select(*keep)
