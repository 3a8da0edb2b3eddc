"""Matching of series keys written in request paths."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def slug_form(text: Column) -> Column:
    """Comparable form of a key or path: hyphens become spaces, then lower case.

    Nothing is trimmed and accents are kept, so ``lake-ostsel-000003`` and
    ``Lake Ostsel 000003`` compare equal while ``" lake-ostsel-000003"`` does not.
    """
    return F.lower(F.translate(text, "-", " "))
