"""Strict parsers for the text cells of uploaded workbooks.

Both parsers return NULL for anything they do not accept, so a bad cell never
fails a job (ANSI mode stays on for everything else).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Leading or trailing white space, which is ignored.
_EDGE_SPACE = r"^\s+|\s+$"

# Year first: yyyy-MM-dd, optionally followed by one space and HH:mm:ss.
ISO_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$"
# Day first: d-M-yyyy with one- or two-digit day and month.
DAY_FIRST_PATTERN = r"^\d{1,2}-\d{1,2}-\d{4}$"
# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"


def strip_edges(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")


def parse_sale_date(text: Column) -> Column:
    """Date denoted by a sale_date cell, or NULL.

    Accepts ``2021-03-08``, ``2021-03-08 00:00:00`` (the time is ignored),
    ``08-03-2021`` and ``8-3-2021``. Day-first text is never read month first,
    and impossible dates such as 31 February give NULL.
    """
    s = strip_edges(text)
    iso = F.try_to_date(F.regexp_extract(s, ISO_DATE_PATTERN, 1), "yyyy-MM-dd")
    day_first = F.try_to_date(s, "d-M-yyyy")
    return (F.when(s.rlike(ISO_DATE_PATTERN), iso)
             .when(s.rlike(DAY_FIRST_PATTERN), day_first))


def parse_total(text: Column) -> Column:
    """Amount denoted by a total cell, or NULL.

    Thousands separators, ``NaN``, ``inf``, letters, a lone sign and empty
    text are rejected; so is a number too large to be a finite double.
    """
    s = strip_edges(text)
    value = s.try_cast("double")
    return F.when(s.rlike(NUMBER_PATTERN) & ~F.isnan(value) & (F.abs(value) < float("inf")), value)
