"""Calendar columns: Monday-labelled weeks and the model's calendar features."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Three-letter English month abbreviations, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def week_monday(d: Column) -> Column:
    """The Monday on or before a date (weeks run Monday to Sunday)."""
    return F.date_sub(d, F.weekday(d))


def calendar_features(d: Column) -> list[Column]:
    """ISO week, month, quarter and weekday (Monday 0) of a date, as ints."""
    return [
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.weekday(d).cast("int").alias("day_of_week"),
    ]


def month_name(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month)
