"""A public holiday calendar generated from its rules with Spark date expressions.

For callers without a holiday table: every fixed-date and floating federal
holiday of the requested years, plus the observed day of a fixed-date holiday
that falls on a weekend (Saturday gives the Friday before, Sunday the Monday
after). The result has the layout of the ``holiday_calendar`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Fixed-date holidays: name, month, day, first year observed (None = always).
FIXED = [
    ("New Year's Day", 1, 1, None),
    ("Juneteenth National Independence Day", 6, 19, 2021),
    ("Independence Day", 7, 4, None),
    ("Veterans Day", 11, 11, None),
    ("Christmas Day", 12, 25, None),
]

# Floating holidays: name, month, weekday (Spark dayofweek: Sunday 1 ... Saturday 7),
# which occurrence (-1 = last), first year observed (None = always).
FLOATING = [
    ("Martin Luther King Jr. Day", 1, 2, 3, 1986),
    ("Washington's Birthday", 2, 2, 3, None),
    ("Memorial Day", 5, 2, -1, None),
    ("Labor Day", 9, 2, 1, None),
    ("Columbus Day", 10, 2, 2, None),
    ("Thanksgiving", 11, 5, 4, None),
]


def _nth_weekday(year: Column, month: int, weekday: int, nth: int) -> Column:
    if nth > 0:
        first = F.make_date(year, F.lit(month), F.lit(1))
        shift = F.pmod(F.lit(weekday) - F.dayofweek(first), F.lit(7))
        return F.date_add(first, shift + 7 * (nth - 1))
    last = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.date_sub(last, F.pmod(F.dayofweek(last) - F.lit(weekday), F.lit(7)))


def public_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Holidays of ``first_year`` .. ``last_year`` with their observed days."""
    year = F.col("id").cast("int")
    entries = []
    for name, month, day, since in FIXED:
        date = F.make_date(year, F.lit(month), F.lit(day))
        active = F.lit(True) if since is None else year >= since
        entries.append(F.struct(F.lit(name).alias("name"), date.alias("date"), active.alias("active"),
                                F.lit(True).alias("fixed")))
    for name, month, weekday, nth, since in FLOATING:
        active = F.lit(True) if since is None else year >= since
        entries.append(F.struct(F.lit(name).alias("name"), _nth_weekday(year, month, weekday, nth).alias("date"),
                                active.alias("active"), F.lit(False).alias("fixed")))
    days = (spark.range(first_year, last_year + 1)
            .select(F.inline(F.array(*entries)))
            .filter("active"))
    dow = F.dayofweek("date")
    observed_date = F.when(dow == 7, F.date_sub("date", 1)).when(dow == 1, F.date_add("date", 1))
    actual = days.select(F.col("date").alias("holiday_date"), F.col("name").alias("holiday_name"),
                         F.lit(False).alias("observed"))
    observed = (days.filter(F.col("fixed") & observed_date.isNotNull())
                .select(observed_date.alias("holiday_date"),
                        F.concat(F.col("name"), F.lit(" (observed)")).alias("holiday_name"),
                        F.lit(True).alias("observed")))
    return actual.unionByName(observed)
