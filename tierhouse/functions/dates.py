"""Date rules as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.text import col


def as_of_timestamp(as_of: str) -> Column:
    """The run instant as TIMESTAMP_NTZ; built from text so no time zone applies."""
    return F.lit(as_of).cast("timestamp_ntz")


def as_of_date(as_of: str) -> Column:
    return F.lit(as_of[:10]).cast("date")


def parse_int_date(c: str | Column) -> Column:
    """A ``yyyymmdd`` integer as a DATE.

    Zero, any decimal text that is not exactly 8 characters long, and impossible calendar
    dates give NULL. There is no range limit, so 20510101 parses.
    """
    c = col(c)
    text = c.cast("string")
    return F.when((c != 0) & (F.length(text) == 8), F.try_to_date(text, "yyyyMMdd"))


def null_after(c: str | Column, as_of: str) -> Column:
    """The date, or NULL when it lies after the run date. The run date itself stays."""
    c = col(c)
    return F.when(c <= as_of_date(as_of), c)


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def month_index(c: str | Column) -> Column:
    """Months since year 0, so that differences count calendar months."""
    c = col(c)
    return F.year(c) * 12 + F.month(c)


def completed_years(born: str | Column, on: Column) -> Column:
    """Whole years from ``born`` to ``on``; a birthday on ``on`` counts as completed."""
    born = col(born)
    years = F.year(on) - F.year(born)
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return years - F.when(before_birthday, 1).otherwise(0)
