"""Data-quality rules. Each returns the violating rows (or a value domain) as a DataFrame.

A row whose rule evaluates to NULL is not reported, as with a SQL WHERE clause.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions import dates, text


def _any(conds):
    out = None
    for c in conds:
        out = c if out is None else out | c
    return out


def untrimmed_rows(df: DataFrame, columns: Sequence[str], sides: str = "both") -> DataFrame:
    """Rows where any listed column has leading (or trailing) spaces."""
    return df.filter(_any(text.is_untrimmed(c, sides) for c in columns))


def null_or_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows with a NULL or negative measure; zero passes."""
    c = F.col(column)
    return df.filter(c.isNull() | (c < 0))


def date_order_violations(df: DataFrame, earlier: str, later: Sequence[str]) -> DataFrame:
    """Rows where ``earlier`` falls after any of the ``later`` dates; equal dates pass."""
    return df.filter(_any(F.col(earlier) > F.col(c) for c in later))


def invalid_int_dates(df: DataFrame, column: str, lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Raw ``yyyymmdd`` integers that are non-positive, not 8 characters, or outside [lo, hi].

    Calendar validity is not tested. Zero is reported as NULL; NULL is not reported.
    """
    c = F.col(column)
    bad = (c <= 0) | (F.length(c.cast("string")) != 8) | (c > hi) | (c < lo)
    return df.filter(bad).select(F.nullif(c, F.lit(0)).alias(column))


def amount_mismatches(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) triples that are missing, non-positive or inconsistent.

    The product is formed in 64 bits, so a huge quantity is reported, not an overflow.
    """
    a, q, p = F.col(amount), F.col(quantity), F.col(price)
    bad = (
        (a != q.cast("long") * p.cast("long"))
        | a.isNull() | q.isNull() | p.isNull()
        | (a <= 0) | (q <= 0) | (p <= 0)
    )
    return df.filter(bad).select(amount, quantity, price).distinct()


def out_of_range_dates(df: DataFrame, column: str, lo: str, as_of: str) -> DataFrame:
    """Distinct dates before ``lo`` or after the run date."""
    c = F.col(column)
    return df.filter((c < F.lit(lo).cast("date")) | (c > dates.as_of_date(as_of))).select(column).distinct()


def key_violations(df: DataFrame, keys: Sequence[str], count: str = "n") -> DataFrame:
    """Each key that occurs more than once, plus a NULL key even once, with its row count.

    Counting is a partial (map-side) aggregate, so a hot key costs one row per task.
    """
    null_key = _any(F.col(k).isNull() for k in keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count)).filter((F.col(count) > 1) | null_key)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The value domain of the columns, NULL included."""
    return df.select(*columns).distinct()


def ordered_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sorts ascending on the columns, NULLs first (a range-partitioned global sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in columns])
