"""Rules for sales measures as Column expressions.

Amounts and prices are whole units in 32-bit integers. Products are formed in 64 bits and
checked, so a value beyond 32 bits fails the job whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.text import col

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def checked_int(value: Column, what: str) -> Column:
    """Casts a BIGINT to INT, failing the job when it does not fit."""
    fits = value.isNull() | value.between(INT_MIN, INT_MAX)
    return F.when(fits, value.cast("int")).otherwise(
        F.raise_error(F.lit(f"{what} is beyond the 32-bit integer range")).cast("int")
    )


def expected_amount(quantity: str | Column, price: str | Column) -> Column:
    """quantity * |price|, NULL if either is NULL; fails beyond 32 bits."""
    product = col(quantity).cast("long") * F.abs(col(price).cast("long"))
    return checked_int(product, "sales amount (quantity * |price|)")


def repaired_amount(amount: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """The amount, replaced by quantity * |price| when it is NULL, non-positive or different.

    A NULL expected amount leaves a positive raw amount alone (the comparison is unknown).
    """
    a = col(amount)
    e = expected_amount(quantity, price)
    return F.when(a.isNull() | (a <= 0) | (a != e), e).otherwise(a)


def derived_price(amount: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """The price when positive, else the raw amount divided by quantity, truncated toward zero.

    Zero or NULL quantity, or a NULL amount, gives NULL.
    """
    a, q, p = col(amount), col(quantity), col(price)
    q_long = q.cast("long")
    quotient = F.when(q_long != 0, _truncating_div(a.cast("long"), q_long))
    return F.when(p > 0, p).otherwise(checked_int(quotient, "derived unit price"))


def _truncating_div(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero (SQL ``div``); callers guard b = 0."""
    return F.call_function("div", a, b)
