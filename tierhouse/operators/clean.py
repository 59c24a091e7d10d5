"""Reusable cleaning operators: each takes a DataFrame and returns a DataFrame.

They are narrow projections and filters over built-in expressions, so a chain of them
compiles into one whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions import codes, dates, measures, text


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drops rows whose key columns are NULL (pushed down to the scan by Catalyst)."""
    cond = None
    for k in keys:
        part = F.col(k).isNotNull()
        cond = part if cond is None else cond & part
    return df if cond is None else df.filter(cond)


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strips leading and trailing spaces (U+0020 only) from each listed column."""
    return df.withColumns({c: text.trim_spaces(c) for c in columns})


def decode_codes(
    df: DataFrame, column: str, mapping: Mapping[str, str], default: str = "n/a", out: str | None = None
) -> DataFrame:
    """Trims and upper-cases a code and maps it to its label; anything else gets ``default``."""
    return df.withColumn(out or column, codes.decode(column, mapping, default))


def standardize_values(
    df: DataFrame, column: str, aliases: Mapping[str, str], missing: str = "n/a", out: str | None = None
) -> DataFrame:
    """Maps known aliases to one name and NULL or empty to ``missing``; keeps other values."""
    return df.withColumn(out or column, codes.standardize(column, aliases, missing))


def scrub_text(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Deletes CR and LF, turns non-breaking spaces into spaces, then trims."""
    return df.withColumn(out or column, text.scrub_text(column))


def split_composite_key(
    df: DataFrame, column: str, head: str, head_width: int, tail: str, tail_start: int
) -> DataFrame:
    """Cuts a composite key by position into a head and a tail.

    ``head`` gets characters 1..head_width; ``tail`` gets characters from ``tail_start``
    for the key's length without trailing spaces (empty for a short key). The source
    column is read before either output is written, so ``tail`` may reuse its name.
    """
    return df.withColumns(
        {head: text.split_key_head(column, head_width), tail: text.chars_from(column, tail_start)}
    )


def strip_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Removes one leading ``prefix`` in any letter case."""
    return df.withColumn(column, text.strip_prefix(column, prefix))


def replace_separator(df: DataFrame, column: str, old: str, new: str = "") -> DataFrame:
    """Replaces every ``old`` by ``new`` to align key spellings across systems."""
    return df.withColumn(column, text.replace_all(column, old, new))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def truncate_to_date(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("date") for c in columns})


def parse_int_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turns ``yyyymmdd`` integers into dates; zero, wrong length and impossible dates give NULL."""
    return df.withColumns({c: dates.parse_int_date(c) for c in columns})


def null_future_dates(df: DataFrame, column: str, as_of: str) -> DataFrame:
    """Sets dates after the run date to NULL; the run date itself and old dates stay."""
    return df.withColumn(column, dates.null_after(column, as_of))


def repair_measures(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Repairs the amount and the unit price together, both from the raw values.

    The amount becomes quantity * |price| when it is NULL, non-positive or inconsistent;
    the price becomes amount div quantity when it is NULL or non-positive. Both are
    written in one projection, so neither repair sees the other's result.
    """
    return df.withColumns(
        {
            amount: measures.repaired_amount(amount, quantity, price),
            price: measures.derived_price(amount, quantity, price),
        }
    )


def repair_amount(df: DataFrame, amount: str, quantity: str, price: str, out: str | None = None) -> DataFrame:
    """Replaces an amount that is NULL, non-positive or not quantity * |price| with that product."""
    return df.withColumn(out or amount, measures.repaired_amount(amount, quantity, price))


def derive_unit_price(df: DataFrame, amount: str, quantity: str, price: str, out: str | None = None) -> DataFrame:
    """Replaces a NULL or non-positive price with amount div quantity (NULL for zero quantity)."""
    return df.withColumn(out or price, measures.derived_price(amount, quantity, price))


def lateral_derive(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Names a derived value so that later expressions can reuse it (row count unchanged)."""
    return df.withColumn(name, expr)


def copy_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.select(*columns)
