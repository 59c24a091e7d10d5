"""Code decoding and value standardisation as Column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.text import col


def _by_label(mapping: Mapping[str, str]) -> dict[str, list[str]]:
    grouped: dict[str, list[str]] = {}
    for code, label in mapping.items():
        grouped.setdefault(label, []).append(code.upper())
    return grouped


def decode(c: str | Column, mapping: Mapping[str, str], default: str = "n/a") -> Column:
    """Trims spaces and upper-cases a code, then maps it to its label.

    Several codes may share one label. NULL, blank and unknown codes get ``default``.
    """
    key = F.upper(F.trim(col(c)))
    out = None
    for label, codes in _by_label(mapping).items():
        cond = key.isin(*codes)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def standardize(c: str | Column, aliases: Mapping[str, str], missing: str = "n/a") -> Column:
    """Maps known aliases (any case) to one name and NULL or empty to ``missing``.

    Unlike :func:`decode` every other value is kept as written.
    """
    c = col(c)
    key = F.upper(c)
    out = F.when(c.isNull() | (c == ""), F.lit(missing))
    for name, codes in _by_label(aliases).items():
        out = out.when(key.isin(*codes), F.lit(name))
    return out.otherwise(c)
