"""Text rules as Column expressions (all built-in, so they stay inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CR = "\r"
LF = "\n"
NBSP = "\u00a0"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Removes leading and trailing U+0020 only; tabs, CR and NBSP stay."""
    return F.trim(col(c))


def is_untrimmed(c: str | Column, sides: str = "both") -> Column:
    """True when the value has a leading (or, with ``sides="both"``, trailing) space.

    NULL stays NULL, so a filter on it never reports NULL values.
    """
    c = col(c)
    if sides == "leading":
        return c != F.ltrim(c)
    if sides == "both":
        return c != F.trim(c)
    raise ValueError(f"sides must be 'both' or 'leading', not {sides!r}")


def scrub_text(c: str | Column) -> Column:
    """Deletes every CR and LF, turns each non-breaking space into a space, then trims."""
    return F.trim(F.translate(col(c), NBSP + CR + LF, " "))


def length_without_trailing_spaces(c: str | Column) -> Column:
    return F.length(F.rtrim(col(c)))


def chars_from(c: str | Column, start: int) -> Column:
    """Characters ``start`` .. ``start + L - 1`` (1-based), L the length without trailing spaces.

    Used as a substring length this keeps at most ``start - 1`` trailing spaces and gives
    an empty string for a value shorter than ``start``.
    """
    c = col(c)
    return F.substring(c, F.lit(start), length_without_trailing_spaces(c))


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Removes one leading ``prefix``, matched in any letter case; other values unchanged."""
    c = col(c)
    return F.when(F.upper(c).startswith(prefix.upper()), chars_from(c, len(prefix) + 1)).otherwise(c)


def replace_all(c: str | Column, old: str, new: str = "") -> Column:
    return F.replace(col(c), F.lit(old), F.lit(new))


def split_key_head(c: str | Column, width: int) -> Column:
    """The first ``width`` characters of a composite key."""
    return F.substring(col(c), 1, width)


def matching_key(c: str | Column) -> Column:
    """Form used to match customer keys across systems: spaces trimmed, case kept."""
    return F.trim(col(c))


def identity_key(c: str | Column, prefix: str) -> Column:
    """Form used to link customer records into identities.

    Spaces trimmed, every '-' removed, one leading ``prefix`` removed in any case,
    upper-cased. Empty results become NULL so that they link nothing.
    """
    base = F.replace(F.trim(col(c)), F.lit("-"), F.lit(""))
    no_prefix = F.when(
        F.upper(base).startswith(prefix.upper()), F.substr(base, F.lit(len(prefix) + 1))
    ).otherwise(base)
    out = F.upper(no_prefix)
    return F.when(out != "", out)
