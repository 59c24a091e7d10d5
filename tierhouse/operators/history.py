"""Version-history operators: newest row per key and validity intervals between versions.

Both are ordered operations within a key. The newest-row operator is a rank-1 window,
which Spark executes with a partial group limit on the map side, so a hot key sends at
most one row per input partition through the shuffle. The neighbour operator
(``next_in_order``) must see every row of a key in order; it cuts each key into yearly
slices so that one hot key spreads over many tasks, and hands each slice the first row
of the next one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T



@dataclass(frozen=True)
class Sort:
    """One sort key: column, direction and where NULLs go."""

    column: str
    ascending: bool = True
    nulls_first: bool = True

    def expr(self) -> Column:
        c = F.col(self.column)
        if self.ascending:
            return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()
        return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()

    def reversed(self) -> Sort:
        return Sort(self.column, not self.ascending, not self.nulls_first)


def asc(column: str, nulls_first: bool = True) -> Sort:
    return Sort(column, True, nulls_first)


def desc(column: str, nulls_first: bool = False) -> Sort:
    return Sort(column, False, nulls_first)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Sort]) -> DataFrame:
    """Keeps the first whole row per key in ``order``.

    ``order`` should end with enough tie-breaking columns to make the pick
    deterministic; rows that tie on all of them are interchangeable.
    """
    rank = "__rank"
    w = Window.partitionBy(*keys).orderBy(*[s.expr() for s in order])
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)


def sequence_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Sort],
    next_values: Mapping[str, str] | None = None,
    position: str | None = None,
    is_last: str | None = None,
) -> DataFrame:
    """Ordered operations within each key, without confining a key to one task.

    Adds any of: ``next_values`` (output column -> source column read on the next row of
    the same key, NULL on the last row, like ``lead``), ``position`` (1-based row number
    within the key, like ``row_number``) and ``is_last`` (true on the last row of the
    key). NULL keys form one group.

    When ``order`` begins with a date or timestamp, a key is cut into slices by its year, so a
    hot key spans several tasks. Each slice also receives the first row of the key's next
    slice, which follows its own last row, and, when positions are asked for, the number of
    rows in earlier slices. These extra rows are at most one per key and year, and leave again
    before the result. Everything is one lazy plan: what a query does not use is not computed.
    """
    columns, first = df.columns, order[0]
    part, mark, before, to = "__slice", "__mark", "__before", "__to"
    dated = isinstance(df.schema[first.column].dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))
    sliced = df.withColumn(part, F.year(first.column) if dated else F.lit(0))
    none = F.lit(0).cast("long")
    rows = sliced.withColumns({mark: F.lit(1), before: none})
    if dated:
        slices = Window.partitionBy(*keys).orderBy(Sort(part, first.ascending, first.nulls_first).expr())
        following = latest_per_key(sliced, [*keys, part], order).withColumn(to, F.lag(F.struct(part)).over(slices))
        following = following.where(F.col(to).isNotNull()).withColumn(part, F.col(to)[part]).drop(to)
        rows = rows.unionByName(following.withColumns({mark: F.lit(2), before: none}))
        if position:
            earlier = F.sum("count").over(slices.rowsBetween(Window.unboundedPreceding, -1))
            sizes = sliced.groupBy(*keys, part).count().withColumns({before: F.coalesce(earlier, none), mark: F.lit(0)})
            rows = rows.unionByName(sizes.drop("count"), allowMissingColumns=True)
    w = Window.partitionBy(*keys, part).orderBy(mark, *[s.expr() for s in order])
    added = {out: F.lead(source).over(w) for out, source in (next_values or {}).items()}
    if position:
        so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        added[position] = F.sum(F.col(before) + (F.col(mark) == 1).cast("int")).over(so_far).cast("int")
    if is_last:
        added[is_last] = F.lead(F.lit(True)).over(w).isNull()
    return rows.withColumns(added).where(F.col(mark) == 1).select(*columns, *added)


def next_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Sort],
    values: Mapping[str, str],
) -> DataFrame:
    """Adds values read from the next row of the same key in ``order`` (NULL on the last row).

    Equivalent to ``lead`` over a window partitioned by ``keys``; see
    :func:`sequence_within_key` for how a hot key is spread over many tasks.
    """
    return sequence_within_key(df, keys, order, next_values=values)


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Sort],
    values: Mapping[str, str],
) -> DataFrame:
    """Like :func:`next_in_order`, from the previous row (``lag``)."""
    return next_in_order(df, keys, [s.reversed() for s in order], values)


def close_validity_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str, ties: Sequence[Sort] = ()
) -> DataFrame:
    """Ends each version one day before the next version of its key starts.

    Versions are ordered by ``start`` ascending (NULL first), then ``ties``. The last
    version stays open (NULL end); so does a version whose successor has a NULL start.
    Any end the source sent is discarded. Two versions starting on one day give the first
    an end before its start, which a quality check reports.
    """
    nxt = "__next_start"
    order = [asc(start)] + list(ties)
    out = next_in_order(df, keys, order, {nxt: start})
    return out.withColumn(end, F.date_sub(F.col(nxt).cast("date"), 1)).drop(nxt)
