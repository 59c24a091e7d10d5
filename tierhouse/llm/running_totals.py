"""Prefix sums over a whole table in a global order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.llm.tables import stored


def _within_partition(measure: str):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total, rows = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes = batch.column(batch.schema.get_field_index(measure)).to_numpy(zero_copy_only=False)
            ends = total + np.cumsum(sizes, dtype=np.int64)
            n = len(sizes)
            added = {
                "part": np.full(n, part, np.int32),
                "preceding": ends - sizes,
                "position": np.arange(rows, rows + n, dtype=np.int64),
            }
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(v) for v in added.values())], names=[*batch.schema.names, *added]
            )
            if n:
                total, rows = int(ends[-1]), rows + n

    return add


def running_totals(df: DataFrame, order: list[str], measure: str) -> DataFrame:
    """``df`` with ``preceding``, the sum of ``measure`` over all earlier rows, and ``position``, their number.

    Rows are range-partitioned and sorted by ``order``; each partition sums its own rows, and
    one total per partition gives every partition its base, so no task sees more than its
    range. ``order`` should tell rows apart; rows that tie on all of it take any order
    among themselves. ``measure`` is a bigint without NULLs. An empty table stays empty.
    ``df`` must not have columns named ``part``, ``preceding`` or ``position``.
    """
    schema = df.selectExpr("*", "0 part", "0L preceding", "0L position").schema
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Rows may carry whole texts, which zstd keeps smaller than the usual codec.
    rows = stored(ranged.mapInArrow(_within_partition(measure), schema), "running-totals", "zstd")
    return add_bases(rows, measure)


def add_bases(rows: DataFrame, measure: str) -> DataFrame:
    """Turn ``preceding`` and ``position`` within each numbered ``part`` into those over the whole table.

    ``rows`` must be stored, so that parts stay as they are when a task runs again.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        rows.groupBy("part")
        .agg(F.sum(measure).alias("part_total"), F.count("*").alias("part_rows"))
        .select(
            "part",
            F.coalesce(F.sum("part_total").over(before), F.lit(0)).alias("total_before"),
            F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        )
    )
    # One row per partition, so the broadcast stays small however large the table is.
    return (
        rows.join(F.broadcast(bases), "part")
        .withColumn("preceding", F.col("preceding") + F.col("total_before"))
        .withColumn("position", F.col("position") + F.col("rows_before"))
        .drop("part", "total_before", "rows_before")
    )
