"""Join helpers for looking up attributes of a keyed table.

A left lookup on a nullable key would send every NULL-key row to one shuffle task, since
all NULLs hash alike; those rows can never match, so they are given keys that spread. Hot non-NULL
keys are left to adaptive execution, which splits a skewed partition of the preserved
side and replicates the matching partition of the lookup side; a lookup side that the
runtime measures as small is broadcast instead. No side is broadcast on a guess.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str]) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on equal keys, with NULL-key rows spread instead of piled up.

    Both sides join on one struct key. A left row with any NULL key gets a flag that no
    right row carries, so it cannot match, plus the id of the task that read it, so
    NULL-key rows stay spread over as many reducers as there were input tasks. The left
    side is scanned once. The right side should hold at most one row per key, so the
    row count of ``left`` is kept; right key columns are dropped from the output.
    """
    null_key = None
    for k in left_keys:
        c = F.col(k).isNull()
        null_key = c if null_key is None else null_key | c
    lk = F.struct(
        null_key.alias("n"),
        *[F.when(~null_key, F.col(k)).alias(f"k{i}") for i, k in enumerate(left_keys)],
        F.when(null_key, F.spark_partition_id()).otherwise(F.lit(-1)).alias("s"),
    )
    rk = F.struct(
        F.lit(False).alias("n"),
        *[F.col(k).alias(f"k{i}") for i, k in enumerate(right_keys)],
        F.lit(-1).alias("s"),
    )
    keyed_left = left.withColumn("__lk", lk)
    keyed_right = right.withColumn("__rk", rk).drop(*[k for k in right_keys if k not in left_keys])
    joined = keyed_left.join(keyed_right, F.col("__lk") == F.col("__rk"), "left")
    return joined.drop("__lk", "__rk")


def anti_lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key equals no ``right`` key; a NULL key never matches."""
    return left.join(right.select(F.col(right_key).alias("__rk")).distinct(), F.col(left_key) == F.col("__rk"), "left_anti")
