"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.running_totals import running_totals
from tierhouse.llm.tables import read_table

SHARDS = 24
#: Bytes that a shard file keeps for each document besides its text: a 64-bit offset.
OVERHEAD = 8


def assign_shards(rows: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    The table is laid out in ``order`` and cut where the running total of ``size`` passes
    equal targets, so shards are contiguous and differ by about one row's size. A row
    belongs to the shard that holds its middle byte. A single row larger than a target
    leaves its neighbours' shards smaller or empty. ``size`` is a bigint of at least 1.
    """
    placed = running_totals(rows, order, size)
    total = placed.agg(F.sum(size)).first()[0] or 1
    middle = 2 * F.col("preceding") + F.col(size)
    placed = placed.withColumn("shard", F.floor(middle * (shards / (2 * total))).cast("int"))
    placed = placed.withColumn("shard", F.least("shard", F.lit(shards - 1)))
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return (
        placed.join(F.broadcast(firsts), "shard")  # one row per shard
        .withColumn("slot", F.col("position") - F.col("first"))
        .drop("first", "preceding", "position")
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard and slot when the corpus is split into 24 shards of equal bytes.

    A missing text has no bytes besides the document's overhead. Repeated ids keep one row
    each, ordered by size and checksum.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(rows, ["doc_id", "size", "text_crc32"], "size", SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
